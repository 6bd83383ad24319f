"""Calendar arithmetic: the five time grains, and durations between timestamps.

Periods are indexed by the calendar rather than by row position, so gaps in a series do not distort
its trend or seasonality. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epochs (period 0) for month-based and day-based grains, respectively.
_FIRST_MONTH = date(2020, 1, 1)
_FIRST_MONDAY = date(2019, 12, 30)


def _months_elapsed(day: Column | str) -> Column:
    return (
        F.year(day) * 12 + F.month(day) - (_FIRST_MONTH.year * 12 + _FIRST_MONTH.month)
    )


def _days_elapsed(day: Column | str) -> Column:
    return F.datediff(day, F.lit(_FIRST_MONDAY))


@dataclass(frozen=True)
class Grain:
    """A time grain of ``months`` months or ``days`` days, with ``season_length`` periods a season."""

    name: str
    season_length: int
    months: int = 0
    days: int = 0

    def index(self, day: Column | str) -> Column:
        """Return the index of the period containing ``day``."""
        elapsed = _months_elapsed(day) if self.months else _days_elapsed(day)
        length = self.months or self.days
        return elapsed if length == 1 else F.floor(elapsed / length).cast("int")

    def start(self, index: Column) -> Column:
        """Return the first day of period ``index``."""
        if self.months:
            return F.add_months(F.lit(_FIRST_MONTH), index * self.months)
        return F.date_add(F.lit(_FIRST_MONDAY), index * self.days)

    def slot(self, index: Column) -> Column:
        """Return a period's position in its season: 0 is January for months, Monday for days."""
        return F.pmod(index, F.lit(self.season_length))


DAILY = Grain("daily", season_length=7, days=1)
WEEKLY = Grain("weekly", season_length=52, days=7)
MONTHLY = Grain("monthly", season_length=12, months=1)
QUARTERLY = Grain("quarterly", season_length=4, months=3)
YEARLY = Grain("yearly", season_length=1, months=12)

GRAINS = {grain.name: grain for grain in (DAILY, WEEKLY, MONTHLY, QUARTERLY, YEARLY)}


def _grain_attribute(attribute: str) -> Column:
    """Look up a ``Grain`` attribute by each row's ``time_grain``; null where the value is 0."""
    values = {grain.name: getattr(grain, attribute) for grain in GRAINS.values()}
    cases = " ".join(
        f"WHEN '{name}' THEN {value}" for name, value in values.items() if value
    )
    return F.expr(f"CASE time_grain {cases} END")


def season_length() -> Column:
    """Return ``Grain.season_length`` for each row's ``time_grain``, for mixed-grain DataFrames."""
    return _grain_attribute("season_length")


def period_index(day: Column | str) -> Column:
    """Compute ``Grain.index`` using each row's ``time_grain``."""
    by_months = _months_elapsed(day) / _grain_attribute("months")
    return F.floor(
        F.coalesce(by_months, _days_elapsed(day) / _grain_attribute("days"))
    ).cast("int")


def period_start(index: Column) -> Column:
    """Compute ``Grain.start`` using each row's ``time_grain``."""
    return F.coalesce(
        F.add_months(F.lit(_FIRST_MONTH), index * _grain_attribute("months")),
        F.date_add(F.lit(_FIRST_MONDAY), index * _grain_attribute("days")),
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day, "month")


def seconds_between(start: str, end: str) -> Column:
    """Return wall-clock seconds from ``start`` to ``end``, truncating both to the second first."""
    origin = F.lit("0001-01-01").cast("timestamp_ntz")
    return (F.col(end) - origin).cast("bigint") - (F.col(start) - origin).cast("bigint")
