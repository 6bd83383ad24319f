"""Series labels, prediction keys and join conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for nulls in a key; skipping them would let different keys collide.
_NULL_PLACEHOLDER = "<null>"


def unquote(series: Column | str) -> Column:
    """Strip the double quotes that external forecasters put around series names."""
    return F.btrim(series, F.lit('"'))


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns, cast to strings and joined with dashes."""
    parts = (
        F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PLACEHOLDER))
        for name in columns
    )
    return F.md5(F.concat_ws("-", *parts))


def null_safe_join_condition(
    left: str, right: str, keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality condition for joining two aliased DataFrames on ``keys``."""
    return [F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in keys]
