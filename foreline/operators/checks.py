"""Declarative data quality checks that count failures or list them for debugging.

Nulls pass every check except ``not_null``. String comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.errors import ConfigurationError
from foreline.sources.published import quote_identifier
from foreline.sources.scratch import materialize

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
EXPRESSION = "expression"


@dataclass(frozen=True)
class ColumnCheck:
    """A check on one column. ``holds`` is its row-level predicate, or None for uniqueness."""

    column: str
    name: str
    holds: Callable[[Column], Column] | None = None

    def fails(self) -> Column:
        """Return a condition that is true for rows that fail the check."""
        return ~self.holds(F.col(quote_identifier(self.column)))


def not_null(*columns: str) -> list[ColumnCheck]:
    """Build a not-null check for each column."""
    return [
        ColumnCheck(column, NOT_NULL, lambda value: value.isNotNull())
        for column in columns
    ]


def unique(column: str) -> ColumnCheck:
    """Build a uniqueness check for a column or a comma-separated composite key.

    Each duplicated key counts as one failure.
    """
    return ColumnCheck(column, UNIQUE)


def accepted_values(column: str, *values: str | bool) -> ColumnCheck:
    """Build a check that every value is one of ``values``."""
    return ColumnCheck(column, ACCEPTED_VALUES, lambda value: value.isin(*values))


def expression(column: str, predicate: Callable[[Column], Column]) -> ColumnCheck:
    """Build a check that fails where ``predicate`` evaluates to false."""
    return ColumnCheck(column, EXPRESSION, predicate)


def declared(entry: Any) -> ColumnCheck:
    """Parse an entry of a checks file into a ``ColumnCheck``. Example entries::

    {"check": "not_null", "column": "site"}
    {"check": "unique", "column": "site,week"}
    {"check": "accepted_values", "column": "kind", "values": ["new", "repeat"]}
    {"check": "expression", "column": "calls", "holds": "calls >= 0"}
    """
    match entry:
        case {"check": "not_null", "column": str(column)}:
            return not_null(column)[0]
        case {"check": "unique", "column": str(column)}:
            return unique(column)
        case {"check": "accepted_values", "column": str(column), "values": [*values]}:
            return accepted_values(column, *values)
        case {"check": "expression", "column": str(column), "holds": str(sql_expr)}:
            return expression(column, lambda value: value.isNull() | F.expr(sql_expr))
    raise ConfigurationError(f"This is no known kind of check: {entry!r}")


def _check_result(check: ColumnCheck, failures: Column) -> Column:
    return F.struct(
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        failures.alias("failures"),
    )


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    keys = [quote_identifier(name.strip()) for name in column.split(",")]
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    counts_df = df.filter(keys_not_null).groupBy(*keys).agg(F.count("*").alias("_rows"))
    return counts_df.filter(F.col("_rows") > 1).drop("_rows")


def count_failures(df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Return one row per check with its ``failures`` count. Row-level checks share one scan."""
    result_dfs = [
        _find_duplicate_values(df, check.column).agg(
            F.array(_check_result(check, F.count("*")))
        )
        for check in checks
        if check.name == UNIQUE
    ]
    if row_checks := [check for check in checks if check.name != UNIQUE]:
        result_dfs.append(
            df.agg(
                F.array(*(_check_result(c, F.count_if(c.fails())) for c in row_checks))
            )
        )
    return (
        reduce(DataFrame.union, result_dfs).toDF("results").select(F.inline("results"))
    )


def verdicts(results: DataFrame) -> DataFrame:
    """Aggregate check results into a pass/fail summary per ``relation``."""
    return (
        results.groupBy("relation")
        .agg(
            F.count("*").alias("checks"),
            F.count_if(F.col("failures") > 0).alias("failed_checks"),
            F.sum("failures").alias("failures"),
        )
        .withColumn("passed", F.col("failed_checks") == 0)
    )


def find_violations(
    df: DataFrame, failure_conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return each row once per failure condition it matches, with its name in ``label_col``."""
    labels = F.array(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )
    has_violation = reduce(
        lambda acc, condition: acc | condition, failure_conditions.values()
    )
    return (
        df.filter(has_violation)
        .withColumn(label_col, F.explode(labels))
        .dropna(subset=label_col)
    )


def find_duplicate_keys(df: DataFrame, key: str, trace: str) -> DataFrame:
    """Return the duplicated values of ``key``, each with its minimum ``trace`` value.

    ``versions`` counts the distinct rows per key, so 1 means exact duplicates. Only key hashes are
    shuffled to find candidates, whose full rows are then compared exactly.
    """
    hashed_df = df.dropna(subset=key).withColumn("key_hash", F.xxhash64(key))
    candidates_df = materialize(_find_duplicate_values(hashed_df, "key_hash"))
    return (
        hashed_df.join(candidates_df, "key_hash", "left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(key)
        .agg(
            F.sum("copies").alias("occurrences"),
            F.count("*").alias("versions"),
            F.min(trace).alias(trace),
        )
        .filter(F.col("occurrences") > 1)
    )
