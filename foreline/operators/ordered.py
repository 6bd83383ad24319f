"""Running aggregates and exact ranks within groups that may be too large for one task.

A window sends all rows of a key to one task. That is fine where the calendar bounds the group size,
but not for the runs of a model or the rows of a delivery, where one key can hold much of the table.
These hot keys are range-partitioned evenly. Each range is windowed independently and then merged
with one row that aggregates the preceding ranges, which exactly matches a single window's result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foreline.functions.joins import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from foreline.functions.keys import null_safe_join_condition
from foreline.sources.scratch import materialize

# Per shuffle partition: the hash buckets used to detect hot keys, and the ranges they are split
# into. Ranges are assigned to tasks by hash, so several small ones balance better than a large one.
_BUCKETS_PER_TASK = 8
_RANGES_PER_TASK = 2

_RANGE = "_range"
_UNSPLIT = -1


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the rows preceding the current row.

    ``value`` is the per-row input, ``over`` aggregates it over the preceding rows of a window,
    and ``merge`` combines an earlier partial result with a later one, either of which may be null.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` over the preceding rows, or 0 for the first row."""
    return RunningAggregate(
        value,
        lambda column, window: F.zeroifnull(
            F.sum(column).over(_preceding_rows(window))
        ),
        lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` over the preceding rows."""
    return RunningAggregate(
        value,
        lambda column, window: F.max(column).over(_preceding_rows(window)),
        F.greatest,
    )


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` in the preceding rows."""
    return RunningAggregate(
        value,
        lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def values_before(value: Column, count: int) -> RunningAggregate:
    """Collect ``value`` from up to ``count`` immediately preceding rows, oldest first."""

    def take_latest(arrays: Column) -> Column:
        return F.reverse(F.slice(F.reverse(F.flatten(arrays)), 1, count))

    return RunningAggregate(
        F.array(value),
        lambda column, window: take_latest(
            F.collect_list(column).over(window.rowsBetween(-count, -1))
        ),
        lambda earlier, later: take_latest(F.array_compact(F.array(earlier, later))),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    size_proxy_df: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys`` and sorted by ``order_by``.

    A first pass over the keys detects hot keys. If ``df`` is expensive to compute, that pass can
    use ``size_proxy_df`` instead: a cheaper DataFrame with at least as many rows per key.
    """
    is_hot = _find_hot_keys(df if size_proxy_df is None else size_proxy_df, keys)
    if is_hot is None:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
        )

    df = df if size_proxy_df is None else materialize(df)
    partitioned_df = _partition_by_range(df.filter(is_hot), keys, order_by)
    range_window = Window.partitionBy(*keys, _RANGE).orderBy(*order_by)
    prefix_df = F.broadcast(
        _aggregate_preceding_ranges(partitioned_df, keys, range_window, aggregates)
    ).alias("carried")
    return (
        df.filter(~is_hot)
        .withColumn(_RANGE, F.lit(_UNSPLIT))
        .unionByName(partitioned_df)
        .withColumns(
            {
                name: agg.over(agg.value, range_window)
                for name, agg in aggregates.items()
            }
        )
        .alias("row")
        .join(
            prefix_df,
            null_safe_join_condition("row", "carried", [*keys, _RANGE]),
            "left",
        )
        .select(
            *(f"row.{name}" for name in df.columns),
            *(
                agg.merge(F.col(f"carried.{name}"), F.col(f"row.{name}")).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with more than one task's share of rows, if there are any.

    Rows are counted per hash bucket, not per key, so very little data is shuffled or collected.
    Other keys in a hot key's bucket are also split, which does not affect the result.
    """
    conf = df.sparkSession.conf
    num_partitions = _get_shuffle_partitions(df)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    threshold = max(min_rows, sum(bucket_sizes.values()) / num_partitions)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign IDs to evenly sized sorted ranges, and materialize them to fix the boundaries.

    The input partition ID is the tiebreaker. It spreads even identical rows over several ranges
    and, unlike a random number, is deterministic across task retries.
    """
    return materialize(
        df.withColumn(_RANGE, F.spark_partition_id())
        .repartitionByRange(
            _get_shuffle_partitions(df) * _RANGES_PER_TASK, *keys, *order_by, _RANGE
        )
        .withColumn(_RANGE, F.spark_partition_id())
    )


def _aggregate_preceding_ranges(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    range_window: WindowSpec,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Aggregate all preceding ranges of a key, for each of its ranges after the first.

    A sorted range shares at most one key with the previous range, so it yields at most one row.
    """
    range_totals_df = partitioned_df.select(
        *keys,
        _RANGE,
        F.lead(_RANGE).over(range_window).isNull().alias("_ends_range"),
        *(
            agg.merge(agg.over(agg.value, range_window), agg.value).alias(name)
            for name, agg in aggregates.items()
        ),
    ).filter("_ends_range")
    key_window = Window.partitionBy(*keys).orderBy(_RANGE)
    prefix_cols = (
        agg.over(F.col(name), key_window).alias(name)
        for name, agg in aggregates.items()
    )
    has_preceding_range = (F.row_number().over(key_window) > 1).alias("_continues")
    return range_totals_df.select(
        *keys, _RANGE, has_preceding_range, *prefix_cols
    ).filter("_continues")


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **ranks: Callable[[Column], Column],
) -> DataFrame:
    """Compute exact order statistics per key: the count ``n`` and ``value_col`` at each named rank.

    Each rank is a function of ``n`` and is 1-based in ascending order; ranks above ``n`` give null.
    Keys and values must be non-null. Duplicate values are counted before the shuffle, and no
    task has to hold a whole group.
    """
    frequency = F.col("_copies")
    preceding_count = F.col("_below")
    n = F.col("n")
    histogram_df = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_copies"))
    )
    # Store each group's size in a sentinel row whose null value sorts first, to avoid a join.
    group_sizes_df = histogram_df.groupBy(*keys).agg(F.sum(frequency).alias("_size"))
    ranked_df = with_running_aggregates(
        histogram_df.unionByName(group_sizes_df, allowMissingColumns=True),
        keys,
        [F.asc_nulls_first(value_col)],
        _below=sum_before(frequency),
        n=last_before(F.col("_size")),
    )
    statistic_cols = (
        F.max(
            F.when(
                rank(n).between(preceding_count + 1, preceding_count + frequency),
                F.col(value_col),
            )
        ).alias(name)
        for name, rank in ranks.items()
    )
    return (
        ranked_df.filter(frequency.isNotNull()).groupBy(*keys, n).agg(*statistic_cols)
    )
