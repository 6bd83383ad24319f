"""Two-dimensional salting for joins with hot keys on both sides.

Spark splits skewed joins by size in bytes, but the cost of a many-to-many key is the product of its
row counts. This module splits each hot key into a grid of tiles with bounded rows from each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.sources.scratch import materialize

TILE_KEYS = ("tile_row", "tile_column")

# About four million comparisons per tile.
ROWS_PER_SIDE = 2048


def prepare_tiled_join(
    df: DataFrame, key: str, id_col: str, probe_filter: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows matching ``probe_filter`` and all rows, salted for a self-join.

    Join the results on ``key`` and ``TILE_KEYS``: two rows with the same key match in exactly one
    tile. ``id_col`` identifies rows within a key and determines their salt, so task retries assign
    the same tiles. Only rows with a hot key are replicated.
    """
    side_counts = F.count_if(probe_filter), F.count("*")
    height, width = (F.ceil(count / ROWS_PER_SIDE).cast("int") for count in side_counts)
    grid_sizes = df.groupBy(key).agg(F.array(height, width).alias("grid"))
    hot_keys = materialize(grid_sizes.filter("grid[0] > 0 and grid[1] > 1"))
    joined_df = df.join(hot_keys, key, "left")

    def add_tile_keys(side_df: DataFrame, axis: int) -> DataFrame:
        num_salts, num_replicas = (
            F.coalesce(F.col("grid")[dim], F.lit(1)) for dim in (axis, 1 - axis)
        )
        return (
            side_df.withColumn(TILE_KEYS[axis], F.pmod(F.hash(id_col), num_salts))
            .withColumn(
                TILE_KEYS[1 - axis], F.explode(F.sequence(F.lit(0), num_replicas - 1))
            )
            .drop("grid")
        )

    return add_tile_keys(joined_df.filter(probe_filter), 0), add_tile_keys(joined_df, 1)
