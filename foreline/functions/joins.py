"""Skew-resistant join that salts hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.session import fits_broadcast

# Session config: keys with at most this many rows are not worth salting.
HOT_KEY_ROWS_SETTING = "spark.foreline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_PIECE, _PIECES = "_piece", "_pieces"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    key_counts: DataFrame,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Return ``left.join(right, key)`` as one lazy plan, spreading hot keys across tasks.

    ``key_counts`` holds the row ``count`` per key. For a hot key, rows of ``left`` are hashed into
    salt buckets by ``salt_cols``, and rows of ``right`` are replicated to each bucket. Spark's own
    skew handling only splits a key once it reaches hundreds of megabytes compressed.
    """
    if fits_broadcast(right):
        return left.join(right, key)
    limit = int(
        left.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    count = F.col("count")
    num_buckets = F.coalesce(_PIECES, F.lit(1))
    hot_keys = F.broadcast(
        key_counts.filter(count > limit).select(
            key, F.ceil(count / limit).alias(_PIECES)
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn(_PIECE, salt).drop(_PIECES)

    salted_left = add_salt(left, F.pmod(F.xxhash64(*salt_cols), num_buckets))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted_left.join(replicated_right, [key, _PIECE]).drop(_PIECE)
