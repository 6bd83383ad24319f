"""Bloom filters for pre-filtering wide rows ahead of a selective join."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 32
# Cap the bitmap at 64 MiB. Extra keys raise the false positive rate but cause no false negatives.
_MOST_WORDS = 1 << 23
# The documented seed of Spark's xxhash64.
_SEED = 42

BloomFilter = Callable[[pa.Array], np.ndarray]


def might_contain(keys_df: DataFrame, *columns: str) -> Column:
    """Build a predicate matching rows whose ``columns`` occur in ``keys_df``.

    It tests one bit of a bounded-size bitmap before any shuffle. It may return a few false
    positives, but no false negatives.
    """
    key_hash = F.xxhash64(*columns)
    bitmap = _build_bitmap(keys_df, key_hash)

    @F.arrow_udf("boolean")
    def is_set(hashes: pa.Array) -> pa.Array:
        return pa.array(_is_set(bitmap, hashes.to_numpy()))

    return is_set(key_hash)


def build_string_bloom_filter(keys_df: DataFrame, column: str) -> BloomFilter:
    """Build a ``might_contain`` equivalent for one string column, callable in Python workers."""
    bitmap = _build_bitmap(keys_df, F.xxhash64(column))

    def probe(strings: pa.Array) -> np.ndarray:
        encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded, repeat(_SEED)), np.uint64
        )
        return _is_set(bitmap, hashes.view(np.int64))

    return probe


def _build_bitmap(keys_df: DataFrame, key_hash: Column) -> np.ndarray:
    num_words = min(keys_df.count() * _BITS_PER_KEY // 64 + 1, _MOST_WORDS)
    nonzero_words = (
        keys_df.select(F.pmod(key_hash, F.lit(64 * num_words)).alias("bit"))
        .groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitmap


def _is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_indices = hashes % (64 * len(bitmap))
    return bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
