"""NumPy and Arrow helpers for processing batches within a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from foreline.session import (
    SMALL_ARROW_BATCH_SETTINGS,
    estimate_size_bytes,
    set_if_unset,
    get_max_partition_bytes,
)

Item = TypeVar("Item")

# Minimum amount of text that justifies the overhead of starting a task.
_LEAST_TASK_BYTES = 1 << 20


def repartition_for_parallelism(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition by ``key`` if scanning the input files would leave cores idle.

    Processing text costs far more than shuffling it, and a scan cannot split a row group. Input
    with at least one file or full split per core is never shuffled.
    """
    spark = df.sparkSession
    size = estimate_size_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size // _LEAST_TASK_BYTES)
    if (
        size >= num_cores * get_max_partition_bytes(spark)
        or len(df.inputFiles()) >= num_partitions
    ):
        return df
    return df.repartition(num_partitions, key)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size."""
    set_if_unset(spark, SMALL_ARROW_BATCH_SETTINGS)


class TokenizedWords(NamedTuple):
    """The flattened words of several texts, dictionary-encoded as ``codes`` into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedWords:
    """Lowercase ASCII letters and split on ASCII whitespace. Texts must not be null."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    row_idx = word_lists.value_parent_indices().to_numpy()[non_empty]
    encoded = words.filter(non_empty).dictionary_encode()
    return TokenizedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.bincount(row_idx, minlength=len(texts)),
    )


def row_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Split a batch into slices of whole rows with about ``size`` bytes of text each."""
    slice_ids = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    yield from map(slice, boundaries, boundaries[1:])
    # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def batched(items: Iterable[Item], size: int) -> Iterator[list[Item]]:
    """Yield lists of ``size`` consecutive items; the last may be shorter."""
    iterator = iter(items)
    return iter(lambda: list(islice(iterator, size)), [])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def iter_list_views(lists: pa.Array) -> Iterator[np.ndarray]:
    """Yield a NumPy view of each numeric list, treating null lists as empty."""
    values = lists.flatten().to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert binary values of fixed ``width`` to a byte matrix with one row per value."""
    fixed = pa.concat_arrays([values.cast(pa.binary(width))])
    return np.frombuffer(fixed.buffers()[1], np.uint8, len(fixed) * width).reshape(
        -1, width
    )


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


def hash_ngrams(items: np.ndarray, n: int) -> np.ndarray:
    """Return a well-mixed 64-bit hash of every n-gram in an array of unsigned integers."""
    hashes = np.full(max(len(items) - n + 1, 0), n, np.uint64)
    for offset in range(n):
        hashes += items[offset : offset + len(hashes)]
        _mix_hash_bits(hashes)
    _mix_hash_bits(hashes)
    return hashes


def _mix_hash_bits(hashes: np.ndarray) -> None:
    # The multiplier is 2 ** 64 divided by the golden ratio.
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
