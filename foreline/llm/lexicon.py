"""Count the words of a corpus and map them to the unit ids used for clustering."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.llm.batches import (
    TokenizedWords,
    byte_matrix,
    hash_ngrams,
    lengths_to_offsets,
    row_slices,
    split_words,
)
from foreline.sources.scratch import materialize

# Unit id and class id of the marker at the start and end of a text.
BOUNDARY = 0

SLICE_BYTES = 1 << 22
_SUFFIX_BYTES = 3
# Longer words are excluded from the lexicon to bound its size in bytes.
_MAX_WORD_LENGTH = 64


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` with their ``counts``, in descending order of frequency.

    The first ``own_units`` words each have a dedicated unit. Sufficiently frequent words outside
    the lexicon get theirs from ``assign_unit_ids``. All other words, including unseen ones, are too
    rare to cluster by their own context and are hashed by suffix into ``ending_units`` buckets.
    """

    words: pa.Array
    counts: np.ndarray
    own_units: int
    ending_units: int

    @property
    def units(self) -> int:
        """The number of units in the lexicon, including the boundary."""
        return 1 + self.own_units + self.ending_units

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or the lexicon's length if it is missing."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def lists(self) -> Column:
        """Return a predicate matching the ``count_words`` rows that are in the lexicon.

        Words with equal counts are included or excluded together.
        """
        if not len(self.words):
            return F.lit(False)
        return (F.octet_length("word") <= _MAX_WORD_LENGTH) & (
            F.col("count") >= int(self.counts[-1])
        )

    def units_of(self, words: pa.Array, ranks: np.ndarray | None = None) -> np.ndarray:
        """Return each word's dedicated unit id, falling back to that of its suffix bucket."""
        ranks = self.ranks(words) if ranks is None else ranks
        padded = pc.binary_join_element_wise(
            b" " * _SUFFIX_BYTES, words.cast(pa.binary()), b""
        )
        suffixes = byte_matrix(pc.binary_slice(padded, -_SUFFIX_BYTES), _SUFFIX_BYTES)
        hashes = hash_ngrams(suffixes.ravel(), _SUFFIX_BYTES)[::_SUFFIX_BYTES]
        suffix_units = self.own_units + (hashes % np.uint64(self.ending_units)).astype(
            np.int64
        )
        return 1 + np.where(ranks < self.own_units, ranks, suffix_units)

    def unit_stream(
        self, words: TokenizedWords, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated unit ids of all texts and an out-of-vocabulary mask.

        Each text is surrounded by boundary markers. ``ranks`` corresponds to ``words.distinct``.
        """
        units = self.units_of(words.distinct, ranks)[words.codes]
        offsets = lengths_to_offsets(words.per_text)
        is_oov = (ranks == len(self.words))[words.codes]
        return np.insert(units, offsets, BOUNDARY), np.insert(is_oov, offsets, False)


def iter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedWords]:
    """Tokenize a partition's texts into words, one slice at a time."""
    for batch in batches:
        for rows in row_slices(batch["text"], SLICE_BYTES):
            yield split_words(batch["text"][rows])


def count_words(texts: DataFrame) -> DataFrame:
    """Return ``(word, count)`` for every word in ``text``, materialized to shared storage."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in iter_words(batches):
            yield pa.record_batch(
                [words.distinct, np.bincount(words.codes)], ["word", "n"]
            )

    partial_counts = texts.mapInArrow(count_partition, "word string, n long")
    return materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("count")))


def frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` top rows of ``count_words``, sorted by descending count.

    The cutoff is chosen from a histogram of the counts.
    """
    short_words = word_counts.filter(F.octet_length("word") <= _MAX_WORD_LENGTH)
    bucket = F.floor(F.log2("count") * 8)
    min_bucket, num_words = None, 0
    for bucket_id, size in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        num_words += size
        min_bucket = bucket_id if num_words <= max_words else min_bucket
    top_words = short_words.filter(bucket >= F.lit(min_bucket)).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def assign_unit_ids(word_counts: DataFrame, start_id: int) -> tuple[DataFrame, int]:
    """Add consecutive ``unit`` ids from ``start_id`` to rows of ``count_words``.

    Returns the rows and the row count. Ids follow the lexicon's sort order, with long words last.
    Only one summary row per partition is collected to the driver.
    """
    ordered = word_counts.orderBy(
        F.octet_length("word") > _MAX_WORD_LENGTH, F.desc("count"), "word"
    )
    position_columns = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    indexed = materialize(ordered.withColumns(position_columns))
    partition_stats = sorted(
        indexed.groupBy("part").agg(F.min("row"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    total = 0
    for partition_id, min_row_id, size in partition_stats:
        offsets[partition_id], total = start_id + total - min_row_id, total + size
    offset = F.from_json(F.lit(str(offsets)), "array<long>")[F.col("part")]
    return (
        indexed.select(*word_counts.columns, (F.col("row") + offset).alias("unit")),
        total,
    )
