"""Word shingle sets, MinHash signatures and exact Jaccard similarity checks."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from foreline.llm.batches import (
    to_list_array,
    iter_list_views,
    hash_ngrams,
    lengths_to_offsets,
    row_slices,
    split_words,
)

# Size of a set's parity bitmap, in 64-bit words.
PARITY_WORDS = 16

_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match texts whose ``words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
    size produces one shingle of all its words, and a text with no words produces none.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and a threshold lies in (0, 1]"
            )

    def reached_by(
        self, intersection: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check the threshold given the intersection and set sizes. Exact at the boundary."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        intersection, union = (
            intersection.cast("long"),
            left_size.cast("long") + right_size - intersection,
        )
        return intersection * threshold.denominator >= union * threshold.numerator

    def sketch(self, text: Column, num_hashes: int) -> Column:
        """Compute the set ``size``, 128-bit ``set_key`` and ``signature`` (1 byte per MinHash)."""
        multipliers = (
            np.random.default_rng(0).integers(1 << 32, size=num_hashes, dtype=np.uint32)
            | 1
        )

        def process_slice(texts: pa.Array) -> pa.Array:
            shingles, sizes = self._sets(texts)
            offsets = lengths_to_offsets(sizes)
            keys = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
            signatures = np.zeros((num_hashes, len(texts)), np.uint8)
            hashes32 = shingles.astype(np.uint32)
            non_empty = np.flatnonzero(sizes)
            for minhashes, multiplier in zip(signatures, multipliers):
                minhashes[non_empty] = np.minimum.reduceat(
                    hashes32 * multiplier, offsets[non_empty]
                )
            fields = [sizes, keys, [signature.tobytes() for signature in signatures.T]]
            return pa.StructArray.from_arrays(fields, ["size", "set_key", "signature"])

        @F.arrow_udf("size long, set_key binary, signature binary")
        def sketch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [process_slice(texts[span]) for span in row_slices(texts, _SLICE_BYTES)]
            )

        return sketch(text)

    def full_set(self, text: Column) -> Column:
        """Compute the sorted 64-bit ``shingles`` and the ``parity`` of each hash bin's count.

        The Hamming distance between two parity bitmaps is a lower bound on the size of the sets'
        symmetric difference.
        """
        num_bins = 64 * PARITY_WORDS

        def process_slice(texts: pa.Array) -> pa.Array:
            shingles, sizes = self._sets(texts)
            bin_indices = (
                np.repeat(np.arange(len(texts)) * num_bins, sizes) + shingles % num_bins
            )
            parity = np.packbits(
                np.bincount(bin_indices, minlength=len(texts) * num_bins) % 2
            ).view(np.int64)
            fields = [
                to_list_array(shingles, sizes),
                to_list_array(parity, [PARITY_WORDS] * len(texts)),
            ]
            return pa.StructArray.from_arrays(fields, ["shingles", "parity"])

        @F.arrow_udf("shingles array<long>, parity array<long>")
        def full_set(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [process_slice(texts[span]) for span in row_slices(texts, _SLICE_BYTES)]
            )

        return full_set(text)

    def holds_for(self, left: Column, right: Column) -> Column:
        """Check whether two full shingle sets meet the similarity threshold."""

        @F.arrow_udf("long")
        def count_intersection(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
            pairs = zip(iter_list_views(left_sets), iter_list_views(right_sets))
            counts = [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            return pa.array(counts, pa.int64())

        return self.reached_by(
            count_intersection(left, right), F.size(left), F.size(right)
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in a flat array, and the set sizes."""
        words = split_words(texts)
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        # Zero-pad each text so that a short text still produces one full shingle.
        padding = self.words - 1
        text_ids = np.repeat(np.arange(len(texts)), words.per_text)
        positions = np.arange(len(text_ids)) + padding * text_ids
        padded_hashes = np.zeros(len(text_ids) + padding * len(texts), np.uint64)
        padded_hashes[positions] = word_hashes[words.codes]
        counts = np.maximum(words.per_text - padding, words.per_text > 0)
        is_start = (
            np.arange(len(text_ids))
            < (lengths_to_offsets(words.per_text)[:-1] + counts)[text_ids]
        )
        shingles = hash_ngrams(padded_hashes, self.words)[positions[is_start]].view(
            np.int64
        )
        text_ids = text_ids[is_start]
        offsets = lengths_to_offsets(counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        distinct_mask = np.ones(len(shingles), bool)
        distinct_mask[1:] = (shingles[1:] != shingles[:-1]) | (
            text_ids[1:] != text_ids[:-1]
        )
        return shingles[distinct_mask], np.bincount(
            text_ids[distinct_mask], minlength=len(texts)
        )
