"""Count unit bigrams and store them in distributed tables with bounded row sizes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreline.llm.batches import batched, lengths_to_offsets, count_unique
from foreline.llm.lexicon import Lexicon, iter_words
from foreline.llm.sieve import BloomFilter, build_string_bloom_filter
from foreline.sources.scratch import materialize

BLOCKS = "block long, size long, entries binary"
OUTER_UNITS_PER_BLOCK = 128
# Number of text slices, or pair batches, to pre-aggregate map-side before the shuffle.
_SLICES_PER_COUNT, _BATCHES_PER_COUNT = 4, 64
_PAIRS_PER_BATCH = 1 << 18
_TOKENS_PER_BLOCK = 1 << 16

# (units, contexts, counts). A context is 2 * the neighbouring lexicon unit, plus 1 if on the left.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps each unit to its block ID. A block is a contiguous range of units.
BlockPartitioner = Callable[[np.ndarray], np.ndarray]


class Neighbours(NamedTuple):
    """Corpus bigram counts, split by how many of the two units are outside the lexicon.

    ``inner`` holds bigrams with both units in the lexicon, keyed by each unit. ``outer`` holds
    bigrams with one out-of-lexicon unit, keyed by that unit. Both use the ``BLOCKS`` schema.
    ``links`` holds ``(unit, after, count)`` for bigrams with two out-of-lexicon units.
    """

    inner: DataFrame
    outer: DataFrame
    links: DataFrame


def count_neighbours(
    texts: DataFrame, lexicon: Lexicon, outer_words: DataFrame
) -> Neighbours:
    """Count all bigrams in ``texts``, resolving the units of ``outer_words`` with a join.

    Most out-of-lexicon words are rare. A Bloom filter excludes them from the join, and they are
    counted directly under their suffix unit.
    """
    outer_filter = build_string_bloom_filter(outer_words, "word")
    num_contexts = 2 * lexicon.units
    unit = F.col("unit")
    token_counts = np.full(lexicon.units, _TOKENS_PER_BLOCK)
    token_counts[1 : 1 + lexicon.own_units] = lexicon.counts[: lexicon.own_units]
    block_ids = lengths_to_offsets(token_counts) // _TOKENS_PER_BLOCK
    first_outer = lexicon.units

    def inner_partitioner(units: np.ndarray) -> np.ndarray:
        return block_ids[units]

    def outer_partitioner(units: np.ndarray) -> np.ndarray:
        return (units - first_outer) // OUTER_UNITS_PER_BLOCK

    def iter_partial_counts(
        keys: Iterable[np.ndarray], batch_size: int
    ) -> Iterator[Entries]:
        for pairs in map(np.concatenate, batched(keys, batch_size)):
            pairs.sort()
            for start in range(0, len(pairs), _PAIRS_PER_BATCH):
                unique_keys, counts = count_unique(
                    pairs[start : start + _PAIRS_PER_BATCH]
                )
                yield *np.divmod(unique_keys, num_contexts), counts

    def iter_resolved_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for units, needs_lookup, _ in _iter_unit_sequences(
            batches, lexicon, outer_filter
        ):
            is_resolved = ~(needs_lookup[:-1] | needs_lookup[1:])
            left = units[:-1][is_resolved]
            right = units[1:][is_resolved]
            yield np.concatenate(
                [left * num_contexts + 2 * right, right * num_contexts + 2 * left + 1]
            )

    def count_resolved_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return packed(
            iter_partial_counts(iter_resolved_pairs(batches), _SLICES_PER_COUNT),
            inner_partitioner,
        )

    def count_contexts(df: DataFrame, partitioner: BlockPartitioner) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys = (
                b["unit"].to_numpy() * num_contexts + b["context"].to_numpy()
                for b in batches
            )
            return packed(iter_partial_counts(keys, _BATCHES_PER_COUNT), partitioner)

        return df.mapInArrow(count_partition, BLOCKS)

    def merge_counts(
        partial_counts: DataFrame, partitioner: BlockPartitioner
    ) -> DataFrame:
        sorted_df = partial_counts.repartition("block").sortWithinPartitions("block")
        return sorted_df.mapInArrow(
            lambda batches: packed(aggregate_blocks(batches, partitioner), partitioner),
            BLOCKS,
        )

    tokens_df = _lookup_pending_tokens(texts, lexicon, outer_words, outer_filter)
    context_structs = (
        F.struct(
            F.col(unit_col).alias("unit"),
            (2 * F.col(context_col) + direction).alias("context"),
        )
        for pair in (("before", "unit"), ("unit", "after"))
        for direction, (unit_col, context_col) in enumerate((pair, pair[::-1]))
    )
    contexts_df = tokens_df.select(F.inline(F.array(*context_structs))).filter(
        F.col("context") < num_contexts
    )
    suffix_counts = count_contexts(
        contexts_df.filter(unit < first_outer), inner_partitioner
    )
    inner = merge_counts(
        texts.mapInArrow(count_resolved_pairs, BLOCKS).union(suffix_counts),
        inner_partitioner,
    )
    outer = merge_counts(
        count_contexts(contexts_df.filter(unit >= first_outer), outer_partitioner),
        outer_partitioner,
    )
    links = (
        tokens_df.filter(F.least(unit, "after") >= first_outer)
        .groupBy(unit, "after")
        .count()
    )
    return Neighbours(*map(materialize, (inner, outer, links)))


def _iter_unit_sequences(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, outer_filter: BloomFilter
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield each text slice's units, a mask of tokens needing a lookup, and those tokens' words."""
    for words in iter_words(batches):
        ranks = lexicon.ranks(words.distinct)
        units, _ = lexicon.unit_stream(words, ranks)
        oov_indices = np.flatnonzero(ranks == len(lexicon.words))
        is_candidate = np.zeros(len(ranks), bool)
        is_candidate[oov_indices] = outer_filter(words.distinct.take(oov_indices))
        needs_lookup = is_candidate[words.codes]
        lookup_words = words.distinct.take(words.codes[needs_lookup])
        yield units, np.insert(
            needs_lookup, lengths_to_offsets(words.per_text), False
        ), lookup_words


def _lookup_pending_tokens(
    texts: DataFrame,
    lexicon: Lexicon,
    outer_words: DataFrame,
    outer_filter: BloomFilter,
) -> DataFrame:
    """Return the ``unit`` of each token needing a lookup, and the units ``before`` and ``after``.

    ``before`` is null if the previous token also needs a lookup, as its row already has that pair.
    """

    def extract_pending_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for units, needs_lookup, words in _iter_unit_sequences(
            batches, lexicon, outer_filter
        ):
            positions = np.flatnonzero(needs_lookup)
            next_indices = pa.array(
                np.roll(np.arange(len(positions)), -1),
                mask=~needs_lookup[positions + 1],
            )
            yield pa.record_batch(
                {
                    "word": words,
                    "next_word": words.take(next_indices),
                    "unit": units[positions],
                    "before": pa.array(
                        units[positions - 1], mask=needs_lookup[positions - 1]
                    ),
                    "after": units[positions + 1],
                }
            )

    def resolve_units(df: DataFrame, word_col: str, unit_col: str) -> DataFrame:
        lookup_df = outer_words.select(
            F.col("word").alias(word_col), F.col("unit").alias("own")
        )
        joined_df = df.join(lookup_df, word_col, "left").withColumn(
            unit_col, F.coalesce("own", unit_col)
        )
        return joined_df.drop(word_col, "own")

    schema = "word string, next_word string, unit long, before long, after long"
    tokens_df = materialize(
        resolve_units(texts.mapInArrow(extract_pending_tokens, schema), "word", "unit")
    )
    resolved_df = tokens_df.filter("next_word is null").drop("next_word")
    return resolved_df.unionByName(
        resolve_units(tokens_df.dropna(subset="next_word"), "next_word", "after")
    )


def aggregate_entries(
    units: np.ndarray, contexts: np.ndarray, counts: np.ndarray
) -> Entries:
    """Sum counts by (unit, context) and return the entries sorted by that key."""
    keys = units * (int(contexts.max(initial=0)) + 1) + contexts
    order = keys.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    first_indices = order[starts]
    return (
        units[first_indices],
        contexts[first_indices],
        np.add.reduceat(counts[order], starts),
    )


def aggregate_blocks(
    batches: Iterator[pa.RecordBatch], partitioner: BlockPartitioner
) -> Iterator[Entries]:
    """Apply ``aggregate_entries`` to sorted ``BLOCKS`` rows, yielding only complete blocks."""
    remainder = (np.zeros(0, np.int64),) * 3
    for chunk in unpack_blocks(batches):
        entries = aggregate_entries(*map(np.append, remainder, chunk))
        block_ids = partitioner(entries[0])
        last_block_start = np.searchsorted(block_ids, block_ids.max(initial=0))
        if last_block_start:
            yield tuple(column[:last_block_start] for column in entries)
        remainder = tuple(column[last_block_start:] for column in entries)
    if len(remainder[0]):
        yield remainder


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    """Decompress a partition's blocks and yield their entries a few blocks at a time."""
    codec = pa.Codec("zstd")
    buffer = []
    num_entries = 0
    for batch in batches:
        for size, compressed in zip(
            batch["size"].to_pylist(), batch["entries"].to_pylist()
        ):
            buffer.append(
                np.frombuffer(codec.decompress(compressed, size), np.int64).reshape(
                    3, -1
                )
            )
            num_entries += buffer[-1].shape[1]
            if num_entries >= _PAIRS_PER_BATCH:
                yield _delta_decode(buffer)
                buffer, num_entries = [], 0
    if buffer:
        yield _delta_decode(buffer)


def _delta_decode(blocks: list[np.ndarray]) -> Entries:
    columns = [
        (units.cumsum(), contexts.cumsum(), counts)
        for units, contexts, counts in blocks
    ]
    return tuple(map(np.concatenate, zip(*columns)))


def packed(
    chunks: Iterable[Entries], partitioner: BlockPartitioner
) -> Iterator[pa.RecordBatch]:
    """Serialize sorted entries as ``BLOCKS``, delta-encoding units and contexts for compression."""
    codec = pa.Codec("zstd")
    for units, contexts, counts in chunks:
        if not len(units):
            continue
        block_ids, lengths = count_unique(partitioner(units))
        starts = lengths_to_offsets(lengths)[:-1]
        encoded = np.stack(
            [np.diff(units, prepend=0), np.diff(contexts, prepend=0), counts]
        )
        encoded[:2, starts] = units[starts], contexts[starts]
        payloads = [
            encoded[:, start : start + n].tobytes() for start, n in zip(starts, lengths)
        ]
        compressed = [codec.compress(payload, asbytes=True) for payload in payloads]
        yield pa.record_batch(
            {"block": block_ids, "size": [*map(len, payloads)], "entries": compressed}
        )
