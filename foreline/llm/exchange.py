"""Exchange clustering: move each word to the class that maximizes the class bigram likelihood.

The objective follows Brown et al. (1992) and the moves follow Kneser and Ney (1993). As Uszkoreit
and Brants (2008) showed, many words can be moved in parallel against the same class counts.
Neighbour counts stay in distributed tables, as do the classes of words outside the lexicon. Only
the lexicon's class assignments and the class counts are sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.llm.batches import batched, lengths_to_offsets
from foreline.llm.lexicon import BOUNDARY, Lexicon
from foreline.llm.neighbours import (
    BLOCKS,
    OUTER_UNITS_PER_BLOCK,
    Entries,
    Neighbours,
    packed,
    aggregate_blocks,
    aggregate_entries,
    unpack_blocks,
)
from foreline.sources.scratch import materialize

_UNITS_PER_BATCH, _LINK_BATCHES = 2048, 16


class Clustering(NamedTuple):
    """Class assignments and the resulting class bigram counts.

    ``assigned`` holds the class of each lexicon unit, ``outer`` the ``(unit, class)`` of each unit
    outside the lexicon, and ``bigrams`` the class bigram count matrix.
    """

    assigned: np.ndarray
    outer: DataFrame
    bigrams: np.ndarray


def exchange_classes(
    neighbours: Neighbours,
    lexicon: Lexicon,
    n_outer_units: int,
    n_classes: int,
    n_rounds: int,
) -> Clustering:
    """Assign a class from 1 to ``n_classes`` to the lexicon units and ``n_outer_units`` others.

    Class 0 is reserved for the boundary. The most frequent units start in singleton classes and all
    others in the last class. Half of the units are eligible to move in each round, and the
    clustering with the highest likelihood across all rounds is returned. The result is independent
    of both partitioning and lexicon size.
    """
    # Rank all words before the suffix units, so ranks do not depend on the lexicon size.
    unit = F.col("unit")
    ranks = np.arange(lexicon.units)
    ranks[1 + lexicon.own_units :] += n_outer_units

    def get_rank(unit: Column) -> Column:
        return (
            F.when(unit <= lexicon.own_units, unit)
            .when(unit < lexicon.units, unit + n_outer_units)
            .otherwise(unit - lexicon.ending_units)
        )

    def is_eligible(round_idx: int, unit: Column) -> Column:
        unit_hash = F.xxhash64(
            (get_rank(unit) % 2**31).cast("int"), F.lit(round_idx // 2)
        )
        return (F.pmod(unit_hash, F.lit(2)) == round_idx % 2) & (unit != BOUNDARY)

    spark = neighbours.inner.sparkSession
    size = n_classes + 1
    outer = spark.range(lexicon.units, lexicon.units + n_outer_units).toDF("unit")
    outer = outer.withColumn("class", F.least(get_rank(unit), F.lit(n_classes)))
    labels = np.minimum(ranks, n_classes)
    labelled = _with_class_labels(neighbours, outer, lexicon.units)
    best = current = Clustering(labels, outer, _class_bigrams(labelled, labels, size))
    for round_idx in range(n_rounds):
        moves = materialize(
            _best_moves(labelled, current, partial(is_eligible, round_idx))
        )
        lexicon_moves = moves.filter(unit < lexicon.units).toArrow()
        labels = labels.copy()
        labels[lexicon_moves["unit"].to_numpy()] = lexicon_moves["best"].to_numpy()
        if n_outer_units:
            unchanged = outer.filter(~is_eligible(round_idx, unit))
            outer = materialize(unchanged.union(moves.filter(unit >= lexicon.units)))
            labelled = _with_class_labels(neighbours, outer, lexicon.units)
        current = Clustering(labels, outer, _class_bigrams(labelled, labels, size))
        best = max(best, current, key=lambda state: likelihood(state.bigrams))
    return best


def likelihood(bigrams: np.ndarray) -> float:
    """Return the training log-likelihood for these class bigram counts, up to a constant."""
    return _xlogx(bigrams).sum() - 2 * _xlogx(bigrams.sum(axis=1)).sum()


def move_gains(
    bigrams: np.ndarray,
    label: np.ndarray | int,
    contexts: np.ndarray,
    repeats: np.ndarray | float,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a unit to each class once removed from ``label``.

    ``contexts`` holds per-class counts of the other units that follow and precede it, and
    ``repeats`` counts how often it follows itself. Units may be batched along a leading axis.
    """
    shape, size = np.shape(label), len(bigrams)
    after, before = contexts.reshape(-1, 2, size).swapaxes(0, 1)
    label = np.ravel(label)
    repeats = np.reshape(repeats, (-1, 1))
    is_current = label[:, None] == np.arange(size)
    diagonal = bigrams.diagonal() - is_current * (after + before + repeats)
    # On the diagonal, successor, predecessor and repeat counts all add to the same cell.
    gains = _xlogx_delta(diagonal + after, before + repeats) - _xlogx_delta(
        diagonal, before
    )
    for matrix, delta, opposite in (
        (bigrams, after, before),
        (bigrams.T, before, after),
    ):
        # Removing a unit changes one row and one column. Elsewhere, equal counts give equal gains.
        row = matrix[label] - delta
        column = matrix.T[label] - opposite
        row[is_current] = column[is_current] = diagonal[is_current]
        side_gains = _xlogx_delta(column, delta[is_current][:, None])
        for class_id in range(size):
            units = np.flatnonzero((delta[:, class_id] > 0) & (label != class_id))
            counts, inverse = np.unique(delta[units, class_id], return_inverse=True)
            side_gains[units] += _xlogx_delta(matrix[:, class_id], counts[:, None])[
                inverse
            ]
        side_gains[is_current] = _xlogx_delta(row, delta).sum(axis=1)
        gains += side_gains
    n_tokens = after.sum(axis=1, keepdims=True) + repeats
    gains -= 2 * _xlogx_delta(bigrams.sum(axis=1) - is_current * n_tokens, n_tokens)
    return gains.reshape(*shape, size)


def _with_class_labels(
    neighbours: Neighbours, outer: DataFrame, first_unit: int
) -> Neighbours:
    """Add ``classes`` to each outer block, and ``class`` and ``next_class`` to each link."""

    def block_id(unit: str) -> Column:
        return F.expr(f"({unit} - {first_unit}) div {OUTER_UNITS_PER_BLOCK}").alias(
            "block"
        )

    ordered_classes = F.sort_array(F.collect_list(F.struct("unit", "class")))["class"]
    lookup = materialize(
        outer.groupBy(block_id("unit")).agg(ordered_classes.alias("classes"))
    )
    links = neighbours.links
    for unit, name in (("unit", "class"), ("after", "next_class")):
        label = F.col("classes")[
            (F.col(unit) - first_unit) % OUTER_UNITS_PER_BLOCK
        ].alias(name)
        links = (
            links.select("*", block_id(unit))
            .join(lookup, "block")
            .select(*links.columns, label)
        )
    blocks = neighbours.outer.join(lookup, "block")
    return Neighbours(neighbours.inner, materialize(blocks), materialize(links))


def _best_moves(
    labelled: Neighbours, current: Clustering, is_eligible: Callable[[Column], Column]
) -> DataFrame:
    """Return the ``best`` class for each ``unit`` that is eligible to move.

    Neighbour counts are first aggregated by class. Each unit is encoded as the key
    ``unit * size + class``, and each context as the cell ``side * size + class``, or
    ``2 * size + side`` when the unit is its own neighbour.
    """
    labels = current.assigned
    bigrams = current.bigrams
    size = len(current.bigrams)
    eligible = is_eligible(F.col("unit"))
    eligible_units = (
        labelled.inner.sparkSession.range(len(labels)).toDF("unit").filter(eligible)
    )
    can_move = np.zeros(len(labels), bool)
    width = 2 * size + 2
    can_move[eligible_units.toArrow()["unit"].to_numpy()] = True

    def get_block_ids(keys: np.ndarray) -> np.ndarray:
        # The lowest unit IDs have the most neighbours, so they get the smallest blocks.
        return np.sqrt(keys // size).astype(np.int64)

    def count_inner(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for entries in unpack_blocks(batches):
            mask = can_move[entries[0]]
            units, contexts, counts = (column[mask] for column in entries)
            adjacent, sides = contexts >> 1, contexts & 1
            cells = np.where(
                adjacent == units, 2 * size + sides, sides * size + labels[adjacent]
            )
            # Entries for the same unit are contiguous, so they can be aggregated without sorting.
            is_first = np.diff(units, prepend=-1) != 0
            sums = np.bincount((is_first.cumsum() - 1) * width + cells, counts).astype(
                np.int64
            )
            rows, cells = np.divmod(np.flatnonzero(sums), width)
            units = units[is_first][rows]
            yield units * size + labels[units], cells, sums[sums > 0]

    def count_outer(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for units, contexts, counts, classes, mask in _iter_outer_entries(
            batches, len(labels)
        ):
            adjacent, sides = contexts >> 1, contexts & 1
            keys = np.append(units * size + classes, adjacent * size + labels[adjacent])
            cells = np.append(
                sides * size + labels[adjacent], (1 - sides) * size + classes
            )
            mask = np.append(mask, can_move[adjacent])
            yield aggregate_entries(keys[mask], cells[mask], np.tile(counts, 2)[mask])

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for chunk in batched(batches, _LINK_BATCHES):
            yield aggregate_entries(
                *(column.to_numpy() for column in pa.Table.from_batches(chunk).columns)
            )

    def encode_endpoint(
        unit_col: str, class_col: str, context_class_col: str, side: int
    ) -> Column:
        is_repeat = F.col("unit") == F.col("after")
        cell = F.when(is_repeat, 2 * size + side).otherwise(
            side * size + F.col(context_class_col)
        )
        key = F.col(unit_col) * size + F.col(class_col)
        return F.struct(
            F.col(unit_col).alias("unit"), key.alias("member"), cell.alias("cell")
        )

    def pack_counts(
        df: DataFrame, count_func: Callable[..., Iterator[Entries]]
    ) -> DataFrame:
        return df.mapInArrow(
            lambda batches: packed(count_func(batches), get_block_ids), BLOCKS
        )

    def select_best_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, cells, counts in aggregate_blocks(batches, get_block_ids):
            keys, rows = np.unique(keys, return_inverse=True)
            for start in range(0, len(keys), _UNITS_PER_BATCH):
                units, classes = np.divmod(keys[start : start + _UNITS_PER_BATCH], size)
                chunk = slice(*np.searchsorted(rows, [start, start + len(units)]))
                dense = np.zeros((len(units), width))
                dense[rows[chunk] - start, cells[chunk]] = counts[chunk]
                gains = move_gains(bigrams, classes, dense[:, :-2], dense[:, -2])
                yield pa.record_batch(
                    [units, 1 + gains[:, 1:].argmax(axis=1)], ["unit", "best"]
                )

    ends = encode_endpoint("unit", "class", "next_class", 0), encode_endpoint(
        "after", "next_class", "class", 1
    )
    links = (
        labelled.links.select(F.inline(F.array(*ends)), "count")
        .filter(eligible)
        .drop("unit")
    )
    block_start = len(labels) + F.col("block") * OUTER_UNITS_PER_BLOCK
    eligible_flags = F.transform("classes", lambda _, i: is_eligible(block_start + i))
    return (
        pack_counts(labelled.inner, count_inner)
        .union(
            pack_counts(
                labelled.outer.withColumn("offers", eligible_flags), count_outer
            )
        )
        .union(pack_counts(links, count_links))
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(select_best_classes, "unit long, best long")
    )


def _class_bigrams(labelled: Neighbours, labels: np.ndarray, size: int) -> np.ndarray:
    def sum_counts(transitions: Iterable[Entries]) -> Iterator[pa.RecordBatch]:
        bigrams = np.zeros(size * size)
        for left, right, counts in transitions:
            bigrams += np.bincount(left * size + right, counts, size * size)
        cells = np.flatnonzero(bigrams)
        yield pa.record_batch([cells, bigrams[cells]], ["cell", "n"])

    def count_inner(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for units, contexts, counts in unpack_blocks(batches):
            yield labels[units], labels[contexts >> 1], counts * (~contexts & 1)

    def count_outer(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for _, contexts, counts, classes in _iter_outer_entries(batches, len(labels)):
            adjacent = labels[contexts >> 1]
            is_left = contexts & 1
            yield np.where(is_left, adjacent, classes), np.where(
                is_left, classes, adjacent
            ), counts

    schema = "cell long, n double"
    partial_counts = (
        labelled.inner.mapInArrow(
            lambda batches: sum_counts(count_inner(batches)), schema
        )
        .union(
            labelled.outer.mapInArrow(
                lambda batches: sum_counts(count_outer(batches)), schema
            )
        )
        .union(
            labelled.links.select(F.col("class") * size + F.col("next_class"), "count")
        )
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    bigrams = np.zeros(size * size)
    bigrams[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return bigrams.reshape(size, size)


def _iter_outer_entries(
    batches: Iterator[pa.RecordBatch], first_unit: int
) -> Iterator[list[np.ndarray]]:
    """Yield outer block entries, along with each unit's value from every extra list column."""
    for batch in batches:
        blocks, list_cols = batch["block"].to_numpy(), batch.columns[3:]
        offsets = lengths_to_offsets(list_cols[0].value_lengths().to_numpy())
        order = blocks.argsort()
        values = [
            column.flatten().to_numpy(zero_copy_only=False) for column in list_cols
        ]
        for entries in unpack_blocks(iter([batch])):
            block, idx = np.divmod(entries[0] - first_unit, OUTER_UNITS_PER_BLOCK)
            idx += offsets[order[np.searchsorted(blocks[order], block)]]
            yield [*entries, *(column[idx] for column in values)]


def _xlogx_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _xlogx(counts + delta) - _xlogx(counts)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
