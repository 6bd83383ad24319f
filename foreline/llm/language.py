"""Identify the language of a text by character n-gram membership.

Each language has a Bloom filter of its typical n-grams. The filters are stored bit-sliced, as one
table whose cells hold a bit per language, so a few lookups and an AND return all languages that
contain an n-gram. The prediction is the language with the most hits, corrected for false positives.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreline.llm.batches import (
    hash_ngrams,
    lengths_to_offsets,
    row_slices,
    count_unique,
    use_small_batches,
)
from foreline.llm.columns import pack, unpack, sanitize_text
from foreline.sources.scratch import materialize

UNDETERMINED = "und"

# An n-gram's 64-bit hash is split into _PROBES cell indices of _CELL_BITS bits each.
_PROBES, _CELL_BITS = 3, 20
_CELLS = 1 << _CELL_BITS
# Hash n-grams in chunks so the arrays fit in the CPU cache.
_CHUNK = 1 << 16
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Each row of ``cells`` has one bit per entry in ``languages``; ``orders`` are n-gram lengths.
    """

    languages: Sequence[str]
    cells: np.ndarray
    orders: Sequence[int]

    def containing(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return, for each n-gram hash, a bit mask of the languages whose filter contains it."""
        shifted = (
            ngram_hashes >> np.uint64(probe * _CELL_BITS) for probe in range(_PROBES)
        )
        probed = [
            self.cells.take(bits.view(np.int64) & (_CELLS - 1), axis=0)
            for bits in shifted
        ]
        return np.bitwise_and.reduce(probed)

    def popcounts(self, masks: np.ndarray, starts: Sequence[int]) -> np.ndarray:
        """Count the set bits per language in each segment of ``masks``."""
        bits = (masks[:, i // 8] >> (i % 8) & 1 for i in range(len(self.languages)))
        return np.stack(
            [np.add.reduceat(bit, starts, dtype=np.int32) for bit in bits], axis=1
        )

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        return (self.popcounts(self.cells, [0])[0] / _CELLS) ** _PROBES


def train_language_filters(
    labelled_docs: DataFrame,
    orders: Sequence[int] = (3, 4),
    min_rate: float = 5e-6,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Build the filters from the full ``text`` of all rows whose ``lang`` is not null.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate``,
    and at least ``min_ratio`` times its highest relative frequency in any language. This excludes
    noise from quotations and mislabelled rows, and caps a filter at ``1 / min_rate`` n-grams
    regardless of corpus size. Only the filters (128 KiB per language) are collected to the driver.
    """
    use_small_batches(labelled_docs.sparkSession)
    rows = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    letter_table = _build_letter_table()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                chunks = (
                    hashes.view(np.int64)
                    for hashes, _ in _iter_ngram_hashes(texts, orders, letter_table)
                )
                counts = pa.concat_tables(
                    pa.table([*count_unique(c)], ["gram", "n"]) for c in chunks
                )
                counts = counts.group_by("gram", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                columns = [
                    pa.repeat(lang, len(counts)),
                    counts["gram"],
                    counts["n_sum"],
                ]
                yield from pa.table(columns, ["lang", "gram", "n"]).to_batches()

    partial_counts = rows.mapInArrow(count_ngrams, "lang string, gram long, n long")
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = dict(sorted(counts.groupBy("lang").sum("n").collect()))
    cells = np.zeros((_CELLS, -(-len(totals) // 8)), np.uint8)
    if totals:
        lang_index, rate = F.col("number"), F.col("rate")
        probes = (
            F.shiftrightunsigned("gram", probe * _CELL_BITS) for probe in range(_PROBES)
        )
        masks = (
            counts.withColumn(
                "number", F.array_position(F.lit(list(totals)), F.col("lang")) - 1
            )
            .withColumn(
                "rate",
                F.col("n") / F.lit([float(n) for n in totals.values()])[lang_index],
            )
            .filter(rate >= min_rate)
            .withColumn("best_rate", F.max(rate).over(Window.partitionBy("gram")))
            .filter(rate >= min_ratio * F.col("best_rate"))
            .withColumn(
                "cell", F.explode(F.array(*(p.bitwiseAND(_CELLS - 1) for p in probes)))
            )
            .groupBy("cell", F.floor(lang_index / 8).alias("byte"))
            .agg(F.bit_or(F.pow(2, lang_index % 8).cast("int")).alias("mask"))
            .toArrow()
        )
        cells[masks["cell"].to_numpy(), masks["byte"].to_numpy()] = masks[
            "mask"
        ].to_numpy()
    return LanguageFilters(list(totals), cells, orders)


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams found in that language.

    Uses the full text and no other column, and needs no shuffle. Ties resolve to the language that
    sorts first. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    filters contain no languages.
    """
    if not filters.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    use_small_batches(docs.sparkSession)
    letter_table = _build_letter_table()
    fp_rates = filters.false_positive_rates()
    languages = pa.array(filters.languages)

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        hits = np.zeros((len(texts), len(languages)))
        ngram_counts = np.zeros((len(texts), 1))
        for hashes, row_indices in _iter_ngram_hashes(
            texts, filters.orders, letter_table
        ):
            starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
            hits[row_indices[starts]] += filters.popcounts(
                filters.containing(hashes), starts
            )
            ngram_counts[row_indices[starts], 0] += np.diff(
                starts, append=len(row_indices)
            )
        scores = (hits / ngram_counts - fp_rates) / (1 - fp_rates)
        best = [
            languages.take(scores.argmax(axis=1)),
            pa.array(scores.max(axis=1).clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(best, ["lang", "score"])

    scored_docs = pack(
        docs,
        guess=predict_language(sanitize_text()),
        lettered=F.col("text").rlike(r"\p{L}"),
    )
    has_letters = F.col("lettered")
    prediction = F.col("guess")
    output_columns = {
        "lang_pred": F.when(has_letters, prediction["lang"]).otherwise(UNDETERMINED),
        "score": F.when(has_letters, prediction["score"]).otherwise(0.0),
    }
    return unpack(scored_docs.withColumns(output_columns), *output_columns)


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, with a known language scoring at least ``min_score``."""
    scored_docs = with_language(pack(docs, text=F.col("text")), filters)
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return unpack(scored_docs.filter(is_accepted))


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    code_points = [
        cp for cp in range(len(table)) if unicodedata.category(chr(cp))[0] in "LM"
    ]
    table[code_points] = [ord(chr(cp).lower()[0]) for cp in code_points]
    return table


def _iter_ngram_hashes(
    texts: pa.Array, orders: Sequence[int], letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-gram hashes with their row indices. Every text has at least one n-gram.

    Runs of non-letters collapse to a single space, and one n-gram of each order ends at every
    remaining character. N-grams that start before the text are left-padded with spaces.
    """
    margin = max(orders)
    for rows in row_slices(texts, _CHUNK):
        code_points, row_indices = _normalize_texts(
            texts[rows].to_pylist(), margin, letter_table
        )
        for start in range(margin - 1, len(code_points), 2 * _CHUNK):
            stop = start + 2 * _CHUNK
            ends = np.flatnonzero(row_indices[start:stop] >= 0)
            for order in orders if len(ends) else ():
                hashes = hash_ngrams(code_points[start - order + 1 : stop], order)
                yield hashes[ends], row_indices[start + ends] + rows.start


def _normalize_texts(
    texts: list[str], margin: int, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points of ``texts`` and the row index of each.

    Each text is left-padded with ``margin`` spaces. Padding has row index -1, except that a text
    that would otherwise be empty keeps one space.
    """
    padded = [f"{'':{margin}}{text} " for text in texts]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    code_points = letter_table.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts[:, None] + np.arange(margin)] = True
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    margin_indices = lengths_to_offsets(lengths)[:-1, None] + np.arange(margin)
    row_indices[margin_indices[:, :-1]] = row_indices[
        margin_indices[lengths > margin, -1]
    ] = -1
    return code_points[keep_mask], row_indices
