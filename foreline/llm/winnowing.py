"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Computes a rolling hash over n-grams of ``gram`` tokens, then selects the minimum hash and its
position from each sliding window of ``window`` hashes. This runs as a single Spark expression per
row, with no shuffle or Python UDF, in time linear in the text length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.llm.columns import evaluate_once, sanitize_text

# Token patterns. From U+2E80 up, where scripts without spaces begin, each character is a token.
WORD_TOKEN_PATTERN = r"[!-\x{2E7F}]+|\S"
CHARACTER_TOKEN_PATTERN = r"\S"

# Spark arrays are immutable, so rolling hashes are computed in small chunks and then flattened.
_ROTATION_PERIOD = 16


@dataclass(frozen=True)
class Winnowing:
    """Configurable winnowing fingerprinter.

    A common run of ``guarantee`` tokens always produces a shared hash; a run of fewer than ``gram``
    tokens never does.

    Short texts yield too few hashes to estimate similarity, so texts of up to ``short`` tokens also
    include the hash of every character 4-gram (detail hashes). Two short texts can share detail
    hashes without sharing a token n-gram.
    """

    gram: int = 4
    window: int = 7
    token: str = WORD_TOKEN_PATTERN
    short: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.gram < 64 or self.window < 1:
            raise ValueError(
                "A gram has 1 to 63 tokens, and a window at least one gram"
            )

    @property
    def guarantee(self) -> int:
        """The minimum match length, in tokens, that is guaranteed to be detected."""
        return self.gram + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the selected ``(hash, position)`` pairs in text order.

        Positions are zero-based token offsets. Case and whitespace are ignored. A text shorter than
        an n-gram or window is treated as a single one, and a null text or one without tokens has an
        empty fingerprint. Detail hashes come last, with character positions counting down from -1.
        """
        tokens = F.regexp_extract_all(
            F.lower(sanitize_text(text)), F.lit(self.token), 0
        )
        token_hashes = F.transform(tokens, lambda token: F.xxhash64(token))

        def build_fingerprint(hashes: Column) -> Column:
            minima = evaluate_once(self._gram_hashes(hashes), self._window_minima)
            if not self.short:
                return minima
            detail_hashes = F.transform(
                Winnowing(4, 1, CHARACTER_TOKEN_PATTERN).fingerprint(text),
                lambda entry: entry.withField("position", -1 - entry["position"]),
            )
            is_short = F.size(hashes) <= self.short
            return F.concat(
                minima, F.when(is_short, detail_hashes).otherwise(F.array())
            )

        return evaluate_once(token_hashes, build_fingerprint)

    def _gram_hashes(self, token_hashes: Column) -> Column:
        """Compute a cyclic polynomial rolling hash (buzhash) for each n-gram."""
        last_start = F.greatest(F.size(token_hashes) - self.gram, F.lit(0))

        def append_next_hash(hashes: Column, index: Column) -> Column:
            outgoing = _rotate(token_hashes[index - 1], self.gram)
            incoming = token_hashes[index + (self.gram - 1)]
            next_hash = _xor(_rotate(F.element_at(hashes, -1), 1), outgoing, incoming)
            return F.array_append(hashes, next_hash)

        def hash_chunk(start: Column) -> Column:
            ngram = (
                F.zeroifnull(F.get(token_hashes, start + offset))
                for offset in range(self.gram)
            )
            initial_hash = _xor(*map(_rotate, ngram, reversed(range(self.gram))))
            indices = F.filter(
                F.sequence(start + 1, start + (_ROTATION_PERIOD - 1)),
                lambda i: i <= last_start,
            )
            return F.aggregate(indices, F.array(initial_hash), append_next_hash)

        chunks = F.transform(
            F.sequence(F.lit(0), last_start, F.lit(_ROTATION_PERIOD)), hash_chunk
        )
        return F.when(F.size(token_hashes) > 0, F.flatten(chunks)).otherwise(F.array())

    def _window_minima(self, hashes: Column) -> Column:
        def find_rightmost_min(start: Column) -> Column:
            reversed_window = [
                F.get(hashes, start + offset) for offset in reversed(range(self.window))
            ]
            min_hash = (
                F.least(*reversed_window) if self.window > 1 else reversed_window[0]
            )
            return (
                start
                + self.window
                - F.array_position(F.array(*reversed_window), min_hash).cast("int")
            )

        window_starts = F.sequence(
            F.lit(0), F.greatest(F.size(hashes) - self.window, F.lit(0))
        )
        minima = F.transform(
            F.array_distinct(F.transform(window_starts, find_rightmost_min)),
            lambda i: F.struct(hashes[i].alias("hash"), i.alias("position")),
        )
        return F.when(F.size(hashes) > 0, minima).otherwise(F.array())


def _rotate(bits: Column, shift: int) -> Column:
    return (
        F.shiftleft(bits, shift).bitwiseOR(F.shiftrightunsigned(bits, 64 - shift))
        if shift
        else bits
    )


def _xor(*values: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseXOR(right), values)


def with_fingerprints(
    docs: DataFrame,
    method: Winnowing = Winnowing(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of the full text in ``text_col``. Equal texts get equal fingerprints."""
    return docs.withColumn(output_col, method.fingerprint(text_col))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty.

    Detail hashes are included only if both fingerprints have them.
    """

    def compute_jaccard(a: Column, b: Column) -> Column:
        intersection_size = F.size(F.array_intersect(a["hash"], b["hash"]))
        union_size = F.size(F.array_union(a["hash"], b["hash"]))
        return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))

    token_similarity = compute_jaccard(_without_detail(left), _without_detail(right))
    return F.when(_has_detail(left) != _has_detail(right), token_similarity).otherwise(
        compute_jaccard(left, right)
    )


def _has_detail(fingerprint: Column) -> Column:
    return F.try_element_at(fingerprint, F.lit(-1))["position"] < 0


def _without_detail(fingerprint: Column) -> Column:
    return F.filter(fingerprint, lambda entry: entry["position"] >= 0)


def shared_positions(left: Column, right: Column) -> Column:
    """Return the start positions in ``left`` of the token n-grams shared with ``right``."""

    def get_positions(shared_hashes: Column) -> Column:
        ngrams = _without_detail(left)
        return F.filter(
            ngrams, lambda entry: F.array_contains(shared_hashes, entry["hash"])
        )["position"]

    return evaluate_once(F.array_intersect(left["hash"], right["hash"]), get_positions)


def as_text(fingerprint: Column | str) -> Column:
    """Format a fingerprint as space-separated ``<hash in hex>@<position>`` entries."""
    entries = F.transform(
        fingerprint, lambda e: F.concat_ws("@", F.hex(e["hash"]), e["position"])
    )
    return F.array_join(entries, " ")
