"""Tests for winnowing against a reference implementation and its guarantee and noise thresholds."""

from __future__ import annotations

import random
from functools import reduce
from operator import xor

import pytest
import xxhash
from pyspark.sql import functions as F

from foreline.llm import winnowing
from foreline.llm.winnowing import CHARACTER_TOKEN_PATTERN, Winnowing, with_fingerprints
from tests.llm.support import (
    preserves_conflicting_columns,
    make_documents,
    random_words,
    table,
    with_conflicting_columns,
)


def reference_winnowing(tokens, method):
    def hash_ngram(ngram):
        hashes = [xxhash.xxh64_intdigest(token.encode(), seed=42) for token in ngram]
        rotated = (
            h << shift | h >> 64 - shift
            for h, shift in zip(hashes, reversed(range(method.gram)))
        )
        return (reduce(xor, rotated) + 2**63) % 2**64 - 2**63

    def sliding_windows(items, length):
        return [
            items[i : i + length]
            for i in range(max(len(items) - length + 1, bool(items)))
        ]

    hashed_ngrams = [
        (hash_ngram(ngram), pos)
        for pos, ngram in enumerate(sliding_windows(tokens, method.gram))
    ]
    minima = (
        min(window, key=lambda x: (x[0], -x[1]))
        for window in sliding_windows(hashed_ngrams, method.window)
    )
    return list(dict.fromkeys(minima))


def compare(spark, pairs, method):
    left = method.fingerprint("a")
    right = method.fingerprint("b")
    fingerprints = table(spark, "a string, b string", pairs).select(
        left.alias("a"), right.alias("b")
    )
    a, b = F.col("a"), F.col("b")
    return fingerprints.select(
        winnowing.fingerprint_similarity(a, b), winnowing.shared_positions(a, b)
    ).collect()


@pytest.mark.parametrize("method", [Winnowing(), Winnowing(1, 1), Winnowing(2, 20)])
def test_rolling_hashes_and_rightmost_minima_match_reference(spark, method):
    rng = random.Random(1)
    texts = [
        random_words(rng, n, vocab_size)
        for n in range(40)
        for vocab_size in (1, 2, 1000)
    ]
    texts.append(random_words(rng, 60_000))
    rows = with_fingerprints(
        make_documents(spark, map(" ".join, texts)), method
    ).collect()
    assert [row.fingerprint for row in rows] == [
        reference_winnowing(text, method) for text in texts
    ]


def test_detects_long_shared_spans_and_ignores_short_ones(spark):
    rng, method = random.Random(2), Winnowing()

    def make_overlapping_pair(length):
        span = random_words(rng, length)
        return [
            " ".join(random_words(rng, n) + span + random_words(rng, 9))
            for n in (30, 11)
        ]

    results = compare(
        spark, [make_overlapping_pair(method.guarantee) for _ in range(200)], method
    )
    assert all(
        positions and set(positions) <= set(range(30, 30 + method.window))
        for _, positions in results
    )
    assert (
        compare(
            spark, [make_overlapping_pair(method.gram - 1) for _ in range(50)], method
        )
        == [(0, [])] * 50
    )


def test_short_texts_are_compared_by_all_character_ngrams(spark):
    def char_ngrams(text):
        chars = text.replace(" ", "")
        return {chars[i : i + 4] for i in range(len(chars) - 3)}

    rng = random.Random(3)
    texts = [" ".join(random_words(rng, n)) for n in range(1, 21)]
    # Simulate edits by overwriting the last quarter of each text.
    pairs = [(text, text[: len(text) * 3 // 4].ljust(len(text), "z")) for text in texts]
    expected = [
        len(char_ngrams(a) & char_ngrams(b)) / len(char_ngrams(a) | char_ngrams(b))
        for a, b in pairs
    ]
    actual = [row[0] for row in compare(spark, pairs, Winnowing(short=40))]
    assert actual == pytest.approx(expected, abs=0.1) and all(
        0 < score < 1 for score in actual
    )


def test_short_text_mode_does_not_affect_comparisons_with_long_texts(spark):
    words = random_words(random.Random(4), 60)
    pairs = [(" ".join(words[:n]), " ".join(words[:41])) for n in (0, 10, 40, 60)]
    assert compare(spark, pairs, Winnowing(short=40)) == compare(
        spark, pairs, Winnowing()
    )


def test_normalizes_case_whitespace_and_nulls(spark):
    pairs = [
        ("Ab  c\nd e", "ab c d e"),
        (None, " "),
        ("", "word"),
        ("日本語の文", "日 本語の文"),
    ]
    assert [row[0] for row in compare(spark, pairs, Winnowing())] == [1, 1, 0, 1]
    assert (
        compare(
            spark, [("a dor un", "ado run")], Winnowing(3, 2, CHARACTER_TOKEN_PATTERN)
        )[0][0]
        == 1
    )


def test_other_columns_pass_through(spark):
    docs = with_conflicting_columns(make_documents(spark, ["a b"] * 2)).withColumn(
        "fingerprint", F.lit(0)
    )
    rows = (
        with_fingerprints(docs)
        .withColumn("as_text", winnowing.as_text("fingerprint"))
        .collect()
    )
    assert preserves_conflicting_columns(rows) and rows[0].as_text == rows[1].as_text
    assert rows[0].as_text == f"{rows[0].fingerprint[0].hash % 2**64:X}@0"
    assert with_fingerprints(docs.limit(0)).isEmpty()
