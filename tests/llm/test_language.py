"""Tests for language identification on held-out documents and synthetic languages."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foreline.llm import language, queries
from foreline.llm.batches import hash_ngrams
from foreline.llm.language import (
    LanguageFilters,
    filter_by_language_score,
    train_language_filters,
    with_language,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support import sample_data_dir

LANGUAGES = [f"l{number:02}" for number in range(11)]


def generate_text(lang, num_words, seed=0):
    lang_rng = random.Random(lang)
    syllables = [
        "".join(lang_rng.choices("abcdefghijklmnopqrstuvwxyzäé", k=3))
        for _ in range(12)
    ]
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [(lang, generate_text(lang, 900)) for lang in LANGUAGES]
    rows += [("l00", generate_text("l01", 20)), ("l00", None), (None, "привет мир")]
    return train_language_filters(table(spark, "lang string, text string", rows))


def test_identifies_language_of_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    predictions = queries.document_languages(spark, data_dir)
    rows = predictions.join(queries.documents(spark, data_dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.99


def test_supports_more_than_eight_languages(spark, filters):
    texts = [generate_text(lang, 8, seed=1).upper() for lang in LANGUAGES]
    rows = with_language(make_documents(spark, texts), filters).collect()
    assert [row.lang_pred for row in rows] == LANGUAGES
    assert all(0.8 < row.score <= 1 for row in rows)


def test_long_text_is_scored_without_truncation(spark, filters):
    text = generate_text("l03", 30_000) + generate_text("l09", 70_000)
    (row,) = with_language(make_documents(spark, [text]), filters).collect()
    assert (row.lang_pred, row.score) == ("l09", pytest.approx(0.7, abs=0.05))


def test_chunked_ngram_hashes_match_unchunked_reference(monkeypatch):
    monkeypatch.setattr(language, "_CHUNK", 7)
    texts = [*EDGE_CASE_TEXTS[1:], generate_text("l00", 30), "", "a"]
    chunks = language._iter_ngram_hashes(
        pa.array(texts), (1, 3), language._build_letter_table()
    )
    actual = sorted(
        pair for hashes, row_indices in chunks for pair in zip(row_indices, hashes)
    )
    expected = []
    for row_index, text in enumerate(texts):
        normalized = " ".join(re.findall(r"[^\W\d]+", text.lower())) + " "
        for order in (1, 3):
            code_points = np.array(
                [ord(c) for c in " " * (order - 1) + normalized], np.uint32
            )
            expected += [
                (row_index, ngram_hash)
                for ngram_hash in hash_ngrams(code_points, order)
            ]
    assert actual == sorted(expected)


def test_false_positives_from_saturated_filter_do_not_change_prediction(spark, filters):
    noise_mask = np.random.default_rng(0).random(len(filters.cells)) < 0.9
    cells = filters.cells.copy()
    cells[:, 0] |= noise_mask
    text = generate_text("l05", 300) + generate_text("unknown", 300)
    noisy_filters = LanguageFilters(filters.languages, cells, filters.orders)
    assert (
        with_language(make_documents(spark, [text]), noisy_filters).first().lang_pred
        == "l05"
    )


def test_handles_edge_case_texts(spark, filters):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS)).withColumn(
        "score", F.lit("mine")
    )
    rows = with_language(docs, filters).collect()
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0)] * 4
    assert all(row.lang_pred in LANGUAGES and 0 <= row.score < 0.5 for row in rows[4:])
    assert (
        preserves_conflicting_columns(rows)
        and with_language(docs.limit(0), filters).isEmpty()
    )

    empty_filters = train_language_filters(
        docs.withColumn("lang", F.lit(None).cast("string"))
    )
    assert {row.lang_pred for row in with_language(docs, empty_filters).collect()} == {
        "und"
    }


def test_filter_keeps_only_texts_in_known_languages(spark, filters):
    texts = [
        None,
        "1 2 3",
        "привет мир",
        generate_text("l02", 2),
        generate_text("l02", 2),
    ]
    docs = make_documents(spark, texts).withColumn("score", F.lit("mine"))
    assert filter_by_language_score(docs, filters).collect() == docs.collect()[3:]
