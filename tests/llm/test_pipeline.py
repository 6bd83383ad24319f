"""End-to-end pipeline tests on the sample corpus with injected edge cases."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from foreline.llm import queries
from foreline.llm.bpe import with_decoded_text
from foreline.llm.vocabulary import load_vocabulary
from foreline.sources.scratch import materialize
from tests.llm.support import (
    brute_force_duplicate_groups,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import sample_data_dir

# Synthetic documents that match none of the corpus languages.
REJECTED_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, "12 + 34"),
    (903, "это совсем другой язык"),
]


def test_each_stage_processes_full_output_of_previous_stage(spark):
    data_dir = sample_data_dir("sf0.001")
    corpus = queries.documents(spark, data_dir)
    texts = [row.text for row in corpus.orderBy("doc_id").collect()]
    texts.append(max(texts, key=len) + " and one more line")
    injected_docs = table(
        spark,
        "doc_id long, text string",
        [*REJECTED_DOCUMENTS, (len(texts) - 1, texts[-1])],
    )
    docs = with_conflicting_columns(
        corpus.unionByName(injected_docs, allowMissingColumns=True)
    )

    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(output.columns == docs.columns for output in outputs[:-1])
    language_filtered, deduplicated, mixed = (
        output.collect() for output in outputs[1:4]
    )

    assert sorted(row.doc_id for row in language_filtered) == list(range(len(texts)))
    expected_ids = [
        doc_id
        for doc_id, *_, is_canonical in brute_force_duplicate_groups(texts, 5)
        if is_canonical
    ]
    assert sorted(row.doc_id for row in deduplicated) == expected_ids
    word_counts = [
        sum(len(words_of(row.text)) for row in rows) for rows in (deduplicated, mixed)
    ]
    assert set(mixed) < set(deduplicated) and word_counts[1] == pytest.approx(
        1.5 * word_counts[0], rel=0.05
    )
    decoded = with_decoded_text(outputs[-1], load_vocabulary()).select(
        "doc_id", "decoded"
    )
    assert Counter(decoded.collect()) == Counter(
        (row.doc_id, row.text) for row in mixed
    )
    assert outputs[-1].filter("not round_trips").isEmpty()


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    empty_docs = queries.documents(spark, sample_data_dir("sf0.001")).limit(0)
    empty_docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "token_ids" in result.columns
