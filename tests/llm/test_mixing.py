"""Tests for per-source targets and hash thresholds against pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from foreline.llm import mixing
from foreline.llm.mixing import (
    MixConfig,
    mix,
    with_copy_counts,
    with_copy_counts_per_budget,
)
from tests.llm.support import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
    words_of,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig((3, 1, 2), budget=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 9 + ["a", "B", "b", "b", "é", "", None]
    rows = [(n, "word " * rng.randrange(30), rng.choice(sources)) for n in range(900)]
    edge_cases = [
        (None, None, "silent"),
        (None, "x y", "a"),
        rows[1],
        (-1, "w " * 3000, "hot"),
    ]
    return table(spark, DOCUMENT_SCHEMA, rows + edge_cases)


def reference_targets(sizes, config):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: config.weights[i % len(config.weights)] for i, name in enumerate(names)
    }
    targets, budget = {}, config.budget * sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in shares if shares[name] > config.max_epochs * sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = config.max_epochs * sizes[name]
            budget -= targets[name]
            del weights[name]


@pytest.mark.parametrize("budget, bits", [(1.5, 12), (0.4, 3), (5, 12)])
def test_thresholds_match_sorting_by_hash(docs, monkeypatch, budget, bits):
    monkeypatch.setattr(mixing, "_BITS_PER_PASS", bits)
    config = replace(RECIPE, budget=budget)
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 4)
    rows = with_copy_counts(docs, config).withColumn("order", sampling_hash).collect()
    sizes, sizes_by_hash = Counter(), Counter()
    for row in rows:
        assert row.size == len(words_of(row.text))
        sizes[row.source] += row.size
        sizes_by_hash[row.order, row.source] += row.size

    targets = reference_targets(sizes, config)
    assert len(rows) == docs.count()
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        totals = [target // (sizes[source] or 1) * sizes[source]]
        for key in sorted(key for key in sizes_by_hash if key[1] == source):
            totals.append(totals[-1] + sizes_by_hash[key])
        sampled_size = sum(
            row.size * row.copies for row in rows if row.source == source
        )
        assert abs(sampled_size - target) == pytest.approx(
            min(abs(total - target) for total in totals)
        )
    assert max(row.copies for row in rows) <= 2


def test_samples_are_nested_and_independent_of_partitioning(docs):
    small_config = replace(RECIPE, budget=0.3)
    large_config = replace(RECIPE, budget=0.9)
    small_sample = Counter(mix(docs, small_config).collect())
    assert small_sample == Counter(mix(docs.repartition(5), small_config).collect())
    assert small_sample < Counter(mix(docs, large_config).collect())


def test_per_budget_copy_counts_are_monotonic_and_match_single_budget(docs):
    multi_budget_rows = with_copy_counts_per_budget(
        docs, RECIPE, [0, 0.3, 0.3, 0.31, 1.5]
    ).collect()
    assert all(
        row.copies == sorted(row.copies) and row.copies[0] == 0
        for row in multi_budget_rows
    )
    single_budget_rows = (
        with_copy_counts(docs, RECIPE).select("doc_id", "copies").collect()
    )
    assert Counter((r.doc_id, r.copies[-1]) for r in multi_budget_rows) == Counter(
        single_budget_rows
    )


def test_supports_named_weights_and_custom_size_column(spark):
    rows = [(n, None, ["web", "books", None][n % 3]) for n in range(300)]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).withColumn(
        "size", F.lit(10)
    )
    mixed = mix(
        docs, MixConfig({"books": 3, None: 1}, budget=0.4), F.col("size")
    ).collect()
    assert Counter(row.source for row in mixed) == {"books": 90, None: 30}
    assert (
        preserves_conflicting_columns(mixed) and list(mixed[0].asDict()) == docs.columns
    )


def test_samples_nothing_without_eligible_documents(spark, docs):
    assert mix(docs.limit(0), RECIPE).isEmpty()
    assert mix(docs, MixConfig({"absent": 1})).isEmpty()
    blank_docs = with_copy_counts(
        table(spark, DOCUMENT_SCHEMA, [(1, " ", "a")]), RECIPE
    )
    assert blank_docs.collect() == [(1, " ", "a", 0, 0, 0.0, 0)]
