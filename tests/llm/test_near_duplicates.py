"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from foreline.llm import queries, tiles
from foreline.llm.components import connected_components, merge_components
from foreline.llm.lsh_forest import LSHForest
from foreline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from foreline.llm.shingles import ShingleSimilarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_duplicate_groups,
    preserves_conflicting_columns,
    make_documents,
    random_words,
    find_component_roots,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, sample_data_dir

EDGE_SCHEMA = "node long, other long"


def make_adversarial_corpus(shingle_size):
    """Build near-threshold clusters with no hub, a shared passage, an edit chain and threshold ties."""
    rng = random.Random(shingle_size)
    doc_length = 40 * shingle_size

    def mutate(tokens, num_edits):
        mutated = list(tokens)
        for i in rng.sample(range(len(tokens)), num_edits):
            (mutated[i],) = random_words(rng, 1)
        return mutated

    base, sparse_base, passage = (random_words(rng, doc_length) for _ in range(3))
    texts = [mutate(base, rng.randint(1, 7)) for _ in range(150)]
    texts += [mutate(sparse_base, 4) for _ in range(120)]
    passage_texts = [passage + random_words(rng, doc_length // 6) for _ in range(100)]
    texts += (
        passage_texts
        + [mutate(text, 3) for text in passage_texts[:10]]
        + [base[:30]] * 200
    )
    texts.append(random_words(rng, doc_length))
    for _ in range(25):
        texts.append(mutate(texts[-1], 3))
    for shared_shingles in (79, 80):
        full_text = random_words(rng, 99 + shingle_size)
        texts += [full_text, full_text[: shared_shingles + shingle_size - 1]]
    long_text = random_words(rng, 30_000)
    texts += [
        long_text,
        mutate(long_text, 100),
        long_text[:9000] + random_words(rng, 9000),
    ]
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


def test_sample_corpus_matches_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    result = queries.near_duplicate_components(spark, data_dir)
    assert_matches_sql(result, queries.NEAR_DUPLICATE_COMPONENTS_SQL, data_dir)


@pytest.mark.parametrize(
    "words, percent, batch", [(2, 80, 10_000), (5, 80, 500), (3, 60, 10_000)]
)
def test_groups_match_brute_force_on_large_clusters(
    spark, configure, words, percent, batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)})
    texts = make_adversarial_corpus(words)
    groups = near_duplicate_groups(
        make_documents(spark, texts), ShingleSimilarity(words, percent / 100)
    )
    assert_same_rows(groups, brute_force_duplicate_groups(texts, words, percent))


def test_groups_match_brute_force_when_hot_shingle_spans_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_SIDE", 8)
    texts = make_adversarial_corpus(2)
    groups = near_duplicate_groups(
        make_documents(spark, texts), ShingleSimilarity(words=2)
    )
    assert_same_rows(groups, brute_force_duplicate_groups(texts, 2))


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "A B"),
        (6, "a b"),
        (5, "c d"),
        (None, "c d"),
        (None, "e"),
    ]
    rows += [(7, ""), (8, "")]
    docs = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    deduplicated = drop_near_duplicates(docs).collect()
    assert (
        preserves_conflicting_columns(deduplicated)
        and list(deduplicated[0].asDict()) == docs.columns
    )
    assert_same_rows(
        [(row.doc_id, row.text.lower()) for row in deduplicated],
        [(5, "a b"), (5, "c d"), (None, "e"), (7, ""), (8, "")],
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_or_null_only_corpus(spark, texts):
    assert_same_rows(
        near_duplicate_groups(make_documents(spark, texts)),
        brute_force_duplicate_groups(texts, 5),
    )


def test_oversized_lsh_bucket_uses_longer_prefix_and_at_most_one_pair_per_node(spark):
    forest = LSHForest(trees=2, least_depth=2, greatest_depth=4, region_size=3)
    large_bucket = [(n, bytes([9, 9, n // 2, n])) for n in range(100, 140)]
    small_bucket = [(n, bytes([5, 5, n, n])) for n in range(3)]
    candidates = forest.neighbours(
        table(spark, "node long, signature binary", large_bucket + small_bucket)
    ).collect()
    assert {(row.node, row.other) for row in candidates if row.other is not None} == {
        *[(1, 0), (2, 0), (2, 1)],
        *((n + 1, n) for n in range(100, 140, 2)),
    }
    assert {row.node for row in candidates if row.other is None} >= set(range(100, 140))


@pytest.mark.parametrize("links_per_task", [0, 60, 1000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(3)
    chain = rng.sample(range(30), 30)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(40, 90)), (95, 95)]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(35)]
    new_edges = edges[::3]
    initial_df = table(spark, EDGE_SCHEMA, {*edges} - {*new_edges})
    incremental_df = table(spark, EDGE_SCHEMA, new_edges)
    components = merge_components(
        connected_components(initial_df, links_per_task), incremental_df, links_per_task
    )
    roots = find_component_roots(range(160), edges)
    assert_same_rows(
        components, [(node, root) for node, root in roots.items() if node != root]
    )
