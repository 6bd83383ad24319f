"""Tests for vector approximation file (VA-file) search against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest

from foreline.llm import queries, vector_search
from foreline.llm.vector_search import build_index, search, quantize
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, sample_data_dir


def brute_force_top_k(rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = (
            (-sum(x * y for x, y in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


def test_sample_embeddings_match_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    result = queries.nearest_embeddings(spark, data_dir)
    assert_matches_sql(result, queries.NEAREST_EMBEDDINGS_SQL, data_dir)


@pytest.mark.parametrize(
    "kind, scale, bits", [("int", 3, 1), ("long", 10**8, 8), ("double", 1, 4)]
)
def test_multi_block_search_handles_ties_and_duplicate_vectors(
    spark, kind, scale, bits
):
    matrix = np.random.default_rng(1).normal(scale=scale, size=(400, 6)).astype(kind)
    matrix[::3] = matrix[0]
    rows = [*enumerate(matrix.tolist()), (7, matrix[7].tolist())]
    vectors = with_conflicting_columns(
        table(spark, f"vec_id long, embedding array<{kind}>", rows)
    )
    index = build_index(vectors, bits, block_values=500)
    result = search(index, vectors.filter("vec_id % 10 = 0"), 5, block_values=100)
    assert index.count() == 5
    assert_same_rows(result, brute_force_top_k(rows, rows[:400:10], 5))


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(0, [1.0, -0.3]), (1, [0.5]), (2, []), (3, [0.25, 1.0, 9.0])]
    invalid_rows = enumerate(
        [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30], [1e12]], 4
    )
    raw_df = table(
        spark,
        "vec_id long, embedding array<double>",
        [*valid_rows, *invalid_rows, (None, [1.0])],
    )
    vectors = raw_df.withColumn("embedding", quantize("embedding", 4))
    rows = [(0, [4, -2]), (1, [2]), (2, []), (3, [1, 4, 36])]
    assert_same_rows(
        search(build_index(vectors), vectors, 5), brute_force_top_k(rows, rows, 5)
    )

    single_df = vectors.filter("vec_id = 0")
    empty_df = vectors.limit(0)
    for corpus_df, query_df in (
        (single_df, single_df),
        (empty_df, single_df),
        (single_df, empty_df),
    ):
        assert search(build_index(corpus_df), query_df, 5).isEmpty()


def test_tight_bounds_prune_most_exact_vector_reads():
    class ReadCountingArray(np.ndarray):
        read = 0

        def __getitem__(self, indices):
            ReadCountingArray.read += len(indices)
            return np.asarray(self)[indices]

    vectors = np.random.default_rng(2).integers(-99, 99, size=(5000, 8))
    row_ids = np.arange(5000)
    scores = vectors @ vectors[0]
    bounds = scores - 500, scores + 500
    top_ids, _ = vector_search._refine(
        row_ids, *bounds, vectors.view(ReadCountingArray), row_ids, vectors[0], 5
    )
    assert (
        top_ids.tolist() == np.argsort(-scores)[:5].tolist()
        and ReadCountingArray.read < 40
    )
