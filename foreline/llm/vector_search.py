"""Exact top-k inner-product search over vector-approximation files (VA-files).

The index stores each vector both at full precision and as a quantized grid cell (Weber, Schek and
Blott, VLDB 1998). Scanning the cells gives lower and upper bounds on every score. Candidates are
then rescored exactly in descending upper-bound order, until the next bound is below the k-th score.

Vectors and queries are partitioned into bounded-size blocks, independently of their values. Each
block pair is a unit of work returning k rows per query, so the cross product is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from foreline.llm.batches import to_list_array
from foreline.sources.scratch import materialize

# Two integer vectors with squared norms below this have an inner product that fits in 64 bits.
_INTEGER_LIMIT = 2.0**62
_FLOAT_LIMIT = 1e300
# Widen bounds by this fraction of the maximum possible score to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Queries are batched so that each scan of the cells computes about this many bounds.
_BOUNDS_PER_SCAN = 1 << 21


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if that is not a finite 64-bit number."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < _INTEGER_LIMIT, F.floor(scaled))

    return F.transform(vector, quantize_component)


def build_index(
    vectors: DataFrame, bits: int = 6, block_values: int = 1 << 19
) -> DataFrame:
    """Build a VA-file index from ``(vec_id, embedding)`` rows, with one output row per block.

    Each block holds about ``block_values`` components and splits each dimension into ``2 ** bits``
    equal-width cells. Integer vectors are scored exactly as integers, and others as doubles.
    Shorter vectors are zero-padded. A row is dropped if its ID, vector or any component is null or
    non-finite, or if the vector is large enough that a score could overflow.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number has 1 to 8 bits")

    def encode_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        exact = _to_matrix(block["vector"].combine_chunks())
        low = exact.min(axis=0).astype(float)
        step = (exact.max(axis=0) - low) / 2**bits
        cells = (
            ((exact - low) / np.where(step, step, 1))
            .clip(0, 2**bits - 1)
            .astype(np.uint8)
        )
        array_cols = {
            "ids": block["id"].to_numpy(),
            "low": low,
            "step": step,
            "exact": exact.ravel(),
        }
        return pa.table(
            {"block": [key[0]], "cells": [cells.tobytes()]}
            | {
                name: to_list_array(values, [len(values)])
                for name, values in array_cols.items()
            }
        )

    blocked_vectors, _ = _assign_blocks(vectors, block_values)
    base_schema = "block long, cells binary, ids array<long>, low array<double>, step array<double>"
    schema = (
        f"{base_schema}, exact array<{_infer_element_type(blocked_vectors, 'vector')}>"
    )
    return materialize(
        blocked_vectors.groupBy("block").applyInArrow(encode_block, schema)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_values: int = 1 << 19
) -> DataFrame:
    """Return up to ``k`` top inner products per query as ``(query_id, rank, vec_id, score)``.

    ``queries`` are ``(vec_id, embedding)`` rows, validated as in ``build_index``. Self-matches are
    excluded by ID, and ties are broken by ascending ``vec_id``. Duplicate index rows are returned
    separately, and queries with the same ID share one ranking.
    """
    if k < 1:
        raise ValueError("A search needs to return at least one row")
    blocked_queries, num_query_blocks = _assign_blocks(queries, block_values)
    is_integral = (
        _infer_element_type(blocked_queries, "vector")
        == _infer_element_type(index, "exact")
        == "long"
    )
    query_blocks = blocked_queries.groupBy(F.col("block").alias("query_block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("queries")
    )
    last_block = index.agg(F.max("block")).first()[0] or 0
    tiles = index.withColumn("query_block", _explode_range(num_query_blocks - 1)).join(
        query_blocks.withColumn("block", _explode_range(last_block)).hint("merge"),
        ["block", "query_block"],
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield _search_tile(tile, k)

    schema = f"query_id long, vec_id long, score {'long' if is_integral else 'double'}"
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = tiles.mapInArrow(search_partition, schema).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _infer_element_type(df: DataFrame, vector_col: str) -> str:
    is_integral = isinstance(
        df.select(vector_col).schema[0].dataType.elementType, IntegralType
    )
    return "long" if is_integral else "double"


def _explode_range(last: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last)))


def _assign_blocks(vectors: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return the valid rows as ``(id, vector, block)``, and the number of blocks."""
    element_type = _infer_element_type(vectors, "embedding")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = materialize(
        vectors.select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("embedding").cast(f"array<{element_type}>").alias("vector"),
        )
        .filter(F.col("id").isNotNull())
        .filter(
            squared_norm < (_INTEGER_LIMIT if element_type == "long" else _FLOAT_LIMIT)
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    num_rows, max_dim = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_blocks = num_rows * (max_dim or 1) // block_values + 1
    block = F.pmod(F.xxhash64("row"), F.lit(num_blocks))
    return valid_df.select("id", "vector", block.alias("block")), num_blocks


def _to_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _search_tile(tile: pa.StructScalar, k: int) -> pa.RecordBatch:
    ids, low, step, exact = (
        tile[n].values.to_numpy() for n in ("ids", "low", "step", "exact")
    )
    exact = exact.reshape(len(ids), -1)
    cells = np.frombuffer(tile["cells"].as_buffer(), np.uint8).reshape(exact.shape)
    centres = low + (cells + 0.5) * step
    max_error = step / 2 + _ROUNDING_TOLERANCE * (np.abs(centres).max(axis=0) + step)
    query_ids, vectors = tile["queries"].values.flatten()
    queries = _to_matrix(vectors, len(low))[:, : len(low)]
    batch_size = _BOUNDS_PER_SCAN // len(ids) + 1
    results = []
    score_batches = (
        queries[i : i + batch_size] @ centres.T
        for i in range(0, len(queries), batch_size)
    )
    for query_id, query, approx_scores in zip(
        query_ids.to_numpy(), queries, chain.from_iterable(score_batches)
    ):
        candidates = np.flatnonzero(ids != query_id)
        estimates = approx_scores[candidates]
        margin = np.abs(query) @ max_error
        top_rows, scores = _refine(
            candidates, estimates - margin, estimates + margin, exact, ids, query, k
        )
        results.append((np.full(len(top_rows), query_id), ids[top_rows], scores))
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _refine(
    candidates: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    exact: np.ndarray,
    ids: np.ndarray,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` candidates and their scores, using the bounds to minimize rescoring."""
    threshold = np.partition(lower_bounds, -k)[-k] if len(candidates) > k else -np.inf
    pending = np.flatnonzero(upper_bounds >= threshold)
    pending = pending[np.argsort(-upper_bounds[pending])]
    top_rows = candidates[:0]
    scores = np.empty(0, np.result_type(exact, query))
    batch_size = 2 * k
    while len(pending) and (
        len(top_rows) < k or upper_bounds[pending[0]] >= scores[-1]
    ):
        batch = candidates[pending[:batch_size]]
        pending = pending[batch_size:]
        batch_size = 2 * batch_size
        top_rows = np.concatenate([top_rows, batch])
        scores = np.concatenate([scores, (exact[batch] * query).sum(axis=1)])
        top_k_indices = np.lexsort((ids[top_rows], -scores))[:k]
        top_rows = top_rows[top_k_indices]
        scores = scores[top_k_indices]
    return top_rows, scores
