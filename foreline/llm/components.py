"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.sources.scratch import materialize

# About 100 MB of working memory.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the ``(node, other)`` edge list.

    The root is the smallest node in a component. Rounds of large-star and small-star steps (Kiveris
    et al., SoCC 2014) contract each component towards its root, and converged components skip later
    rounds. Once a round leaves at most ``edges_per_task`` active edges, one task resolves them.
    Every round is materialized to shared storage, and the edges of high-degree nodes are partially
    aggregated before a shuffle.
    """
    return _run_until_converged(
        materialize(_orient_edges(edges, "node", "other")), math.inf, edges_per_task
    )


def merge_components(
    components: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Update ``components`` with a small set of new ``edges``, recomputing only affected roots."""
    for endpoint in ("node", "other"):
        with_roots = edges.join(
            components.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        edges = with_roots.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
            "root"
        )
    root_edges = materialize(_orient_edges(edges, "node", "other"))
    if not (n_edges := root_edges.count()):
        return components
    root_mapping = _run_until_converged(root_edges, n_edges, edges_per_task)
    joined = components.join(root_mapping.toDF("root", "new_root"), "root", "left")
    return materialize(
        root_mapping.union(joined.select("node", F.coalesce("new_root", "root")))
    )


def explode_endpoints() -> Column:
    """Explode an edge into one row per endpoint."""
    return F.explode(F.array("node", "other"))


def _run_until_converged(
    active: DataFrame, n_active: float, edges_per_task: int
) -> DataFrame:
    converged = active.limit(0)
    while n_active > edges_per_task:
        stars = _small_star(_large_star(active))
        unconverged = materialize(
            _unconverged_centres(stars).withColumn("open", F.lit(True))
        )
        flagged = materialize(stars.join(unconverged, "other", "left"))
        converged = converged.union(flagged.filter("open is null").drop("open"))
        active = flagged.filter("open").drop("open")
        n_active = active.count()
    resolved = active.groupBy(F.lit(True)).applyInArrow(
        _resolve_roots_locally, "other long, node long"
    )
    return materialize(
        converged.union(resolved).select("node", F.col("other").alias("root"))
    )


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``other``; drop duplicates and self-loops."""
    endpoints = F.least(src, dst).alias("other"), F.greatest(src, dst).alias("node")
    return edges.filter(F.col(src) != F.col(dst)).select(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame, oriented_edges: DataFrame) -> DataFrame:
    minima = materialize(
        oriented_edges.groupBy("node").agg(F.min("other").alias("least"))
    )
    return edges.join(minima, "node", "left").withColumn(
        "least", F.coalesce("least", "node")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    return materialize(
        _orient_edges(_with_min_neighbour(reversed_edges, edges), "other", "least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    endpoints = _with_min_neighbour(edges, edges).withColumn("end", explode_endpoints())
    return materialize(_orient_edges(endpoints, "end", "least"))


def _unconverged_centres(edges: DataFrame) -> DataFrame:
    """Return the centres of unconverged stars, whose centre or leaves have outside edges."""
    endpoints = edges.select(explode_endpoints().alias("node"))
    non_leaves = materialize(endpoints.groupBy("node").count().filter("count > 1"))
    return (
        edges.join(non_leaves, "node")
        .select("other")
        .union(edges.select("node"))
        .distinct()
    )


def _resolve_roots_locally(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"other": nodes[roots[is_non_root]], "node": nodes[is_non_root]})
