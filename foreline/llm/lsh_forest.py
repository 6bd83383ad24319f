"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree is the list of all signatures, sorted from a different starting offset, so signatures with
a long common prefix are adjacent. The lists are range-partitioned, which spreads a dense cluster of
similar signatures across tasks and avoids skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.llm.batches import byte_matrix


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest over MinHash signatures.

    A node's region (its bucket) is the shortest prefix, of length ``least_depth`` or more, that at
    most ``region_size`` nodes share.

    With the defaults, the probability that two sets collide in fewer than two trees is 1 in 20,000
    at a similarity of exactly 0.8, and 1 in five million at 0.85.
    """

    trees: int = 32
    least_depth: int = 5
    greatest_depth: int = 15
    region_size: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.least_depth <= self.greatest_depth <= self.signature_length:
            raise ValueError("Depths must be in order and lie within the signature")
        if self.trees > 256 or self.region_size < 2:
            raise ValueError(
                "A forest has at most 256 trees, and regions of two nodes or more"
            )

    @classmethod
    def for_threshold(cls, threshold: float) -> LSHForest:
        """Create a forest whose recall at ``threshold`` matches the default forest's at 0.8."""
        depth = next(
            (d for d in range(cls.least_depth, 0, -1) if threshold**d >= 0.32), 1
        )
        num_trees = math.ceil(cls.trees * 0.32 / threshold**depth)
        return cls(trees=max(num_trees, cls.trees), least_depth=depth)

    @property
    def signature_length(self) -> int:
        """The number of MinHashes needed to give each tree a disjoint minimum-depth prefix."""
        return self.trees * self.least_depth

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Find candidate pairs among ``(node, signature)`` rows.

        Returns ``(node, other, trees)`` with ``node > other``, where ``trees`` counts the trees in
        which the pair collided. A row with a null ``other`` instead counts the trees in which the
        node was *crowded*: its region was deeper than ``least_depth``, so it was not paired with
        every node sharing that prefix.
        """
        doubled_signature = F.concat("signature", "signature")
        paths = (
            F.concat(
                F.lit(bytes([t])),
                doubled_signature.substr(t * self.least_depth + 1, self.greatest_depth),
            )
            for t in range(self.trees)
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                paths = byte_matrix(batch["path"], 1 + self.greatest_depth)
                yield from self._scan(batch["node"].to_numpy(), paths)

        return (
            nodes.select("node", F.explode(F.array(*paths)).alias("path"))
            .repartitionByRange("path", "node")
            .sortWithinPartitions("path", "node")
            .mapInArrow(scan_partition, "node long, other long")
            .groupBy("node", "other")
            .agg(F.count("*").alias("trees"))
        )

    def may_reach(
        self, threshold: float, signature: Column, other_signature: Column
    ) -> Column:
        """Check that estimated similarity is at most five standard deviations below ``threshold``."""
        length = self.signature_length

        @F.arrow_udf("double")
        def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                (byte_matrix(left, length) == byte_matrix(right, length)).mean(axis=1)
            )

        stddev = math.sqrt(threshold * (1 - threshold) / length)
        return estimate_similarity(signature, other_signature) >= threshold - 5 * stddev

    def _scan(self, nodes: np.ndarray, paths: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs and crowded nodes in a sorted batch of paths.

        The first byte of each path is the tree index.
        """
        adjacent_lcp = (
            np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )
        # Find each node's longest common prefix (LCP) shared by more than region_size nodes.
        padded = np.pad(adjacent_lcp, self.region_size, constant_values=-1)
        overflow_depth = sliding_window_view(padded, self.region_size).min(axis=1)
        overflow_depth = sliding_window_view(overflow_depth, self.region_size + 1).max(
            axis=1
        )
        depth = (overflow_depth + 1).clip(self.least_depth, self.greatest_depth)
        is_crowded = overflow_depth >= self.least_depth

        lcp = adjacent_lcp
        for distance in range(1, min(self.region_size, len(nodes))):
            collides = lcp >= depth[:-distance]
            indices = np.flatnonzero(
                collides if distance == 1 else collides & ~is_crowded[:-distance]
            )
            pairs = np.stack([nodes[indices], nodes[indices + distance]])
            yield pa.record_batch(
                [pairs.max(axis=0), pairs.min(axis=0)], ["node", "other"]
            )
            lcp = np.minimum(lcp[:-1], adjacent_lcp[distance:])

        # The first and last prefix groups may extend beyond this batch, so mark them crowded too.
        prefix_ids = np.cumsum(np.concatenate([[0], adjacent_lcp < self.least_depth]))
        crowded_nodes = nodes[
            is_crowded | (prefix_ids == 0) | (prefix_ids == prefix_ids[-1])
        ]
        yield pa.record_batch(
            [crowded_nodes, pa.nulls(len(crowded_nodes), pa.int64())], ["node", "other"]
        )
