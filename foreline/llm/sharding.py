"""Assign rows to shards by traversing a weighted tree of regions, racks and shards.

At each level, every child gets a pseudorandom draw from a hash of the row key and the child's name,
scaled by its weight, and the lowest is selected (CRUSH straw selection; Weil et al., SC 2006).
Draws are independent, so when weights change, a row never moves between two children whose weights
are unchanged. Placing a row costs one draw per child along its path, not one per shard.

A vacant shard reserves a position for future use. A subtree with vacant shards has its score
penalized by the margin they would have won by, so activating or vacating a shard moves only that
shard's rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.llm.columns import evaluate_once, pack, unpack
from foreline.operators.ordered import sum_before, with_running_aggregates

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A shard's location and relative weight. A ``vacant`` shard receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy where each node's weight is the sum of its shard weights."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        if not all(0 <= shard.weight < math.inf for shard in self.shards):
            raise ValueError("Weights must be finite and not negative")
        if not any(shard.weight and not shard.vacant for shard in self.shards):
            raise ValueError("No shard can take a row")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Two shards have the same number")

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree of equally weighted shards, filling racks and regions in order.

        The last region is padded with vacant shards. Adding a shard only moves rows to that shard.
        """
        shards_per_region = shards_per_rack * racks_per_region

        def make_shard(number: int) -> Shard:
            region = f"region-{number // shards_per_region}"
            rack = f"rack-{number // shards_per_rack}"
            return Shard(number, region, rack, vacant=number >= num_shards)

        return cls(
            list(
                map(
                    make_shard,
                    range(
                        math.ceil(num_shards / shards_per_region) * shards_per_region
                    ),
                )
            )
        )

    def place(self, key: Column | str) -> Column:
        """Return the leaf node for ``key``, with fields ``region``, ``rack`` and ``shard``."""
        common_fields = "name: string, weight: double, has_vacancy: boolean"
        schema = f"struct<{common_fields}, region: string, rack: string, shard: int>"
        for _ in _LEVELS:
            schema = f"struct<{common_fields}, children: array<{schema}>>"
        weighted_shards = sorted(
            (shard for shard in self.shards if shard.weight), key=attrgetter(*_LEVELS)
        )
        node = F.from_json(
            F.lit(json.dumps(_build_subtree(weighted_shards, 0))), schema
        )
        for levels_below in reversed(range(len(_LEVELS))):
            node = evaluate_once(
                node["children"], partial(_select_weighted_node, key, levels_below)
            )
        return node


def _build_subtree(shards: list[Shard], depth: int) -> dict:
    first = shards[0]
    node = {
        "name": json.dumps([getattr(first, level) for level in _LEVELS[:depth]]),
        "weight": math.fsum(shard.weight for shard in shards),
        "has_vacancy": any(shard.vacant for shard in shards),
    }
    if depth == len(_LEVELS):
        return node | {
            "region": first.region,
            "rack": first.rack,
            "shard": first.number,
        }
    groups = groupby(shards, attrgetter(_LEVELS[depth]))
    return node | {
        "children": [_build_subtree(list(group), depth + 1) for _, group in groups]
    }


def _select_weighted_node(
    key: Column | str, levels_below: int, nodes: Column
) -> Column:
    """Select the lowest-scoring node. Exponential draws make selection proportional to weight."""

    def score_node(node: Column, index: Column) -> Column:
        return F.struct(
            _placement_score(key, levels_below, node).alias("time"),
            index.alias("index"),
        )

    return nodes[F.array_min(F.transform(nodes, score_node))["index"]]


def _exponential_draw(key: Column | str, node: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 12) + 0.5) / 2.0**52
    return -F.log(uniform) / node["weight"]


def _placement_score(key: Column | str, levels_below: int, node: Column) -> Column:
    """Return a node's draw plus any vacancy penalty: lowest child score minus lowest child draw."""
    penalty = F.lit(math.inf)
    if levels_below:
        child_scores = F.transform(
            node["children"],
            lambda child: _placement_score(key, levels_below - 1, child),
        )
        child_draws = F.transform(
            node["children"], lambda child: _exponential_draw(key, child)
        )
        penalty = F.array_min(child_scores) - F.array_min(child_draws)
    return _exponential_draw(key, node) + F.when(
        node["has_vacancy"], penalty
    ).otherwise(0.0)


def with_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add each row's ``region``, ``rack`` and ``shard``, and its ``slot`` within the shard.

    The shard depends only on the key and the tree; null keys are handled like any other. Slots are
    consecutive from 0 and ordered by key hash, so rows with equal keys get adjacent slots. Slot
    numbering for a large shard is distributed across tasks.
    """
    sharded_df = pack(df, leaf=tree.place(key), key=F.col(key), draw=F.xxhash64(key))
    sharded_df = sharded_df.withColumns(
        {name: F.col("leaf")[name] for name in ("region", "rack", "shard")}
    )
    numbered_df = with_running_aggregates(
        sharded_df.drop("leaf"), ["shard"], ["draw", "key"], slot=sum_before(F.lit(1))
    )
    return unpack(numbered_df, "region", "rack", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``with_shards`` output partitioned by shard, with a contiguous slot range per file."""
    partition_cols = ("region", "rack", "shard")
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_df.write.partitionBy(*partition_cols).parquet(path)
