"""Tests for row distribution, rebalancing and slot assignment in the weighted hash tree."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from foreline.llm.sharding import Shard, ShardTree, with_shards, write_shards
from tests.llm.support import (
    preserves_conflicting_columns,
    make_documents,
    table,
    with_conflicting_columns,
)

EIGHT_SHARD_TREE = ShardTree.regular(8)
NUM_KEYS = 40_000


def moved_key_fractions(spark, before, after):
    shard_cols = (
        tree.place("id")["shard"].alias(name)
        for tree, name in ((before, "a"), (after, "b"))
    )
    counts = (
        spark.range(NUM_KEYS).select(*shard_cols).groupBy("a", "b").count().collect()
    )
    return {(old, new): count / NUM_KEYS for old, new, count in counts if old != new}


def make_reweighted_tree(**weights):
    return ShardTree(
        [
            replace(s, weight=weights.get(f"s{s.number}", 1))
            for s in EIGHT_SHARD_TREE.shards
        ]
    )


def test_row_counts_are_proportional_to_shard_weights(spark):
    tree = make_reweighted_tree(s0=4, s3=0, s7=0.5)
    counts = dict(
        spark.range(NUM_KEYS).groupBy(tree.place("id")["shard"]).count().collect()
    )
    expected = {s.number: NUM_KEYS * s.weight / 9.5 for s in tree.shards if s.weight}
    assert counts == pytest.approx(expected, rel=0.06)


@pytest.mark.parametrize("shards", [1, 2, 3, 5, 8, 9, 10, 402])
def test_adding_shard_moves_rows_only_to_new_shard(spark, shards):
    moved = moved_key_fractions(
        spark, ShardTree.regular(shards), ShardTree.regular(shards + 1)
    )
    assert {new for _, new in moved} == {shards}
    assert sum(moved.values()) == pytest.approx(1 / (shards + 1), rel=0.25)


def test_draining_shard_redistributes_its_rows_evenly(spark):
    drained_tree = ShardTree(
        [replace(shard, vacant=shard.number == 2) for shard in EIGHT_SHARD_TREE.shards]
    )
    expected = {(2, other): 1 / 56 for other in range(8) if other != 2}
    assert moved_key_fractions(spark, EIGHT_SHARD_TREE, drained_tree) == pytest.approx(
        expected, rel=0.15
    )


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    assert set(
        moved_key_fractions(
            spark, EIGHT_SHARD_TREE, make_reweighted_tree(s0=1.5, s1=0.5)
        )
    ) == {(1, 0)}
    assert {
        shard
        for move in moved_key_fractions(
            spark, EIGHT_SHARD_TREE, make_reweighted_tree(s0=2, s2=0)
        )
        for shard in move
    } == {*range(4)}
    assert all(
        new >= 4
        for _, new in moved_key_fractions(
            spark, EIGHT_SHARD_TREE, make_reweighted_tree(s7=3)
        )
    )


def test_slots_are_contiguous_with_skewed_and_null_keys(spark, split_hot_keys):
    keys = [*range(300), *[5] * 150, None, None]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, slot string", zip(keys, "x" * 999))
    )
    rows = with_shards(docs, EIGHT_SHARD_TREE).collect()
    assert len(rows) == len(keys) and preserves_conflicting_columns(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == 301
    for shard in range(8):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert with_shards(docs.limit(0), EIGHT_SHARD_TREE).isEmpty()


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    sharded = with_shards(
        make_documents(spark, [None, "", "x" * 10**6, *map(str, range(60))]),
        EIGHT_SHARD_TREE,
    )
    write_shards(sharded, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(stored.select(*sharded.columns).collect()) == sorted(
        sharded.collect()
    )
    slots_by_file = (
        stored.groupBy("_metadata.file_path").agg(F.collect_list("slot")).collect()
    )
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for _, slots in slots_by_file
    )


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b")] * 2]
)
def test_invalid_tree_raises_value_error(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
