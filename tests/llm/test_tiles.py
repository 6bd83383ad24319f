"""Tests that tiled joins split keys skewed on both sides without dropping or duplicating pairs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from foreline.llm import tiles
from tests.llm.support import table

MEMBER_SCHEMA = "key string, member long, seeks boolean"


def collect_candidate_pairs(spark, rows):
    probe_df, candidate_df = tiles.prepare_tiled_join(
        table(spark, MEMBER_SCHEMA, rows), "key", "member", F.col("seeks")
    )
    joined_df = probe_df.alias("a").join(
        candidate_df.alias("b"), ["key", *tiles.TILE_KEYS]
    )
    return joined_df.select("a.member", "b.member", "key", *tiles.TILE_KEYS).collect()


def test_joins_each_pair_once_and_splits_hot_key_into_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_SIDE", 20)
    rows = [("hot", i, i % 2 == 0) for i in range(200)]
    rows += [("settled", i, False) for i in range(200, 300)]
    rows += [("cold", i, True) for i in range(300, 305)]
    pairs = collect_candidate_pairs(spark, rows)
    expected = [
        (a, b)
        for key_a, a, is_probe in rows
        for key_b, b, _ in rows
        if is_probe and key_a == key_b
    ]
    assert sorted(row[:2] for row in pairs) == expected
    pairs_per_tile = Counter(row[2:] for row in pairs)
    assert Counter(key for key, *_ in pairs_per_tile) == {"hot": 5 * 10, "cold": 1}
    assert max(pairs_per_tile.values()) < 3 * 20 * 20


def test_empty_input_returns_no_pairs(spark):
    assert collect_candidate_pairs(spark, []) == []
