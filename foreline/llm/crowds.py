"""Exact similarity join for sets too densely clustered for the forest to compare exhaustively.

With shingles ordered from rare to common, two sets can only be similar if their first shared
shingle is followed by enough others in both (prefix filtering; Xiao et al., WWW 2008). Sets that
only share a passage therefore produce no candidate pairs. Near-duplicates are first compared with
their most central member, and once connected through it they are not compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreline.llm.shingles import PARITY_WORDS, ShingleSimilarity
from foreline.llm.tiles import TILE_KEYS, prepare_tiled_join
from foreline.sources.scratch import materialize


def prefix_index(sets: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return ``(shingle, node, size, left)`` for each shingle that could be the first of a match.

    ``left`` is the number of shingles remaining in the set, including this one.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    by_frequency = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    remaining = F.col("left")
    return materialize(
        postings.join(shared_shingles, "shingle")
        .select(
            "shingle", "node", "size", F.row_number().over(by_frequency).alias("left")
        )
        .filter(similarity.reached_by(remaining, F.col("size"), remaining))
    )


def pairs_with_centres(index: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return ``(node, other)`` candidates pairing each set with its prefix shingles' centres.

    A shingle's centre is the set with the largest fraction of its shingles remaining.
    """
    centre = F.max(F.struct(F.col("left") / F.col("size"), "node", "size", "left"))
    centres = index.groupBy("shingle").agg(centre.alias("b"))
    return (
        index.alias("a")
        .join(materialize(centres), "shingle")
        .filter(
            (F.col("a.node") != F.col("b.node")) & _passes_positional_filter(similarity)
        )
        .select(*_canonical_pair())
    )


def cross_component_pairs(
    index: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    similarity: ShingleSimilarity,
) -> DataFrame:
    """Return all ``(node, other)`` candidate pairs that are currently in different ``components``.

    For each shingle, only sets outside its largest component probe for matches, which avoids
    quadratic work on groups that are already connected. Frequent shingles are joined in tiles of
    bounded size to spread skewed keys across tasks.
    """
    joined = index.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    postings = materialize(joined)
    largest_root = F.max(F.struct("members", "root"))["root"].alias("largest")
    cross_component_shingles = (
        postings.groupBy("shingle", "root")
        .agg(F.count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            largest_root, F.count("*").alias("roots"), F.min("size").alias("least_size")
        )
        .filter("roots > 1")
    )
    can_match = similarity.reached_by(F.col("left"), F.col("size"), F.col("least_size"))
    postings = postings.join(materialize(cross_component_shingles), "shingle").filter(
        can_match
    )
    postings = materialize(postings.join(sets.select("node", "parity"), "node"))
    root = F.col("a.root")
    other_root = F.col("b.root")
    sizes = F.col("a.size"), F.col("b.size")
    xor_words = (
        F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])
        for i in range(PARITY_WORDS)
    )
    max_overlap = (sizes[0] + sizes[1] - sum(map(F.bit_count, xor_words))) / 2
    probes, candidates = prepare_tiled_join(
        postings, "shingle", "node", F.col("root") != F.col("largest")
    )
    return (
        probes.alias("a")
        .join(candidates.alias("b"), ["shingle", *TILE_KEYS])
        .filter((other_root == F.col("b.largest")) | (other_root < root))
        .filter(
            _passes_positional_filter(similarity)
            & similarity.reached_by(max_overlap, *sizes)
        )
        .select(*_canonical_pair())
    )


def _passes_positional_filter(similarity: ShingleSimilarity) -> Column:
    return similarity.reached_by(
        F.least("a.left", "b.left"), F.col("a.size"), F.col("b.size")
    )


def _canonical_pair() -> tuple[Column, Column]:
    return F.greatest("a.node", "b.node").alias("node"), F.least(
        "a.node", "b.node"
    ).alias("other")
