"""Group near-duplicate documents with MinHash and keep one document per group.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates generate
no pairs. An LSH forest generates candidate pairs among the nodes, and nodes in overfull ("crowded")
buckets also go through an exact search. Every edge is verified against the two full shingle sets,
which are built only for nodes that have a candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.llm import crowds
from foreline.llm.batches import use_small_batches
from foreline.llm.columns import pack, unpack, sanitize_text
from foreline.llm.components import (
    explode_endpoints,
    connected_components,
    merge_components,
)
from foreline.llm.lsh_forest import LSHForest
from foreline.llm.shingles import ShingleSimilarity
from foreline.llm.sieve import might_contain
from foreline.sources.scratch import materialize

# Composite key that distinguishes documents even when ids are duplicated.
_IDENTITY_COLUMNS = ("id_hash", "text_hash")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    forest: LSHForest | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the connected component of similar documents, and the
    document with that id is ``kept``. Null texts and texts without words match nothing. Rows with
    duplicate ids are each grouped by their own text, and a null id is kept only if all ids in its
    group are null. Other columns are ignored.
    """
    return _assign_groups(docs, similarity, forest).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    forest: LSHForest | None = None,
) -> DataFrame:
    """Return the row with the smallest id in each group, unchanged and once even if duplicated.

    Two approximate membership filters keep or drop nearly all rows map-side, so only the ambiguous
    rows are shuffled.
    """
    is_representative = F.struct(*_IDENTITY_COLUMNS) == F.struct(
        *(f"first.{name}" for name in _IDENTITY_COLUMNS)
    )
    grouped = _assign_groups(docs, similarity, forest)
    decisions = materialize(
        grouped.groupBy(*_IDENTITY_COLUMNS, is_representative.alias("stays")).count()
    )
    maybe_duplicate = might_contain(
        decisions.filter("count > 1 or not stays"), *_IDENTITY_COLUMNS
    )
    retained_keys = materialize(decisions.filter("stays").filter(maybe_duplicate))
    rows = pack(docs, **_identity_hashes())
    ambiguous = rows.filter(
        maybe_duplicate & might_contain(retained_keys, *_IDENTITY_COLUMNS)
    ).dropDuplicates(list(_IDENTITY_COLUMNS))
    return unpack(rows.filter(~maybe_duplicate)).union(
        unpack(ambiguous.join(retained_keys, list(_IDENTITY_COLUMNS)))
    )


def _identity_hashes() -> dict[str, Column]:
    return dict(zip(_IDENTITY_COLUMNS, map(F.xxhash64, ("doc_id", "text"))))


def _assign_groups(
    docs: DataFrame, similarity: ShingleSimilarity, forest: LSHForest | None
) -> DataFrame:
    """Return each row's id, identity hashes, set ``size`` and group representative (``first``)."""
    use_small_batches(docs.sparkSession)
    forest = forest or LSHForest.for_threshold(similarity.threshold)
    texts = docs.select("doc_id", "text").withColumns(_identity_hashes())
    sketched = texts.withColumn(
        "sketch", similarity.sketch(sanitize_text(), forest.signature_length)
    )
    sketches = materialize(sketched.select("doc_id", *_IDENTITY_COLUMNS, "sketch.*"))
    doc_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", *_IDENTITY_COLUMNS
    )
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("set_key", "size")
        .agg(F.min(doc_key).alias("first"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    node_components = nodes.join(
        _find_components(nodes, texts, similarity, forest), "node", "left"
    )
    root = F.coalesce("root", "node").alias("root")
    set_roots = materialize(node_components.select("set_key", "first", root))
    representatives = materialize(
        set_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    groups = materialize(set_roots.drop("first").join(representatives, "root"))
    return sketches.join(groups, "set_key", "left").select(
        "doc_id",
        *_IDENTITY_COLUMNS,
        "size",
        F.coalesce("first", doc_key).alias("first"),
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: ShingleSimilarity, forest: LSHForest
) -> DataFrame:
    neighbours = materialize(forest.neighbours(nodes))
    # The forest has enough redundancy to tolerate a node being crowded in a single tree.
    crowded_flags = neighbours.filter("other is null and trees > 1").select(
        "node", F.lit(True).alias("crowded")
    )
    endpoints = materialize(
        neighbours.select(explode_endpoints().alias("node")).distinct()
    )
    nodes = nodes.filter(might_contain(endpoints, "node")).join(
        crowded_flags, "node", "left"
    )
    nodes = materialize(nodes.fillna(False, "crowded"))

    candidates = _filter_candidate_pairs(
        neighbours.filter("other is not null"), nodes, similarity, forest
    )
    required_nodes = (
        crowded_flags.select("node")
        .union(candidates.select(explode_endpoints()))
        .distinct()
    )
    shingle_sets = _build_shingle_sets(
        nodes.join(required_nodes, "node"), texts, similarity
    )

    crowded_sets = shingle_sets.filter("crowded")
    index = crowds.prefix_index(crowded_sets, similarity)
    candidates = candidates.unionByName(crowds.pairs_with_centres(index, similarity))
    components = connected_components(
        _verify_pairs(candidates, shingle_sets, similarity)
    )
    unverified_pairs = crowds.cross_component_pairs(
        index, crowded_sets, components, similarity
    )
    return merge_components(
        components, _verify_pairs(unverified_pairs, crowded_sets, similarity)
    )


def _filter_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: ShingleSimilarity, forest: LSHForest
) -> DataFrame:
    """Prune candidate pairs by set size and signature similarity before the full comparison.

    Among crowded nodes, each node's most frequent neighbour is enough, since the exact search follows.
    """
    joined = _join_pair_attributes(
        pairs, nodes.select("node", "size", "signature", "crowded")
    )
    sizes = F.col("a.size"), F.col("b.size")
    both_crowded = F.col("a.crowded") & F.col("b.crowded")
    return materialize(
        joined.filter(similarity.reached_by(F.least(*sizes), *sizes))
        .filter(
            forest.may_reach(
                similarity.threshold, F.col("a.signature"), F.col("b.signature")
            )
        )
        .groupBy("node", F.when(~both_crowded, F.col("other")).alias("outsider"))
        .agg(F.max(F.struct("trees", "other"))["other"].alias("other"))
        .drop("outsider")
    )


def _build_shingle_sets(
    nodes: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    representatives = materialize(nodes.select("node", "size", "crowded", "first.*"))
    return materialize(
        texts.filter(might_contain(representatives, *_IDENTITY_COLUMNS))
        .dropDuplicates(list(_IDENTITY_COLUMNS))
        .join(representatives, list(_IDENTITY_COLUMNS))
        .withColumn("set", similarity.full_set(sanitize_text()))
        .select("node", "size", "crowded", "set.*")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    joined = _join_pair_attributes(
        materialize(pairs.distinct()), shingle_sets.select("node", "shingles")
    )
    is_similar = similarity.holds_for(F.col("a.shingles"), F.col("b.shingles"))
    return joined.filter(is_similar).select("node", "other")


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``attributes`` to each pair, as struct ``a`` for ``node`` and ``b`` for ``other``.

    The two sides differ only in their aliases, so Spark reuses one shuffle of ``attributes``.
    """
    attribute_struct = F.struct(*attributes.drop("node").columns)
    for join_key, alias in (("node", "a"), ("other", "b")):
        side = attributes.select(
            F.col("node").alias("end"), attribute_struct.alias(alias)
        )
        pairs = pairs.join(side, F.col(join_key) == F.col("end")).drop("end")
    return pairs
