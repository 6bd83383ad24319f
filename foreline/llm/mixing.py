"""Mix sources to target weights using hash-based sampling, without sorting any documents.

Every document gets a seeded hash. Each source is repeated for as many full epochs as fit in its
target, and the remainder is sampled from the documents below a hash threshold. The threshold is
found from histograms of word counts by hash bucket, refining only the boundary bucket on each pass.
Samples for different budgets are nested: with the same seed, a larger mix contains every smaller one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreline.llm.columns import pack, unpack, word_count
from foreline.operators.ordered import sum_before, with_running_aggregates
from foreline.sources.scratch import materialize

_SAMPLE_HASH_BITS = 60
# Number of threshold bits resolved by each histogram pass.
_BITS_PER_PASS = 12

_PLAN_COLUMNS = ("budget", "target", "epochs")


@dataclass(frozen=True)
class MixConfig:
    """Configures how much of each source to sample.

    ``weights`` is either a mapping by source, where omitted sources are excluded, or a sequence
    assigned round-robin to the sources in code point order, nulls last. The total target is
    ``budget`` times the corpus size, with each source capped at ``max_epochs`` times its own size.
    Any shortfall from a capped source is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs a weight, and none of its numbers may be negative"
            )


def with_copy_counts(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``docs`` must have ``doc_id``, ``text`` and ``source``; ``size`` defaults to the word count.
    Documents are never split, so a source misses its target by at most half a document, counting
    rows with the same id and text as one document. Null is treated as a regular source, and a
    source with no words has target 0 and contributes no rows.
    """
    planned = _with_sampling_plan(docs, config, [config.budget], size)
    single_budget = planned.withColumns(
        {"target": F.col("targets")[0], "copies": F.col("copies")[0]}
    )
    return unpack(single_budget, "size", "source_size", "target", "copies")


def with_copy_counts_per_budget(
    docs: DataFrame,
    config: MixConfig,
    budgets: Sequence[float],
    size: Column | None = None,
) -> DataFrame:
    """Like ``with_copy_counts``, but ``targets`` and ``copies`` are arrays over ``budgets``."""
    return unpack(
        _with_sampling_plan(docs, config, budgets, size),
        "size",
        "source_size",
        "targets",
        "copies",
    )


def mix(docs: DataFrame, config: MixConfig, size: Column | None = None) -> DataFrame:
    """Return each row of ``docs``, unchanged, repeated by its count from ``with_copy_counts``."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")[0].cast("int")))
    return unpack(
        _with_sampling_plan(docs, config, [config.budget], size).withColumn(
            "repeat", repeats
        )
    )


def _with_sampling_plan(
    docs: DataFrame, config: MixConfig, budgets: Sequence[float], size: Column | None
) -> DataFrame:
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )
    size = word_count() if size is None else F.zeroifnull(size).cast("long")
    hashed_docs = pack(docs, source=F.col("source"), size=size, draw=sample_hash)
    sizes = materialize(hashed_docs.select("source", "size", "draw"))
    plans = (
        _with_sampling_thresholds(sizes, _compute_targets(sizes, config, budgets))
        .groupBy("source", "source_size")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_PLAN_COLUMNS, "threshold"))).alias(
                "plans"
            )
        )
    )
    copies = F.transform(
        "plans", lambda p: p.epochs + (F.col("draw") < p.threshold).cast("long")
    )
    planned = _join_on_source(hashed_docs, materialize(plans))
    return planned.withColumns({"targets": F.col("plans.target"), "copies": copies})


def _compute_targets(
    sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Return ``source_size`` and ``target`` for each ``source`` and ``budget`` index.

    Uses water-filling: each target is ``min(cap, level * weight)``. For each source, assume that
    only the sources that saturate before it are capped. This gives a lower bound on the true level
    that is exact for some source, so the level is the maximum bound and no iteration is needed.
    """
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    weighted = materialize(
        _with_weights(totals.withColumn("all", F.lit(0)), config.weights)
    )
    total_size, total_weight = weighted.agg(F.sum("source_size"), F.sum(weight)).first()
    running_totals = with_running_aggregates(
        weighted.filter(weight > 0),
        ["all"],
        [cap / weight, "source"],
        given=sum_before(cap),
        full_weight=sum_before(weight),
    )
    allocated = F.col("given")
    uncapped_weight = F.lit(total_weight) - F.col("full_weight")
    levels = (
        F.max(F.try_divide(budget * (total_size or 0) - allocated, uncapped_weight))
        for budget in budgets
    )
    targets = F.array(
        *(
            F.least(cap, weight * (level or 0.0))
            for level in running_totals.agg(*levels).first()
        )
    )
    return weighted.select(
        "source", "source_size", F.posexplode(targets).alias("budget", "target")
    )


def _with_weights(totals: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return totals.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = with_running_aggregates(
        totals, ["all"], [F.asc_nulls_last("source")], rank=sum_before(F.lit(1))
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _with_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's full ``epochs`` and the hash below which a document gets an extra copy.

    Each pass finds the hash bucket where the cumulative word count reaches the remaining target
    (``owed``). A bucket with a single distinct hash resolves the threshold: it is included if that
    brings the total closer to the target.
    """
    remaining = F.col("owed")
    bucket_size = F.col("words")
    min_hash = F.col("least_draw")
    passthrough_columns = ("source", "source_size", *_PLAN_COLUMNS)
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    partial_epoch_size = F.col("target") - epochs * F.col("source_size")
    pending = targets.withColumns(
        {"epochs": epochs, "owed": partial_epoch_size, "boundary": F.lit(0)}
    )
    thresholds = pending.filter(remaining <= 0).select(
        *passthrough_columns, F.lit(0).alias("threshold")
    )
    candidates = sizes.filter("size > 0")
    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        bucket = F.shiftright("draw", shift)
        boundaries = materialize(
            _join_on_source(_histogram(candidates, bucket), pending)
            .withColumn("owed", remaining - F.col("words_before"))
            .filter(
                (F.col("parent") == F.col("boundary"))
                & (remaining > 0)
                & (remaining <= bucket_size)
            )
        )
        resolved = boundaries.filter("is_one_draw")
        thresholds = thresholds.union(
            resolved.select(
                *passthrough_columns,
                min_hash + (2 * remaining >= bucket_size).cast("long"),
            )
        )
        pending = boundaries.filter("not is_one_draw")
        if pending.isEmpty():
            break
        pending = pending.select(
            *passthrough_columns, remaining, F.col("bucket").alias("boundary")
        )
        joined = _join_on_source(
            candidates, materialize(pending.select("source", "boundary").distinct())
        )
        candidates = materialize(
            joined.filter(bucket == F.col("boundary")).drop("boundary")
        )
    return thresholds


def _histogram(sizes: DataFrame, bucket: Column) -> DataFrame:
    """Sum words by source and bucket, with an exclusive running total within each parent bucket."""
    parent_window = Window.partitionBy("source", "parent").orderBy("bucket")
    return (
        sizes.groupBy("source", bucket.alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("least_draw"),
            (F.min("draw") == F.max("draw")).alias("is_one_draw"),
        )
        .withColumn("parent", F.shiftright("bucket", _BITS_PER_PASS))
        .withColumn("words_before", F.sum("words").over(parent_window) - F.col("words"))
    )


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join on ``source`` with null-safe equality.

    Spark uses a broadcast join when there are few sources, and otherwise splits skewed partitions.
    """
    right = per_source.withColumnRenamed("source", "of_source")
    return df.join(right, F.col("source").eqNullSafe(F.col("of_source"))).drop(
        "of_source"
    )
