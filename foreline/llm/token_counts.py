"""Exact token statistics from a histogram of encoded lengths.

The corpus is encoded once and only one count per distinct length is shuffled. Suffix sums over the
histogram then give totals, quantiles and the tokens retained at any context limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.operators.ordered import sum_before, with_running_aggregates
from foreline.sources.literals import create_local_dataframe
from foreline.sources.schemas import BIGINT, schema_of
from foreline.sources.scratch import materialize


def length_histogram(
    docs: DataFrame, length: Column, limits: Sequence[int] = ()
) -> DataFrame:
    """Build a histogram with one row per observed ``length`` or context limit in ``limits``.

    ============================================ =================================================
    ``n_tokens``, ``documents``                  the length and the number of rows of that length
    ``longer_documents``, ``longer_tokens``      the number of longer rows and their total tokens
    ``share_fitting``                            the fraction of rows at or below this length
    ``truncated_tokens``                         tokens retained after truncating to this length
    ``total_documents``, ``total_tokens``        totals for the whole corpus
    ============================================ =================================================

    Duplicate rows are counted separately, and null lengths are treated as 0. Empty input returns
    only the rows for ``limits``, with zero counts and a null ``share_fitting``.
    """
    n_tokens = F.col("n_tokens")
    documents = F.col("documents")
    limits_df = create_local_dataframe(
        docs.sparkSession,
        ({"n_tokens": limit, "documents": 0} for limit in limits),
        schema_of(n_tokens=BIGINT, documents=BIGINT),
    )
    lengths = limits_df.union(docs.select(F.zeroifnull(length).cast("long"), F.lit(1)))
    counts = materialize(
        lengths.groupBy(n_tokens).agg(F.sum(documents).alias("documents"))
    )
    totals = counts.agg(F.sum(documents), F.sum(n_tokens * documents)).first()
    total_documents, total_tokens = (F.lit(total or 0).cast("long") for total in totals)
    cumulative_df = with_running_aggregates(
        counts.withColumn("all", F.lit(0)),
        ["all"],
        [n_tokens.desc()],
        longer_documents=sum_before(documents),
        longer_tokens=sum_before(n_tokens * documents),
    )
    longer_documents = F.col("longer_documents")
    longer_tokens = F.col("longer_tokens")
    return cumulative_df.select(
        n_tokens,
        documents,
        longer_documents,
        longer_tokens,
        F.try_divide(total_documents - longer_documents, total_documents).alias(
            "share_fitting"
        ),
        (total_tokens - longer_tokens + n_tokens * longer_documents).alias(
            "truncated_tokens"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return ``(share, n_tokens)``: the smallest length covering each fraction of the documents."""
    decimal_probabilities = (
        F.lit(Decimal(str(p))).cast("decimal(13, 12)") for p in probabilities
    )
    total = F.col("total_documents")
    return (
        histogram.filter("documents > 0")
        .withColumn("share", F.explode(F.array(*decimal_probabilities)))
        .filter(total - F.col("longer_documents") >= F.col("share") * total)
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, truncated_documents, truncated_tokens)`` for each limit.

    The limits do not have to be the ones the histogram was built with.
    """
    limit = F.col("context_limit")
    n_tokens = F.col("n_tokens")
    documents = F.col("documents")

    def sum_above_limit(suffix_sum: Column) -> Column:
        return F.zeroifnull(F.max(F.when(n_tokens > limit, suffix_sum)))

    long_doc_count = sum_above_limit(F.col("longer_documents") + documents)
    long_doc_tokens = sum_above_limit(F.col("longer_tokens") + n_tokens * documents)
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            long_doc_count.alias("truncated_documents"),
            (F.max("total_tokens") - long_doc_tokens + limit * long_doc_count).alias(
                "truncated_tokens"
            ),
        )
    )
