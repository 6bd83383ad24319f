"""Corpus preprocessing pipeline: language ID, near-deduplication, source mixing, BPE encoding.

Each stage takes ``(spark, docs, sf_dir)``, processes all of ``docs`` and no other data, and returns
an empty result for empty input. Every stage except the last preserves its input columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreline.llm.bpe import with_round_trip
from foreline.llm.columns import sanitize_text
from foreline.llm.language import filter_by_language_score, train_language_filters
from foreline.llm.mixing import mix
from foreline.llm.near_duplicates import drop_near_duplicates
from foreline.llm.queries import STANDARD_MIX, documents
from foreline.llm.shingles import ShingleSimilarity
from foreline.llm.vocabulary import load_vocabulary
from foreline.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a language learned from the labelled documents.

    Drops texts that are null, contain no letters or match no known language. Unlabelled documents
    can still pass the filter.
    """
    return filter_by_language_score(docs, train_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all texts without words."""
    return drop_near_duplicates(docs, ShingleSimilarity(words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard mix; each appears zero, one or two times."""
    return mix(docs, STANDARD_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null text produces no tokens.

    ``round_trips`` indicates whether decoding the ids reproduces the text.
    """
    encoded_df = with_round_trip(docs, load_vocabulary())
    n_tokens = F.size("token_ids").cast("long")
    round_trips = F.col("decoded") == sanitize_text()
    result_df = encoded_df.withColumns(
        {"n_tokens": n_tokens, "round_trips": round_trips}
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each to Parquet on shared storage."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
