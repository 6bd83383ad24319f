"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and scans its full source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreline.llm import bpe, language, mixing, vector_search
from foreline.llm.batches import repartition_for_parallelism
from foreline.llm.class_model import score_texts, train_class_model
from foreline.llm.columns import assign_fold
from foreline.llm.near_duplicates import near_duplicate_groups
from foreline.llm.sharding import ShardTree, with_shards
from foreline.llm.shingles import ShingleSimilarity
from foreline.llm.token_counts import length_histogram
from foreline.llm.vocabulary import load_vocabulary
from foreline.sources.catalog import Catalog
from foreline.sources.scratch import materialize

CONTEXT_LIMITS = tuple(2**power for power in range(7, 18))
NUM_SHARDS = 8
STANDARD_MIX = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus with enough partitions to use all cores."""
    return repartition_for_parallelism(Catalog(spark, data_dir).source("documents"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document token-length histogram and the tokens retained at each context limit."""
    token_count = bpe.token_count(load_vocabulary())
    return length_histogram(documents(spark, data_dir), token_count, CONTEXT_LIMITS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the corpus and holding out the rest."""
    docs = documents(spark, data_dir).withColumn(
        "held_out", assign_fold("doc_id", 4).eqNullSafe(2)
    )
    filters = language.train_language_filters(docs.filter("not held_out"))
    return language.with_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for eight shards, including each document's shard if a ninth is added."""
    content = F.coalesce("text", F.lit(""))
    docs = Catalog(spark, data_dir).source("documents")
    manifest = docs.select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scale_out_shard = (
        ShardTree.regular(NUM_SHARDS + 1).place("doc_id")["shard"].alias("grown_shard")
    )
    sharded_df = with_shards(materialize(manifest), ShardTree.regular(NUM_SHARDS))
    return sharded_df.select(
        *manifest.columns, "shard", "slot", scale_out_shard, "region", "rack"
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on 90% of the corpus."""
    docs = documents(spark, data_dir)
    held_out = assign_fold("doc_id", 10).eqNullSafe(0)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(model.bigrams.sum())).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return near_duplicate_groups(
        documents(spark, data_dir), ShingleSimilarity(words=2, threshold=0.8)
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT doc_id, unnest(list_distinct(
        list_transform(range(1, greatest(len(w), 2)), lambda i: concat_ws(' ', w[i], w[i + 1]))
    )) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHA-256 digests of each document's token IDs and decoded text."""
    token_ids = F.col("token_ids")
    return bpe.with_round_trip(documents(spark, data_dir), load_vocabulary()).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the standard mix."""
    mix_df = mixing.with_copy_counts(documents(spark, data_dir), STANDARD_MIX)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by integer inner product for every 50th embedding."""
    embeddings = Catalog(spark, data_dir).source("embeddings")
    vectors = embeddings.withColumn(
        "embedding", vector_search.quantize("embedding", 256)
    )
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return vector_search.search(vector_search.build_index(vectors), queries, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""
