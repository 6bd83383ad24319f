"""Tests that a corpus is repartitioned only to use idle cores, without affecting results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from foreline.llm import batches, queries
from foreline.session import run_in_parallel
from foreline.sources.scratch import materialize
from tests.support import assert_same_rows, sample_data_dir

FULL_TEXT_QUERIES = (
    queries.token_length_histogram,
    queries.document_languages,
    queries.class_model_scores,
    queries.near_duplicate_components,
    queries.bpe_round_trip,
    queries.source_mix,
)


def write_documents(spark, files):
    """Materialize a table of synthetic documents."""
    ids_df = spark.range(2000, numPartitions=files).toDF("doc_id")
    return materialize(
        ids_df.withColumn("text", F.sha2(F.col("doc_id").cast("string"), 512))
    )


@pytest.fixture
def cores(spark, monkeypatch):
    monkeypatch.setattr(batches, "_LEAST_TASK_BYTES", 100)
    return spark.sparkContext.defaultParallelism


def test_repartitions_single_file_across_all_cores(spark, cores):
    docs_df = write_documents(spark, files=1)
    rows = (
        batches.repartition_for_parallelism(docs_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in rows}) == cores
    assert sorted(row[:2] for row in rows) == sorted(docs_df.collect())


def test_skips_repartition_when_parallelism_is_sufficient(spark, configure, cores):
    many_files_df = write_documents(spark, files=cores)
    many_splits_df = write_documents(spark, files=1)
    assert batches.repartition_for_parallelism(many_files_df) is many_files_df
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    assert batches.repartition_for_parallelism(many_splits_df) is many_splits_df


def test_skips_repartition_for_small_table(spark):
    docs_df = write_documents(spark, files=1)
    assert batches.repartition_for_parallelism(docs_df) is docs_df


def test_repartitioning_preserves_query_results(spark, monkeypatch):
    sample_dir = sample_data_dir("sf0.001")

    def run_queries():
        return run_in_parallel(
            spark, lambda query: query(spark, sample_dir).collect(), FULL_TEXT_QUERIES
        )

    single_partition_results = run_queries()
    monkeypatch.setattr(batches, "_LEAST_TASK_BYTES", 100)
    for query, rows in run_queries().items():
        assert_same_rows(rows, single_partition_results[query])
