"""Tests for stored tables and the scratch directory."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from foreline import ConcurrentWrite, ConfigurationError
from foreline.sources import scratch
from foreline.sources.history import PredictionHistory
from foreline.sources.literals import create_local_dataframe
from foreline.sources.schemas import BIGINT, TEXT, schema_of
from foreline.sources.stored_table import KeyedTable, StoredTable
from tests.support import assert_same_rows, make_source_df, prediction_row

SCHEMA = schema_of(key=TEXT, amount=BIGINT)


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        return create_local_dataframe(
            spark, ({"key": k, "amount": n} for k, n in pairs), SCHEMA
        ).coalesce(1)

    return make_df


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA)


def test_create_initializes_empty_table_and_preserves_existing_rows(table, rows):
    assert not table.exists()
    table.create()
    assert table.exists() and table.read().schema == SCHEMA and table.read().isEmpty()
    table.append(rows(("a", 1)).select("amount", "key"))
    table.create()
    assert table.read().collect() == [("a", 1)]


@pytest.mark.parametrize("change", [StoredTable.append, StoredTable.replace])
def test_failed_write_leaves_table_unchanged(table, rows, change):
    table.append(rows(("a", 1)))
    failing_df = rows(("b", 2)).union(
        table.read().withColumn("key", F.raise_error("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        change(table, failing_df)
    assert table.read().collect() == [("a", 1)]


def test_reader_keeps_snapshot_after_replace(table, rows):
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    assert (snapshot_df.collect(), table.read().collect()) == ([("a", 1)], [("b", 2)])


def test_rewrite_preserves_concurrently_appended_rows(table, rows):
    def double_amounts_with_concurrent_append(current_df):
        table.append(rows(("late", 5)))
        return current_df.withColumn("amount", F.col("amount") * 2)

    table.append(rows(("a", 1)))
    table.rewrite(double_amounts_with_concurrent_append)
    assert_same_rows(table.read(), [("a", 2), ("late", 5)])


def test_rewrite_fails_on_concurrent_replace(table, rows):
    def simulate_concurrent_replace(current_df):
        table.replace(rows(("winner", 2)))
        return current_df

    table.append(rows(("a", 1)))
    with pytest.raises(ConcurrentWrite):
        table.rewrite(simulate_concurrent_replace)
    assert table.read().collect() == [("winner", 2)]


def test_concurrent_appends_all_commit(table, rows):
    with ThreadPoolExecutor() as pool:
        list(pool.map(table.append, [rows(("a", n)) for n in range(6)]))
    assert_same_rows(table.read(), [("a", n) for n in range(6)])


def test_partitions_with_arbitrary_names_are_replaced_independently(table, rows):
    special_name = "../É: *?"
    partition_col = F.col("key")
    table.replace_parts(
        rows(("a", 1), (special_name, 2), ("c", 3)),
        partition_col,
        ["a", special_name, "c"],
    )
    table.replace_parts(rows(("a", 9)), partition_col, ["c", "a"])
    assert_same_rows(table.read(), [("a", 9), (special_name, 2)])
    assert table.read([special_name]).collect() == [(special_name, 2)]
    assert len(table.read([special_name]).inputFiles()) == 1


def test_attach_is_idempotent_and_preserves_source_files(spark, tmp_path, table, rows):
    external_path = str(tmp_path / "earlier")
    rows(("old", 1)).write.parquet(external_path)
    table.attach(external_path)
    table.rewrite(lambda df: df.withColumn("amount", F.lit(2)))
    table.attach(external_path)
    assert table.read().collect() == [("old", 2)]
    assert spark.read.parquet(external_path).collect() == [("old", 1)]


def test_copied_table_is_self_contained(spark, tmp_path, table, rows):
    table.append(rows(("a", 1)))
    backup_df = StoredTable(
        spark, str(shutil.copytree(table.path, tmp_path / "backup")), SCHEMA
    ).read()
    assert backup_df.collect() == [("a", 1)]
    assert all("/backup/" in path for path in backup_df.inputFiles())


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(table, rows):
    appended_files = [table.append(rows(("a", 1))).inputFiles()[0] for _ in range(2)]
    assert table.unused_folders() == []
    table.compact()

    assert (
        table.read().collect() == [("a", 1)] * 2 and len(table.read().inputFiles()) == 1
    )
    unused_folders = table.unused_folders()
    assert all(
        folder in path
        for folder, path in zip(unused_folders, sorted(appended_files), strict=True)
    )


def test_auto_compaction_merges_small_appends_and_skips_large_ones(spark, table, rows):
    large_df = spark.range(50_000).selectExpr("md5(string(id)) AS key", "-1L AS amount")
    large_files = set(table.append(large_df).inputFiles())
    for i in range(100):
        table.append(rows(("a", i)))

    assert_same_rows(table.read().filter("amount >= 0"), [("a", n) for n in range(100)])
    assert len(table.manifest().parts) < 16 and large_files < set(
        table.read().inputFiles()
    )


def test_prediction_compaction_preserves_run_summary(spark, tmp_path):
    history = PredictionHistory(spark, str(tmp_path / "history"))
    for i in range(10):
        history.append(
            make_source_df(spark, "forecast_output", [prediction_row(str(i % 4))])
        )

    row_counts_df = history.outline().groupBy("forecast_run_id").sum("count")
    assert dict(row_counts_df.collect()) == {"0": 3, "1": 3, "2": 2, "3": 2}
    selected_df = history.of_runs(lambda _: spark.sql("SELECT '1' AS forecast_run_id"))
    assert selected_df.count() == 3 and len(history.manifest().parts) == 3
    assert len(history.unused_folders()) == 2 * 8


def test_upserts_keep_latest_row_per_key_across_compactions(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["key"], compact_after=2)
    expected = {}
    for updates in (
        {"a": 1, None: 2, "b": 3},
        {"a": None},
        {None: 5},
        {},
        {"c": 6, "a": 0},
    ):
        table.upsert(rows(*updates.items()))
        expected |= updates
        assert_same_rows(table.read(), expected.items())
    assert len(table.manifest().parts) <= 2 < len(table.unused_folders())


def test_counters_accumulate_across_compactions(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path / "keyed"), SCHEMA, ["key"], ["amount"], compact_after=2
    )
    for increments in ({"a": 1, None: 2}, {"a": 10}, {None: 20}, {"a": 100}):
        table.upsert(rows(*increments.items()))
    assert_same_rows(table.read(), [("a", 111), (None, 22)])


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    (path,) = scratch.materialize(rows(("a", 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
