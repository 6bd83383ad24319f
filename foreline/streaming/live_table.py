"""Shared utilities for the streaming jobs: file sources and fault-tolerant sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from foreline.errors import ConfigurationError
from foreline.session import defaults_for, fits_broadcast
from foreline.sources import files
from foreline.sources.stored_table import KeyedTable, CommitMetadata, StoredTable

# State grows with the history, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LAST_BATCH_KEY = "last_batch"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = 16 * 2**30,
) -> DataFrame:
    """Stream Parquet files from a directory, processing any backlog in size-limited batches."""
    if files.is_file(spark, path):
        # Spark can stream a single file only if its path is a glob pattern.
        parent_dir, _, filename = files.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{filename}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # By default, Spark skips late files that are over a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and the stored table it maintains.

    The checkpoint (offsets and state) is stored next to the table, so a job recreated with the
    same path resumes where the previous one stopped.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Update the table every ``trigger_interval`` until the returned query is stopped."""
        return self._start(processingTime=trigger_interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        # A query copies the session config on start, so the config can be restored immediately.
        with defaults_for(self.spark, _STATE_DEFAULTS):
            return self.writer.trigger(**trigger).start()


def create_checkpointed_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``path``."""
    return df.writeStream.option("checkpointLocation", f"{path}/checkpoint")


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether ``table`` has committed a batch. Spark may replay the last one on restart."""
    last_batch_id = table.manifest().notes.get(_LAST_BATCH_KEY, -1)
    if last_batch_id > batch_id:
        raise ConfigurationError(
            "The table is ahead of the stream's checkpoint; use a new path"
        )
    return last_batch_id == batch_id


def batch_metadata(batch_id: int) -> CommitMetadata:
    """Return the metadata to commit atomically with a batch's rows."""
    return {_LAST_BATCH_KEY: batch_id}


def write_changes(
    aggregate_df: DataFrame,
    path: str,
    table: StoredTable,
    write: Callable[[DataFrame, CommitMetadata], object],
) -> LiveTable:
    """Commit each micro-batch's updated groups to ``table`` exactly once, using ``write``."""

    def process_batch(changed_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            # Force evaluation: Spark saves a batch's state only when its rows are computed.
            changed_df.write.format("noop").mode("append").save()
        else:
            write(changed_df, batch_metadata(batch_id))

    writer = (
        create_checkpointed_writer(aggregate_df, path)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    return LiveTable(aggregate_df.sparkSession, writer, table.read)


def upsert_aggregate(
    aggregate_df: DataFrame, path: str, keys: Sequence[str]
) -> LiveTable:
    """Materialize a streaming aggregation in a stored table by upserting the updated groups."""
    table = KeyedTable(
        aggregate_df.sparkSession, f"{path}/table", aggregate_df.schema, keys
    )
    return write_changes(aggregate_df, path, table, table.upsert)


def join_fixed(
    stream: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    num_salts: int = 32,
) -> DataFrame:
    """Perform a stream-static join, using broadcasting or salting to avoid skew from hot keys.

    Spark does not optimize skewed joins in a stateful stream, so a table too large to broadcast is
    replicated ``num_salts`` times and each stream row is assigned a salt. The salt hash includes the
    input partition ID, which spreads even identical rows and is stable across task retries.
    """
    if fits_broadcast(table):
        return stream.join(F.broadcast(table), list(keys), how)
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *stream.columns), F.lit(num_salts)
    ).cast("int")
    salted_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return (
        stream.withColumn("_salt", salt)
        .join(salted_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def flag_new_groups(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Group a stream by ``keys`` and set ``is_new`` on groups first seen in this micro-batch.

    ``dropDuplicates`` would find the same groups but shuffles every duplicate to one task, whereas
    an aggregation combines them map-side first. In a stream, ``current_timestamp`` is the batch
    timestamp, which stays the same when the batch is replayed.
    """
    is_new = (F.min("_batch") == F.max("_batch")).alias("is_new")
    timestamped_df = df.withColumn("_batch", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(is_new)


def maintain_distinct_count(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    value: Column,
    count_col: str,
    *agg_exprs: Column,
) -> LiveTable:
    """Maintain an exact distinct count of non-null ``value`` per group, along with ``agg_exprs``.

    Streams do not support exact distinct counts. One stateful aggregation keeps a small entry per
    group and value, which spreads a large group over all partitions, and another computes
    ``agg_exprs`` per group. Each batch increments the stored ``count_col`` by its number of new values.
    """
    entries_df = flag_new_groups(df, [*keys, value.alias("_item")])
    if agg_exprs:
        entries_df = entries_df.unionByName(
            df.groupBy(*keys).agg(*agg_exprs), allowMissingColumns=True
        )
    agg_cols = entries_df.drop(*keys, "_item", "is_new").columns

    def aggregate_changes(changed_df: DataFrame) -> DataFrame:
        return changed_df.groupBy(*keys).agg(
            F.count_if(F.col("is_new") & F.isnotnull("_item")).alias(count_col),
            *(F.max(agg_col).alias(agg_col) for agg_col in agg_cols),
        )

    table = KeyedTable(
        df.sparkSession,
        f"{path}/table",
        aggregate_changes(entries_df).schema,
        keys,
        [count_col],
    )
    return write_changes(
        entries_df,
        path,
        table,
        lambda changed_df, metadata: table.upsert(
            aggregate_changes(changed_df), metadata
        ),
    )
