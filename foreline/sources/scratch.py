"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foreline.errors import ConfigurationError
from foreline.session import Item, run_in_parallel
from foreline.sources import files

_SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may only be left unset in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file://{tempfile.gettempdir()}"
    raise ConfigurationError(
        f"Set {_SHARED_DIR_SETTING} to a folder that all executors share"
    )


@cache
def _get_session_dir(spark: SparkSession, parent: str) -> str:
    return files.create_app_temp_dir(spark, parent)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid for the lifetime of the application."""
    return f"{_get_session_dir(spark, get_shared_dir(spark))}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, directory: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read them back, so they are computed once.

    Besides truncating lineage, this gives the computed side of a join accurate size statistics.
    Spark can only estimate the size of an aggregate, but knows the size of a table: a small one is
    broadcast, which avoids shuffling the other side, and a large one gets a shuffle join whose
    skewed partitions Spark can split.

    The files last until the application exits, unless written to a shorter-lived ``directory``.
    """
    spark = rows.sparkSession
    path = (
        f"{directory}/rows-{uuid4().hex}"
        if directory
        else new_scratch_path(spark, "rows")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_each(
    spark: SparkSession, build_df: Callable[[Item], DataFrame], items: Iterable[Item]
) -> DataFrame:
    """Materialize the DataFrames of one or more ``items`` in parallel and read them as one table.

    Each item runs as separate Spark jobs. In a union, the items would share the cluster's
    parallelism, and Spark might even assign all of their aggregations to the same task.
    """
    paths = {item: new_scratch_path(spark, "rows") for item in items}

    def write_item(item: Item) -> StructType:
        df = build_df(item)
        df.write.parquet(paths[item])
        return df.schema

    schema, *_ = run_in_parallel(spark, write_item, paths).values()
    return spark.read.schema(schema).parquet(*paths.values())
