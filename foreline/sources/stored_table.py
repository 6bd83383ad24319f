"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, and an append can fail partway through. Here every
change is written to a new directory, and a small manifest, written last, lists the directories that
make up the table. A failed job leaves the table unchanged, readers are isolated from writes, and no
data is ever deleted. Only a file system is required, with no metastore or table-format plugin.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from foreline.errors import ConcurrentWrite
from foreline.sources import files, published, schemas
from foreline.sources.literals import create_local_dataframe

CommitMetadata = Mapping[str, Any]

_MANIFESTS_DIR = "manifests"

# Compaction thresholds: a tiny directory is always eligible, and a full one never is.
_TINY_BYTES, _FULL_BYTES = 2**14, 2**30


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: the directory of each named part, plus commit metadata in ``notes``."""

    version: int = 0
    schema: str = ""
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A table at ``path`` with a declared schema. Columns are resolved by name on write.

    Small appends are compacted once ``compact_after`` of a similar size have accumulated.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, compact_after: int = 8
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._compact_after = compact_after

    def manifest(self) -> Manifest:
        """Return the latest manifest, which has version 0 if the table does not exist yet."""
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == 0:
            return Manifest()
        return Manifest(
            **json.loads(files.read_text(self.spark, self._manifest_path(version)))
        )

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.manifest().version > 0

    def read(self, part_names: Iterable[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally restricted to ``part_names``."""
        part_dirs = self.manifest().parts
        selected = part_dirs if part_names is None else part_names
        return self.scan(part_dirs[name] for name in selected if name in part_dirs)

    def scan(self, data_dirs: Iterable[str]) -> DataFrame:
        """Read the given data directories from a manifest."""
        # Attached paths have a URI scheme. Managed paths are relative so the table can be moved.
        paths = [
            data_dir if ":" in data_dir else f"{self.path}/{data_dir}"
            for data_dir in data_dirs
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit({})

    def attach(self, path: str) -> None:
        """Register existing Parquet data with the table without copying it. This is idempotent."""
        location = files.qualify_path(self.spark, path)
        metadata_key = f"attached {location}"
        if metadata_key not in self.manifest().notes:
            self._commit({location: location}, notes={metadata_key: True})

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Append ``df`` and return the new rows as read back from storage."""
        self.compact(self._compact_after)
        data_dir = self._write(df)
        self._commit({data_dir: data_dir}, notes=notes)
        return self.scan([data_dir])

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table by applying ``transform``. Concurrent appends are preserved."""
        superseded = self.manifest().parts
        data_dir = self._write(transform(self.scan(superseded.values())))
        self._commit({data_dir: data_dir}, superseded)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.rewrite(lambda _: df)

    def compact(self, min_parts: int = 2) -> None:
        """Compact the newest directories if at least ``min_parts`` of them are small.

        Unless it is tiny, a directory is included only if the newer ones total at least half its
        size. This limits write amplification: each row is rewritten only a few times, and a small
        change never rewrites a large table.
        """
        parts = self.manifest().parts
        candidates, total_bytes = {}, 0
        for name, data_dir in reversed(
            parts.items() if len(parts) >= min_parts else ()
        ):
            size = (
                _FULL_BYTES
                if ":" in data_dir
                else files.size(self.spark, f"{self.path}/{data_dir}")
            )
            if size >= _FULL_BYTES or (
                candidates and size > max(2 * total_bytes, _TINY_BYTES)
            ):
                break
            candidates[name], total_bytes = data_dir, total_bytes + size
        if len(candidates) >= min_parts:
            compacted_dir = self._write(self._merged(self.scan(candidates.values())))
            # If a concurrent job replaced these directories first, the table is still valid.
            with suppress(ConcurrentWrite):
                self._commit({compacted_dir: compacted_dir}, candidates)

    def publish(self) -> None:
        """Register a SQL view named after the directory, refreshed on this session's commits."""
        published.publish(
            self.spark, self._name(), self.read(), origin=self._location()
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories. Delete them only while no job is running."""
        return self._unused_in(self.path)

    def replace_parts(
        self,
        df: DataFrame,
        part_col: Column,
        names: Sequence[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the parts in ``names`` in one job. ``part_col`` gives each row's part name."""
        superseded = {
            name: path for name, path in self.manifest().parts.items() if name in names
        }
        data_dir = uuid4().hex
        # Partition by index, because part names can contain arbitrary characters.
        indexed_df = df.select(
            *self._columns(), F.array_position(F.lit(names), part_col).alias("part")
        )
        indexed_df.write.partitionBy("part").parquet(f"{self.path}/{data_dir}")
        written = set(files.list_dir(self.spark, f"{self.path}/{data_dir}"))
        subdirs = {name: f"part={index}" for index, name in enumerate(names, start=1)}
        added = {
            name: f"{data_dir}/{subdir}"
            for name, subdir in subdirs.items()
            if subdir in written
        }
        self._commit(added, superseded, notes)

    def _name(self) -> str:
        return self.path.rpartition("/")[2]

    def _location(self) -> str:
        return files.qualify_path(self.spark, self.path)

    def _unused_in(self, parent: str) -> list[str]:
        referenced = {
            data_dir.split("/")[0] for data_dir in self.manifest().parts.values()
        }
        names = set(files.list_dir(self.spark, parent)) - referenced - {_MANIFESTS_DIR}
        return [f"{parent}/{name}" for name in sorted(names)]

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/{_MANIFESTS_DIR}/{version:012d}.json"

    def _columns(self) -> list[Column]:
        return [F.col(column.name).cast(column.dataType) for column in self.schema]

    def _write(self, df: DataFrame) -> str:
        data_dir = uuid4().hex
        df.select(*self._columns()).write.parquet(f"{self.path}/{data_dir}")
        return data_dir

    def _commit(
        self,
        added: Mapping[str, str],
        superseded: Mapping[str, str] | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Commit the next manifest, retrying on top of any non-conflicting concurrent commits."""
        superseded = superseded or {}
        while True:
            current = self.manifest()
            if not superseded.items() <= current.parts.items():
                raise ConcurrentWrite(
                    f"Another job replaced the same rows of {self.path}"
                )
            retained = {
                name: path
                for name, path in current.parts.items()
                if name not in superseded
            }
            updated = Manifest(
                current.version + 1,
                self.schema.simpleString(),
                {**retained, **added},
                {**current.notes, **(notes or {})},
            )
            manifest_path = self._manifest_path(updated.version)
            if files.create_text(
                self.spark, manifest_path, json.dumps(asdict(updated), indent=1)
            ):
                break
        if published.get_view_origin(self.spark, self._name()) == self._location():
            self.publish()


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, for frequent small upserts by a single writer.

    An upsert writes only the changed rows, without reading existing ones. A read returns the latest
    row per key, except that ``counters`` are summed and ``maxima`` take their maximum over all upserts.
    """

    _REVISION = "revision"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        counters: Sequence[str] = (),
        maxima: Sequence[str] = (),
        compact_after: int = 8,
    ) -> None:
        storage_schema = StructType(
            [*schema, StructField(self._REVISION, schemas.BIGINT)]
        )
        super().__init__(spark, path, storage_schema, compact_after)
        self._keys = list(keys)
        self._totals = dict.fromkeys(counters, F.sum) | dict.fromkeys(maxima, F.max)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        data_dirs = self.manifest().parts.values()
        df = self.scan(data_dirs)
        return (self._merged(df) if len(data_dirs) > 1 else df).select(
            *self.schema.names[:-1]
        )

    def upsert(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        self.append(
            df.withColumn(self._REVISION, F.lit(self.manifest().version)), notes
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        value_struct = F.struct(*df.drop(*self._keys, *self._totals).columns)
        merged_df = df.groupBy(*self._keys).agg(
            F.max_by(value_struct, self._REVISION).alias("newest"),
            *(agg_func(name).alias(name) for name, agg_func in self._totals.items()),
        )
        return merged_df.select(*self._keys, *self._totals, "newest.*")
