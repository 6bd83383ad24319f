"""User-maintained project definition files, shared across jobs.

=========================== ====================================================================
``sources.json``            a mapping of table names to Parquet locations
``registry.csv``            the registry, which ``build`` loads
``views/<name>.sql``        a Spark SQL query over tables and other views
``checks/<relation>.json``  a list of checks; see ``operators.checks.declared``
=========================== ====================================================================

All files are optional and are read on demand.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foreline.errors import ConfigurationError
from foreline.sources import files
from foreline.sources.catalog import SqlView
from foreline.sources.registry import read_registry_csv

SOURCES_FILE = "sources.json"
REGISTRY_FILE = "registry.csv"


@dataclass(frozen=True)
class ProjectDefinitions:
    """The definition files in a project's ``folder``."""

    spark: SparkSession
    folder: str

    def save(self, name: str, text: str) -> None:
        """Create a definition file, raising if it exists so that user edits are preserved."""
        path = f"{self.folder}/{name}"
        if files.exists(self.spark, path) or not files.create_text(
            self.spark, path, text
        ):
            raise ConfigurationError(f"{path} exists already")

    def locations(self) -> dict[str, str]:
        """Return the paths of source tables stored outside the data directory."""
        return self._json(SOURCES_FILE) if self._has(SOURCES_FILE) else {}

    def registry(self) -> DataFrame | None:
        """Read the registry CSV, or return None if it does not exist."""
        path = f"{self.folder}/{REGISTRY_FILE}"
        return read_registry_csv(self.spark, path) if self._has(REGISTRY_FILE) else None

    def views(self) -> dict[str, SqlView]:
        """Return the saved views by name. They may reference each other in any order."""
        return {
            name: SqlView(self._text(path))
            for name, path in self._in("views", ".sql").items()
        }

    def checks(self) -> dict[str, Any]:
        """Return the raw check definitions for each relation."""
        return {
            name: self._json(path) for name, path in self._in("checks", ".json").items()
        }

    def _has(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}")

    def _in(self, subdir: str, suffix: str) -> dict[str, str]:
        names = sorted(files.list_dir(self.spark, f"{self.folder}/{subdir}"))
        return {
            n.removesuffix(suffix).lower(): f"{subdir}/{n}"
            for n in names
            if n.endswith(suffix)
        }

    def _text(self, name: str) -> str:
        return files.read_text(self.spark, f"{self.folder}/{name}")

    def _json(self, name: str) -> Any:
        try:
            return json.loads(self._text(name))
        except ValueError as error:
            raise ConfigurationError(
                f"{self.folder}/{name} is not JSON: {error}"
            ) from error
