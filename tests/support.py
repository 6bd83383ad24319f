"""Helpers for building test data and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from foreline.sources import files
from foreline.sources.literals import create_local_dataframe
from foreline.sources.schemas import DOUBLE, INT, SOURCE_TABLES, TEXT, schema_of


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def month(t: int, day: int = 1) -> date:
    """Return a date in the month ``t`` months after January 2020."""
    return date(2020 + t // 12, t % 12 + 1, day)


def make_timestamp(hour: int, minute: int = 0, second: float = 0) -> datetime:
    """Build a timestamp on a fixed test date."""
    return datetime(2024, 3, 10, hour, minute, int(second), round(second % 1 * 1e6))


def run_row(run_id: str, hour: int = 9, **overrides: Any) -> dict[str, Any]:
    """Build a log row for a completed run of model ``m``, with optional column overrides."""
    defaults = {
        "forecast_run_id": run_id,
        "model_name": "m",
        "run_timestamp": make_timestamp(hour),
        "data_as_of_month": month(0),
        "forecast_name": "forecast_output",
        "status": "completed",
        "start_timestamp": make_timestamp(0),
    }
    return defaults | overrides


def prediction_row(
    run_id: str, series: str = "a", t: int = 1, **overrides: Any
) -> dict[str, Any]:
    """Build a prediction row for model ``m`` and month ``t``, with optional column overrides."""
    defaults = {
        "forecast_id": f"{run_id}-{series}-{t}",
        "forecast_run_id": run_id,
        "model_name": "m",
        "series": series,
        "forecast_date": month(t),
        "horizon_periods": 1,
    }
    return defaults | overrides


def make_clinic_rows(
    clinic: str | None, visit_counts: Iterable[int | None], first: int = 0
) -> list[dict]:
    """Build one report row per month for a clinic, starting at month ``first``."""
    reports = enumerate(visit_counts, first)
    return [
        {"clinic": clinic, "report_month": month(t), "visit_count": n}
        for t, n in reports
    ]


def make_source_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with a source table's schema. Omitted columns are null."""
    return create_local_dataframe(spark, rows, SOURCE_TABLES[table])


def make_series_df(
    spark: SparkSession, series: Mapping[str, Mapping[int, float]]
) -> DataFrame:
    """Create a DataFrame of regular time series from ``{name: {period_index: value}}``."""
    rows = (
        {"series": name, "t": t, "value": float(value)}
        for name, points in series.items()
        for t, value in points.items()
    )
    return create_local_dataframe(
        spark, rows, schema_of(series=TEXT, t=INT, value=DOUBLE)
    )


@contextmanager
def stop_at(table: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a commit to ``table``, and expect the block to raise."""
    create_text = files.create_text

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> bool:
        if f"/{table}/manifests/" not in path:
            return create_text(spark, path, text)
        if after_commit:
            create_text(spark, path, text)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(files, "create_text", create_text_or_fail)
        yield


def executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan, omitting AQE's initial plans."""
    df.collect()
    lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is None or depth < skip_depth:
            skip_depth = depth if "== Initial Plan ==" in line else None
            lines.append(line)
    return "\n".join(lines)


@contextmanager
def no_jobs(spark: SparkSession) -> Iterator[None]:
    """Fail if the block starts a Spark job."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert not sc.statusTracker().getJobIdsForGroup(job_group_id)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def add_parquet_file(
    data_dir: Path, table: str, rows: Iterable[Mapping[str, Any]] | pa.Table
) -> None:
    """Atomically add a Parquet file to a source table. Omitted columns are null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_TABLES[table]))
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Stage as a dotfile, which Spark ignores, so a running stream never reads a partial file.
    pq.write_table(rows, table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid4().hex}.parquet")


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in ``data_dir`` and return column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def _sort_key(row: Sequence[Any]) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(v), round(v, 5) if v == v else 0)
        for v in row
        if isinstance(v, float)
    ]
    return non_floats, [value is None for value in row], floats


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual_rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(map(_values_match, left, right)), (
            left,
            right,
        )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns and rows as the reference SQL result."""
    columns, rows = run_sql(sql, data_dir)
    assert rows, "a statement without rows proves nothing"
    assert df.columns == columns
    assert_same_rows(df, rows)
