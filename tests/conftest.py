"""Fixtures shared by all tests."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

import pytest

from foreline import Model, Project, build_session
from foreline.operators.ordered import HOT_KEY_ROWS_SETTING
from tests import messy_tables
from tests.support import add_parquet_file, make_clinic_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, which are faster with only the JVM's C1 compiler enabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def all_at_once(request, outcomes, query):
    """Check all of a test's selected queries concurrently, reporting each case separately.

    A tiny query barely uses one core, so this is several times faster than running sequentially.
    """

    def run(check):
        test_func = request.function
        if test_func not in outcomes:
            cases = (
                item for item in request.session.items if item.function is test_func
            )
            queries = [case.callspec.params["query"] for case in cases]
            with ThreadPoolExecutor(6) as pool:
                outcomes[test_func] = {q: pool.submit(check, q) for q in queries}
        return outcomes[test_func][query].result()

    return run


@pytest.fixture
def split_hot_keys(configure):
    """Force hot keys to be split into many ranges, even in tiny tables."""
    configure(
        {
            HOT_KEY_ROWS_SETTING: "1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("messy")
    messy_tables.write_source_tables(source_dir)
    return str(source_dir)


@pytest.fixture
def data_dir(tmp_path):
    return tmp_path / "data"


@pytest.fixture
def project(spark, tmp_path, data_dir):
    """Open a project with an empty store and three clinics.

    Two clinics have a year of visits each; the third has too little history to forecast.
    """
    models = [
        Model("Visits", "clinic_monthly", "CLINIC", "report_month", "visit_count", 3),
        Model("retired", "no_such_input", "site", "week", "calls", enabled=False),
    ]
    add_parquet_file(data_dir, "forecast_registry", map(asdict, models))
    rising = range(10, 34, 2)
    flat = [7] * 12
    too_short = [1] * 11
    reports = (
        make_clinic_rows("North", rising)
        + make_clinic_rows("South", flat)
        + make_clinic_rows("New", too_short)
    )
    add_parquet_file(data_dir, "clinic_monthly", reports)
    return Project.open(spark, str(data_dir), str(tmp_path / "store"), user="tester")
