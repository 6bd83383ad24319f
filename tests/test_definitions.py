"""Tests for views, checks and the registry loaded from project definition files."""

from __future__ import annotations

import json

import pytest

from foreline import ConfigurationError, ForecastStore, Project, build, check_all
from foreline.cli import main
from foreline.sources import schemas
from tests.support import add_parquet_file, assert_same_rows, make_clinic_rows, month

REGISTRY_CSV = f"{','.join(schemas.REGISTRY.names)}\ntwice,a_doubled,clinic,month,visits,2,monthly,true"


@pytest.fixture
def saved(spark, tmp_path, data_dir):
    """Return a helper that saves definition files and opens the project by store location only."""
    add_parquet_file(
        data_dir,
        "clinic_monthly",
        make_clinic_rows("North", range(12)) + make_clinic_rows(None, [-1]),
    )
    location = str(tmp_path / "project")
    definitions = ForecastStore(spark, location).definitions
    definitions.save(
        "sources.json", json.dumps({"Reports": f"{data_dir}/clinic_monthly.parquet"})
    )

    def save_and_open(files):
        for name, content in files.items():
            definitions.save(
                name, content if isinstance(content, str) else json.dumps(content)
            )
        return Project.open(spark, None, location)

    return save_and_open


def test_cli_loads_saved_views_and_registry(spark, saved, tmp_path, data_dir):
    saved(
        {
            "registry.csv": REGISTRY_CSV,
            "views/a_doubled.sql": "SELECT clinic, month, 2 * visits AS visits FROM Z_Named;",
            "views/z_named.sql": """-- Read by a_doubled. Braces are just text: {x}
                WITH named AS (SELECT * FROM reports WHERE clinic IN (SELECT clinic FROM reports))
                SELECT clinic, report_month AS month, visit_count AS visits FROM named -- done""",
        }
    )
    for command in (["build"], ["train"], ["forecast-all"], ["check"]):
        assert main(["--store", str(tmp_path / "project"), *command]) == 0
    forecast_df = spark.sql(
        "SELECT period, value FROM actual_plus_forecast WHERE is_forecast"
    )
    assert_same_rows(forecast_df, [(month(12), 24.0), (month(13), 26.0)])

    add_parquet_file(data_dir, "clinic_monthly", make_clinic_rows("South", [1]))
    assert (
        saved({}).catalog.table("a_doubled").count()
        == spark.table("a_doubled").count()
        == 13
    )


def test_view_can_shadow_its_source_table(saved):
    project = saved(
        {"views/reports.sql": "SELECT * FROM reports WHERE visit_count > 9"}
    )
    assert project.catalog.sql("SELECT count(*) FROM reports").first() == (2,)


@pytest.mark.parametrize(
    "query", ["SELECT * FROM gone", "SELECT typo FROM reports", "FROM circle"]
)
def test_invalid_view_fails_lookup_and_build(saved, query):
    files = {
        "views/a_doubled.sql": query,
        "views/circle.sql": "SELECT * FROM a_doubled",
    }
    project = saved(files | {"registry.csv": REGISTRY_CSV})
    for job in (lambda: project.catalog.table("a_doubled"), lambda: build(project)):
        with pytest.raises(ConfigurationError, match="a_doubled"):
            job()


def test_custom_checks_run_with_builtin_checks(saved):
    project = saved(
        {
            "views/halves.sql": "SELECT clinic, visit_count DIV 6 AS half FROM reports",
            "checks/halves.json": [
                {"check": "unique", "column": "clinic,half"},
                {"check": "accepted_values", "column": "clinic", "values": ["North"]},
            ],
            "checks/reports.json": [
                {"check": "not_null", "column": "clinic"},
                {
                    "check": "expression",
                    "column": "visit_count",
                    "holds": "visit_count > 1",
                },
            ],
        }
    )
    report = check_all(project, only=["Halves", "reports", "run_health"])
    assert report.results.count() == 4 + 5 and not report.passed()
    assert_same_rows(
        report.results.filter("failures > 0"),
        [
            ("halves", "clinic,half", "unique", 2),
            ("reports", "clinic", "not_null", 1),
            ("reports", "visit_count", "expression", 3),
        ],
    )


@pytest.mark.parametrize(
    "relation, entry, named",
    [
        ("nowhere", {"check": "not_null", "column": "clinic"}, "nowhere"),
        ("reports", {"check": "unique", "column": "clinic,typo"}, "typo"),
        ("reports", {"check": "expression", "column": "typo", "holds": "true"}, "typo"),
        ("reports", {"check": "positive", "column": "clinic"}, "positive"),
    ],
)
def test_rejects_invalid_check_definition(saved, relation, entry, named):
    with pytest.raises(ConfigurationError, match=named):
        check_all(saved({f"checks/{relation}.json": [entry]}), only=[relation])


def test_save_does_not_overwrite_existing_file(saved):
    with pytest.raises(ConfigurationError, match="exists already"):
        saved({"sources.json": {}})
