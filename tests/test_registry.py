"""Tests for registry loading, validation and model lookup."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from foreline import ConfigurationError, Model
from foreline.operators.panel import Panel
from foreline.plans.loading import load_registry
from foreline.plans.views import open_catalog
from foreline.sources import registry, schemas
from foreline.sources.registry import Registry, models_to_dataframe, read_registry_csv

HEADER = ",".join(schemas.REGISTRY.names)
VISITS = Model("Visits", "clinic_monthly", "clinic", "report_month", "visit_count")


def make_registry(spark, *models):
    return Registry(models_to_dataframe(spark, models))


def read_csv(spark, tmp_path, text):
    path = tmp_path / "registry.csv"
    path.write_bytes(text.encode())
    return read_registry_csv(spark, str(path))


@pytest.mark.parametrize(
    "start, line_end", [("", "\n"), ("\N{BYTE ORDER MARK}", "\r\n")]
)
def test_csv_reader_preserves_field_values(spark, tmp_path, start, line_end):
    edge_case_row = '"a, ""b""", Ünï\\ ,"two\nlines","",,3,weekly,TRUE'
    lines = [HEADER, edge_case_row, "#x,i,s,t,v,0,daily,false"]
    assert read_csv(spark, tmp_path, start + line_end.join(lines)).collect() == [
        ('a, "b"', " Ünï\\ ", "two\nlines", "", None, 3, "weekly", True),
        ("#x", "i", "s", "t", "v", 0, "daily", False),
    ]


@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\nm,i,s,t,v,twelve,monthly,true",
        f"{HEADER}\nm,i,s,t,v,12",
        f"{HEADER.replace('input_ref', 'source')}\nm,i,s,t,v,12,monthly,true",
    ],
)
def test_malformed_csv_leaves_stored_registry_unchanged(spark, tmp_path, project, text):
    load_registry(project.store, models_to_dataframe(spark, [VISITS]))
    with pytest.raises(Py4JJavaError):
        load_registry(project.store, read_csv(spark, tmp_path, text))
    assert project.registry().enabled() == [VISITS]


def test_load_overwrites_registry_and_reports_first_problem_per_model(spark, project):
    expected_problems = {
        replace(VISITS, forecast_periods=0): "duplicate_name",
        replace(VISITS, model_name="VISITS", enabled=False): "duplicate_name",
        replace(
            VISITS, model_name="blank", input_ref="  ", forecast_periods=0
        ): "missing_field",
        replace(VISITS, model_name="null", time_grain=None): "missing_field",
        replace(
            VISITS, model_name="zero", forecast_periods=0, time_grain="x"
        ): "bad_horizon",
        replace(VISITS, model_name="case", time_grain="Monthly"): "bad_grain",
        replace(VISITS, model_name="Visits "): None,
    }
    load_registry(project.store, models_to_dataframe(spark, [VISITS]))
    loaded_rows = load_registry(
        project.store, models_to_dataframe(spark, list(expected_problems))
    ).collect()
    assert len(loaded_rows) == len(expected_problems)
    assert {Model(*row[:-1]): row.problem for row in loaded_rows} == expected_problems


def test_example_registry_is_valid_and_inputs_exist(spark, messy_dir):
    registry_df = read_registry_csv(
        spark, str(Path(__file__).parents[1] / "examples" / "registry.csv")
    )
    assert [row.problem for row in registry.validate(registry_df).collect()] == [
        None
    ] * 10
    Panel(Registry(registry_df).enabled(), open_catalog(spark, messy_dir))


def test_lookup_ignores_case_and_disabled_duplicates(spark):
    model_registry = make_registry(
        spark, replace(VISITS, model_name="VISITS", enabled=False), VISITS
    )
    assert model_registry.lookup("vIsItS") == VISITS


@pytest.mark.parametrize(
    "models, outcome",
    [
        ([replace(VISITS, model_name="Visits ")], "unknown"),
        ([replace(VISITS, enabled=False)], "disabled"),
        ([VISITS, replace(VISITS, model_name="VISITS")], "ambiguous"),
    ],
)
def test_lookup_error_includes_reason(spark, models, outcome):
    with pytest.raises(ConfigurationError, match=outcome):
        make_registry(spark, *models).lookup("visits")


def test_enabled_models_are_sorted_by_name(spark):
    first_model = replace(VISITS, model_name="A")
    disabled_model = replace(VISITS, model_name="B", enabled=False)
    assert make_registry(spark, VISITS, disabled_model, first_model).enabled() == [
        first_model,
        VISITS,
    ]
    with pytest.raises(ConfigurationError, match="No model is enabled"):
        make_registry(spark, disabled_model).enabled()


def test_supports_large_registry(spark):
    trial_models = (
        replace(VISITS, model_name=f"trial {n}", enabled=n % 2 == 0)
        for n in range(10_000)
    )
    model_registry = make_registry(spark, *trial_models, VISITS)
    assert (
        model_registry.lookup("visits") == VISITS
        and len(model_registry.enabled()) == 5001
    )


@pytest.mark.parametrize(
    "setting", ["input_ref", "series_colname", "timestamp_colname", "target_colname"]
)
def test_error_identifies_missing_input_or_column(project, setting):
    with pytest.raises(ConfigurationError, match="not there"):
        Panel([replace(VISITS, **{setting: "not there"})], project.catalog)


def test_input_supports_spark_view_with_special_characters_in_column_names(
    spark, project
):
    query = "SELECT 7 AS `Site.Id`, TIMESTAMP_NTZ'2024-01-02 23:00' AS `the day`, 1.5 AS `a``b`"
    spark.sql(query).createOrReplaceGlobalTempView("elsewhere")
    model = Model("m", "global_temp.elsewhere", "site.id", "THE DAY", "a`b")
    (row,) = Panel([model], project.catalog).actuals().collect()
    assert (row.series, str(row.period), row.value) == ("7", "2024-01-02", 1.5)
