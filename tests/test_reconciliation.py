"""Check reconciled forecasts against the matrix solution of the weighted least-squares problem."""

from __future__ import annotations

import numpy as np
import pytest

from foreline.queries import forecasts
from tests.support import add_parquet_file, assert_same_rows, month


def test_closed_form_matches_weighted_least_squares(spark, messy_dir):
    rows = forecasts.reconciled_area_forecast(spark, messy_dir).collect()
    assert {row.forecast_date for row in rows} == {month(t) for t in range(65, 77)}
    for t in range(65, 77):
        nodes = [row for row in rows if row.forecast_date == month(t)]
        centers = [row for row in nodes if row.rollup_level == "center"]

        def includes_center(node, center):
            in_area = (
                node.rollup_level == "area" and node.service_area == center.service_area
            )
            return node is center or in_area or node.rollup_level == "network"

        summing_matrix = np.array(
            [[includes_center(node, center) for center in centers] for node in nodes],
            float,
        )
        assert [node.centers for node in nodes] == summing_matrix.sum(axis=1).tolist()
        weights = summing_matrix.sum(axis=1) ** -0.5
        base_forecasts = [node.base_yhat for node in nodes]
        solution = np.linalg.lstsq(
            summing_matrix * weights[:, None], base_forecasts * weights, rcond=None
        )[0]
        assert [node.yhat for node in nodes] == pytest.approx(summing_matrix @ solution)


def test_area_is_fitted_separately_and_short_history_centers_are_excluded(
    spark, data_dir
):
    centers = [
        (1, "Oak", None),
        (2, "Oak", "later key"),
        (3, "Elm", None),
        (4, "New", "West"),
    ]
    columns = ("dim_fqhc_key", "fqhc", "service_area")
    add_parquet_file(
        data_dir, "dim_fqhc", [dict(zip(columns, center)) for center in centers]
    )
    facts = [(2, t, t) for t in range(12)] + [(3, t, 4) for t in range(12)]
    facts += [(4, 0, 9), (3, 20, 99)]
    add_parquet_file(
        data_dir,
        "fact_high_utilizer",
        [
            {"dim_fqhc_key": k, "visit_date": month(t), "total_ed_visits": n}
            for k, t, n in facts
        ],
    )
    result_df = forecasts.reconciled_area_forecast(
        spark, str(data_dir), start=month(20)
    )
    assert_same_rows(
        result_df.filter(result_df.forecast_date == month(20)).drop("forecast_date"),
        [
            ("center", None, "Oak", 1, 20.0, 20.0),
            ("center", None, "Elm", 1, 4.0, 4.0),
            ("area", None, None, 2, 24.0, 24.0),
            ("network", None, None, 2, 24.0, 24.0),
        ],
    )
