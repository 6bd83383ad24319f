"""Small synthetic source tables covering the edge cases the schemas allow.

Values have low cardinality, so ties and duplicates are common. The data includes nulls in every
nullable column, NaN and infinity, negative amounts, dates before 2020, and names that differ only
in case or whitespace. Each table has one hot key that accounts for at least a third of its rows.
"""

from __future__ import annotations

import math
import random
from dataclasses import asdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from foreline import Model
from tests.support import add_parquet_file, month

MODELS = [
    Model(
        "plan_members",
        "members_by_plan",
        "health_plan",
        "vb_report_month",
        "member_count",
    ),
    Model(
        "center_ed_visits",
        "utilization_by_center",
        "fqhc",
        "visit_month",
        "total_ed_visits",
    ),
    Model(
        "center_members",
        "care_gaps_by_center",
        "fqhc",
        "gap_month",
        "member_count",
        2,
        "yearly",
    ),
    Model(
        "mart_backlog",
        "care_gap_mart",
        "fqhc_short",
        "report_month",
        "backlog_open_care_gaps",
    ),
    Model(
        "mart_closure_rate",
        "care_gap_mart",
        "fqhc_short",
        "report_month",
        "closure_rate",
    ),
    Model("clinic_visits", "clinic_monthly", "clinic", "report_month", "visit_count"),
    Model(
        "No-Shows, 'é'",
        "clinic_monthly",
        "CLINIC",
        "Report_Month",
        "NO_SHOW_RATE",
        5,
        "quarterly",
    ),
    Model(
        "nurse_line_calls",
        "nurse_line_daily",
        "line_id",
        "call_date",
        "call_count",
        9,
        "daily",
    ),
    Model(
        "calls/week",
        "nurse_line_daily",
        "line_id",
        "call_date",
        "call_count",
        3,
        "weekly",
    ),
    Model("CLINIC_VISITS", "gone", "a", "b", "c", 0, "hourly", enabled=False),
    Model(
        "shelved", "clinic_monthly", "clinic", "report_month", "missing", enabled=False
    ),
]

CENTERS = [
    (-1, "Unassigned", "N/A", None),
    (1, "Alder Health", "Alder", "East"),
    (2, "Alder Health", "Alder", "West"),
    (3, "ALDER HEALTH", "ALDER", "West"),
    (4, "Birch Health ", "Birch ", None),
    (5, None, "Cedar", "East"),
    (6, "Évry Health", None, "east"),
    (7, "Rare Health", "Rare", "West"),
]
CLINICS = ["Oak", "OAK", "Oak ", "Östra 診療所", "", 'The "Elm"', None]
LOGGED_MODELS = [model.model_name for model in MODELS[1:]] + [
    "trial",
    "Trial",
    "trial ",
]


class _RowGenerator(random.Random):
    def maybe(self, value, nulls=0.06):
        return None if self.random() < nulls else value

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def day(self):
        return month(self.randrange(-5, 66), self.choice([1, 1, 15, 28]))

    def moment(self):
        # Includes 2024-03-10 02:30, which falls in the North American daylight saving time gap.
        offset = timedelta(days=20 * self.randrange(4), minutes=30 * self.randrange(8))
        return datetime(2024, 3, 10) + offset

    def amounts(self, *columns):
        return {column: self.maybe(self.randrange(-1, 4)) for column in columns}

    def fact(self, date_column, center_column):
        event_date = self.day()
        load_delay = timedelta(days=self.choice([0, 3, 10, 11, 24, 38, 200]))
        center_key = (
            7 if self.random() < 0.004 else self.skewed([1, 2, 3, 4, 5, 6, -1, 99])
        )
        return {
            date_column: self.maybe(event_date),
            center_column: self.maybe(center_key),
            "dim_member_key": self.maybe(self.skewed([1, -1, *range(2, 30)])),
            "loaded_at": datetime(event_date.year, event_date.month, event_date.day)
            + load_delay,
        }

    def plan_gap(self):
        return {
            "vb_report_month": self.maybe(self.day()),
            "health_plan": self.skewed(["Gold", "gold", "Gold ", "", None]),
            "dim_member_key": self.maybe(self.randrange(-1, 4), nulls=0.3),
        }

    def care_gap(self):
        totals = self.amounts("total_open_care_gaps", "total_closed_care_gaps")
        counts = self.amounts("open_care_gaps_count", "closed_care_gaps_count")
        return self.fact("gap_date", "dim_accountable_fqhc_key") | totals | counts

    def visit(self):
        amounts = self.amounts(
            "total_ed_visits", "total_avoidable_ed_visits", "total_ip_stays"
        )
        return self.fact("visit_date", "dim_fqhc_key") | amounts

    def clinic_report(self, clinic, report_month, visit_count):
        rate = self.choice(
            [self.random()] * 12 + [0.0, 1.0, -0.5, 7.0, math.nan, math.inf, None]
        )
        return {
            "clinic": clinic,
            "report_month": report_month,
            "visit_count": visit_count,
            "no_show_rate": rate,
            "referral_count": (
                0 if visit_count == 5 else self.choice([0, 0, 0, -1, 2, 5, None])
            ),
        }

    def clinic_reports(self):
        reports = [
            (
                self.skewed(CLINICS),
                self.maybe(self.day()),
                self.maybe(self.randrange(-2, 30)),
            )
            for _ in range(900)
        ]
        reports += [("Constant", month(t), 5) for t in range(20, 66)]
        reports += [("Straight", month(t), 1000 + 7 * t) for t in range(-30, 40, 3)]
        reports += [("Shifted", month(t), 10 if t < 30 else 40) for t in range(60)]
        reports += [("One month", month(50), visit_count) for visit_count in range(12)]
        reports += [("One value", month(t), 9 if t == 4 else None) for t in range(12)]
        reports += [("No values", month(t), None) for t in range(54, 66)]
        reports += [("No dates", None, 3) for _ in range(12)]
        reports += [("New", month(t), t) for t in (52, 53, 55, 65)]
        return [self.clinic_report(*report) for report in reports]

    def call_day(self):
        return {
            "line_id": self.maybe(self.skewed([70001, -3, 0, 2**40])),
            "call_date": self.maybe(
                date(2025, 6, 18) - timedelta(days=self.randrange(90))
            ),
            "call_count": self.maybe(self.randrange(50)),
        }

    def run(self, run_id):
        start = self.moment() + timedelta(milliseconds=self.choice([0, 0, 900]))
        duration = timedelta(
            milliseconds=self.choice([-1500, 0, 200, 1000, 2000, 2000, 3_600_000])
        )
        statuses = [
            "completed",
            "completed",
            "failed",
            "failed",
            "running",
            "pending",
            "Completed",
        ]
        return {
            "forecast_run_id": run_id,
            "model_name": self.skewed(LOGGED_MODELS),
            "run_timestamp": self.moment(),
            "data_as_of_month": self.maybe(month(self.randrange(56, 60)), nulls=0.15),
            "forecasting_periods": self.maybe(self.randrange(3)),
            "time_grain": self.choice(["monthly", "Monthly", None]),
            "forecast_name": "forecast_output",
            "status": self.skewed(statuses),
            "rows_inserted": self.maybe(self.choice([-1, 0, 2, 4, 5, 9, 20])),
            "start_timestamp": start,
            "end_timestamp": self.maybe(start + duration),
            "error_message": self.choice([None, "", "first line\nsecond line"]),
            "executed_by": self.choice([None, "someone", "Éowyn"]),
        }

    def predictions(self, run, count):
        model_name = run["model_name"]
        if "call" in model_name:
            series = ["70001", "-3", "5"]
        elif model_name.startswith(("center", "mart")):
            series = [name for center in CENTERS for name in center[1:3]]
        else:
            series = [*CLINICS, "Straight", "Constant"]
        for _ in range(count):
            yield {
                "forecast_id": f"key-{self.skewed(range(4000))}",
                "forecast_run_id": run["forecast_run_id"],
                "model_name": model_name if self.random() < 0.99 else "stray",
                "series": self.skewed(series),
                "forecast_date": self.maybe(month(self.randrange(58, 70))),
                "horizon_periods": self.randrange(1, 4),
                "yhat": self.maybe(Decimal(self.randrange(-4, 60)) / 4),
                "yhat_lower": self.maybe(Decimal(self.randrange(8)), nulls=0.2),
                "yhat_upper": self.maybe(Decimal(self.randrange(4, 20)), nulls=0.2),
            }

    def raw_prediction(self):
        values = [
            0.43,
            2.5,
            -2.5,
            0.1234567896,
            7.0,
            1e15,
            1e29,
            math.nan,
            -math.inf,
            None,
        ]
        return {
            "forecast_run_id": self.skewed(
                ["new-1", "new-2", "run-1", "run-2", "run-3"]
            ),
            "model_name": self.choice(["a", "b"]),
            "series": self.skewed(
                [None, '"Oak"', "Oak", '""Oak""', '"O"ak"', ' "Oak"', '""']
            ),
            "ts": self.maybe(self.moment()),
            **{
                name: self.choice(values)
                for name in ("forecast", "lower_bound", "upper_bound")
            },
        }

    def training(self):
        model = self.skewed(MODELS[1:])
        return asdict(model) | {
            "model_name": self.choice([model.model_name, model.model_name.upper()]),
            "forecast_model_fqn": f"db.schema.{model.model_name}",
            "training_timestamp": self.moment(),
            "model_status": self.choice(["ACTIVE", "ACTIVE", "active", ""]),
            "model_type": self.choice(["SEASONAL_TREND_OLS", "OTHER"]),
            "target_colname": self.choice(
                [model.target_colname.upper()] * 2 + ["other"]
            ),
            "training_rows": self.randrange(4),
            "training_end_date": self.choice([None, month(56), month(58), month(70)]),
            "model_database": "db",
            "model_schema": "schema",
        }


def write_source_tables(data_dir: Path, seed: int = 1) -> None:
    """Write each source table as two Parquet files with rows in random order."""
    gen = _RowGenerator(seed)
    runs = [gen.run(f"run-{i}") for i in range(160)]
    runs[0] |= {"model_name": "clinic_visits", "data_as_of_month": month(60)}
    row_counts = [300, *gen.choices([0, 2, 60, 60], k=len(runs) - 1)]
    center_columns = ("dim_fqhc_key", "fqhc", "fqhc_short", "service_area")
    unique_key_tables = {
        "forecast_registry": [asdict(model) for model in MODELS],
        "dim_fqhc": [dict(zip(center_columns, center)) for center in CENTERS],
        "forecast_run": runs[:150],
    }
    tables_with_duplicates = {
        "fact_care_gap_ff": [gen.plan_gap() for _ in range(900)],
        "fact_care_gaps": [gen.care_gap() for _ in range(1500)],
        "fact_high_utilizer": [gen.visit() for _ in range(1500)],
        "clinic_monthly": gen.clinic_reports(),
        "nurse_line_daily": [gen.call_day() for _ in range(400)],
        "forecast_output": [
            row for rows in map(gen.predictions, runs, row_counts) for row in rows
        ],
        "forecast_raw": [gen.raw_prediction() for _ in range(900)],
        "run_status_feed": [
            gen.run(f"run-{gen.skewed(range(130, 190))}") for _ in range(600)
        ],
        "forecast_training": [gen.training() for _ in range(90)],
    }
    for rows in tables_with_duplicates.values():
        rows += gen.choices(rows, k=len(rows) // 10)
    for table, rows in (unique_key_tables | tables_with_duplicates).items():
        gen.shuffle(rows)
        add_parquet_file(data_dir, table, rows[::2])
        add_parquet_file(data_dir, table, rows[1::2])
