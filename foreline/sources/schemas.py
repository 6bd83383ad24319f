"""Schema definitions for the source and history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from foreline.errors import ConfigurationError

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(38, 9)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


REGISTRY = schema_of(
    model_name=TEXT,
    input_ref=TEXT,
    series_colname=TEXT,
    timestamp_colname=TEXT,
    target_colname=TEXT,
    forecast_periods=INT,
    time_grain=TEXT,
    enabled=BOOLEAN,
)

PREDICTIONS = schema_of(
    forecast_id=TEXT,
    forecast_run_id=TEXT,
    model_name=TEXT,
    series=TEXT,
    forecast_date=DATE,
    horizon_periods=INT,
    yhat=AMOUNT,
    yhat_lower=AMOUNT,
    yhat_upper=AMOUNT,
)

RAW_PREDICTIONS = schema_of(
    forecast_run_id=TEXT,
    model_name=TEXT,
    series=TEXT,
    ts=TIMESTAMP,
    forecast=DOUBLE,
    lower_bound=DOUBLE,
    upper_bound=DOUBLE,
)

REJECTED_PREDICTIONS = StructType(
    [*RAW_PREDICTIONS, *schema_of(reason=TEXT, copies=BIGINT)]
)

RUNS = schema_of(
    forecast_run_id=TEXT,
    model_name=TEXT,
    run_timestamp=TIMESTAMP,
    data_as_of_month=DATE,
    forecasting_periods=INT,
    time_grain=TEXT,
    forecast_name=TEXT,
    status=TEXT,
    rows_inserted=BIGINT,
    start_timestamp=TIMESTAMP,
    end_timestamp=TIMESTAMP,
    error_message=TEXT,
    executed_by=TEXT,
)

TRAININGS = schema_of(
    model_name=TEXT,
    forecast_model_fqn=TEXT,
    training_timestamp=TIMESTAMP,
    model_status=TEXT,
    model_type=TEXT,
    input_ref=TEXT,
    series_colname=TEXT,
    timestamp_colname=TEXT,
    target_colname=TEXT,
    training_rows=BIGINT,
    training_start_date=DATE,
    training_end_date=DATE,
    created_by=TEXT,
    model_database=TEXT,
    model_schema=TEXT,
)

# One row per series of a model's input. The columns up to ``slots`` are documented in
# ``operators.trend_season``, and the rest in ``operators.pooled_models``.
MODEL_SERIES = schema_of(
    model_name=TEXT,
    series=TEXT,
    time_grain=TEXT,
    input_rows=BIGINT,
    input_start=DATE,
    input_end=DATE,
    is_fitted=BOOLEAN,
    observations=BIGINT,
    last_t=INT,
    slope=DOUBLE,
    t_spread=DOUBLE,
    residual_variance=DOUBLE,
    slots=ArrayType(schema_of(slot=INT, n=BIGINT, t_mean=DOUBLE, y_mean=DOUBLE)),
    scale=TEXT,
    state=ArrayType(DOUBLE),
)

TREND_LINE = schema_of(
    model_name=TEXT,
    period=DATE,
    series=TEXT,
    value=DOUBLE,
    is_forecast=BOOLEAN,
    forecast_run_id=TEXT,
    forecast_created_timestamp=TIMESTAMP,
    data_as_of_month=DATE,
    yhat_lower=DOUBLE,
    yhat_upper=DOUBLE,
)

SHARED_MODEL = schema_of(
    time_grain=TEXT,
    scale=TEXT,
    noise=DOUBLE,
    mean=ArrayType(DOUBLE),
    covariance=ArrayType(ArrayType(DOUBLE)),
)

SOURCE_TABLES = {
    "forecast_registry": REGISTRY,
    "forecast_output": PREDICTIONS,
    "forecast_raw": RAW_PREDICTIONS,
    "forecast_run": RUNS,
    "run_status_feed": RUNS,
    "forecast_training": TRAININGS,
    "dim_fqhc": schema_of(
        dim_fqhc_key=BIGINT, fqhc=TEXT, fqhc_short=TEXT, service_area=TEXT
    ),
    "fact_care_gap_ff": schema_of(
        vb_report_month=DATE, health_plan=TEXT, dim_member_key=BIGINT, gap_measure=TEXT
    ),
    "fact_care_gaps": schema_of(
        gap_date=DATE,
        dim_member_key=BIGINT,
        dim_accountable_fqhc_key=BIGINT,
        total_open_care_gaps=BIGINT,
        total_closed_care_gaps=BIGINT,
        open_care_gaps_count=BIGINT,
        closed_care_gaps_count=BIGINT,
        loaded_at=TIMESTAMP,
    ),
    "fact_high_utilizer": schema_of(
        visit_date=DATE,
        dim_member_key=BIGINT,
        dim_fqhc_key=BIGINT,
        total_ed_visits=BIGINT,
        total_avoidable_ed_visits=BIGINT,
        total_ip_stays=BIGINT,
        total_readmissions=BIGINT,
        loaded_at=TIMESTAMP,
    ),
    "clinic_monthly": schema_of(
        clinic=TEXT,
        report_month=DATE,
        visit_count=BIGINT,
        no_show_rate=DOUBLE,
        referral_count=BIGINT,
        remark=TEXT,
    ),
    "nurse_line_daily": schema_of(line_id=BIGINT, call_date=DATE, call_count=BIGINT),
}

# These tables only require the columns referenced by a registry row or a query.
_DIRECT_INPUT_TABLES = ("clinic_monthly", "nurse_line_daily")


def require_columns(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` unchanged, raising if it is missing a column required for ``table``."""
    required = (
        ()
        if table.lower() in _DIRECT_INPUT_TABLES
        else SOURCE_TABLES.get(table.lower(), ())
    )
    actual_cols = {name.lower() for name in df.columns}
    if missing_cols := [
        field.name for field in required if field.name not in actual_cols
    ]:
        raise ConfigurationError(f"Table {table!r} has no column {missing_cols[0]!r}")
    return df
