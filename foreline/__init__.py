"""Registry-driven forecasting of many time series at once, on Spark."""

from foreline.errors import (
    ConcurrentWrite,
    ConfigurationError,
    ForecastFailed,
    ForelineError,
    RunIdInUse,
)
from foreline.plans.backfilling import backfill
from foreline.plans.building import build, refresh_forecasts
from foreline.plans.forecasting import Cutoff, forecast, forecast_all
from foreline.plans.project import Project
from foreline.plans.publishing import follow_store
from foreline.plans.quality import check_all
from foreline.plans.refreshing import refresh_due
from foreline.plans.training import train, train_all
from foreline.plans.trials import try_method
from foreline.session import build_session
from foreline.sources.registry import Model
from foreline.sources.store import ForecastStore

__all__ = [
    "ConcurrentWrite",
    "ConfigurationError",
    "Cutoff",
    "ForecastFailed",
    "ForecastStore",
    "ForelineError",
    "Model",
    "Project",
    "RunIdInUse",
    "backfill",
    "build",
    "build_session",
    "check_all",
    "follow_store",
    "forecast",
    "forecast_all",
    "refresh_due",
    "refresh_forecasts",
    "train",
    "train_all",
    "try_method",
]
