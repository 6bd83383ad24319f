"""Custom exceptions raised by Foreline jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class ForelineError(Exception):
    """Base class for Foreline exceptions."""


class ConfigurationError(ForelineError):
    """The registry, an input or the session is misconfigured for the requested operation."""


class RunIdInUse(ForelineError):
    """A run id already has a log row or predictions."""


class ForecastFailed(ForelineError):
    """One or more runs failed. Each of them has a ``failed`` row in the run log."""


class ConcurrentWrite(ForelineError):
    """Another job modified a stored table first. Nothing was committed; it is safe to retry."""


@contextmanager
def configured(context: str) -> Iterator[None]:
    """Re-raise an ``AnalysisException`` as a ``ConfigurationError`` prefixed with ``context``."""
    try:
        yield
    except AnalysisException as error:
        raise ConfigurationError(
            f"{context}: {str(error).strip().splitlines()[0]}"
        ) from error
