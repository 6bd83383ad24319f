"""Numeric expression helpers."""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores within this tolerance are tied, so floating-point error never decides a selection.
TIE_TOLERANCE = 1e-6


def null_if_out_of_range(value: Column, limit: float) -> Column:
    """Return ``value`` if its absolute value is below ``limit``, else null. NaN becomes null."""
    return F.when(F.abs(value) < limit, value)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def array_sum(items: Column | str, func: Callable[[Column], Column]) -> Column:
    """Sum ``func`` over the elements of an array."""
    return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + func(x))


def array_median(values: Column) -> Column:
    """Return the median of an array without nulls, or null if the array is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower, upper = (
        F.get(sorted_values, F.shiftright(rank, 1)) for rank in (size - 1, size)
    )
    return lower / 2 + upper / 2


def normal_quantile(level: float) -> float:
    """Return the z-score for a two-sided interval with coverage ``level``."""
    if not 0 < level < 1:
        raise ValueError(f"An interval level lies between 0 and 1, not at {level}")
    return NormalDist().inv_cdf((1 + level) / 2)
