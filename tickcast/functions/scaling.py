"""Min-max scaling, error and accuracy expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; Spark otherwise treats NaN as a value larger than any other."""
    return F.nanvl(col, F.lit(None).cast("double"))


def positive_or_null(col: Column) -> Column:
    """The value when it is a positive number; null for null, NaN, zero or negative."""
    v = nan_to_null(col)
    return F.when(v > 0, v)


def safe_range(lo: Column, hi: Column) -> Column:
    """``hi - lo``, with a zero range replaced by 1 so a constant series maps to -1."""
    r = hi - lo
    return F.when(r == 0, F.lit(1.0)).otherwise(r)


def minmax_scale(x: Column, lo: Column, hi: Column) -> Column:
    """Scale to [-1, 1]: ``2 (x - lo) / (hi - lo) - 1``; values outside ``[lo, hi]`` are not clipped."""
    return F.lit(2.0) * (x - lo) / safe_range(lo, hi) - F.lit(1.0)


def minmax_inverse(z: Column, lo: Column, hi: Column) -> Column:
    """Inverse of :func:`minmax_scale`: ``(z + 1) (hi - lo) / 2 + lo``."""
    return (z + F.lit(1.0)) * safe_range(lo, hi) / F.lit(2.0) + lo


def unit_range_inverse(z: Column, lo: Column, hi: Column) -> Column:
    """The [0, 1] inverse ``z (hi - lo) + lo``, applied to any ``z``."""
    return z * (hi - lo) + lo


def point_accuracy(actual: Column, predicted: Column) -> Column:
    """``1 - |(actual - predicted) / actual|``; null when either is null or ``actual`` is 0."""
    return F.when(actual != 0, F.lit(1.0) - F.abs((actual - predicted) / actual))
