"""Exact percentiles on integer cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.money import from_cents


def percentile_cents(cents_col: Column, p: float) -> Column:
    """Continuous percentile of integer cents, rounded half-up to a cent.

    Spark's ``percentile`` aggregate keeps one counter per distinct value,
    merges partial maps across tasks, and interpolates linearly between the
    two neighbouring ranks. For a percentage that is a multiple of 0.05 the
    exact result is a multiple of 0.05 cents, so adding 0.525 before the
    floor rounds half-up while absorbing the floating-point noise of the
    interpolation. Other percentages use a tiny guard instead.
    """
    raw = F.percentile(cents_col, F.lit(float(p)))
    guard = 0.525 if abs(p * 20 - round(p * 20)) < 1e-12 else 0.5 + 1e-7
    return from_cents(F.floor(raw + F.lit(guard)))
