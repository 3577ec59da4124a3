"""Numeric expressions with SQL null rules: a missing input gives a missing output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """1 where ``condition`` holds, 0 where it fails, null where it is unknown."""
    return condition.cast("int")


def ratio(numerator: Column, denominator: Column, scale: float | int = 1) -> Column:
    """``scale * numerator / denominator`` as double; null when either is null or the divisor is 0."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    scaled = num * F.lit(float(scale)) if scale != 1 else num
    return F.when(den != 0, scaled / den)


def power_transform(value: Column, power: float, scale: float = 100.0) -> Column:
    """``(value / scale) ** power * scale``: stretches the top of a bounded score."""
    return F.pow(value.cast("double") / F.lit(scale), F.lit(power)) * F.lit(scale)
