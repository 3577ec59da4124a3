"""Round-numbered equal-width classes for map legends.

For a measure with range [min, max] and a class-count hint n: ``cell = (max - min) / n``,
``base = 10 ** floor(log10(cell))`` and ``r = cell / base``; the step is ``base`` times
1 (r <= 1.4), 2 (r <= 2.8), 5 (r <= 7) or 10. Breaks are the multiples of the step
from ``floor(min / step) * step`` to ``ceil(max / step) * step``; classes are [lo, hi),
the last one also holding its top. A constant measure has one class lo = hi = value.

Breaks are computed as integer multiples of ``m * 10^e`` and divided (not multiplied)
by a power of ten when e < 0, so 1.8 stays 1.8 rather than 1.8000000000000003; a
1e-9 step tolerance keeps values that sit on a break in the class that starts there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-9


def _break(index: Column, mult: Column, exp10: Column) -> Column:
    """``index * mult * 10^exp10`` with one correctly rounded operation."""
    units = (index * mult).cast("double")
    return F.when(exp10 >= 0, units * F.pow(F.lit(10.0), exp10)).otherwise(units / F.pow(F.lit(10.0), -exp10))


def class_steps(stats: DataFrame, n: int) -> DataFrame:
    """Add the step (as ``_mult`` and ``_exp``), first break index and class count to per-measure min/max."""
    lo, hi = F.col("_min"), F.col("_max")
    cell = (hi - lo) / F.lit(float(n))
    exp10 = F.floor(F.log10(cell)).cast("int")
    r = cell / F.pow(F.lit(10.0), exp10)
    mult = F.when(r <= 1.4, 1).when(r <= 2.8, 2).when(r <= 7, 5).otherwise(10)
    with_step = stats.withColumns({"_exp": F.when(hi > lo, exp10), "_mult": F.when(hi > lo, mult)})
    step = F.col("_mult") * F.pow(F.lit(10.0), F.col("_exp"))
    first = F.floor(lo / step + EPS).cast("bigint")
    last = F.ceil(hi / step - EPS).cast("bigint")
    return with_step.withColumns({"_first": first, "_count": F.greatest(last - first, F.lit(1))})


def equal_classes(long: DataFrame, by: Sequence[str], value: str, n: int = 9) -> DataFrame:
    """Add ``class``, ``lo`` and ``hi`` to each row of a long (key, measure, value) table.

    Ranges are taken per ``by`` group over non-null values, in one aggregation whose
    result (one row per group) is broadcast back. Null values get null classes.
    """
    stats = long.groupBy(*by).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    steps = class_steps(stats, n)
    joined = long.join(F.broadcast(steps), list(by), "left")
    v = F.col(value)
    step = F.col("_mult") * F.pow(F.lit(10.0), F.col("_exp"))
    position = F.floor(v / step - F.col("_first") + EPS).cast("bigint") + 1
    klass = F.least(F.greatest(position, F.lit(1)), F.col("_count"))
    constant = F.col("_max") == F.col("_min")
    lo = _break(F.col("_first") + klass - 1, F.col("_mult"), F.col("_exp"))
    hi = _break(F.col("_first") + klass, F.col("_mult"), F.col("_exp"))
    return joined.select(
        *long.columns,
        F.when(v.isNull(), None).when(constant, F.lit(1)).otherwise(klass).cast("int").alias("class"),
        F.when(v.isNull(), None).when(constant, v).otherwise(lo).cast("double").alias("lo"),
        F.when(v.isNull(), None).when(constant, v).otherwise(hi).cast("double").alias("hi"),
    )
