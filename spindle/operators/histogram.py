"""Binned counts with every bin present, per facet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram(
    df: DataFrame,
    value: Column,
    by: Sequence[str],
    lo: Column,
    hi: Column,
    bins: int,
) -> DataFrame:
    """Count values in ``bins`` equal bins spanning the limits ``[lo, hi]`` of each facet.

    Values outside the limits (and nulls) are dropped before binning. With
    ``width = (hi - lo) / (bins - 1)`` a value goes to bin ``ceil((x - lo) / width - 0.5)``,
    so bins are right-closed and the two end bins are centered on the limits.
    Returns ``by, bin, bin_lo, bin_hi, n`` with all ``bins`` bins of every facet that
    kept a value, empty bins at 0. ``lo`` and ``hi`` may differ between facets but
    must be constant within one.

    The data is touched once, by a partial aggregation to (facet, bin); filling the
    empty bins works on at most ``bins`` rows per facet and needs no join.
    """
    x, lo_d, hi_d = value.cast("double"), lo.cast("double"), hi.cast("double")
    kept = df.select(*by, x.alias("_x"), lo_d.alias("_lo"), hi_d.alias("_hi")).filter(
        (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins - 1)
    counts = kept.groupBy(*by, "_lo", "_hi", F.ceil((F.col("_x") - F.col("_lo")) / width - 0.5).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_facet = counts.groupBy(*by, "_lo", "_hi").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_counts")
    )
    full = per_facet.select(*by, "_lo", "_hi", "_counts", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    bin_lo = F.col("_lo") + (F.col("bin") - 0.5) * width
    return full.select(
        *by,
        "bin",
        bin_lo.alias("bin_lo"),
        (bin_lo + width).alias("bin_hi"),
        F.coalesce(F.try_element_at("_counts", F.col("bin")), F.lit(0)).cast("bigint").alias("n"),
    )
