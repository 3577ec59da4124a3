"""Binned two-dimensional kernel density on a regular grid, per group.

Method: linear binning followed by separable Gaussian convolution (Wand, "Fast
Computation of Multivariate Kernel Estimators", 1994). Only the binning pass reads
the points: each point adds its unit mass to the four grid nodes around it, and a
partial aggregation reduces the data to at most ``size * size`` cells per group.
Both convolutions then work on those cells, so their cost does not grow with the
number of points. Per-group parameters (one row per group) and the grid (``size *
size`` rows per group) are broadcast when joined to points, so no group's points
gather in one task; ``by`` is meant to have few groups.

Per axis: bandwidth ``h = (q95 - q05) / 25`` (1 when that is 0), ``size`` nodes from
``min - 1.5 h`` to ``max + 1.5 h`` with spacing ``d``, Gaussian weights
``exp(-(k d)^2 / (2 h^2))`` for ``|k d| <= 3.4 h`` normalized to sum 1. Densities
are divided by ``n * dx * dy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDWIDTH_DIVISOR = 25.0
PAD = 1.5
CUT = 3.4
TIE = 1e-9


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_points(points: DataFrame, x: str, y: str) -> DataFrame:
    """Rows whose x and y are both finite numbers."""
    return points.filter(_finite(F.col(x).cast("double")) & _finite(F.col(y).cast("double")))


def _axis_params(c: str, approx: bool, accuracy: int) -> list[Column]:
    v = F.col(c).cast("double")
    if approx:
        q = F.percentile_approx(v, [0.05, 0.95], accuracy)
    else:
        q = F.percentile(v, F.array(F.lit(0.05), F.lit(0.95)))
    return [F.min(v).alias(f"_min_{c}"), F.max(v).alias(f"_max_{c}"), q.alias(f"_q_{c}")]


def grid_parameters(
    points: DataFrame, x: str, y: str, by: Sequence[str], size: int, approx: bool = False, accuracy: int = 10000
) -> DataFrame:
    """One row per group: n and, per axis, bandwidth, first node, spacing, kernel reach and norm.

    Exact quantiles (``approx=False``) interpolate linearly between order statistics
    and keep one counter per distinct value; ``approx=True`` uses a bounded-memory
    quantile sketch instead, for inputs with too many distinct values.
    """
    stats = finite_points(points, x, y).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), *_axis_params(x, approx, accuracy), *_axis_params(y, approx, accuracy)
    )
    cols = []
    for axis, c in (("x", x), ("y", y)):
        spread = (F.element_at(f"_q_{c}", 2) - F.element_at(f"_q_{c}", 1)) / F.lit(BANDWIDTH_DIVISOR)
        h = F.when(spread == 0, F.lit(1.0)).otherwise(spread)
        cols += [h.alias(f"h{axis}")]
    with_h = stats.select("*", *cols)
    out = []
    for axis, c in (("x", x), ("y", y)):
        h = F.col(f"h{axis}")
        lo = F.col(f"_min_{c}") - PAD * h
        hi = F.col(f"_max_{c}") + PAD * h
        d = (hi - lo) / F.lit(size - 1)
        out += [lo.alias(f"lo{axis}"), d.alias(f"d{axis}")]
    params = with_h.select(*by, "n", "hx", "hy", *out)
    for axis in ("x", "y"):
        h, d = F.col(f"h{axis}"), F.col(f"d{axis}")
        # The padding keeps h / d below size / 3, so the whole reach is at most 1.2 * size.
        reach = F.floor(F.lit(CUT) * h / d).cast("int")
        params = params.withColumn(f"k{axis}", reach)
        norm = F.aggregate(
            F.sequence(-F.col(f"k{axis}"), F.col(f"k{axis}")),
            F.lit(0.0),
            lambda acc, k: acc + F.exp(-((k * d) ** 2) / (2 * h * h)),
        )
        params = params.withColumn(f"norm{axis}", norm)
    return params


def _convolve(cells: DataFrame, params: DataFrame, by: Sequence[str], axis: str, size: int) -> DataFrame:
    other = "iy" if axis == "x" else "ix"
    idx = f"i{axis}"
    joined = cells.join(F.broadcast(params.select(*by, f"h{axis}", f"d{axis}", f"k{axis}", f"norm{axis}")), list(by))
    h, d, last = F.col(f"h{axis}"), F.col(f"d{axis}"), F.lit(size - 1)
    spread = joined.select(
        *by, other, idx, "mass", h.alias("_h"), d.alias("_d"), F.col(f"norm{axis}").alias("_norm"),
        F.explode(F.sequence(-F.least(F.col(f"k{axis}"), last), F.least(F.col(f"k{axis}"), last))).alias("_k"),
    )
    target = F.col(idx) + F.col("_k")
    weight = F.exp(-((F.col("_k") * F.col("_d")) ** 2) / (2 * F.col("_h") * F.col("_h"))) / F.col("_norm")
    return (
        spread.filter((target >= 0) & (target <= size - 1))
        .groupBy(*by, other, target.alias(idx))
        .agg(F.sum(F.col("mass") * weight).alias("mass"))
    )


def density_grid(
    points: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    size: int = 128,
    approx: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Kernel density of (x, y) per group on a ``size`` x ``size`` grid.

    Returns ``(grid, params)``: the grid has ``by, ix, iy, x, y, density`` for every
    node, and ``params`` the per-group grid placement, for reading densities at points.
    """
    params = grid_parameters(points, x, y, by, size, approx)
    pts = finite_points(points, x, y).select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    placed = pts.join(F.broadcast(params.select(*by, "lox", "dx", "loy", "dy")), list(by))
    fx = (F.col("_x") - F.col("lox")) / F.col("dx")
    fy = (F.col("_y") - F.col("loy")) / F.col("dy")
    i0 = F.least(F.greatest(F.floor(fx), F.lit(0)), F.lit(size - 2)).cast("int")
    j0 = F.least(F.greatest(F.floor(fy), F.lit(0)), F.lit(size - 2)).cast("int")
    corners = placed.select(*by, i0.alias("_i"), j0.alias("_j"), (fx - i0).alias("_wx"), (fy - j0).alias("_wy")).select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(
                        (F.col("_i") + di).alias("ix"),
                        (F.col("_j") + dj).alias("iy"),
                        ((F.col("_wx") if di else 1 - F.col("_wx")) * (F.col("_wy") if dj else 1 - F.col("_wy"))).alias(
                            "mass"
                        ),
                    )
                    for di in (0, 1)
                    for dj in (0, 1)
                ]
            )
        ),
    )
    cells = corners.groupBy(*by, "ix", "iy").agg(F.sum("mass").alias("mass"))
    smoothed = _convolve(_convolve(cells, params, by, "x", size), params, by, "y", size)
    nodes = params.select(
        *by, "n", "lox", "dx", "loy", "dy",
        F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("ix"),
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("iy"))
    grid = nodes.join(smoothed, [*by, "ix", "iy"], "left").select(
        *by,
        F.col("ix").cast("int").alias("ix"),
        F.col("iy").cast("int").alias("iy"),
        (F.col("lox") + F.col("ix") * F.col("dx")).alias("x"),
        (F.col("loy") + F.col("iy") * F.col("dy")).alias("y"),
        (F.coalesce(F.col("mass"), F.lit(0.0)) / (F.col("n") * F.col("dx") * F.col("dy"))).alias("density"),
    )
    return grid, params


def density_at_points(
    points: DataFrame, grid: DataFrame, params: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Each finite point with the density of its nearest grid node (ties to the lower index)."""
    pts = finite_points(points, x, y).join(F.broadcast(params.select(*by, "lox", "dx", "loy", "dy")), list(by))
    # A point halfway between two nodes must not go up by a rounding error.
    ix = F.ceil((F.col(x).cast("double") - F.col("lox")) / F.col("dx") - 0.5 - TIE).cast("int")
    iy = F.ceil((F.col(y).cast("double") - F.col("loy")) / F.col("dy") - 0.5 - TIE).cast("int")
    located = pts.withColumn("ix", ix).withColumn("iy", iy).drop("lox", "dx", "loy", "dy")
    cells = F.broadcast(grid.select(*by, "ix", "iy", "density"))
    return located.join(cells, [*by, "ix", "iy"], "left").drop("ix", "iy")
