"""Straight-line least-squares fits as aggregations, one fit per group.

Only complete rows count: x and y non-null, and for weighted fits a positive weight.
Every group present in the input gets a row, with ``n = 0`` and null coefficients
when no row is usable. Coefficients follow the centered-sum definitions:
``slope = Sxy / Sxx``, ``intercept = my - slope * mx``, ``r2 = Sxy^2 / (Sxx * Syy)``;
all three are null when ``Sxx = 0`` and ``r2`` also when ``Syy = 0``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _coefficients(df: DataFrame, by: Sequence[str]) -> DataFrame:
    sxx, sxy, syy = F.col("_sxx"), F.col("_sxy"), F.col("_syy")
    slope = F.when(sxx != 0, sxy / sxx)
    return df.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        F.when((sxx != 0) & (syy != 0), sxy * sxy / (sxx * syy)).alias("r2"),
    )


def linear_fit(
    df: DataFrame,
    x: Column,
    y: Column,
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` per ``by`` group; returns ``by, n, intercept, slope, r2``.

    ``by`` names a small, fixed set of groups (score variants, metrics): weighted fits
    broadcast one summary row per group, so the number of groups bounds that broadcast.

    Unweighted fits are one aggregation over Spark's numerically stable regression
    moments (``regr_sxx`` and friends), with partial aggregation before the shuffle.
    Weighted fits take two aggregations: weighted means first, then centered sums
    around them, which avoids the cancellation of raw power sums.
    """
    xd, yd = x.cast("double"), y.cast("double")
    if weight is None:
        ok = xd.isNotNull() & yd.isNotNull()
        xs, ys = F.when(ok, xd), F.when(ok, yd)
        moments = df.groupBy(*by).agg(
            F.count_if(ok).alias("n"),
            F.avg(xs).alias("_mx"),
            F.avg(ys).alias("_my"),
            F.regr_sxx(ys, xs).alias("_sxx"),
            F.regr_sxy(ys, xs).alias("_sxy"),
            F.regr_syy(ys, xs).alias("_syy"),
        )
        return _coefficients(moments, by)

    wd = weight.cast("double")
    ok = xd.isNotNull() & yd.isNotNull() & wd.isNotNull() & (wd > 0)
    rows = df.select(
        *by,
        F.when(ok, xd).alias("_x"),
        F.when(ok, yd).alias("_y"),
        F.when(ok, wd).alias("_w"),
    )
    means = rows.groupBy(*by).agg(
        F.count("_w").alias("n"),
        (F.sum(F.col("_w") * F.col("_x")) / F.sum("_w")).alias("_mx"),
        (F.sum(F.col("_w") * F.col("_y")) / F.sum("_w")).alias("_my"),
    )
    if by:
        # one row per group (a fixed handful): broadcast, so no group's rows gather in one task
        centered = rows.join(F.broadcast(means), list(by))
        mx, my = F.col("_mx"), F.col("_my")
    else:
        centered = rows
        mx, my = means.select("_mx").scalar(), means.select("_my").scalar()
    dx, dy, w = F.col("_x") - mx, F.col("_y") - my, F.col("_w")
    sums = centered.groupBy(*by).agg(
        F.sum(w * dx * dx).alias("_sxx"),
        F.sum(w * dx * dy).alias("_sxy"),
        F.sum(w * dy * dy).alias("_syy"),
    )
    if by:
        moments = means.join(sums, list(by))
    else:
        moments = sums.select(
            means.select("n").scalar().alias("n"), mx.alias("_mx"), my.alias("_my"), "*"
        )
    return _coefficients(moments, by)


def fitted_values(points: DataFrame, fits: DataFrame, x: str, by: Sequence[str]) -> DataFrame:
    """Add ``fitted = intercept + slope * x`` from the fit of each row's group (null if no slope).

    ``fits`` has one row per group of a fixed handful (see :func:`linear_fit`), so it is
    broadcast and no group's points gather in one task.
    """
    coef = fits.select(*by, "intercept", "slope")
    joined = points.join(F.broadcast(coef), list(by), "left")
    return joined.withColumn(
        "fitted",
        F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * F.col(x).cast("double")),
    ).drop("intercept", "slope")


def category_fit(df: DataFrame, y: str, numbers: Sequence[str], categories: Sequence[str], name: str = "fitted") -> DataFrame:
    """Add the fitted values of one least-squares fit of ``y`` on a constant, ``numbers`` and a
    separate effect for each value of each of ``categories``.

    Spark adds up the products of all pairs of terms, once per distinct combination of values;
    only that matrix, as wide as there are terms, reaches the driver, so categories should have
    thousands of values at most. Where effects cannot be told apart, the smallest ones are taken;
    the fitted values are the same for any choice. ``y`` and ``numbers`` must not be null; null
    is a category value of its own.
    """
    label = {c: F.coalesce(F.concat(F.lit(f"{c}="), F.col(c).cast("string")), F.lit(c)) for c in categories}
    terms = [(F.lit(""), F.lit(1.0)), *((F.lit(f"{c}:"), F.col(c).cast("double")) for c in numbers), *((v, F.lit(1.0)) for v in label.values())]
    terms = F.array(*(F.struct(k.alias("term"), v.alias("value")) for k, v in terms))
    cells = df.groupBy(*numbers, *categories).agg(F.count("*").alias("_n"), F.sum(F.col(y).cast("double")).alias("_y"))
    sums = cells.select("_n", "_y", terms.alias("terms")).select("_n", "_y", "terms", F.explode("terms").alias("a"))
    products = (
        sums.select("_n", "_y", "a", F.explode("terms").alias("b"))
        .groupBy(F.col("a.term").alias("a"), F.col("b.term").alias("b"))
        .agg(F.sum(F.col("_n") * F.col("a.value") * F.col("b.value")).alias("product"), F.sum(F.col("_y") * F.col("a.value")).alias("target"))
        .toPandas()
    )
    found = sorted(set(products.a))
    place = {term: i for i, term in enumerate(found)}
    matrix, target = np.zeros((len(found), len(found))), np.zeros(len(found))
    matrix[products.a.map(place), products.b.map(place)] = products["product"]
    whole = products[products.b == ""]  # every row has the constant term
    target[whole.a.map(place)] = whole.target
    scale = 1 / np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1))
    effects = scale * (np.linalg.pinv(matrix * np.outer(scale, scale), rcond=1e-11, hermitian=True) @ (scale * target))
    effect = dict(zip(found, effects.tolist()))

    fitted = reduce(lambda total, c: total + F.lit(effect.get(f"{c}:", 0.0)) * F.col(c), numbers, F.lit(effect.get("", 0.0)))
    for i, c in enumerate(categories):
        values = [(k, v) for k, v in effect.items() if k == c or k.startswith(f"{c}=")]
        table = df.sparkSession.createDataFrame(values, f"_key{i} string, _effect{i} double")
        df = df.withColumn(f"_key{i}", label[c]).join(table, f"_key{i}", "left")
        fitted = fitted + F.col(f"_effect{i}")
    added = [f"{part}{i}" for i in range(len(categories)) for part in ("_key", "_effect")]
    return df.withColumn(name, fitted).drop(*added)


def chances(df: DataFrame, by: str, y: str, numbers: Sequence[str], turns: int = 100) -> DataFrame:
    """Add ``chance``, the probability that ``y`` is 1, from a logistic fit on ``numbers`` per
    group of ``by``.

    Rows with ``y`` 0 or 1 are learned from; those with null are only judged. Numbers are
    standardized over the learned rows, and half the squares of their effects are added to the
    log loss. A group whose ``y`` are all equal has that value as its chance, one without any
    is left out. ``df`` is read once a turn, for a few sums per group, so it should be stored;
    groups are a handful.
    """
    known = df.where(F.col(y).isNotNull())
    moments = [f(c).alias(f"{kind}_{c}") for c in numbers for kind, f in (("mean", F.avg), ("spread", F.stddev_pop))]
    groups = {r[by]: r for r in known.groupBy(by).agg(F.avg(y).alias("share"), *moments).collect()}

    def per_group(values: dict) -> Column:
        return reduce(lambda c, item: c.when(F.col(by) == item[0], F.lit(float(item[1]))), values.items(), F.when(F.lit(False), 0.0))

    def scaled(c: str) -> Column:
        mean, spread = (per_group({g: r[f"{kind}_{c}"] for g, r in groups.items()}) for kind in ("mean", "spread"))
        return F.when(spread > 0, (F.col(c) - mean) / spread).otherwise(0.0)

    x = [F.lit(1.0), *(F.col(f"_x{i}") for i in range(len(numbers)))]
    df = df.where(F.col(by).isin(list(groups))).withColumns({f"_x{i}": scaled(c) for i, c in enumerate(numbers)})
    penalty = np.diag([0.0] + [1.0] * len(numbers))

    def score(effects: dict) -> Column:
        return reduce(lambda total, i: total + per_group({g: e[i] for g, e in effects.items()}) * x[i], range(1, len(x)), per_group({g: e[0] for g, e in effects.items()}))

    mixed = {g: r.share for g, r in groups.items() if 0 < r.share < 1}
    best = {g: np.array([np.log(p / (1 - p))] + [0.0] * len(numbers)) for g, p in mixed.items()}
    least, step, tried = dict.fromkeys(best, np.inf), {g: np.zeros(len(x)) for g in best}, dict(best)
    for _ in range(turns):
        if not tried:
            break
        z, p = F.col("_z"), 1 / (1 + F.exp(-F.col("_z")))
        cells = [(i, j) for i in range(len(x)) for j in range(i + 1)]
        sums = (
            df.where(F.col(y).isNotNull() & F.col(by).isin(list(tried)))
            .withColumn("_z", score(tried))
            .groupBy(by)
            .agg(
                F.sum(F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col(y) * z).alias("loss"),
                F.array(*(F.sum((p - F.col(y)) * c) for c in x)).alias("slope"),
                F.array(*(F.sum(p * (1 - p) * x[i] * x[j]) for i, j in cells)).alias("bend"),
            )
            .collect()
        )
        for r in sums:
            g, at = r[by], tried[r[by]]
            loss = r.loss + at @ penalty @ at / 2
            if loss > least[g] + 1e-12 * abs(least[g]):  # too far
                step[g] = step[g] / 2
            else:
                best[g], least[g] = at, loss
                bend = np.zeros((len(x), len(x)))
                for (i, j), value in zip(cells, r.bend):
                    bend[i, j] = bend[j, i] = value
                step[g] = -np.linalg.solve(bend + penalty, np.array(r.slope) + penalty @ at)
            tried[g] = best[g] + step[g]
            if np.abs(step[g]).max() < 1e-10:
                del tried[g]
    fitted = F.when(F.col(by).isin(list(best)), 1 / (1 + F.exp(-score(best)))).otherwise(per_group({g: r.share for g, r in groups.items()}))
    return df.withColumn("chance", fitted).drop(*(f"_x{i}" for i in range(len(numbers))))


def window_fit(df: DataFrame, x: Column, y: Column, by: Sequence[str], weight: Column | None = None) -> DataFrame:
    """Add ``n, intercept, slope, r2`` of each ``by`` group's fit to every row of the group.

    For groups whose size is bounded by construction (such as the first n rows of
    each group): the fit is computed by window aggregates over the group, which
    reuse the input's partitioning, so no summary table is joined back and the
    input is computed once. The definitions are those of :func:`linear_fit`.
    """
    from pyspark.sql import Window

    group = Window.partitionBy(*by)
    xd, yd = x.cast("double"), y.cast("double")
    wd = weight.cast("double") if weight is not None else F.lit(1.0)
    ok = xd.isNotNull() & yd.isNotNull() & wd.isNotNull() & (wd > 0)
    staged = df.withColumns({"_x": F.when(ok, xd), "_y": F.when(ok, yd), "_w": F.when(ok, wd)})
    staged = staged.withColumns(
        {
            "n": F.count("_w").over(group),
            "_mx": F.sum(F.col("_w") * F.col("_x")).over(group) / F.sum("_w").over(group),
            "_my": F.sum(F.col("_w") * F.col("_y")).over(group) / F.sum("_w").over(group),
        }
    )
    dx, dy, w = F.col("_x") - F.col("_mx"), F.col("_y") - F.col("_my"), F.col("_w")
    staged = staged.withColumns(
        {
            "_sxx": F.sum(w * dx * dx).over(group),
            "_sxy": F.sum(w * dx * dy).over(group),
            "_syy": F.sum(w * dy * dy).over(group),
        }
    )
    sxx, sxy, syy = F.col("_sxx"), F.col("_sxy"), F.col("_syy")
    slope = F.when(sxx != 0, sxy / sxx)
    out = staged.withColumns(
        {
            "n": F.col("n").cast("bigint"),
            "intercept": F.col("_my") - slope * F.col("_mx"),
            "slope": slope,
            "r2": F.when((sxx != 0) & (syy != 0), sxy * sxy / (sxx * syy)),
        }
    )
    return out.drop("_x", "_y", "_w", "_mx", "_my", "_sxx", "_sxy", "_syy")
