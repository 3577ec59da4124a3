"""Operators on small hand-built tables with known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.functions import dollars, money_amount, money_first_dollar, percent
from spindle.operators.classes import equal_classes
from spindle.operators.density import density_grid
from spindle.operators.fit import linear_fit
from spindle.operators.geometry import dissolve, edge_measures, boundary_edges, padded_extent
from spindle.operators.histogram import histogram
from spindle.operators.ordering import number_rows, top_k


def test_money_parsing(spark):
    df = spark.createDataFrame([("$85.00",), ("$1,000.00",), ("",), ("1d",), (None,), ("$12,34.5",)], "t string")
    got = df.select(money_amount(F.col("t")).alias("a"), money_first_dollar(F.col("t")).alias("b")).collect()
    assert [r.a for r in got][:5] == [85, 1000, None, None, None]
    assert got[5].a is None
    assert [r.b for r in got][:4] == [85, None, None, None]


def test_ordinary_fit(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 5.0), (4.0, None)], "x double, y double")
    r = linear_fit(df, F.col("x"), F.col("y")).collect()[0]
    assert r.n == 3
    assert r.slope == pytest.approx(1.5)
    assert r.intercept == pytest.approx(1 / 3)
    assert r.r2 == pytest.approx(27 / 28)


def test_weighted_fit_grouped_and_global(spark):
    rows = [("g", 1.0, 2.0, 1.0), ("g", 2.0, 3.0, 2.0), ("g", 3.0, 5.0, 3.0), ("g", 9.0, None, 1.0), ("h", 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double, w double")
    got = {r.g: r for r in linear_fit(df, F.col("x"), F.col("y"), by=["g"], weight=F.col("w")).collect()}
    assert got["g"].slope == pytest.approx(1.6)
    assert got["g"].intercept == pytest.approx(0.1)
    assert got["g"].r2 == pytest.approx(256 / 265)
    assert got["h"].n == 1 and got["h"].slope is None and got["h"].r2 is None
    whole = linear_fit(df.filter("g = 'g'"), F.col("x"), F.col("y"), weight=F.col("w")).collect()[0]
    assert whole.slope == pytest.approx(1.6)


def test_fit_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(50, 10, 500)
    y = 3 * x + rng.normal(0, 5, 500)
    w = rng.uniform(0.1, 2.0, 500)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x, y, w)], "x double, y double, w double")
    r = linear_fit(df, F.col("x"), F.col("y"), weight=F.col("w")).collect()[0]
    slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(w))
    assert r.slope == pytest.approx(slope, rel=1e-9)
    assert r.intercept == pytest.approx(intercept, rel=1e-9)


def test_histogram_bins_are_right_closed_and_centered_on_limits(spark):
    df = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 5.0, 5.01, 15.0, 40.0, 41.0)], "x double")
    got = histogram(df.withColumn("f", F.lit("a")), F.col("x"), ["f"], F.lit(0.0), F.lit(40.0), 5)
    rows = sorted(got.collect(), key=lambda r: r.bin)
    assert [r.n for r in rows] == [2, 2, 0, 0, 1]
    assert rows[0].bin_lo == pytest.approx(-5.0) and rows[0].bin_hi == pytest.approx(5.0)


def test_class_breaks(spark):
    values = [12.0, 20.0, 55.0, 97.0, None]
    long = spark.createDataFrame([("m", float(i), v) for i, v in enumerate(values)], "measure string, k double, value double")
    got = {r.k: r for r in equal_classes(long, ["measure"], "value", 9).collect()}
    assert (got[0].lo, got[0].hi) == (10.0, 20.0)
    assert (got[1].lo, got[1].hi) == (20.0, 30.0)
    assert (got[3].lo, got[3].hi, got[3]["class"]) == (90.0, 100.0, 9)
    assert got[4]["class"] is None
    frac = spark.createDataFrame([("m", 0.0, v) for v in (1.2, 1.8, 3.0)], "measure string, k double, value double")
    lows = sorted(r.lo for r in equal_classes(frac, ["measure"], "value", 9).collect())
    assert lows == [1.2, 1.8, 2.8]
    const = spark.createDataFrame([("m", 0.0, 7.0), ("m", 1.0, 7.0)], "measure string, k double, value double")
    assert {(r["class"], r.lo, r.hi) for r in equal_classes(const, ["measure"], "value").collect()} == {(1, 7.0, 7.0)}


def _square(x0, y0, size=1.0, clockwise=False):
    pts = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]
    if clockwise:
        pts = pts[::-1]
    return [{"piece": 1, "hole": False, "points": [{"lon": a, "lat": b} for a, b in pts]}]


GEOM = "array<struct<piece:int,hole:boolean,points:array<struct<lon:double,lat:double>>>>"


def _grid_layer(spark):
    """A 5 x 5 grid of unit squares grouped into five neighborhoods."""
    rows = []
    for k in range(25):
        x0, y0 = -122.0 + k % 5, 32.0 + k // 5
        if k < 5:
            n = "south"
        elif k >= 20:
            n = "north"
        elif k == 12:
            n = "core"
        elif k % 5 in (0, 4):
            n = "sides"
        else:
            n = "ring"
        rows.append((k, n, _square(x0, y0, clockwise=k % 2 == 0)))
    return spark.createDataFrame(rows, f"feature_id int, neighborhood string, geometry {GEOM}")


def test_dissolve_grid(spark):
    got = {r.neighborhood: r for r in dissolve(_grid_layer(spark), "neighborhood").collect()}
    expected = {"core": (1, 4), "north": (5, 12), "south": (5, 12), "ring": (8, 16), "sides": (6, 16)}
    for name, (area, perimeter) in expected.items():
        assert got[name].area == pytest.approx(area)
        assert got[name].perimeter == pytest.approx(perimeter)
    assert (got["ring"].n_pieces, got["ring"].n_holes) == (1, 1)
    assert (got["sides"].n_pieces, got["sides"].n_holes) == (2, 0)
    hole = [r for r in got["ring"].geometry if r.hole][0]
    assert hole.piece == 1
    centers = {r.neighborhood: r for r in edge_measures(boundary_edges(_grid_layer(spark), "neighborhood"), "neighborhood").collect()}
    assert (centers["ring"].lon, centers["ring"].lat) == (pytest.approx(-119.5), pytest.approx(34.5))


def test_dissolve_keeps_corner_touching_parts_apart(spark):
    rows = [(1, "a", _square(0.0, 0.0)), (2, "a", _square(1.0, 1.0))]
    layer = spark.createDataFrame(rows, f"feature_id int, neighborhood string, geometry {GEOM}")
    r = dissolve(layer, "neighborhood").collect()[0]
    assert r.n_pieces == 2 and r.area == pytest.approx(2.0)
    assert all(len(ring.points) == 5 for ring in r.geometry)


@pytest.mark.parametrize("turn", range(7))
def test_dissolve_keeps_a_hole_that_touches_the_outline(spark, turn):
    """Seven squares around an empty one, with a corner missing, in any order of rows."""
    cells = [(x, y) for x in range(3) for y in range(3) if (x, y) not in ((0, 0), (1, 1))]
    rows = [(k, "a", _square(float(x), float(y))) for k, (x, y) in enumerate(cells[turn:] + cells[:turn])]
    r = dissolve(spark.createDataFrame(rows, f"feature_id int, neighborhood string, geometry {GEOM}"), "neighborhood").first()
    assert (r.n_pieces, r.n_holes, r.area) == (1, 1, pytest.approx(7.0))
    assert [(ring.piece, len(ring.points)) for ring in r.geometry if ring.hole] == [(1, 5)]


def test_padded_extent_ignores_missing(spark):
    df = spark.createDataFrame([(-120.0, 34.0), (-118.0, 37.0), (None, None)], "lon double, lat double")
    r = padded_extent(df).collect()[0]
    assert (r.width, r.height, r.area, r.height_scale) == (
        pytest.approx(2.2), pytest.approx(3.2), pytest.approx(7.04), pytest.approx(3.125)
    )


def test_top_k_breaks_ties_and_never_pads(spark):
    df = spark.createDataFrame([(2, 9), (1, 9), (3, 5)], "id int, v int")
    assert [r.id for r in top_k(df, [F.col("v").desc(), F.col("id")], 1).collect()] == [1]
    assert len(top_k(df, [F.col("v").desc(), F.col("id")], 50).collect()) == 3


def test_number_rows_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(7)
    got = number_rows(df, [F.col("k")]).orderBy("row_num").collect()
    assert [r.row_num for r in got] == list(range(1, 5001))
    assert [r.k for r in got] == sorted(r.k for r in got)


def _brute_density(x, y, size=128):
    """Direct NumPy version of the binned kernel density, node by node."""
    def axis(v):
        q05, q95 = np.quantile(v, [0.05, 0.95])
        h = (q95 - q05) / 25 or 1.0
        lo, hi = v.min() - 1.5 * h, v.max() + 1.5 * h
        d = (hi - lo) / (size - 1)
        return h, lo, d

    hx, lox, dx = axis(x)
    hy, loy, dy = axis(y)
    grid = np.zeros((size, size))
    for a, b in zip(x, y):
        fx, fy = (a - lox) / dx, (b - loy) / dy
        i, j = min(int(math.floor(fx)), size - 2), min(int(math.floor(fy)), size - 2)
        wx, wy = fx - i, fy - j
        grid[i, j] += (1 - wx) * (1 - wy)
        grid[i + 1, j] += wx * (1 - wy)
        grid[i, j + 1] += (1 - wx) * wy
        grid[i + 1, j + 1] += wx * wy

    def kernel(h, d):
        k = int(math.floor(3.4 * h / d))
        w = np.exp(-((np.arange(-k, k + 1) * d) ** 2) / (2 * h * h))
        return w / w.sum(), k

    for axis_no, (h, d) in enumerate(((hx, dx), (hy, dy))):
        w, k = kernel(h, d)
        out = np.zeros_like(grid)
        for off in range(-k, k + 1):
            shifted = np.roll(grid, off, axis=axis_no)
            if off > 0:
                (shifted[:off, :] if axis_no == 0 else shifted[:, :off])[...] = 0
            elif off < 0:
                (shifted[off:, :] if axis_no == 0 else shifted[:, off:])[...] = 0
            out += w[off + k] * shifted
        grid = out
    return grid / (len(x) * dx * dy), (lox, dx, loy, dy)


def test_density_grid_matches_direct_numpy(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.uniform(0, 1, 300), 3)
    y = np.round(rng.normal(90, 6, 300), 1)
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (float("nan"), 2.0)]
    pts = spark.createDataFrame(rows, "x double, y double").withColumn("g", F.lit("a"))
    grid, _ = density_grid(pts, "x", "y", ["g"])
    got = np.zeros((128, 128))
    for r in grid.collect():
        got[r.ix, r.iy] = r.density
    expected, (lox, dx, _, _) = _brute_density(x, y)
    assert np.allclose(got, expected, rtol=1e-9, atol=1e-12)
    assert grid.count() == 128 * 128


def test_headerless_play_files_read_as_one_table(spark, scratch):
    from spindle.plans.pitching import read_play_files

    paths = []
    for year in (1990, 1991):
        path = f"{scratch}/plays{year}.csv"
        with open(path, "w") as f:
            f.write(f"TMA{year}04010,p1,14,0,1,0,0,0,,,\nTMA{year}04010,p1,20,1,4,0,0,0,,,\n")
        paths.append(path)
    df = read_play_files(spark, paths)
    assert df.count() == 4 and df.filter("event = 20 and b_dest = 4").count() == 2


def test_player_index_keeps_quotes_and_spaces(spark, scratch):
    from spindle.plans.pitching import read_player_index

    path = f"{scratch}/players.txt"
    # made-up player rows for the test
    with open(path, "w") as f:
        f.write('id\tlast\tfirst\tdebut\nab1\tO\'Neil \t"Jo\t04/01/1990\n')
    row = read_player_index(spark, path).collect()[0]
    assert (row.last, row.first) == ("O'Neil ", '"Jo')


def test_dollar_labels(spark):
    from spindle.functions import dollars

    got = spark.createDataFrame([(20000.0,), (1234.6,)], "v double").select(dollars(F.col("v")).alias("d")).collect()
    assert [r.d for r in got] == ["$20,000", "$1,235"]


def test_dollar_and_percent_labels(spark):
    # exact ties round to even: 1234.5 dollars and 612.5 percent down, 1235.5 and 637.5 up
    rows = [(20000.0, 3.0), (1234.5, 6.125), (1235.5, 6.375), (0.4, 10.0), (None, None), (1999999.6, 0.004)]
    df = spark.createDataFrame(rows, "amount double, share double")
    got = [tuple(r) for r in df.select(dollars(F.col("amount")), percent(F.col("share"))).collect()]
    assert got == [
        ("$20,000", "300%"),
        ("$1,234", "612%"),
        ("$1,236", "638%"),
        ("$0", "1000%"),
        (None, None),
        ("$2,000,000", "0%"),
    ]
