"""Comparisons across providers, neighborhoods and seasons, with answers worked out by hand or directly."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from spindle.operators.fit import category_fit
from spindle.operators.location import locate
from spindle.plans import availability, charges, pitching, rentals
from spindle.sources.schemas import CHARGES, LISTINGS
from tests.conftest import data_root


def rows_with(spark, schema, rows):
    """Rows of a table of which only some columns are given."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_case_mix(spark):
    """Diagnosis a costs 20 on average over 30 discharges; provider 3 alone treats b."""
    given = [("a", 1, 20, "$10.00"), ("a", 2, 10, "$40"), ("b", 3, 5, "1,000.00"), ("a", 3, 0, "$7"), ("a", 2, 3, None), ("c", 4, None, "$1")]
    table = rows_with(spark, CHARGES, [dict(zip(("drg_definition", "provider_id", "total_discharges", "average_covered_charges"), r)) for r in given])
    found = {r.provider_id: tuple(r)[1:] for r in charges.case_mix_charge_index(table).collect()}
    assert found == {1: (20, 1, 200, 400, 0.5), 2: (10, 1, 400, 200, 2), 3: (5, 1, 5000, 5000, 1)}


def test_host_concentration(spark):
    """Host 1 has three homes in a (one given twice), host 2 one there and one outside."""
    homes = [(1, 1, "10"), (1, 1, "10"), (2, 1, "10"), (3, 1, "11"), (4, 2, "10"), (5, 2, "99"), (6, 4, "12"), (7, 3, "12"), (8, 3, None)]
    table = rows_with(spark, LISTINGS, [dict(zip(("id", "host_id", "zipcode"), r)) for r in homes])
    lookup = spark.createDataFrame([("10", "a"), ("11", "a"), ("12", "b")], "zip5 string, neighborhood string")
    found = {r.neighborhood: tuple(r)[1:] for r in rentals.host_concentration(table, lookup).collect()}
    assert found == {"a": (4, 2, 4, 1, 0.75, 0.625), "b": (2, 2, 1, 3, 0.5, 0.5)}


def test_booking_pace(spark):
    """One night scraped four times (once after it), another once, and a row given twice."""
    night = dt.date(2020, 1, 20)
    scrapes = [(1, "t"), (1, "t"), (3, "f"), (15, "t"), (21, "f")]
    rows = [(1, night, a, None, dt.datetime(2020, 1, day, 12)) for day, a in scrapes] + [(2, night, "t", None, dt.datetime(2020, 1, 2))]
    table = spark.createDataFrame(rows, "listing_id long, cal_date date, available string, price string, scraped_at timestamp")
    found = {r.lead_weeks: tuple(r)[1:] for r in availability.booking_pace(table).collect()}
    assert found == {2: (1, 2.0, 1, 0.5, 0, 0.0, 0, None), 0: (0, 0.0, 0, None, 1, 12.0, 1, 1 / 12)}


def test_recovery(spark):
    """Years 2000 to 2002; the last year has no next season yet, whatever its labels."""
    down, normal = pitching.DOWN, pitching.NORMAL
    rows = [("p", 2000, 5.0, down), ("p", 2001, 3.0, normal), ("p", 2002, 9.0, down), ("q", 2000, 4.0, down), ("q", 2002, 1.0, normal),
            ("r", 2000, None, normal), ("r", 2001, 6.0, down), ("s", 2001, 2.0, None)]
    labels = spark.createDataFrame([(*r, None, None) for r in rows], "pitcher_id string, year int, era double, era_label string, whip double, whip_label string")
    found = {r.label: tuple(r)[2:] for r in pitching.down_year_recovery(labels).collect()}
    assert found == {down: (3, 1, 1 / 3, 0, 5.0, 3.0), normal: (2, 2, 1.0, 2, 3.0, 9.0)}


def test_season_prices(spark):
    listings = rows_with(spark, LISTINGS, [{"id": i, "zipcode": z} for i, z in ((1, "1"), (1, "1"), (2, "1"), (3, "1 "))])
    lookup = spark.createDataFrame([("1", "N")], "zip5 string, neighborhood string")
    nights = [(1, 1, "t", "$10.00"), (1, 2, "t", "$1,000.00"), (2, 1, "t", "$30.00"), (2, 2, "f", "$5.00"), (2, 3, "t", "?"), (2, 4, "t", "$30.00"), (3, 1, "t", "$1")]
    rows = [(i, dt.date(2016, 5, d), a, p, dt.datetime(2016, 1, 1)) for i, d, a, p in nights]
    rows += [(1, dt.date(2016, 5, 1), "t", "$20.00", dt.datetime(2016, 1, 2)), (1, dt.date(2016, 6, 1), "f", None, None)]
    calendar = spark.createDataFrame(rows, "listing_id bigint, cal_date date, available string, price string, scraped_at timestamp")
    found = {r.month.month: tuple(r)[2:] for r in availability.neighborhood_price_season(calendar, listings, lookup).collect()}
    assert found == {5: (6, 5, 5 / 6, 270.0, 30.0), 6: (1, 0, 0.0, None, None)}


def test_fit_equals_direct_solution(spark):
    """Kind and place go together for some rows, so their effects cannot be told apart."""
    rng = np.random.default_rng(3)
    kinds, places = rng.integers(0, 4, 300), rng.integers(0, 3, 300)
    places[kinds == 3] = 7
    size, y = rng.integers(1, 9, 300), rng.standard_normal(300)
    rows = [(i, float(y[i]), int(size[i]), f"k{kinds[i]}" if kinds[i] else None, f"p{places[i]}") for i in range(300)]
    d = spark.createDataFrame(rows, "id int, y double, size int, kind string, place string")
    design = np.column_stack([np.ones(300), size, *(kinds == k for k in range(4)), *(places == p for p in (0, 1, 2, 7))]).astype(float)
    direct = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    found = {r.id: r.fitted for r in category_fit(d, "y", ["size"], ["kind", "place"]).collect()}
    assert [found[i] for i in range(300)] == pytest.approx(direct.tolist(), abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_model_has_no_bias(spark, scale):
    found = rentals.listing_price_model_job(spark, data_root(scale)).toPandas()
    assert found.id.is_unique and len(found)
    logs = np.log(found.ratio)
    assert abs(logs.mean()) < 1e-9 and logs.groupby(found.neighborhood).mean().abs().max() < 1e-9


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
HOLE = [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]
#: Shares the right side of the square; its far corner is a tip that a level line only touches.
KITE = [(4, 0), (8, 2), (4, 4), (4, 0)]


def test_points_in_outlines(spark):
    edges = [(n, *map(float, (*a, *b))) for n, ring in (("sq", SQUARE), ("sq", HOLE), ("kite", KITE)) for a, b in zip(ring, ring[1:])]
    table = spark.createDataFrame(edges, "name string, x1 double, y1 double, x2 double, y2 double")
    expected = {
        (3, 3): "sq", (1.5, 1.5): None, (1, 1.5): "sq", (2, 2): "sq", (0, 0): "sq", (5, 2): "kite", (8, 2): "kite", (-1, 2): None,
        (4, 2): "kite", (4, 4): "kite", (4, 0): "kite", (6, 1): "kite", (6.1, 1): None, (3, 0): "sq", (-1, 0): None, (-1, 4): None,
        (0.5, 1): "sq", (9, 4): None, (3, -9): None, (3, 99): None, (0.5, 2): "sq",
    }
    points = spark.createDataFrame([(float(x), float(y)) for x, y in expected], "x double, y double")
    for bands in (1, 3, 1024):
        assert {(r.x, r.y): r.name for r in locate(points, table, "name", "x", "y", bands).collect()} == expected
    assert {r.name for r in locate(points, table.limit(0), "name", "x", "y").collect()} == {None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listings_by_place(spark, scale):
    """Against a test of every listing in every zone of the neighborhoods."""
    root = data_root(scale)

    def read(name):
        return spark.read.parquet(os.path.join(root, f"{name}.parquet"))

    found = {r.neighborhood: r for r in rentals.neighborhood_density_points_job(spark, root).collect()}
    names = {r.zip5: r.neighborhood for r in read("zip_lookup").collect()}
    assert found.keys() == {*names.values(), None}

    def inside(x, y, points):
        hits = 0
        for a, b in zip(points, points[1:]):
            if (a.lat > y) != (b.lat > y) and x < a.lon + (y - a.lat) * (b.lon - a.lon) / (b.lat - a.lat):
                hits += 1
        return hits % 2 == 1

    zones = [(r.neighborhood, r.geometry) for r in rentals._member_zones(read("zones"), read("zip_lookup")).collect()]
    zips = {r.id: names.get(r.zipcode) for r in read("listings").collect()}
    counts = {n: [0, 0, 0] for n in found}
    for r in read("listing_locations").collect():
        if r.listing_id in zips and all(c is not None and math.isfinite(c) for c in (r.latitude, r.longitude)):
            place = next((n for n, g in zones if sum(inside(r.longitude, r.latitude, ring.points) for ring in g) % 2), None)
            counts[place][0] += 1
            counts[zips[r.listing_id]][1] += 1
            counts[place][2] += place == zips[r.listing_id]
    assert {n: [r.n_located, r.n_by_zip, r.n_both] for n, r in found.items()} == counts
    areas = {r.neighborhood: r.area for r in rentals.dissolve_neighborhoods_job(spark, root).collect()}
    assert all(r.per_area == (pytest.approx(r.n_located / areas[n]) if n in areas else None) for n, r in found.items())
