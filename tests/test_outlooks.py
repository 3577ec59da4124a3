"""Gaps in calendars, prices a year apart, hospitals nearby and the odds of a down year."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from spindle.operators.fit import chances
from spindle.operators.location import within_km
from spindle.plans import availability, hospitals, pitching
from spindle.sources.schemas import CHARGES, LISTINGS
from tests.test_comparisons import rows_with

CALENDAR = "listing_id bigint, cal_date date, available string, price string, scraped_at timestamp"


def test_unbookable_nights(spark):
    """Listing 1: gaps of one and two nights, a long one, and runs at a missing date and the edges."""
    states = "t f t f t t f t t t f t . t f t"
    nights = [(1, dt.date(2020, 1, 1) + dt.timedelta(i), a, f"${i}.50", None) for i, a in enumerate(states.split()) if a != "."]
    nights[5] = (*nights[5][:3], "?", None)
    nights += [(i, *r[1:]) for r in nights for i in (2, 3)]
    listings = rows_with(spark, LISTINGS, [{"id": i, "minimum_nights": n} for i, n in ((1, 3), (1, 3), (2, 1))])
    found = availability.unbookable_nights(spark.createDataFrame(nights, CALENDAR), listings).collect()
    assert sorted((r.listing_id, r.first_night.day, r.last_night.day, r.nights, r.minimum_nights, r.lost_usd) for r in found) == [
        (1, 3, 3, 1, 3, Decimal("2.50")),
        (1, 5, 6, 2, 3, Decimal("4.50")),
    ]


def test_price_rise(spark):
    """Nights 1 to 3 are known in both years; of two new rows for night 1 the free, dearer one counts."""
    old = [(1, dt.date(2015, 1, d), a, p, None) for d, a, p in ((1, "t", "$100.00"), (2, "t", None), (3, "f", "$1.00"), (9, "t", "$1.00"))]
    new = [(1, 1, "f", 999), (1, 1, "t", 120), (1, 1, "t", 110), (1, 2, "t", 50), (1, 3, "t", 50), (1, 4, "t", 1), (2, 1, "t", 1)]
    new = [(i, dt.date(2015, 1, d) + dt.timedelta(364), a, Decimal(p)) for i, d, a, p in new]
    nights = spark.createDataFrame(new, "listing_id bigint, cal_date date, available string, price_usd decimal(18,2)")
    listings = rows_with(spark, LISTINGS, [{"id": i, "zipcode": "1"} for i in (1, 1, 2)])
    lookup = spark.createDataFrame([("1", "N")], "zip5 string, neighborhood string")
    (row,) = availability.rental_price_rise(nights, spark.createDataFrame(old, CALENDAR), listings, lookup).collect()
    assert tuple(row) == ("N", 3, 2, 3, 1, 100.0, 120.0, pytest.approx(0.2))


def kilometers(a, b):
    """The angle between two unit vectors times the radius."""
    (x, y) = (np.array([math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)]) for p, q in (np.radians(a), np.radians(b)))
    return 6371 * math.atan2(np.linalg.norm(np.cross(x, y)), x @ y)


def test_near_pairs_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    spots = [(47, 8), (89.9, 10), (0, 180), (-33, -180)]
    places = [(i, float(np.clip(lat + rng.normal(0, 0.5), -90, 90)), float(lon + rng.normal(0, 0.5))) for i, (lat, lon) in enumerate(spots * 40)]
    places += [(900, 47.0, 8.0), (901, 47.0, 8.0), (902, 90.0, 0.0), (903, 90.0, 77.0)]
    found = {(r.id, r.other): r.distance_km for r in within_km(spark.createDataFrame(places, "id int, lat double, lon double"), "id", 50).collect()}
    expected = {(a[0], b[0]): d for a in places for b in places if a != b and (d := kilometers(a[1:], b[1:])) <= 50}
    assert found == pytest.approx(expected, abs=1e-6)
    assert len(found) > 400 and all(found[b, a] == d for (a, b), d in found.items())


def test_cheaper_hospital(spark):
    """Providers 1 to 3 are near each other, 4 is far and 5 has no place. Charges of 2 and 3 tie."""
    charges = [(1, "a", 1, "$10.00"), (1, "a", 3, "$30.00"), (2, "a", 1, "$20.00"), (3, "a", 2, "$20.00"), (4, "a", 1, "$1.00"), (5, "a", 1, "$1.00"),
               (1, "b", 1, "$5.00"), (3, "c", 0, "$5.00"), (3, "c", 1, None)]
    names = ("provider_id", "drg_definition", "total_discharges", "average_covered_charges", "provider_street_address", "provider_city", "provider_state")
    table = rows_with(spark, CHARGES, [dict(zip(names, (*r, str(r[0]), "C", "S"))) for r in charges])
    spots = spark.createDataFrame([("1, c s", 10.0, 10.0), ("2, C S", 10.1, 10.0), ("3, C  S", 10.0, 10.2), ("4, C S", 12.0, 10.0)], "address string, lat double, lon double")
    found = {(r.provider_id, r.drg_definition): tuple(r)[2:] for r in hospitals.cheaper_hospital_nearby(table, spots).collect()}
    near = {k: pytest.approx(kilometers(*k)) for k in (((10, 10), (10.1, 10)), ((10.1, 10), (10, 10.2)), ((10, 10.2), (10.1, 10)))}
    first, second, third = near.values()
    assert found == {
        (1, "a"): (25.0, 2, 2, 20.0, first, 5.0),
        (2, "a"): (20.0, 2, 3, 20.0, second, 0.0),
        (3, "a"): (20.0, 2, 2, 20.0, third, 0.0),
        (4, "a"): (1.0, 0, None, None, None, None),
        (1, "b"): (5.0, 0, None, None, None, None),
    }


def test_cheaper_hospital_equals_all_pairs(spark):
    """Forty hospitals around one town with few different charges, so that many tie."""
    rng = np.random.default_rng(3)
    spots = {i: (float(40 + rng.normal(0, 0.3)), float(5 + rng.normal(0, 0.3))) for i in range(40)}
    charges = {(i, d): float(rng.integers(1, 5)) for i in spots for d in "abc" if rng.random() < 0.7}
    table = rows_with(spark, CHARGES, [
        {"provider_id": i, "drg_definition": d, "total_discharges": 2, "average_covered_charges": f"${c}", "provider_street_address": str(i), "provider_city": "C", "provider_state": "S"}
        for (i, d), c in charges.items()
    ])
    gazetteer = spark.createDataFrame([(f"{i}, C S", *p) for i, p in spots.items()], "address string, lat double, lon double")
    expected = {}
    for (i, d), c in charges.items():
        near = [(charges[j, d], j) for j in spots if j != i and (j, d) in charges and kilometers(spots[i], spots[j]) <= 50]
        expected[i, d] = (c, len(near), min(near)[1] if near else None, min(near)[0] if near else None)
    found = {(r.provider_id, r.drg_definition): tuple(r)[2:6] for r in hospitals.cheaper_hospital_nearby(table, gazetteer).collect()}
    assert found == expected


def test_chances_are_the_best_fit(spark):
    """At the best fit the slope of the penalized loss is zero."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2)) * [3, 0.1] + [50, 2]
    y = rng.random(400) < 1 / (1 + np.exp(-(x[:, 0] - 52)))
    rows = [("mixed", int(b), *map(float, a), 7.0) for a, b in zip(x, y)] + [("mixed", None, 50.0, 2.0, 7.0)]
    rows += [("split", int(i > 5), float(i), 0.0, 7.0) for i in range(12)] + [("all", 1, 1.0, 2.0, 7.0), ("all", None, 1.0, 2.0, 7.0), ("none", None, 1.0, 1.0, 7.0)]
    data = spark.createDataFrame(rows, "kind string, y int, a double, b double, same double")
    found = chances(data, "kind", "y", ["a", "b", "same"]).toPandas()
    assert len(found) == len(rows) - 1 and set(found.chance[found.kind == "all"]) == {1.0}
    for kind in ("mixed", "split"):
        known = found[(found.kind == kind) & found.y.notna()]
        assert known.chance.sum() == pytest.approx(known.y.sum(), abs=1e-7)
        z = np.column_stack([(known[c] - known[c].mean()) / (known[c].std(ddof=0) or 1) for c in ("a", "b")])
        score = np.log(known.chance / (1 - known.chance)).to_numpy()
        effects = np.linalg.lstsq(np.column_stack([np.ones(len(z)), z]), score, rcond=None)[0][1:]
        assert z.T @ (known.chance - known.y).to_numpy() + effects == pytest.approx(0, abs=1e-6)


SEASONS = "pitcher_id string, year int, outs bigint, walks bigint, hits bigint, earned_runs bigint, debut_year int"


def seasons_of(spark, rows):
    return pitching.with_rates(spark.createDataFrame(rows, SEASONS))


def test_aging_curve(spark):
    """p pitches three seasons in a row, q misses one, r has too few outs, s no debut year."""
    rows = [("p", 2000, 270, 10, 20, 10, 1999), ("p", 2001, 135, 5, 10, 20, 1999), ("p", 2002, 270, 0, 30, 30, 1999), ("q", 2000, 300, 1, 1, 1, 2000),
            ("q", 2002, 300, 1, 1, 1, 2000), ("r", 2000, 134, 1, 1, 1, 2000), ("r", 2001, 300, 1, 1, 1, 2000), ("s", 2000, 300, 1, 1, 1, None), ("s", 2001, 300, 1, 1, 1, None)]
    found = {r.experience: tuple(r)[1:] for r in pitching.pitcher_aging_curve(seasons_of(spark, rows)).collect()}
    assert found == {1: (1, 1.0, 4.0, pytest.approx(1 / 3), pytest.approx(1 / 3)), 2: (1, 4.0, 3.0, pytest.approx(1 / 3), pytest.approx(1 / 3))}


def test_down_year_risk(spark):
    """Past seasons are those labelled; p and q were active last and have a coming season, r has too few outs."""
    rows = [(p, year, 200, 30, 40, runs, 1990) for p, all_runs in (("p", (20, 60, 20, 25)), ("q", (30, 30, 90, 31)), ("old", (20, 21))) for year, runs in zip(range(2000, 2004), all_runs)]
    seasons = seasons_of(spark, [*rows, ("r", 2003, 100, 1, 1, 1, 2003)])
    found = pitching.down_year_risk(seasons).toPandas()
    labels = {(r.pitcher_id, r.year): r.era_label == pitching.DOWN for r in pitching.down_year_labels(seasons).where("era_label in ('Down Year', 'Normal Year')").collect()}
    era = found[found.metric == "era"]
    known, coming = era[era.was_down.notna()], era[era.was_down.isna()]
    assert {(r.pitcher_id, r.year): bool(r.was_down) for r in known.itertuples()} == labels and any(labels.values())
    assert sorted(zip(coming.pitcher_id, coming.year)) == [("p", 2004), ("q", 2004)]
    assert known.chance.sum() == pytest.approx(known.was_down.sum()) and coming.chance.between(0, 1).all()
    assert pitching.down_year_risk(seasons.limit(0)).count() == 0
