"""Rules on small hand-built tables: ties, nulls, normalization, scales."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spindle.plans import availability, hospitals, pitching, rentals
from spindle.sources.schemas import CALENDAR, GAZETTEER, LISTINGS, ZIP_LOOKUP, ZONES
from spindle.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import rows_of_spark

T0 = dt.datetime(2016, 1, 4, 3, 0, 0)


def test_latest_calendar_row_rules(spark):
    d = dt.date(2016, 1, 5)
    rows = [
        (1, d, "f", None, T0),
        (1, d, "t", "$50.00", T0 + dt.timedelta(days=1)),  # newer scrape wins
        (1, d, "t", "$50.00", T0 + dt.timedelta(days=1)),  # exact repeat counts once
        (2, d, "f", None, T0),
        (2, d, "t", "$10.00", T0),  # same time: available wins
        (3, d, "t", "$10.00", T0),
        (3, d, "t", "$90.00", T0),  # same time, both available: greater price text
        (4, d, "t", "$10.00", None),
        (4, d, "f", None, T0),  # a known scrape time beats none
    ]
    got = {r.listing_id: r for r in availability.calendar_latest(spark.createDataFrame(rows, CALENDAR)).collect()}
    assert (got[1].available, got[1].n_versions) == ("t", 2)
    assert got[2].available == "t"
    assert got[3].price == "$90.00"
    assert got[4].available == "f" and got[4].n_versions == 2


def test_share_counts_raw_rows_and_latest_state(spark):
    d1, d2 = dt.date(2016, 1, 5), dt.date(2016, 1, 6)
    rows = [(1, d1, "t", "$1", T0)] * 2 + [(1, d2, "t", "$1", T0), (1, d2, "f", None, T0 + dt.timedelta(1))]
    rows += [(2, d1, "f", None, T0)]
    cal = spark.createDataFrame(rows, CALENDAR)
    raw = {r.listing_id: r.n_available for r in availability.availability_share(cal).collect()}
    assert raw == {1: 3}
    latest = {r.listing_id: (r.n_days, r.n_available) for r in availability.availability_share_latest(cal).collect()}
    assert latest == {1: (2, 1), 2: (1, 0)}


def test_bubble_sizes_and_diverging_scores(spark):
    cols = ["rank", "provider_id", "provider_name", "lat", "lon", "total_discharges", "markup"]
    rows = [(1, 1, "a", 30.0, -120.0, 100, 3.0), (2, 2, "b", 31.0, -121.0, 50, 6.0), (3, 3, "c", 32.0, -122.0, 25, 10.0)]
    rows += [(4, 4, "d", None, None, 500, 1.0), (5, 5, "e", 31.0, -120.5, 10, None)]
    top = spark.createDataFrame(rows, cols)
    got = {r.rank: r for r in hospitals.hospital_map_points(top).collect()}
    assert sorted(got) == [1, 2, 3, 5]
    height = 32.0 - 30.0 + 0.2
    assert got[1].size == pytest.approx(170 / height)
    assert got[2].size == pytest.approx(170 / height / 2)
    assert [got[k].score for k in (1, 2, 3)] == [pytest.approx(0.125), pytest.approx(0.5), pytest.approx(1.0)]
    assert got[5].score is None


def test_gazetteer_keys_are_normalized(spark):
    # made-up addresses for the test
    rows = [(" 12 main st,  harlow ka", 1.0, 2.0), ("12 MAIN ST, HARLOW\tKA", 3.0, 4.0), ("   ", 9.0, 9.0)]
    got = hospitals.gazetteer_dedup(spark.createDataFrame(rows, GAZETTEER)).collect()
    assert [(r.address_key, r.n_rows, r.lat, r.lon) for r in got] == [("12 MAIN ST, HARLOW KA", 2, 2.0, 3.0)]


def test_city_zones_drop_unreadable_codes(spark):
    rows = [(1, "61101", 10, None), (2, "61110", 10, None), (3, "6115x", 10, None), (4, "61154", 10, None), (5, "61145", 1, None)]
    got = sorted(r.feature_id for r in rentals.city_zones(spark.createDataFrame(rows, ZONES)).collect())
    assert got == [1, 4]


def test_listings_outside_count_null_zip_as_its_own_row(spark):
    base = (1, "House", "Entire", 2, "$10.00", 1, 1, 1, 90.0, "n", "d")
    def listing(i, z):
        return (i, 7, z, *base[1:])
    rows = [listing(1, None), listing(1, None), listing(2, None), listing(3, "61101-1234"), listing(4, "61101")]
    lookup = spark.createDataFrame([("61101", "Dockside")], ZIP_LOOKUP)
    got = {r.zipcode: (r.n_rows, r.n_listings) for r in rentals.listings_outside_neighborhoods(spark.createDataFrame(rows, LISTINGS), lookup).collect()}
    assert got == {None: (3, 2), "61101-1234": (1, 1)}


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("sf0.001")
    plays, players = read_table(spark, root, "plays"), read_table(spark, root, "players")
    scattered = plays.repartition(13, F.rand(1))
    a = pitching.down_year_labels(pitching.pitcher_seasons(plays, players))
    b = pitching.down_year_labels(pitching.pitcher_seasons(scattered, players))
    assert rows_of_spark(a) == rows_of_spark(b)
