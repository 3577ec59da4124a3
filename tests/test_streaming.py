"""Streaming jobs: arrival in several batches and a restart give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from spindle.plans import availability, pitching
from spindle.sources.schemas import CALENDAR
from spindle.sources.tables import read_table
from spindle.streaming.calendar import run_calendar_stream
from spindle.streaming.pitcher_seasons import run_pitcher_season_stream
from tests.conftest import data_root
from tests.oracle import rows_of_spark


def _split(df, folder, parts, seed):
    """Write ``df`` shuffled into ``parts`` files under ``folder``; returns their paths."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        shuffled.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, incoming, upto):
    """Make the first ``upto`` batches visible in the watched folder."""
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(incoming, os.path.basename(p) + "-" + name)
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def test_pitcher_season_stream_matches_batch_after_restart(spark, scratch):
    root = data_root("sf0.001")
    plays = read_table(spark, root, "plays")
    players = read_table(spark, root, "players")
    paths = _split(plays, os.path.join(scratch, "parts"), 4, seed=7)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")

    _stage(paths, incoming, 2)
    run_pitcher_season_stream(spark, incoming, players, table, ckpt, max_files_per_trigger=1)
    _stage(paths, incoming, 4)
    result = run_pitcher_season_stream(spark, incoming, players, table, ckpt, max_files_per_trigger=1)
    # a rerun with nothing new changes nothing
    again = run_pitcher_season_stream(spark, incoming, players, table, ckpt)

    expected = pitching.pitcher_seasons(plays, players)
    assert rows_of_spark(result) == rows_of_spark(expected)
    assert rows_of_spark(again) == rows_of_spark(expected)


def test_calendar_stream_matches_batch_with_late_rows(spark, scratch):
    root = data_root("sf0.001")
    calendar = read_table(spark, root, "calendar")
    paths = _split(calendar, os.path.join(scratch, "parts"), 3, seed=11)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")

    _stage(paths, incoming, 1)
    run_calendar_stream(spark, incoming, table, ckpt)
    _stage(paths, incoming, 3)
    result = run_calendar_stream(spark, incoming, table, ckpt, max_files_per_trigger=1)

    expected = availability.calendar_latest(calendar).drop("n_versions")
    assert rows_of_spark(result) == rows_of_spark(expected)


def merged(spark, table, *batches):
    for batch in batches:
        availability.merge_calendar(batch, table)
    return rows_of_spark(availability.current_calendar(spark, table))


def files(table):
    return {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


def test_calendar_merge_keeps_the_newest_and_rewrites_only_touched_months(spark, scratch):
    calendar = read_table(spark, data_root("sf0.001"), "calendar")
    table = os.path.join(scratch, "table")
    expected = rows_of_spark(availability.calendar_latest(calendar))
    assert merged(spark, table, calendar.orderBy(F.col("scraped_at").desc())) == expected
    assert merged(spark, table, calendar, calendar.limit(500)) == expected
    before = files(table)
    one = calendar.select("listing_id").first()[0]
    # a later re-scrape of one day of one listing
    late = spark.createDataFrame([(one, dt.date(2016, 2, 5), "t", "$1.00", dt.datetime(2017, 1, 1))], CALENDAR)
    assert merged(spark, table, late) == rows_of_spark(availability.calendar_latest(calendar.unionByName(late)))
    assert {f.split("month=")[1][:7] for f in before ^ files(table)} == {"2016-02"}


def test_merges_in_any_order_and_batching_give_the_one_shot_result(spark, scratch):
    t0 = dt.datetime(2016, 1, 4, 3, 0, 0)
    rows = []
    for listing in (1, 2, 3):
        for day in (dt.date(2016, 1, 5), dt.date(2016, 2, 6), None):
            for k, (avail, price) in enumerate([("f", None), ("t", "$50.00"), ("t", "$40.00"), ("f", "$9.00")]):
                at = None if (listing + k) % 4 == 0 else t0 + dt.timedelta(hours=k % 3)
                rows.append((listing, day, avail, price, at))
    rows += rows[:7]  # copies of rows, some of which will land in other batches
    expected = rows_of_spark(availability.calendar_latest(spark.createDataFrame(rows, CALENDAR)))
    rng = random.Random(1)
    shuffled = rng.sample(rows, len(rows))
    batches = [shuffled[i::3] for i in range(3)] + [rng.sample(rows, 10)]  # the last batch repeats rows
    assert merged(spark, os.path.join(scratch, "table"), *(spark.createDataFrame(b, CALENDAR) for b in batches)) == expected


def test_merging_no_rows_into_a_new_table_gives_an_empty_state(spark, scratch):
    table = os.path.join(scratch, "t")
    assert merged(spark, table, spark.createDataFrame([], CALENDAR)) == []
    assert availability.current_calendar(spark, table).columns == ["listing_id", "cal_date", "available", "price", "scraped_at", "n_versions"]
