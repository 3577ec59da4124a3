"""Ingest jobs: partition replacement, quarantine and unreadable-value counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spindle.plans import charges, pitching, rentals
from spindle.sources.schemas import CHARGES, LISTINGS, PLAYS


def play(game, c="p1"):
    return (game, c, 2, 1, 0, 0, 0, 0, None, None, None)


def test_rerunning_a_season_replaces_only_its_partition(spark, scratch):
    target, quarantine = os.path.join(scratch, "plays"), os.path.join(scratch, "bad")
    first = [play("TMA199004010")] * 3 + [play("TMA199104010")] * 2 + [play("TMAxx9104010"), play(None)]
    out = pitching.ingest_plays(spark, spark.createDataFrame(first, PLAYS), target, quarantine)
    assert sorted((r.year, r.n) for r in out.groupBy("year").agg(F.count("*").alias("n")).collect()) == [(1990, 3), (1991, 2)]
    assert spark.read.parquet(quarantine).count() == 2
    rerun = [play("TMA199004010", "p2")] * 4
    out = pitching.ingest_plays(spark, spark.createDataFrame(rerun, PLAYS), target, quarantine)
    got = sorted((r.year, r.c_pitcher, r.n) for r in out.groupBy("year", "c_pitcher").agg(F.count("*").alias("n")).collect())
    assert got == [(1990, "p2", 4), (1991, "p1", 2)]
    assert out.columns[:2] == ["game_id", "year"]


def test_charge_ingest_counts_unreadable_money(spark, scratch):
    base = ("612 - X", 1, "H", "1 MAIN ST", "HARLOW", "KA", "00001", "KA - Harlow", 20)
    rows = [base + ("$1,204.10", "", "$9.00"), base + ("1d", None, "$8.00"), base + ("$5.00", "$6.00", "$7.00")]
    table, unreadable = charges.ingest_charges(spark, spark.createDataFrame(rows, CHARGES), os.path.join(scratch, "c"))
    assert unreadable == {"covered_charge": 1, "total_payment": 0, "medicare_payment": 0}
    got = sorted((r.covered_charge, r.total_payment) for r in table.collect() if r.covered_charge is not None)
    assert [float(c) for c, _ in got] == [5.0, 1204.1]


def test_listing_ingest_keeps_free_text_and_counts_bad_prices(spark, scratch):
    # made-up listing text with a newline, quotes and non-ASCII letters
    text = 'Sunny "loft"\nnear the café'
    rows = [(1, 2, "61101 ", "House", "Entire", 2, "$1,250.00", 1, 1, 3, 95.0, "n", text),
            (1, 2, "61101 ", "House", "Entire", 2, "$1,250.00", 1, 1, 3, 95.0, "n", text),
            (2, 2, "6110", "Loft", "Private", 1, "call", None, 1, 0, None, "m", None)]
    table, unreadable = rentals.ingest_listings(spark, spark.createDataFrame(rows, LISTINGS), os.path.join(scratch, "l"))
    got = sorted(table.collect(), key=lambda r: r.id)
    assert len(got) == 3 and unreadable == 1
    assert got[0].description == text and got[0].zipcode == "61101 "
    assert float(got[0].price_usd) == 1250.0 and got[2].price_usd is None


def test_plays_of_a_season_are_gathered_before_they_are_written(spark, scratch):
    """Two seasons read by six tasks: a task that sorted all it reads would write a file of each."""
    rows = spark.range(0, 600, 1, 6).selectExpr("concat('ABC', 2000 + id % 2, '04010') AS game_id", "cast(id AS int) AS event")
    source = rows.select(*(F.col(c.name) if c.name in rows.columns else F.lit(None).cast(c.dataType).alias(c.name) for c in PLAYS))
    out = pitching.ingest_plays(spark, source, f"{scratch}/plays", f"{scratch}/aside")
    assert out.count() == 600
    assert len(out.inputFiles()) == 2
