"""Text files read by column name, exports that keep text, and repeated loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spindle.operators.density import density_at_points, grid_parameters
from spindle.plans import pitching, rentals


def write(folder: str, name: str, text: str) -> str:
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def test_export_keeps_ids(spark, scratch):
    ids = ["p1 ", " p2", "NA", 'p"3,']
    rows = [("era", 2000, i, 1.5, None) for i in ids]
    followup = spark.createDataFrame(rows, "metric string, year int, pitcher_id string, down_value double, next_value double")
    got = pitching.export_followup_csv(spark, followup, f"{scratch}/out").collect()
    assert sorted(r.pitcher_id for r in got) == sorted(ids)
    assert {(r.dy_era, r.p1_era) for r in got} == {(1.5, None)}


def test_each_load_keeps_its_own_unreadable_plays(spark, scratch):
    def load(game: str, name: str) -> int:
        plays = spark.createDataFrame([(game,)], "game_id string")
        source = plays.select(*[F.col("game_id") if f.name == "game_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in pitching.PLAYS])
        pitching.ingest_plays(spark, source, f"{scratch}/plays", f"{scratch}/aside", name)
        return spark.read.parquet(f"{scratch}/aside").count()

    assert [load("ANA????", "first"), load("ANA201004050", "second"), load("ANA????", "first")] == [1, 1, 1]


def test_kernel_is_normalized_over_its_whole_reach(spark):
    points = spark.createDataFrame([(1.0, float(y)) for y in range(50)], "x double, y double")
    p = grid_parameters(points, "x", "y", [], 128).first()
    assert p.kx == 143 and p.normx == pytest.approx(106.04, abs=0.01)


def test_a_point_between_two_nodes_goes_to_the_lower(spark):
    params = spark.createDataFrame([("g", 0.1, 0.3, 0.0, 1.0)], "g string, lox double, dx double, loy double, dy double")
    grid = spark.createDataFrame([("g", i, 0, float(i)) for i in range(9)], "g string, ix int, iy int, density double")
    points = spark.createDataFrame([("g", 0.1 + 0.3 * (i + 0.5), 0.0) for i in range(8)], "g string, x double, y double")
    got = density_at_points(points, grid, params, "x", "y", ["g"]).orderBy("x").collect()
    assert [r.density for r in got] == [float(i) for i in range(8)]


def test_listing_file_with_other_columns_first(spark, scratch):
    names = [f for f in rentals.LISTINGS.fieldNames() if f != "id"]
    path = write(scratch, "l.csv", ",".join(["listing_url", *names, "id"]) + "\n" + ",".join(["u", *["5"] * len(names), "9"]) + "\n")
    row = rentals.read_listing_file(spark, path).first()
    assert (row.id, row.zipcode, row.price) == (9, "5", "5")
