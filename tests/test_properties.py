"""Properties that must hold for any input, checked on generated small tables."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindle.operators.geometry import boundary_edges, edge_measures
from spindle.operators.histogram import histogram
from spindle.plans import pitching

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.floats(-50, 150, allow_nan=False), min_size=1, max_size=60), st.integers(2, 12))
def test_bin_counts_add_up_to_values_within_limits(spark, values, bins):
    df = spark.createDataFrame([("f", v) for v in values], "f string, x double")
    got = histogram(df, F.col("x"), ["f"], F.lit(0.0), F.lit(100.0), bins).collect()
    kept = sum(1 for v in values if 0 <= v <= 100)
    assert sum(r.n for r in got) == kept
    assert len(got) == (bins if kept else 0)


SEASON = "pitcher_id string, year int, outs bigint, walks bigint, hits bigint, earned_runs bigint, era double, whip double"


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 60), st.integers(0, 80)), min_size=2, max_size=8),
       st.integers(0, 400))
def test_a_baseline_never_changes_when_a_later_season_changes(spark, seasons, new_outs):
    def frame(rows):
        out = []
        for i, (outs, runs, wh) in enumerate(rows):
            inn = outs / 3
            out.append(("a", 2000 + i, outs, wh // 2, wh - wh // 2, runs, 9 * runs / inn if inn else None,
                        wh / inn if inn else None))
        return spark.createDataFrame(out, SEASON)

    changed = list(seasons)
    changed[-1] = (new_outs, changed[-1][1] + 1, changed[-1][2])
    cols = ["year", "tenure", "prior_outs", "prior_earned_runs", "prior_walks_hits", "era_label", "whip_label"]
    a = sorted(tuple(r) for r in pitching.down_year_labels(frame(seasons)).select(cols).collect())[:-1]
    b = sorted(tuple(r) for r in pitching.down_year_labels(frame(changed)).select(cols).collect())[:-1]
    assert a == b


GEOM = "array<struct<piece:int,hole:boolean,points:array<struct<lon:double,lat:double>>>>"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dissolve_preserves_area(spark, seed):
    rng = random.Random(seed)
    rows = []
    for k in range(36):
        x0, y0 = k % 6, k // 6
        pts = [(x0, y0), (x0 + 1, y0), (x0 + 1, y0 + 1), (x0, y0 + 1), (x0, y0)]
        if rng.random() < 0.5:
            pts = pts[::-1]
        geometry = [{"piece": 1, "hole": False, "points": [{"lon": float(a), "lat": float(b)} for a, b in pts]}]
        rows.append((k, f"g{rng.randrange(4)}", geometry))
    layer = spark.createDataFrame(rows, f"feature_id int, g string, geometry {GEOM}")
    got = {r.g: r.area for r in edge_measures(boundary_edges(layer, "g"), "g").collect()}
    members = {}
    for _, g, _ in rows:
        members[g] = members.get(g, 0) + 1
    assert got == pytest.approx({g: float(n) for g, n in members.items()})
