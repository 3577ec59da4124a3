"""Pitching rules on small hand-built tables with known answers."""

from __future__ import annotations

import pytest

from spindle.plans import pitching as P
from spindle.sources.schemas import PLAYERS, PLAYS

SEASON = "pitcher_id string, year int, outs bigint, walks bigint, hits bigint, earned_runs bigint, era double, whip double"


def play(game, c, event=2, outs=0, b=0, f=0, s=0, t=0, fp=None, sp=None, tp=None):
    return (game, c, event, outs, b, f, s, t, fp, sp, tp)


def seasons(spark, rows):
    """rows: (pitcher, year, outs, walks, hits, runs); rates computed as the jobs do."""
    out = []
    for pid, year, outs, walks, hits, runs in rows:
        inn = outs / 3 if outs is not None else None
        era = 9 * runs / inn if inn else None
        whip = (walks + hits) / inn if inn else None
        out.append((pid, year, outs, walks, hits, runs, era, whip))
    return spark.createDataFrame(out, SEASON)


def test_all_roles_rule_voids_runs_when_a_role_is_missing(spark):
    # runs by role: current 2, first 1, second 1; never in the third role
    rows = [
        play("TMA200004010", "p1", outs=1, b=4),
        play("TMA200004010", "p1", outs=1, b=4),
        play("TMA200004010", "p9", f=4, fp="p1"),
        play("TMA200004010", "p9", s=4, sp="p1"),
    ]
    plays = spark.createDataFrame(rows, PLAYS)
    players = spark.createDataFrame([], PLAYERS)
    strict = {r.pitcher_id: r.earned_runs for r in P.pitcher_seasons(plays, players).collect()}
    sound = {r.pitcher_id: r.earned_runs for r in P.pitcher_seasons(plays, players, all_roles=False).collect()}
    assert strict["p1"] == 0
    assert sound["p1"] == 4


def test_unreadable_years_are_left_out_and_flags_keep_nulls(spark):
    rows = [play("TMA20x004010", "p1", event=14), play("TMA200004010", "p1", event=None), play(None, "p1")]
    flags = P.play_flags(spark.createDataFrame(rows, PLAYS)).collect()
    assert len(flags) == 1
    assert flags[0].walk is None and flags[0].hit is None


def _labels(spark, rows):
    return {r.year: r for r in P.down_year_labels(seasons(spark, rows)).collect()}


def test_prior_totals_rates_ratios_and_labels(spark):
    # seasons as (outs, runs): (135, 10), (270, 50), (135, 40)
    got = _labels(spark, [("a", 2000, 135, 0, 0, 10), ("a", 2001, 270, 0, 0, 50), ("a", 2002, 135, 0, 0, 40)])
    assert [got[y].prior_outs for y in (2000, 2001, 2002)] == [0, 135, 405]
    assert got[2000].prior_era is None
    assert got[2001].prior_era == pytest.approx(2.0)
    assert got[2002].prior_era == pytest.approx(4.0)
    assert got[2001].era_ratio == pytest.approx(2.5)
    assert got[2002].era_ratio == pytest.approx(2.0)
    assert [got[y].era_label for y in (2000, 2001, 2002)] == ["exclude", "Down Year", "Down Year"]


def test_short_current_season_is_excluded(spark):
    got = _labels(spark, [("a", 2000, 135, 0, 0, 10), ("a", 2001, 134, 0, 0, 90)])
    assert got[2001].era_label == "exclude"


def test_zero_baseline(spark):
    got = _labels(spark, [("a", 2000, 135, 0, 0, 0), ("a", 2001, 135, 0, 0, 1)])
    assert got[2001].era_label == "Down Year"
    assert got[2001].era_ratio is None
    got = _labels(spark, [("a", 2000, 135, 0, 0, 0), ("a", 2001, 135, 0, 0, 0)])
    assert got[2001].era_label is None


def test_whip_threshold_is_exact(spark):
    # walks plus hits 50, then 65, with 135 outs each: exactly 1.3 times the baseline
    got = _labels(spark, [("a", 2000, 135, 20, 30, 5), ("a", 2001, 135, 25, 40, 5)])
    assert got[2001].whip_label == "Down Year"


def test_null_outs_gives_null_labels(spark):
    got = _labels(spark, [("a", 2000, 300, 1, 1, 1), ("a", 2001, None, 1, 1, 1)])
    assert got[2001].era_label is None and got[2001].whip_label is None


def test_tenure_ignores_gaps_and_followup_needs_next_calendar_year(spark):
    rows = [("a", 2000, 300, 10, 10, 10), ("a", 2001, 300, 10, 10, 80), ("a", 2003, 300, 10, 10, 10)]
    labels = P.down_year_labels(seasons(spark, rows))
    got = {r.year: r for r in labels.collect()}
    assert [got[y].tenure for y in (2000, 2001, 2003)] == [1, 2, 3]
    assert got[2001].era_label == "Down Year"
    follow = [r for r in P.down_year_followup(labels).collect() if r.metric == "era"]
    assert len(follow) == 1 and follow[0].year == 2001 and follow[0].next_value is None
    assert [r for r in P.down_year_next_seasons(labels).collect() if r.metric == "era"] == []


def _tenure_labels(spark, per_tenure):
    """Labels table with the given (normal, down) ERA counts per tenure."""
    rows = []
    k = 0
    for tenure, (normal, down) in per_tenure.items():
        for label in ["Normal Year"] * normal + ["Down Year"] * down:
            k += 1
            rows.append((f"p{k}", 2000, tenure, label, "exclude"))
    return spark.createDataFrame(rows, "pitcher_id string, year int, tenure int, era_label string, whip_label string")


def test_rate_by_tenure_strict_and_zero_fill(spark):
    labels = _tenure_labels(spark, {1: (3, 1), 2: (4, 0), 3: (0, 2)}).withColumns({"era": P.F.lit(1.0), "whip": P.F.lit(1.0)})
    strict = {r.tenure: r for r in P.down_rate_by_tenure(labels).collect() if r.metric == "era"}
    assert strict[1].rate_x1000 == pytest.approx(250.0)
    assert strict[2].rate_x1000 is None and strict[2].n_down is None
    assert 3 not in strict
    sound = {r.tenure: r for r in P.down_rate_by_tenure(labels, zero_fill=True).collect() if r.metric == "era"}
    assert [sound[t].rate_x1000 for t in (1, 2, 3)] == [250.0, 0.0, 1000.0]


def test_export_csv_round_trip_with_row_numbers(spark, scratch):
    rows = [("era", f"p{i % 7}", 1990 + i, float(i), None if i % 3 == 0 else i / 2.0) for i in range(40)]
    rows.append(("era", 'q,"x', 2001, 1.5, 2.5))  # made-up id holding the delimiter and a quote
    rows.append(("whip", "p1", 1990, 9.0, 9.0))
    followup = spark.createDataFrame(
        rows, "metric string, pitcher_id string, year int, down_value double, next_value double"
    ).repartition(5)
    out = P.export_followup_csv(spark, followup, scratch + "/export").collect()
    assert [r.row_num for r in out] == list(range(1, 42))
    keys = [(r.pitcher_id, r.year) for r in out]
    assert keys == sorted(keys)
    assert any(r.pitcher_id == 'q,"x' for r in out)
    assert sum(r.p1_era is None for r in out) == sum(1 for r in rows if r[0] == "era" and r[4] is None)
    import glob

    files = glob.glob(scratch + "/export/*.csv")
    assert len(files) == 1
    text = open(files[0]).read()
    assert text.startswith("row_num,year,pitcher_id,dy_era,p1_era")
    assert '"q,""x"' in text and ",NA" in text
    # rerun overwrites the folder
    P.export_followup_csv(spark, followup, scratch + "/export")
    assert len(glob.glob(scratch + "/export/*.csv")) == 1
