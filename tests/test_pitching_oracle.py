"""Pitching jobs against independently written DuckDB SQL, on generated and odd tables."""

from __future__ import annotations

import pytest

from spindle.plans import pitching as P
from spindle.plans import pitching_sql as S
from tests.conftest import data_root
from tests.oracle import assert_matches, duck

CASES = [
    ("play_flags", P.play_flags_job, S.PLAY_FLAGS),
    ("runs_by_role", P.runs_by_role_job, S.RUNS_BY_ROLE),
    ("pitcher_seasons", P.pitcher_seasons_job, S.PITCHER_SEASONS),
    ("pitcher_seasons_sound_credit", P.pitcher_seasons_sound_credit_job, S.PITCHER_SEASONS_SOUND_CREDIT),
    ("pitchers_missing_from_index", P.pitchers_missing_from_index_job, S.PITCHERS_MISSING_FROM_INDEX),
    ("plays_quality_report", P.plays_quality_report_job, S.PLAYS_QUALITY_REPORT),
    ("career_baselines", P.career_baselines_job, S.CAREER_BASELINES),
    ("down_year_labels", P.down_year_labels_job, S.DOWN_YEAR_LABELS),
    ("down_year_counts", P.down_year_counts_job, S.DOWN_YEAR_COUNTS),
    ("down_rate_by_tenure", P.down_rate_by_tenure_job, S.DOWN_RATE_BY_TENURE),
    ("down_rate_by_tenure_zero_fill", P.down_rate_by_tenure_zero_fill_job, S.DOWN_RATE_BY_TENURE_ZERO_FILL),
    ("down_rate_trend", P.down_rate_trend_job, S.DOWN_RATE_TREND),
    ("down_rate_fitted_values", P.down_rate_fitted_values_job, S.DOWN_RATE_FITTED_VALUES),
    ("tenure_bubble_sizes", P.tenure_bubble_sizes_job, S.TENURE_BUBBLE_SIZES),
    ("down_year_followup", P.down_year_followup_job, S.DOWN_YEAR_FOLLOWUP),
    ("down_year_next_seasons", P.down_year_next_seasons_job, S.DOWN_YEAR_NEXT_SEASONS),
    ("export_followup_csv", P.export_followup_csv_job, S.EXPORT_FOLLOWUP_CSV),
    ("ingest_plays", P.ingest_plays_job, S.INGEST_PLAYS),
    ("ingest_players", P.ingest_players_job, S.INGEST_PLAYERS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    import os

    root = data_root(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(job(spark, root), duck(root), sql)
