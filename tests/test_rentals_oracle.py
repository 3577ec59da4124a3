"""Rental and availability jobs against independently written DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from spindle.plans import availability as A
from spindle.plans import rentals as R
from spindle.plans import rentals_sql as S
from tests.oracle import assert_matches, duck

CASES = [
    ("city_zones", R.city_zones_job),
    ("zone_neighborhoods", R.zone_neighborhoods_job),
    ("neighborhood_population", R.neighborhood_population_job),
    ("neighborhood_stats", R.neighborhood_stats_job),
    ("listings_outside_neighborhoods", R.listings_outside_neighborhoods_job),
    ("neighborhood_classes", R.neighborhood_classes_job),
    ("ingest_listings", R.ingest_listings_job),
    ("calendar_latest", A.calendar_latest_job),
    ("calendar_quality_report", A.calendar_quality_report_job),
    ("availability_share", A.availability_share_job),
    ("availability_share_latest", A.availability_share_latest_job),
    ("availability_review_fit", A.availability_review_fit_job),
    ("review_fit_fitted_values", A.review_fit_fitted_values_job),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches(job(spark, root), duck(root), S.ORACLES[name])
