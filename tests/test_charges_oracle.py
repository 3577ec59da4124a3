"""Charge and hospital-map jobs against independently written DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from spindle.plans import charges as C
from spindle.plans import charges_sql as S
from spindle.plans import hospitals as H
from tests.oracle import assert_matches, duck

CASES = [
    ("ingest_charges", C.ingest_charges_job, S.INGEST_CHARGES),
    ("charge_histograms", C.charge_histograms_job, S.CHARGE_HISTOGRAMS),
    ("provider_dimension", C.provider_dimension_job, S.PROVIDER_DIMENSION),
    ("provider_name_variants", C.provider_name_variants_job, S.PROVIDER_NAME_VARIANTS),
    ("provider_weighted_means", C.provider_weighted_means_job, S.PROVIDER_WEIGHTED_MEANS),
    ("charges_quality_report", C.charges_quality_report_job, S.CHARGES_QUALITY_REPORT),
    ("gazetteer_dedup", H.gazetteer_dedup_job, S.GAZETTEER_DEDUP),
    ("geocode_providers", H.geocode_providers_job, S.GEOCODE_PROVIDERS),
    ("top_hospitals", H.top_hospitals_job, S.TOP_HOSPITALS),
    ("map_extent", H.map_extent_job, S.MAP_EXTENT),
    ("hospital_map_points", H.hospital_map_points_job, S.HOSPITAL_MAP_POINTS),
    ("hospital_map_labels", H.hospital_map_labels_job, S.HOSPITAL_MAP_LABELS),
    ("hospital_map_legend", H.hospital_map_legend_job, S.HOSPITAL_MAP_LEGEND),
    ("county_outline_vertices", H.county_outline_vertices_job, S.COUNTY_OUTLINE_VERTICES),
    ("county_viewport_features", H.county_viewport_features_job, S.COUNTY_VIEWPORT_FEATURES),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches(job(spark, root), duck(root), sql)
