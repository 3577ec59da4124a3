"""Physical plan checks: work stays in the JVM, filters reach the scan, and large
inputs are reduced before they are shuffled."""

from __future__ import annotations

import pytest

from spindle.plans import availability, charges, hospitals, pitching, rentals
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JVM_ONLY = [
    pitching.pitcher_seasons_job,
    pitching.down_year_labels_job,
    pitching.down_rate_trend_job,
    pitching.plays_quality_report_job,
    charges.charge_histograms_job,
    charges.charges_quality_report_job,
    hospitals.top_hospitals_job,
    hospitals.county_viewport_features_job,
    hospitals.hospital_map_labels_job,
    hospitals.hospital_map_legend_job,
    rentals.neighborhood_stats_job,
    rentals.neighborhood_classes_job,
    rentals.neighborhood_centroids_job,
    availability.calendar_quality_report_job,
    availability.availability_review_fit_job,
    availability.availability_sparse_points_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_dissolve_runs_python_only_for_ring_chaining(spark):
    plan = _plan(rentals.dissolve_neighborhoods_job(spark, data_root("sf0.001")))
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_histogram_filters_reach_the_scan_and_columns_are_pruned(spark):
    plan = _plan(charges.charge_histograms_job(spark, data_root("sf0.001")))
    assert "PushedFilters: [In(drg_definition" in plan or "In(drg_definition" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "provider_name" not in scan and "average_medicare_payments" not in scan


def test_play_aggregation_combines_before_the_shuffle(spark):
    plan = _plan(pitching.pitcher_seasons_job(spark, data_root("sf0.001")))
    below_exchange = plan.split("Exchange hashpartitioning(pitcher_id")[1]
    assert "partial_sum" in below_exchange or "partial_count" in below_exchange


def test_sparse_points_limit_each_group_before_the_shuffle(spark):
    plan = availability.availability_sparse_points_job(spark, data_root("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def _fed_by_aggregates(plan: str) -> bool:
    """Whether the operator under every shuffle (past a sort) is an aggregation."""
    lines = [line.strip(" +-:") for line in plan.splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("Exchange hashpartitioning("):
            below = [x for x in lines[i + 1 :] if not x.startswith("Sort [")][0]
            if not below.startswith(("HashAggregate", "SortAggregate", "ObjectHashAggregate")):
                return False
    return True


def _dealt_then_combined(plan: str) -> bool:
    """Whether rows are dealt out before anything holds them, and combined before they move again."""
    dealt = [part for part in plan.split("Exchange ")[1:] if "REPARTITION_BY_COL" in part.splitlines()[0]]
    rest = "\n".join(line for line in plan.splitlines() if "REPARTITION_BY_COL" not in line)
    return bool(dealt) and not any("Aggregate" in part for part in dealt) and _fed_by_aggregates(rest)


def test_latest_calendar_rows_combine_map_side_and_gather_no_versions(spark):
    from spindle.sources.tables import read_table

    calendar = read_table(spark, data_root("sf0.001"), "calendar")
    plan = _plan(availability.calendar_latest(calendar))
    assert "collect_list" not in plan and "RepartitionByExpression" not in plan
    assert plan.count("Exchange hashpartitioning(") == 2  # copies, then versions per day
    assert _dealt_then_combined(plan)


def test_new_nights_are_dealt_out_before_they_are_sorted(spark):
    """What reads the new nights passes them on; nothing is sorted or grouped there."""
    from spindle.sources.tables import read_table

    root = data_root("sf0.001")
    nights = spark.range(9).selectExpr("id as listing_id", "current_date() as cal_date", "'t' as available", "cast(id as decimal(18,2)) as price_usd")
    plan = _plan(availability.rental_price_rise(nights, *(read_table(spark, root, t) for t in ("calendar", "listings", "zip_lookup"))))
    read = plan[: plan.index("Range (0, 9")]
    assert "Aggregate" not in read[read.rindex("Exchange ") :] and "REPARTITION_BY_COL" in read[read.rindex("Exchange ") :]


def test_near_hospitals_are_compared_without_sorting_pairs(spark):
    plan = _plan(hospitals.cheaper_hospital_nearby_job(spark, data_root("sf0.001")))
    assert "SortAggregate" not in plan and "partial_min(offer" in plan


def test_calendar_report_does_not_cluster_a_listing_into_one_task(spark):
    plan = _plan(availability.calendar_quality_report_job(spark, data_root("sf0.001")))
    assert "REPARTITION_BY_COL" not in plan
    assert _fed_by_aggregates(plan)


@pytest.mark.parametrize(
    "job", [hospitals.top_hospitals_job, hospitals.hospital_map_points_job], ids=["top_hospitals", "hospital_map_points"]
)
def test_locating_the_top_hospitals_does_not_read_charges_again(spark, job):
    """The ranked rows are checkpointed; what is left to run reads only them and the gazetteer."""
    plan = _plan(job(spark, data_root("sf0.001")))
    assert "gazetteer.parquet" in plan and "charges.parquet" not in plan
