"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest

from tallyline.jobs import discover_queries

SHUFFLE_FREE = [
    "job_broadcast_enrich",
    "geo_fence_filter",
    "geo_grid_bin",
    "geo_distance_to_point",
    "sql_geo_functions",
]
RANKINGS = [
    "top_customers_per_book",
    "top_words_per_language",
    "top_revenue_cells_per_hour",
]


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(name):
        discover_queries()[name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SHUFFLE_FREE)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize("name", RANKINGS)
def test_rankings_apply_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_route_traffic_avoids_cross_joins_and_python_udfs(plan_of):
    assert not re.search("NestedLoop|Cartesian|Python|Arrow", plan_of("route_traffic"))


def test_side_file_lookup_scans_probes_once(plan_of):
    plan = plan_of("job_side_file_lookup")
    assert not re.search("Join|Cartesian|Exchange|BatchEvalPython", plan)
    assert (
        plan.count(") ArrowEvalPython")
        == plan.count(") Scan parquet")
        == plan.count("lookup_probes")
        == 1
    )


def test_word_lookup_runs_after_aggregation(plan_of):
    plan = plan_of("words_missing_from_side_file")
    assert plan.index("[count(1)]") < plan.index("is_in_side_text(")


@pytest.mark.parametrize(
    "name, filters",
    [
        ("geo_fence_filter", [r"GreaterThan\w*\(start_lon", r"LessThan\w*\(end_lat"]),
        (
            "cells_time_range_scan",
            [
                r"GreaterThanOrEqual\(ts_ms",
                r"LessThan\(ts_ms",
                r"EqualTo\(qualifier,groupId",
            ],
        ),
        ("geo_trip_distance", [r"EqualTo\(is_start"]),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, filters):
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of(name))
    assert all(re.search(pattern, pushed_filters) for pattern in filters)


def test_first_record_selection_prunes_columns_and_avoids_sort(plan_of):
    plan = plan_of("geo_trip_distance")
    assert "taxi_id" not in plan and "start_time" not in plan and "Sort" not in plan
