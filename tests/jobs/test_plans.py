"""Check the physical plan properties that determine whether a job scales."""

import contextlib
import io
import re

import pytest

from farelane.jobs import all_jobs
from farelane.operators import joins
from farelane.plans.warehouse import layers
from farelane.plans.warehouse.views import view

JOBS = all_jobs()


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_plan_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "category_frequencies",
        "distance_histograms",
        "post_link_counts",
        "quarterly_service_grid",
        "rank_rides_by_distance",
        "rating_score_roc",
        "running_ride_totals",
    ],
)
def test_grids_totals_and_rankings_avoid_cross_joins(spark, skewed_dir, name):
    plan = explain_plan(JOBS[name](spark, skewed_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name",
    [
        "attach_random_draws",
        "check_ride_distances",
        "derive_ride_columns",
        "fit_duration_line",
        "handle_missing_rider_values",
        "split_riders",
        "tokenize_reviews",
    ],
)
def test_row_wise_jobs_scan_once_without_shuffles_or_python_udfs(
    spark, awkward_dir, name
):
    plan = explain_plan(JOBS[name](spark, awkward_dir))
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, r"\w+Python"),
    ) == (1, 0, 0)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = explain_plan(JOBS["fit_duration_line"](spark, awkward_dir))
    assert "EqualTo(cancelled,0)" in plan
    assert (
        "ReadSchema: struct<id:string,distance:int,duration:int,cancelled:int>" in plan
    )


@pytest.mark.parametrize(
    ("name", "expression"),
    [("post_link_counts", "from_json"), ("rides_by_weather_day", "date_time")],
)
def test_expensive_parsing_is_not_repeated_in_filters(
    spark, awkward_dir, name, expression
):
    plan = explain_plan(JOBS[name](spark, awkward_dir))
    assert expression in plan
    assert not re.search(f"^Condition .*{expression}", plan, re.MULTILINE)


def test_growing_tables_are_broadcast_only_below_threshold(spark, awkward_dir, request):
    assert (
        count_plan_nodes(
            explain_plan(view(spark, awkward_dir, "joined_all")), "Exchange"
        )
        == 0
    )
    request.getfixturevalue("as_if_large")
    plan = explain_plan(view(spark, awkward_dir, "joined_all"))
    assert "Broadcast" not in plan
    assert "_salt" in plan


def test_wide_table_hot_keys_are_detected_without_joins(spark, skewed_dir, monkeypatch):
    sampled_plans = []
    original_find_hot_keys = joins.find_hot_keys

    def spy_find_hot_keys(df, keys):
        sampled_plans.append(explain_plan(df))
        return original_find_hot_keys(df, keys)

    for module in (joins, layers):
        monkeypatch.setattr(module, "find_hot_keys", spy_find_hot_keys)
    assert (
        count_plan_nodes(explain_plan(view(spark, skewed_dir, "joined")), r"\w+Join")
        == 3
    )
    assert sampled_plans and not any(
        count_plan_nodes(plan, r"\w+Join") for plan in sampled_plans
    )
