"""Plan shape: scans read only the line text, top-k never sorts everything,
and the JVM-only queries run no Python."""

import contextlib
import io
import re

import pytest

from farelens.plans import feed_queries, trip_queries


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JVM_ONLY = [
    "top_taxis_by_drivers", "top_drivers_per_minute_sum", "top_drivers_per_minute_mean",
    "best_hour_surcharge_per_mile", "card_share_by_hour", "payment_share_overall",
    "top_drivers_per_mile_mean", "tip_summary", "top_total_outliers_approx", "driver_scorecard",
]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_scan_reads_only_value_and_no_python(spark, sf0001, name):
    plan = plan_text(getattr(trip_queries, name)(spark, sf0001))
    assert "ReadSchema: struct<value:string>" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", ["top_taxis_by_drivers", "top_drivers_per_minute_sum", "top_drivers_per_mile_mean"])
def test_top_k_is_take_ordered(spark, sf0001, name):
    plan = plan_text(getattr(trip_queries, name)(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_split_once_per_line(spark, sf0001):
    plan = plan_text(trip_queries.top_taxis_by_drivers(spark, sf0001))
    assert plan.count("split(value") == 1


def test_per_hour_top_k_limits_before_shuffle(spark, sf0001):
    plan = plan_text(trip_queries.top_drivers_per_minute_by_hour(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_outlier_fences_are_a_scalar_subquery(spark, sf0001):
    plan = plan_text(trip_queries.top_total_outliers_exact(spark, sf0001))
    assert "Subquery" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_feed_pushes_filters_into_scan(spark, sf0001):
    plan = plan_text(feed_queries.feed_late_rows(spark, sf0001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(dropoff_datetime)" in line for line in pushed)


def test_halving_has_no_per_driver_window(spark, sf0001):
    plan = plan_text(trip_queries.top_drivers_per_mile_halving(spark, sf0001))
    assert "rangepartitioning" in plan
    assert "MapInPandas" in plan


@pytest.mark.parametrize(
    "module, name",
    [(trip_queries, "cleaning_rule_counts"), (trip_queries, "numeric_field_defects"), (feed_queries, "feed_quality_profile"), (trip_queries, "driver_scorecard")],
)
def test_reports_scan_once(spark, sf0001, module, name):
    plan = plan_text(getattr(module, name)(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
