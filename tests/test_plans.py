"""Plan shape: single scans, pruned reads, partial top-N, no Python evaluation."""

import pytest

from adpulse.plans import behavior, clicks, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_funnel_suite_scans_the_log_once(spark, sf):
    plan = _plan(reports.all_funnels_report(spark, sf))
    assert plan.count("FileScan") == 1
    assert "Expand" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_click_reports_read_only_needed_columns(spark, sf):
    plan = _plan(clicks.geo_ad_daily_clicks_report(spark, sf))
    assert "arrival_ts" not in plan.split("ReadSchema: struct<kafka_partition")[1].split(">")[0]
    assert "LeftAnti" in plan


def test_top_ads_limit_before_shuffle(spark, sf):
    plan = _plan(clicks.province_top3_ads_report(spark, sf))
    assert plan.count("WindowGroupLimit") >= 1


@pytest.mark.parametrize("query", [
    reports.region_funnel_report, reports.media_funnel_report, clicks.user_ad_daily_clicks_report,
    clicks.approx_daily_unique_clickers_report, behavior.session_summary_report,
    behavior.top_categories_report, behavior.cohort_retention_report,
])
def test_no_python_evaluation(spark, sf, query):
    plan = _plan(query(spark, sf))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_log_reports_shuffle_counts_only(spark, sf):
    plan = _plan(reports.region_funnel_report(spark, sf))
    assert plan.count("Exchange") == 1 and "partial_" in plan[plan.index("Exchange"):]
