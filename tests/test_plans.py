"""Plan shapes: built-in expressions only, no pairing of every row with every row."""

import re

import pytest

from roomlens.plans.catalog import job

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "top_hosts_by_income",
        "city_market_report",
        "listing_keywords_as_written",
        "listing_tfidf_scores",
        "neighbourhood_keywords_docs",
        "corpus_keywords",
        "polygon_keywords",
        "column_profile",
        "guest_city_spend",
    ],
)
def test_no_python_and_no_pairwise_join(spark, sf001, name):
    plan = _plan(job(name)(spark, sf001))
    for node in PYTHON_NODES + PAIRWISE_NODES:
        assert node not in plan, f"{node} in plan of {name}"


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(job("top_hosts_by_income")(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = job("host_summary")(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<host_id:bigint>" in plan


def test_calendar_is_counted_map_side_before_the_join(spark, sf001):
    plan = _plan(job("top_hosts_by_income")(spark, sf001))
    # The calendar's per-listing count runs partially in each task before
    # its shuffle, so a listing polled all year sends one row per task.
    assert "partial_count" in plan
