"""Calendar jobs that must not need more memory or disk than their rows ask for."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from roomlens.operators.calendar import availability_changes, fold_snapshot
from roomlens.operators.hosts import booked_calendar_days
from roomlens.sources.exports import write_export
from roomlens.streaming import jobs

DAY = dt.date(2017, 5, 1)


def _calendar(spark, n=400):
    rng = random.Random(n)
    start = dt.datetime(2017, 1, 1)
    rows = [
        (rng.randrange(20), DAY, rng.choice(["t", "f", None]), rng.choice(["$5", None]), start + dt.timedelta(hours=rng.randrange(60)))
        for _ in range(n)
    ]
    return spark.createDataFrame(rows, "listing_id bigint, date date, available string, price string, scraped_at timestamp")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_booked_days_are_joined_without_sorting_them(spark):
    listings = spark.createDataFrame([(1, 2, "Paris", 50)], "id bigint, host_id bigint, city string, price int")
    plan = _plan(booked_calendar_days(_calendar(spark), listings))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_availability_changes_deal_rows_twice_at_most(spark):
    assert _plan(availability_changes(_calendar(spark))).count("Exchange hashpartitioning") == 2


def test_snapshot_is_folded_in_parts_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(jobs, "PART_ROWS", 50)
    calendar = _calendar(spark)
    folded = jobs._fold_days(calendar)
    assert folded.select(F.spark_partition_id()).distinct().count() > 4
    assert set(folded.collect()) == set(fold_snapshot(calendar).collect())


def test_exports_are_compressed(spark, scratch):
    write_export(_calendar(spark), f"{scratch}/calendar")
    files = [name for name in os.listdir(f"{scratch}/calendar") if name.startswith("part-")]
    assert files and all(name.endswith(".csv.gz") for name in files)
