"""Streaming jobs survive restarts and end in the batch result."""

import os

from pyspark.sql import functions as F

from roomlens.operators.calendar import current_calendar
from roomlens.operators.cleaning import with_price
from roomlens.operators.guests import review_facts, top_guests_by_nights
from roomlens.operators.hosts import host_income
from roomlens.sources.tables import read_table
from roomlens.streaming import changes, jobs


def _split_into_files(spark, df, folder, n=4):
    """Write ``df`` as ``n`` Parquet files, in a shuffled row order."""
    df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(n))).repartition(n, "_part").drop(
        "_part"
    ).write.parquet(folder)
    return folder


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reviews_ingest_survives_restarts(spark, sf001, scratch):
    reviews = read_table(spark, sf001, "reviews")
    source = _split_into_files(spark, reviews, os.path.join(scratch, "in"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    # Two separate runs over the same checkpoint: the second resumes.
    q = jobs.ingest_reviews(_stream(spark, source, reviews.schema), out, ck, available_now=False)
    q.processAllAvailable()
    q.stop()
    q = jobs.ingest_reviews(_stream(spark, source, reviews.schema), out, ck)
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("id").distinct().count()
    assert _rows(got.select(*reviews.columns)) == _rows(reviews.dropDuplicates(["id"]))


def test_snapshot_upsert_in_batches_equals_batch_fold(spark, sf001, scratch):
    calendar = read_table(spark, sf001, "calendar")
    source = _split_into_files(spark, calendar, os.path.join(scratch, "in"), n=3)
    out, ck = os.path.join(scratch, "snap"), os.path.join(scratch, "ck")
    q = jobs.upsert_calendar_snapshot(_stream(spark, source, calendar.schema), out, ck, available_now=False)
    q.processAllAvailable()
    q.stop()
    q = jobs.upsert_calendar_snapshot(_stream(spark, source, calendar.schema), out, ck)
    q.awaitTermination()
    got = jobs.calendar_snapshot(spark, out)
    assert _rows(got) == _rows(current_calendar(calendar))


def test_host_income_stream_equals_batch(spark, sf001, scratch):
    calendar = read_table(spark, sf001, "calendar")
    listings = with_price(read_table(spark, sf001, "listings"))
    source = _split_into_files(spark, calendar, os.path.join(scratch, "in"), n=3)
    out, ck = os.path.join(scratch, "income"), os.path.join(scratch, "ck")
    q = jobs.stream_host_income(_stream(spark, source, calendar.schema), listings, out, ck)
    q.awaitTermination()
    got = jobs.current_host_income(spark, out, listings)
    assert _rows(got) == _rows(host_income(calendar, listings))


def test_guest_leaderboard_stream_equals_batch(spark, sf001, scratch):
    reviews = read_table(spark, sf001, "reviews")
    listings = with_price(read_table(spark, sf001, "listings"))
    source = _split_into_files(spark, reviews, os.path.join(scratch, "in"), n=3)
    out, ck = os.path.join(scratch, "board"), os.path.join(scratch, "ck")
    q = jobs.stream_guest_leaderboard(_stream(spark, source, reviews.schema), listings, out, ck)
    q.awaitTermination()
    got = jobs.guest_leaderboard(spark, out)
    assert _rows(got) == _rows(top_guests_by_nights(review_facts(reviews, listings)))


def test_a_batch_writes_its_own_rows_only(spark, sf001, scratch):
    calendar = read_table(spark, sf001, "calendar")
    first = os.path.join(scratch, "in")
    calendar.write.parquet(first)
    out, ck = os.path.join(scratch, "snap"), os.path.join(scratch, "ck")
    jobs.upsert_calendar_snapshot(_stream(spark, first, calendar.schema), out, ck).awaitTermination()
    # A later file with rows of one listing only.
    one = calendar.filter(F.col("listing_id") == calendar.select(F.min("listing_id")).first()[0])
    one.coalesce(1).write.mode("append").parquet(first)
    jobs.upsert_calendar_snapshot(_stream(spark, first, calendar.schema), out, ck).awaitTermination()
    last = max(changes._committed(spark, out))[1]
    written = spark.read.parquet(changes.changes_path(out, last, last))
    assert written.count() == one.select("listing_id", "date").distinct().count() < calendar.count() / 20
    assert _rows(jobs.calendar_snapshot(spark, out)) == _rows(current_calendar(calendar.unionByName(one)))


def test_changes_are_merged_in_steps_and_replays_count_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(changes, "FAN", 2)
    fold = lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
    schema = "k bigint, n bigint"
    assert fold(changes.read_changes(spark, scratch, schema)).count() == 0
    for batch in [0, 1, 2, 2, 3, 4, 3, 4]:
        rows = spark.createDataFrame([(batch % 2, 1), (7, batch)], schema)
        changes.write_changes(fold(rows), scratch, batch, fold)
    names = [folder.rsplit("=")[-1] for folder in changes.current_folders(spark, scratch)]
    assert names == ["000000000004-000000000004", "000000000000-000000000003"]
    assert _rows(fold(changes.read_changes(spark, scratch, schema))) == [(0, 3), (1, 2), (7, 10)]
    # A folder whose write did not finish does not count.
    os.remove(changes.changes_path(scratch, 4, 4) + "/" + changes.COMMITTED)
    assert _rows(fold(changes.read_changes(spark, scratch, schema))) == [(0, 2), (1, 2), (7, 6)]


def test_live_answers_follow_the_calendar_that_has_arrived(spark, scratch):
    import datetime as dt

    from roomlens.operators.cleaning import typed_listings

    night, morning = dt.date(2017, 1, 1), dt.datetime(2016, 12, 1)
    listings = typed_listings(
        spark.createDataFrame(
            [(i, f"l{i}", 1, "h", "c", "r", f"${100 - i}", None, "", "{TV}", 40.0, -74.0) for i in range(3)],
            "id bigint, name string, host_id bigint, host_name string, city string, room_type string, "
            "price string, reviews_per_month double, description string, amenities string, "
            "latitude double, longitude double",
        )
    )
    calendar_schema = "listing_id bigint, date date, available string, price string, scraped_at timestamp"
    request_schema = (
        "request_id bigint, anchor_id bigint, date date, price_percent int, max_km double, top_n int, "
        "requested_at timestamp"
    )
    arrived, asked = scratch + "/calendar", scratch + "/requests"
    spark.createDataFrame([], request_schema).write.parquet(asked)

    def scrape(hour, flags):
        rows = [(i, night, flag, None, morning + dt.timedelta(hours=hour)) for i, flag in flags.items()]
        spark.createDataFrame(rows, calendar_schema).write.mode("append").parquet(arrived)

    def ask(request):
        rows = [(request, 0, night, 0, 1.0, 5, morning)]
        spark.createDataFrame(rows, request_schema).write.mode("append").parquet(asked)
        stream = spark.readStream.schema(request_schema).parquet(asked)
        jobs.answer_requests(
            stream, listings, None, scratch + "/answers", scratch + "/checkpoint",
            calendar_path=arrived, calendar_schema=spark.createDataFrame([], calendar_schema).schema,
        ).awaitTermination()
        answers = jobs.read_answers(spark, scratch + "/answers")
        return [r.listing_id for r in answers.where(F.col("request_id") == request).orderBy("rank").collect()]

    assert ask(1) == []  # no calendar yet
    scrape(0, {1: "f", 2: "t"})
    assert ask(2) == [1]
    scrape(1, {1: "t", 2: "f"})
    assert ask(3) == [2]
    assert ask(4) == [2]
    assert jobs.read_answers(spark, scratch + "/answers").count() == 3
