"""Streaming jobs.

Each job is a function of stream inputs and folders (``checkpoint``,
``out``), so it can be restarted from its checkpoint any number of times;
the registered ``(spark, tables_dir)`` forms below stream the stored tables
to completion with ``availableNow`` and return the result table.

* ``ingest_reviews`` drops repeated review ids across the whole stream with
  Spark's streaming de-duplication (its state is checkpointed) and appends
  to a Parquet sink, whose commit log gives exactly-once output.
* ``stream_host_income``, ``stream_guest_leaderboard`` and
  ``upsert_calendar_snapshot`` write the changes of each micro-batch, folded
  within the batch, to a log.  What a batch writes grows with the batch and not
  with the table.  The readers beside them fold the log into the current table;
  batches may arrive in any order and split in any way.
* ``answer_requests`` answers each micro-batch of requests once against the
  listings and calendar tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.config import new_run_dir
from roomlens.operators import recommend
from roomlens.operators.calendar import fold_snapshot
from roomlens.operators.cleaning import typed_listings, with_price
from roomlens.operators.guests import NIGHTS_PER_STAY
from roomlens.operators.hosts import listing_income
from roomlens.operators.ranking import top_k
from roomlens.sources.tables import read_table, table_path
from roomlens.streaming.changes import read_changes, read_current, write_changes
from roomlens.streaming.sources import stream_table

SNAPSHOT_SCHEMA = (
    "listing_id bigint, date date, available string, price string, "
    "scraped_at timestamp, n_rows bigint"
)
INCOME_SCHEMA = "city string, host_id bigint, income bigint"
GUEST_SCHEMA = "city string, reviewer_id bigint, stays bigint, reviewer_name string"

#: Calendar rows that a task folds, as long as there are at most so many tasks:
#: Spark deals rows to more of them only after sorting them in memory.
PART_ROWS, MOST_PARTS = 500_000, 200


def _log_changes(
    stream: DataFrame,
    changes: Callable[[DataFrame], DataFrame],
    fold: Callable[[DataFrame], DataFrame],
    out: str,
    checkpoint: str,
    available_now: bool,
):
    """Write ``fold(changes(batch))`` of each micro-batch to the log in ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(fold(changes(batch)), out, batch_id, fold)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# --------------------------------------------------------------------------
# Reviews: de-duplicating ingest and the guest leaderboard


def ingest_reviews(reviews: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append new reviews to a Parquet table, each review id once."""
    unique = reviews.dropDuplicates(["id"])
    writer = (
        unique.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out)


def _fold_guests(stays: DataFrame) -> DataFrame:
    return stays.groupBy("city", "reviewer_id").agg(
        F.sum("stays").alias("stays"), F.min("reviewer_name").alias("reviewer_name")
    )


def stream_guest_leaderboard(
    reviews: DataFrame, listings: DataFrame, out: str, checkpoint: str, available_now: bool = True
):
    """Log the stays of each guest per city, batch by batch."""
    cities = listings.select(F.col("id").alias("listing_id"), "city")

    def stays(batch: DataFrame) -> DataFrame:
        return batch.join(cities, "listing_id").select(
            "city", "reviewer_id", F.lit(1).cast("bigint").alias("stays"), "reviewer_name"
        )

    return _log_changes(reviews, stays, _fold_guests, out, checkpoint, available_now)


def guest_leaderboard(spark: SparkSession, out: str, k: int = 3) -> DataFrame:
    """The ``k`` guests with most nights per city, as logged in ``out`` so far."""
    guests = _fold_guests(read_changes(spark, out, GUEST_SCHEMA))
    nights = guests.withColumn("nights", F.col("stays") * F.lit(NIGHTS_PER_STAY))
    board = top_k(nights, ["city"], [F.desc("nights"), F.asc("reviewer_id")], k)
    return board.select("city", "rank", "reviewer_id", "reviewer_name", "nights")


# --------------------------------------------------------------------------
# Calendar: host income and the current snapshot


def _fold_income(income: DataFrame) -> DataFrame:
    return income.groupBy("city", "host_id").agg(F.sum("income").alias("income"))


def stream_host_income(
    calendar: DataFrame, listings: DataFrame, out: str, checkpoint: str, available_now: bool = True
):
    """Log what each host earns per city, batch by batch.

    ``listings`` must carry whole-dollar prices.  Booked days are counted per
    listing before they meet the listings.
    """

    def income(batch: DataFrame) -> DataFrame:
        return listing_income(batch, listings).select("city", "host_id", "income")

    return _log_changes(calendar, income, _fold_income, out, checkpoint, available_now)


def current_host_income(spark: SparkSession, out: str, listings: DataFrame) -> DataFrame:
    """Every host's income per city, as logged in ``out`` so far, with its name in ``listings``."""
    income = _fold_income(read_changes(spark, out, INCOME_SCHEMA))
    names = listings.groupBy("city", "host_id").agg(F.min("host_name").alias("host_name"))
    # NULL city is a group of its own, so the names join null-safely.
    same = income["city"].eqNullSafe(names["city"]) & (income["host_id"] == names["host_id"])
    return income.join(names, same, "left").select(
        income["city"], income["host_id"], names["host_name"], income["income"]
    )


def _fold_days(rows: DataFrame) -> DataFrame:
    """``fold_snapshot`` in parts of about ``PART_ROWS`` rows.

    Folding needs memory for the rows of a task, and a task that reads a file may
    have very many, as calendars compress well.
    """
    parts = min(MOST_PARTS, 1 + rows.count() // PART_ROWS)
    return fold_snapshot(rows.repartition(parts, "listing_id", "date"))


def upsert_calendar_snapshot(calendar: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Log the latest row of each listing and day, batch by batch."""

    def rows(batch: DataFrame) -> DataFrame:
        return batch.select("listing_id", "date", "available", "price", "scraped_at")

    return _log_changes(calendar, rows, _fold_days, out, checkpoint, available_now)


def calendar_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """One current row per listing and day, as logged in ``out`` so far."""
    return read_current(spark, out, SNAPSHOT_SCHEMA, _fold_days)


# --------------------------------------------------------------------------
# Requests: answered once as they arrive


def answer_requests(
    requests: DataFrame,
    listings: DataFrame,
    calendar: DataFrame | None,
    out: str,
    checkpoint: str,
    *,
    calendar_path: str | None = None,
    calendar_schema=None,
    available_now: bool = True,
):
    """Append each request's ranked alternatives once.

    ``listings`` must be typed.  Each micro-batch writes its answers to its
    own folder, overwriting on replay, so a restart repeats no answer.  With
    ``calendar_path`` the calendar is read afresh for every micro-batch and
    judged by its latest row per day, so answers use whatever availability
    has arrived by then.
    """
    spark = requests.sparkSession

    def answer(batch: DataFrame, batch_id: int) -> None:
        if calendar_path is not None:
            arrived = _arrived_rows(spark, calendar_path, calendar_schema)
            days = arrived.join(F.broadcast(batch.select("date").distinct()), "date", "left_semi")
            current = recommend.latest_free(days)
            result = recommend.alternative_listings(batch, listings, current)
        else:
            result = recommend.alternative_listings(batch, listings, calendar)
        result.write.mode("overwrite").parquet(f"{out}/batch={batch_id:020d}")

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _arrived_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    # The calendar stream's sink makes the folder; before that nothing has
    # arrived.  Any other trouble with reading it fails the batch.
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop("batch")


# --------------------------------------------------------------------------
# Registered forms: stream the stored tables to completion


def reviews_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews streamed in, repeated ids dropped, appended to a reviews table."""
    run = new_run_dir(spark, "reviews_stream_ingest")
    reviews = stream_table(spark, table_path(tables_dir, "reviews"))
    _run(ingest_reviews(reviews, f"{run}/reviews", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/reviews").select(
        "listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"
    )


def reviews_stream_guest_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three guests per city, kept current while reviews stream in."""
    run = new_run_dir(spark, "reviews_stream_guest_leaderboard")
    reviews = stream_table(spark, table_path(tables_dir, "reviews"))
    listings = read_table(spark, tables_dir, "listings")
    _run(stream_guest_leaderboard(reviews, listings, f"{run}/board", f"{run}/checkpoint"))
    return guest_leaderboard(spark, f"{run}/board")


def calendar_stream_host_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host income per city, kept current while calendar rows stream in."""
    run = new_run_dir(spark, "calendar_stream_host_income")
    calendar = stream_table(spark, table_path(tables_dir, "calendar"))
    listings = with_price(read_table(spark, tables_dir, "listings"))
    _run(stream_host_income(calendar, listings, f"{run}/income", f"{run}/checkpoint"))
    return current_host_income(spark, f"{run}/income", listings)


def calendar_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar scrapes merged into one current row per listing and day."""
    run = new_run_dir(spark, "calendar_snapshot_upsert")
    calendar = stream_table(spark, table_path(tables_dir, "calendar"))
    _run(upsert_calendar_snapshot(calendar, f"{run}/snapshot", f"{run}/checkpoint"))
    return calendar_snapshot(spark, f"{run}/snapshot")


def requests_stream_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternatives for requests as they arrive, each answered once."""
    run = new_run_dir(spark, "requests_stream_alternatives")
    requests = stream_table(spark, table_path(tables_dir, "alternative_requests"))
    listings = typed_listings(read_table(spark, tables_dir, "listings"))
    calendar = read_table(spark, tables_dir, "calendar")
    _run(answer_requests(requests, listings, calendar, f"{run}/answers", f"{run}/checkpoint"))
    return read_answers(spark, f"{run}/answers")


def live_alternatives_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests answered against a calendar that is itself streaming in.

    One query appends arriving calendar rows to a table; the other answers
    each micro-batch of requests against the rows committed to that table
    when the batch runs, judged by their latest scrape per day.  In a live
    deployment both run side by side; here the stored calendar streams in
    first and the stored requests arrive after it.
    """
    run = new_run_dir(spark, "live_alternatives_stream")
    calendar = stream_table(spark, table_path(tables_dir, "calendar"))
    arrived = f"{run}/calendar"
    calendar_query = (
        calendar.writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/calendar_checkpoint")
        .trigger(availableNow=True)
        .start(arrived)
    )
    _run(calendar_query)
    requests = stream_table(spark, table_path(tables_dir, "alternative_requests"))
    listings = typed_listings(read_table(spark, tables_dir, "listings"))
    request_query = answer_requests(
        requests,
        listings,
        None,
        f"{run}/answers",
        f"{run}/checkpoint",
        calendar_path=arrived,
        calendar_schema=calendar.schema,
    )
    _run(request_query)
    return read_answers(spark, f"{run}/answers")
