"""One alternative listing for each request, none given twice for the same night."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.operators.ranking import top_n_by_column
from roomlens.operators.recommend import FREE, best_qualifying_pairs, free_days


def _first_free(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row that each request gets, from rows in the order in which requests choose.

    Rows stream by; only the ids given for the current date and room type are held.
    """
    queue = served = None
    given: set[int] = set()
    for batch in batches:
        picked = []
        columns = [batch[name].to_pylist() for name in ("date", "a_room_type", "request_id", "listing_id")]
        for at, (date, room_type, request, listing) in enumerate(zip(*columns, strict=True)):
            if (date, room_type) != queue:
                queue, given = (date, room_type), set()
            if request != served and listing not in given:
                given.add(listing)
                served = request
                picked.append(at)
        yield batch.take(pa.array(picked, pa.int64()))


def rehousing_plan(requests: DataFrame, listings: DataFrame, calendar: DataFrame, *, flag: str = FREE) -> DataFrame:
    """``(request_id, date, listing_id, number_of_common_amenities, distance, price)`` of every request.

    Requests choose in the order in which they came, each the candidate with most
    shared amenities that is left for its date.  A request without one keeps NULLs.

    Only requests for the same date and room type compete, so each such queue is
    served by itself.  The n-th of a queue finds at most n - 1 listings given away and
    therefore brings its n best candidates, not all of them.
    """
    types = listings.select(F.col("id").alias("anchor_id"), F.col("room_type").alias("_type"))
    queue = Window.partitionBy("date", "_type").orderBy("requested_at", "request_id")
    placed = requests.join(types, "anchor_id").withColumn("turn", F.row_number().over(queue)).drop("_type")
    free = free_days(calendar, requests, flag)
    pairs = best_qualifying_pairs(placed, listings, free, "turn").select(
        "date",
        "a_room_type",
        "turn",
        "request_id",
        F.col("id").alias("listing_id"),
        F.col("number_of_common_amenities").cast("int").alias("number_of_common_amenities"),
        "distance",
        "price",
    )
    order = [F.desc("number_of_common_amenities"), F.asc("listing_id")]
    choices = top_n_by_column(pairs, ["request_id"], order, F.col("turn"), F.xxhash64("listing_id"))
    given = (
        choices.repartition("date", "a_room_type")
        .sortWithinPartitions("date", "a_room_type", "turn", "rank")
        .mapInArrow(_first_free, choices.schema)
        .drop("date", "a_room_type", "turn", "rank")
    )
    return requests.select("request_id", "date").join(given, "request_id", "left")
