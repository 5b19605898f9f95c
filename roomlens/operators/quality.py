"""Input checks that set bad rows aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_COLUMNS = (
    "request_id",
    "anchor_id",
    "date",
    "price_percent",
    "max_km",
    "top_n",
    "requested_at",
)


def validate_requests(
    requests: DataFrame, listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Every request with the first failing check, or a NULL ``reason``.

    Checks in order: ``unknown_anchor``, ``anchor_unpriced``,
    ``anchor_unplaced``, ``bad_radius``, ``bad_percent``, ``bad_top_n`` and
    ``date_outside_calendar``.  Expects listings with whole-dollar ``price``.
    The calendar contributes only its distinct dates, a table bounded by the
    calendar's span.
    """
    anchor = listings.select(
        F.col("id").alias("anchor_id"),
        F.lit(True).alias("_known"),
        F.col("price").alias("_price"),
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
    )
    dates = calendar.select("date").distinct().withColumn("_in_calendar", F.lit(True))
    joined = requests.join(anchor, "anchor_id", "left").join(dates, "date", "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_anchor")
        .when(F.col("_price").isNull(), "anchor_unpriced")
        .when(F.col("_lat").isNull() | F.col("_lon").isNull(), "anchor_unplaced")
        .when(F.col("max_km").isNull() | (F.col("max_km") < 0), "bad_radius")
        .when(F.col("price_percent") < 0, "bad_percent")
        .when(F.col("top_n") < 1, "bad_top_n")
        .when(F.col("_in_calendar").isNull(), "date_outside_calendar")
    )
    return joined.select(*REQUEST_COLUMNS, reason.alias("reason"))


def duplicate_descriptions(listings: DataFrame) -> DataFrame:
    """Description texts held by two or more listings, with their ids ascending.

    Texts compare byte for byte; NULL and empty descriptions are left out.
    A first hash aggregation counts each text; id lists are then built only
    for the texts that repeat, so the mostly unique texts never carry a list.
    """
    texts = listings.filter(
        F.col("description").isNotNull() & (F.col("description") != "")
    ).select("id", "description", F.xxhash64("description").alias("_h"))
    shared = (
        texts.groupBy("_h", "description")
        .agg(F.count("*").alias("n_listings"))
        .filter(F.col("n_listings") >= 2)
    )
    return (
        texts.join(shared, ["_h", "description"], "left_semi")
        .groupBy("_h", "description")
        .agg(F.count("*").alias("n_listings"), F.sort_array(F.collect_list("id")).alias("ids"))
        .select("description", "n_listings", "ids")
    )
