"""Typing and cleaning the raw tables.

Dirty values become NULL, and rows that cannot count are flagged with an
``issue`` instead of failing the job or disappearing silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.functions import amenity_list, whole_dollars


def with_price(listings: DataFrame, col: str = "price") -> DataFrame:
    """Listings with the price text replaced by whole dollars (int)."""
    return listings.withColumn(col, whole_dollars(F.col(col)))


def typed_listings(listings: DataFrame) -> DataFrame:
    """The listing columns the jobs use, typed; rows are neither dropped nor merged.

    ``price`` becomes whole dollars with ``price_ok`` telling whether it
    parsed; ``amenities`` becomes the normalised phrase array.
    """
    price = whole_dollars(F.col("price"))
    return listings.select(
        "id",
        "name",
        "host_id",
        "host_name",
        "city",
        "room_type",
        price.alias("price"),
        price.isNotNull().alias("price_ok"),
        F.col("reviews_per_month").cast("decimal(6,2)").alias("reviews_per_month"),
        "description",
        amenity_list(F.col("amenities")).alias("amenities"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )


def typed_calendar(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Calendar rows typed, with the first reason a row cannot count.

    ``booked`` is true for ``t``, false for ``f``, NULL otherwise;
    ``day_price`` is the day's price in whole dollars.  ``issue`` is
    ``no_flag`` for a missing or unknown flag, then ``unknown_listing`` for
    an id absent from listings, else NULL.
    """
    ids = listings.select(F.col("id").alias("_known_id"), F.lit(True).alias("_known"))
    flagged = calendar.join(ids, calendar["listing_id"] == ids["_known_id"], "left")
    booked = F.when(F.col("available") == "t", True).when(F.col("available") == "f", False)
    issue = (
        F.when(booked.isNull(), "no_flag")
        .when(F.col("_known").isNull(), "unknown_listing")
    )
    return flagged.select(
        "listing_id",
        "date",
        "scraped_at",
        booked.alias("booked"),
        whole_dollars(F.col("price")).alias("day_price"),
        issue.alias("issue"),
    )


def drop_missing(df: DataFrame, cols) -> DataFrame:
    """Rows whose ``cols`` are all present (no description, no neighbourhood...)."""
    condition = F.lit(True)
    for c in cols:
        condition = condition & F.col(c).isNotNull()
    return df.filter(condition)


def lookup_listings(listings: DataFrame, ids: DataFrame, cols, id_col: str = "id") -> DataFrame:
    """Chosen columns of the listings whose id appears in the ``ids`` table.

    Ids come as a table rather than a driver-side list, so one lookup serves
    any number of them.
    """
    wanted = ids.select(F.col(id_col).alias("id")).distinct()
    return listings.join(wanted, "id", "left_semi").select(*cols)
