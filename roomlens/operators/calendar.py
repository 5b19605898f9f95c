"""The current calendar: one row per listing and day from the latest scrape.

Scrapes overlap: a listing scraped again later repeats its remaining days,
often with changed availability, and rows arrive out of time order.  The
current row of a ``(listing_id, date)`` is the one with the greatest
``scraped_at``; among rows tied there the smallest ``available`` (``f``
before ``t``, NULL last) and then the smallest price text (NULL last) win.

Choosing the current row is an associative ``min`` over a struct key, so it
folds map-side before the shuffle and folds an old snapshot with new rows
exactly as it folds all rows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions import whole_dollars
from roomlens.operators.hosts import host_income
from roomlens.operators.ranking import top_k

SNAPSHOT_COLUMNS = ("listing_id", "date", "available", "price", "scraped_at", "n_rows")


def _preference():
    # Smallest struct wins: latest scrape first, then flag and price, NULLs last.
    return F.struct(
        (-F.unix_micros(F.col("scraped_at"))).alias("newest"),
        F.col("available").isNull().alias("no_flag"),
        F.col("available").alias("available"),
        F.col("price").isNull().alias("no_price"),
        F.col("price").alias("price"),
        F.col("scraped_at").alias("scraped_at"),
    )


def fold_snapshot(rows: DataFrame) -> DataFrame:
    """Fold calendar rows, or snapshot rows with their ``n_rows``, to one row per day."""
    weight = F.col("n_rows") if "n_rows" in rows.columns else F.lit(1).cast("bigint")
    folded = rows.groupBy("listing_id", "date").agg(
        F.min(_preference()).alias("best"), F.sum(weight).alias("n_rows")
    )
    return folded.select(
        "listing_id",
        "date",
        F.col("best.available").alias("available"),
        F.col("best.price").alias("price"),
        F.col("best.scraped_at").alias("scraped_at"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def current_calendar(calendar: DataFrame) -> DataFrame:
    """One current row per ``(listing_id, date)`` with the count of its rows."""
    return fold_snapshot(calendar.select("listing_id", "date", "available", "price", "scraped_at"))


def top_hosts_by_snapshot_income(
    calendar: DataFrame, listings: DataFrame, k: int = 3
) -> DataFrame:
    """Top hosts per city when each listing day counts once, from its latest scrape."""
    current = current_calendar(calendar)
    income = host_income(current, listings)
    ranked = top_k(income, ["city"], [F.desc("income"), F.asc("host_id")], k)
    return ranked.select("city", "rank", "host_id", "host_name", "income")


def monthly_occupancy(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Per city and month: current listing days, booked days and booked share.

    Each listing day counts once, from its latest scrape; days without a
    flag and listings absent from the listings table are left out.  The
    current rows are counted per listing and month before they meet the
    listings table.
    """
    current = current_calendar(calendar).filter(F.col("available").isin("t", "f"))
    per_listing = current.groupBy(
        "listing_id", F.trunc("date", "month").alias("month")
    ).agg(
        F.count("*").alias("days"),
        F.count_if(F.col("available") == "t").alias("booked_days"),
    )
    cities = listings.select(F.col("id").alias("listing_id"), "city")
    return (
        per_listing.join(cities, "listing_id")
        .groupBy("city", "month")
        .agg(
            F.count("*").alias("n_listings"),
            F.sum("days").alias("days"),
            F.sum("booked_days").alias("booked_days"),
        )
        .withColumn("booked_share", F.col("booked_days").cast("double") / F.col("days"))
    )


def free_stays(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Longest runs of consecutive free nights of each listing that may be booked.

    A night is free when its current row has the flag ``f``.  A run counts when
    it has at least the listing's ``minimum_nights`` (NULL: no minimum); listings
    absent from the listings table give none.

    Nights less their position within the listing are equal along a run, so a
    run is a group; a listing has at most one row per night by then.
    """
    free = current_calendar(calendar).filter(F.col("available") == "f").select("listing_id", "date")
    position = F.row_number().over(Window.partitionBy("listing_id").orderBy("date"))
    runs = (
        free.withColumn("_run", F.date_sub("date", position))
        .groupBy("listing_id", "_run")
        .agg(
            F.min("date").alias("first_night"),
            F.max("date").alias("last_night"),
            F.count("*").cast("int").alias("nights"),
        )
    )
    minimum = listings.select(F.col("id").alias("listing_id"), "minimum_nights")
    return (
        runs.join(minimum, "listing_id")
        .filter(F.col("minimum_nights").isNull() | (F.col("nights") >= F.col("minimum_nights")))
        .select("listing_id", "first_night", "last_night", "nights")
    )


def availability_changes(calendar: DataFrame) -> DataFrame:
    """Each booking and release of a listing night between two scrapes.

    Rows of one scrape that disagree count as free (``f``); rows without a known
    flag do not count.  ``previous_at`` is the scrape just before the change, and
    ``days_ahead`` how many days after it the night lies.

    A night scraped without end would be one long time line, so scrapes are
    first compared within the day they were made on.  Only changes and the first
    and last scrape of each such day go on to the comparison across days.  Rows are
    dealt by that day once, for both the disagreements and the comparison within it.
    """
    day = F.floor(F.unix_micros("scraped_at") / F.lit(86_400_000_000))
    seen = (
        calendar.filter(F.col("available").isin("t", "f"))
        .select("listing_id", "date", "scraped_at", (F.col("available") == "t").alias("booked"), day.alias("_day"))
        .repartition("listing_id", "date", "_day")
        .groupBy("listing_id", "date", "_day", "scraped_at")
        .agg(F.min("booked").alias("booked"))
    )
    scrape = F.struct("booked", "scraped_at")
    within = Window.partitionBy("listing_id", "date", "_day").orderBy("scraped_at")
    across = Window.partitionBy("listing_id", "date").orderBy("scraped_at")
    changed = F.col("_before.booked") != F.col("booked")
    kept = (
        seen.withColumn("_before", F.lag(scrape).over(within))
        .withColumn("_last", F.lead("scraped_at").over(within).isNull())
        .filter(F.col("_before").isNull() | F.col("_last") | changed)
        .drop("_last", "_day")
    )
    return (
        kept.withColumn("_before", F.coalesce("_before", F.lag(scrape).over(across)))
        .filter(changed)
        .select(
            "listing_id",
            "date",
            F.col("scraped_at").alias("changed_at"),
            F.col("_before.scraped_at").alias("previous_at"),
            F.when(F.col("booked"), "booked").otherwise("released").alias("change"),
            F.datediff("date", F.date_from_unix_date(day.cast("int"))).alias("days_ahead"),
        )
    )


def night_price_index(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """How asked prices of each city and night compare with the listings' usual prices.

    Current nights of known listings with a price above 0 count, booked or free.
    A listing's usual price is the median of its nights; ``price_index`` is the
    median of price over usual price, so 1 means as usual.
    """
    nights = current_calendar(calendar).select("listing_id", "date", whole_dollars(F.col("price")).alias("price"))
    cities = listings.select(F.col("id").alias("listing_id"), "city")
    priced = nights.filter(F.col("price") > 0).join(cities, "listing_id")
    usual = F.median("price").over(Window.partitionBy("listing_id"))
    return (
        priced.withColumn("ratio", F.col("price") / usual)
        .groupBy("city", "date")
        .agg(
            F.count("*").alias("n_listings"),
            F.median("price").alias("median_price"),
            F.median("ratio").alias("price_index"),
        )
    )
