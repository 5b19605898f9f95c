"""Host figures: listings per host, calendar income and leaderboards.

The calendar counts a day as booked when its flag is ``t``.  Calendar rows
are counted per listing before they meet the listings table, so the join and
the host aggregation see one row per listing however many days, scrapes or
repeated rows the calendar holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.operators.ranking import top_k

BOOKED = "t"


def listings_per_host(listings: DataFrame) -> DataFrame:
    """Number of listings of each host, over all cities."""
    return listings.groupBy("host_id").agg(F.count("*").alias("n_listings"))


def host_summary(listings: DataFrame) -> DataFrame:
    """Number of hosts, mean listings per host, share of multi-listing hosts.

    Without listings there are 0 hosts, and the other figures are NULL.
    """
    per_host = listings_per_host(listings)
    n = F.col("n_listings")
    return per_host.agg(
        F.count("*").alias("n_hosts"),
        F.try_divide(F.sum(n).cast("double"), F.count("*")).alias("avg_listings"),
        F.try_divide(F.count_if(n > 1).cast("double"), F.count("*")).alias("multi_listing_share"),
    )


def booked_nights(calendar: DataFrame, flag: str = BOOKED) -> DataFrame:
    """Calendar rows with ``flag`` per listing id; every row counts."""
    return (
        calendar.filter(F.col("available") == flag)
        .groupBy("listing_id")
        .agg(F.count("*").alias("nights"))
    )


def nights_per_listing(
    calendar: DataFrame, listings: DataFrame, flag: str = BOOKED
) -> DataFrame:
    """Booked nights of each known listing, with its city."""
    nights = booked_nights(calendar, flag)
    return nights.join(
        listings.select(F.col("id").alias("listing_id"), "city"), "listing_id"
    ).select("listing_id", "city", "nights")


def listing_income(calendar: DataFrame, listings: DataFrame, flag: str = BOOKED) -> DataFrame:
    """Price times booked nights of each priced, booked listing.

    Expects ``price`` in whole dollars.
    """
    nights = booked_nights(calendar, flag)
    priced = listings.filter(F.col("price").isNotNull()).select(
        F.col("id").alias("listing_id"), "host_id", "city", "price"
    )
    return priced.join(nights, "listing_id").select(
        "listing_id",
        "host_id",
        "city",
        "nights",
        (F.col("price").cast("bigint") * F.col("nights")).alias("income"),
    )


def _with_income(calendar: DataFrame, listings: DataFrame, flag: str) -> DataFrame:
    # Left join: a host's name comes from all its listings, income only from
    # the priced, booked ones.
    nights = booked_nights(calendar, flag)
    return listings.select("id", "host_id", "host_name", "city", "price").join(
        nights, listings["id"] == nights["listing_id"], "left"
    ).withColumn("income", F.col("price").cast("bigint") * F.col("nights"))


def host_income(calendar: DataFrame, listings: DataFrame, flag: str = BOOKED) -> DataFrame:
    """Calendar income of every host in every city where it earns.

    Expects ``price`` in whole dollars.  ``host_name`` is the smallest
    non-NULL name among the host's listings in the city.
    """
    return (
        _with_income(calendar, listings, flag)
        .groupBy("city", "host_id")
        .agg(F.sum("income").alias("income"), F.min("host_name").alias("host_name"))
        .filter(F.col("income").isNotNull())
        .select("city", "host_id", "host_name", "income")
    )


def host_income_all_cities(
    calendar: DataFrame, listings: DataFrame, flag: str = BOOKED
) -> DataFrame:
    """Each host's calendar income over all cities and its earning listings."""
    return (
        _with_income(calendar, listings, flag)
        .groupBy("host_id")
        .agg(
            F.min("host_name").alias("host_name"),
            F.count("income").alias("n_listings"),
            F.sum("income").alias("income"),
        )
        .filter(F.col("income").isNotNull())
    )


def top_hosts_by_income(
    calendar: DataFrame, listings: DataFrame, k: int = 3, flag: str = BOOKED
) -> DataFrame:
    """The ``k`` highest-income hosts of each city, ties to the smaller id."""
    income = host_income(calendar, listings, flag)
    ranked = top_k(income, ["city"], [F.desc("income"), F.asc("host_id")], k)
    return ranked.select("city", "rank", "host_id", "host_name", "income")


def top_hosts_by_listings(listings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hosts with most listings in each city, ties to the smaller id."""
    counted = listings.groupBy("city", "host_id").agg(
        F.count("*").alias("n_listings"), F.min("host_name").alias("host_name")
    )
    ranked = top_k(counted, ["city"], [F.desc("n_listings"), F.asc("host_id")], k)
    return ranked.select("city", "rank", "host_id", "host_name", "n_listings")


def booked_calendar_days(
    calendar: DataFrame, listings: DataFrame, flag: str = BOOKED
) -> DataFrame:
    """Every booked calendar row of a known listing, with host, city and price.

    Listings are held and days stream by: sorting the days would take memory for all.
    """
    days = calendar.filter(F.col("available") == flag).select(
        "listing_id", "date", "scraped_at"
    )
    known = listings.select(F.col("id").alias("listing_id"), "host_id", "city", "price")
    return days.join(known.hint("shuffle_hash"), "listing_id")


def booked_share_by_city(
    calendar: DataFrame, listings: DataFrame, flag: str = BOOKED
) -> DataFrame:
    """Per city: flagged calendar rows, booked rows and the booked share."""
    per_listing = (
        calendar.filter(F.col("available").isNotNull())
        .groupBy("listing_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("available") == flag).alias("booked_rows"),
        )
    )
    cities = listings.select(F.col("id").alias("listing_id"), "city")
    return (
        per_listing.join(cities, "listing_id")
        .groupBy("city")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("booked_rows").alias("booked_rows"))
        .withColumn(
            "booked_share", F.col("booked_rows").cast("double") / F.col("n_rows")
        )
    )
