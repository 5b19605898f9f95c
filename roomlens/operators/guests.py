"""Guest figures from reviews, each review taken as one stay.

Guests are identified by ``reviewer_id`` only; names are not unique and a
guest's name may vary, so the smallest non-NULL name is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.operators.ranking import top_k

# Nights one review stands for.
NIGHTS_PER_STAY = 3


def review_facts(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Each review of a known listing with that listing's city and price."""
    known = listings.select(F.col("id").alias("listing_id"), "city", "price")
    return reviews.select(
        F.col("id").alias("review_id"), "listing_id", "reviewer_id", "reviewer_name"
    ).join(known, "listing_id").select(
        "review_id", "listing_id", "reviewer_id", "reviewer_name", "city", "price"
    )


def guest_city_spend(facts: DataFrame, nights_per_stay: int = NIGHTS_PER_STAY) -> DataFrame:
    """Nights and spend of every guest in every city."""
    stay = F.lit(nights_per_stay)
    return facts.groupBy("city", "reviewer_id").agg(
        F.min("reviewer_name").alias("reviewer_name"),
        (F.count("*") * stay).alias("nights"),
        (F.sum("price") * stay).alias("spent"),
    )


def guest_nights(facts: DataFrame, nights_per_stay: int = NIGHTS_PER_STAY) -> DataFrame:
    """Nights of every guest in every city."""
    return guest_city_spend(facts, nights_per_stay).select(
        "city", "reviewer_id", "reviewer_name", "nights"
    )


def guest_spend(facts: DataFrame, nights_per_stay: int = NIGHTS_PER_STAY) -> DataFrame:
    """Spend of every guest over all cities, from reviews of priced listings."""
    return (
        facts.filter(F.col("price").isNotNull())
        .groupBy("reviewer_id")
        .agg(
            F.min("reviewer_name").alias("reviewer_name"),
            (F.sum("price") * F.lit(nights_per_stay)).alias("spent"),
        )
    )


def top_guests_by_nights(
    facts: DataFrame, k: int = 3, nights_per_stay: int = NIGHTS_PER_STAY
) -> DataFrame:
    """The ``k`` guests with most nights in each city, ties to the smaller id."""
    nights = guest_nights(facts, nights_per_stay)
    ranked = top_k(nights, ["city"], [F.desc("nights"), F.asc("reviewer_id")], k)
    return ranked.select("city", "rank", "reviewer_id", "reviewer_name", "nights")


def top_spending_guests(
    facts: DataFrame, k: int = 1, nights_per_stay: int = NIGHTS_PER_STAY
) -> DataFrame:
    """The ``k`` guests who spent most over all cities, ties to the smaller id."""
    spend = guest_spend(facts, nights_per_stay)
    return top_k(spend, [], [F.desc("spent"), F.asc("reviewer_id")], k)


def listing_review_nights(
    reviews: DataFrame, listings: DataFrame, nights_per_stay: int = NIGHTS_PER_STAY
) -> DataFrame:
    """Per reviewed listing: reviews, distinct guests, guest nights and spend.

    Reviews are counted per listing before the join, so the join sees one
    row per listing.
    """
    per_listing = reviews.groupBy("listing_id").agg(
        F.count("*").alias("n_reviews"),
        F.count_distinct("reviewer_id").alias("n_reviewers"),
    )
    prices = listings.select(F.col("id").alias("listing_id"), "price")
    nights = F.col("n_reviews") * F.lit(nights_per_stay)
    return per_listing.join(prices, "listing_id").select(
        "listing_id",
        "n_reviews",
        "n_reviewers",
        nights.alias("guest_nights"),
        (nights * F.col("price")).alias("guest_spend"),
    )


def monthly_stays(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Stays, guests and first-time guests per city and month, with a year's growth.

    Each review id of a known listing is one stay in the month of its date.
    ``new_guests`` had no stay in the city in any earlier month, and
    ``growth`` compares with the same month a year before (NULL without stays then).

    Stays are counted per guest, city and month first; a guest's first month comes
    from those counts, and the year before from the finished table of months.
    """
    stays = reviews.select("id", "listing_id", "reviewer_id", F.trunc("date", "month").alias("month"))
    cities = listings.select(F.col("id").alias("listing_id"), "city")
    per_guest = (
        stays.dropDuplicates(["id"])
        .join(cities, "listing_id")
        .groupBy("city", "reviewer_id", "month")
        .agg(F.count("*").alias("stays"))
    )
    first = F.min("month").over(Window.partitionBy("city", "reviewer_id"))
    months = (
        per_guest.withColumn("_new", F.col("month") == first)
        .groupBy("city", "month")
        .agg(
            F.sum("stays").alias("stays"),
            F.count("*").alias("guests"),
            F.count_if("_new").alias("new_guests"),
        )
        .withColumn("_number", F.year("month") * 12 + F.month("month"))
    )
    year_before = Window.partitionBy("city").orderBy("_number").rangeBetween(-12, -12)
    before = F.coalesce(F.sum("stays").over(year_before), F.lit(0).cast("bigint"))
    return months.withColumn("stays_year_before", before).select(
        "city",
        "month",
        "stays",
        "guests",
        "new_guests",
        "stays_year_before",
        (F.try_divide("stays", "stays_year_before") - 1).alias("growth"),
    )
