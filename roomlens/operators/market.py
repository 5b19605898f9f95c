"""Price, occupancy and revenue figures of a group of listings.

Occupancy is estimated from the review rate: a listing books
``reviews_per_month / 0.7 * 12`` nights a year (a NULL rate counts as 0).
Sums run over exact decimals and are divided once at the end, so the
figures do not depend on the order in which rows are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.functions import round_half_up

# Share of stays that leave a review, and months per year, of the estimate.
REVIEW_RATE = 0.7
MONTHS = 12


def _nights(rate_sum: Column, review_rate: float) -> Column:
    return rate_sum.cast("double") / F.lit(review_rate) * F.lit(MONTHS)


def nights_estimate(listings: DataFrame, review_rate: float = REVIEW_RATE) -> DataFrame:
    """Per listing: estimated booked nights and revenue per year.

    Expects ``price`` in whole dollars.
    """
    rate = F.coalesce(F.col("reviews_per_month"), F.lit(0).cast("decimal(6,2)"))
    nights = _nights(rate, review_rate)
    return listings.select(
        "id",
        "city",
        "price",
        nights.alias("nights_per_year"),
        (nights * F.col("price")).alias("revenue_per_year"),
    )


def market_figures(
    listings: DataFrame, keys: Sequence[str], review_rate: float = REVIEW_RATE
) -> DataFrame:
    """Listing count, mean price, mean review rate, nights and revenue per group.

    Expects ``price`` in whole dollars.  Means skip NULLs; ``avg_price`` and
    ``nights_per_year`` are rounded half up, the others are not rounded.
    """
    rate = F.col("reviews_per_month")
    rate0 = F.coalesce(rate, F.lit(0).cast("decimal(6,2)"))
    price = F.col("price")
    return listings.groupBy(*keys).agg(
        F.count("*").alias("n_listings"),
        round_half_up(F.sum(price).cast("double") / F.count(price)).alias("avg_price"),
        (F.sum(rate).cast("double") / F.count(rate)).alias("avg_reviews_per_month"),
        round_half_up(_nights(F.sum(rate0), review_rate)).alias("nights_per_year"),
        _nights(F.sum(rate0 * price), review_rate).alias("revenue_per_year"),
    )


def priced_means(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean whole-dollar price per group, over groups with a priced listing."""
    price = F.col("price")
    return (
        listings.filter(price.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_priced"),
            round_half_up(F.sum(price).cast("double") / F.count("*")).alias("avg_price"),
        )
    )
