"""Profile, market, host and guest reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.operators import calendar as days
from roomlens.operators import costays, guests, hosts, market, networks, pricing, profile
from roomlens.operators.calendar import current_calendar
from roomlens.operators.calendar import top_hosts_by_snapshot_income as _snapshot_top
from roomlens.plans.inputs import priced_listings, table


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values of every listings column, price in whole dollars."""
    return profile.column_cardinality(priced_listings(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every listings column (HyperLogLog++)."""
    return profile.approx_column_cardinality(priced_listings(spark, tables_dir))


def distinct_cities_room_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cities and room types, with how many of each there are."""
    listings = table(spark, tables_dir, "listings")
    return profile.distinct_values(listings, ["city", "room_type"])


def city_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: listings, mean price, mean review rate, nights and revenue."""
    figures = market.market_figures(priced_listings(spark, tables_dir), ["city"])
    return figures.select(
        "city",
        "n_listings",
        "avg_price",
        "avg_reviews_per_month",
        "nights_per_year",
        "revenue_per_year",
    )


def city_room_type_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean price per city and room type."""
    means = market.priced_means(priced_listings(spark, tables_dir), ["city", "room_type"])
    return means.select("city", "room_type", "n_priced", "avg_price")


def listing_nights_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: estimated booked nights and revenue per year."""
    return market.nights_estimate(priced_listings(spark, tables_dir))


def host_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts, mean listings per host, and the share with several listings."""
    return hosts.host_summary(table(spark, tables_dir, "listings"))


def listings_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of each host over all cities."""
    return hosts.listings_per_host(table(spark, tables_dir, "listings"))


def top_hosts_by_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three hosts with most listings in each city."""
    return hosts.top_hosts_by_listings(table(spark, tables_dir, "listings"))


def nights_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked calendar nights of each listing, with its city."""
    return hosts.nights_per_listing(
        table(spark, tables_dir, "calendar"), table(spark, tables_dir, "listings")
    )


def listing_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar income of each listing."""
    return hosts.listing_income(
        table(spark, tables_dir, "calendar"), priced_listings(spark, tables_dir)
    )


def host_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar income of every host in every city where it earns."""
    return hosts.host_income(
        table(spark, tables_dir, "calendar"), priced_listings(spark, tables_dir)
    )


def host_income_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's calendar income over all cities."""
    return hosts.host_income_all_cities(
        table(spark, tables_dir, "calendar"), priced_listings(spark, tables_dir)
    ).select("host_id", "host_name", "n_listings", "income")


def top_hosts_by_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest-income hosts of each city: the flagship report."""
    return hosts.top_hosts_by_income(
        table(spark, tables_dir, "calendar"), priced_listings(spark, tables_dir)
    )


def top_hosts_by_snapshot_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top hosts per city when each listing day counts once, from its latest scrape."""
    return _snapshot_top(
        table(spark, tables_dir, "calendar"), priced_listings(spark, tables_dir)
    )


def current_calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per listing and day, from the latest scrape."""
    return current_calendar(table(spark, tables_dir, "calendar"))


def monthly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month: listings, current days, booked days and booked share."""
    from roomlens.operators.calendar import monthly_occupancy as occupancy

    return occupancy(
        table(spark, tables_dir, "calendar"), table(spark, tables_dir, "listings")
    ).select("city", "month", "n_listings", "days", "booked_days", "booked_share")


def booked_calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked calendar rows with their listing's host, city and price."""
    return hosts.booked_calendar_days(
        table(spark, tables_dir, "calendar"), priced_listings(spark, tables_dir)
    ).select("listing_id", "date", "scraped_at", "host_id", "city", "price")


def booked_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: flagged calendar rows, booked rows and their share."""
    return hosts.booked_share_by_city(
        table(spark, tables_dir, "calendar"), table(spark, tables_dir, "listings")
    ).select("city", "n_rows", "booked_rows", "booked_share")


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return guests.review_facts(
        table(spark, tables_dir, "reviews"), priced_listings(spark, tables_dir)
    )


def review_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review of a known listing with its city and price."""
    return _facts(spark, tables_dir)


def guest_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated nights of every guest in every city."""
    return guests.guest_nights(_facts(spark, tables_dir))


def guest_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated spend of every guest over all cities."""
    return guests.guest_spend(_facts(spark, tables_dir)).select(
        "reviewer_id", "reviewer_name", "spent"
    )


def guest_city_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated nights and spend of every guest in every city."""
    return guests.guest_city_spend(_facts(spark, tables_dir)).select(
        "city", "reviewer_id", "reviewer_name", "nights", "spent"
    )


def top_guests_by_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three guests with most nights in each city."""
    return guests.top_guests_by_nights(_facts(spark, tables_dir))


def top_spending_guest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The guest who spent most over all cities."""
    top = guests.top_spending_guests(_facts(spark, tables_dir), k=1)
    return top.select("reviewer_id", "reviewer_name", "spent")


def listing_review_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: reviews, distinct guests, guest nights and spend."""
    return guests.listing_review_nights(
        table(spark, tables_dir, "reviews"), priced_listings(spark, tables_dir)
    )


def duplicate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description texts shared by several listings."""
    from roomlens.operators.quality import duplicate_descriptions as dup

    return dup(table(spark, tables_dir, "listings")).select(
        "description", "n_listings", "ids"
    )


def listing_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised amenity phrases of each listing."""
    from roomlens.functions import amenity_list

    listings = table(spark, tables_dir, "listings")
    items = amenity_list(F.col("amenities"))
    return listings.select("id", items.alias("amenities"), F.size(items).alias("n_amenities")).select(
        "id",
        "amenities",
        F.when(F.col("amenities").isNotNull(), F.col("n_amenities")).alias("n_amenities"),
    )


def free_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive free nights of each listing that are long enough to book."""
    return days.free_stays(table(spark, tables_dir, "calendar"), table(spark, tables_dir, "listings"))


def availability_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking and release of a listing night seen between two scrapes."""
    return days.availability_changes(table(spark, tables_dir, "calendar"))


def monthly_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays, guests and first-time guests per city and month, against a year before."""
    return guests.monthly_stays(table(spark, tables_dir, "reviews"), table(spark, tables_dir, "listings"))


def price_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A nightly price for every listing, learned from comparable ones."""
    return pricing.price_suggestions(table(spark, tables_dir, "listings"))


def night_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asked prices per city and night against each listing's usual price."""
    return days.night_price_index(table(spark, tables_dir, "calendar"), table(spark, tables_dir, "listings"))


def host_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts that seem to let together, linked by listings with the same description."""
    return networks.host_networks(table(spark, tables_dir, "listings"))


def guests_also_stayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten other listings that share most guests with each listing."""
    return costays.guests_also_stayed(table(spark, tables_dir, "reviews"), table(spark, tables_dir, "listings"))
