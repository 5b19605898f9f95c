"""Loading the rental tables for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomlens.operators.cleaning import typed_listings, with_price
from roomlens.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def priced_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with ``price`` in whole dollars, all other columns as stored."""
    return with_price(read_table(spark, tables_dir, "listings"))


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed listings: whole-dollar price and amenity arrays."""
    return typed_listings(read_table(spark, tables_dir, "listings"))
