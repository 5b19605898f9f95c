"""Cleaning loads: typed tables with the rows that cannot count set aside."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.config import new_run_dir
from roomlens.operators.cleaning import typed_calendar, typed_listings, with_price
from roomlens.plans.inputs import table
from roomlens.sources.exports import EXPORT_TYPES, load_export, write_export
from roomlens.sources.sinks import write_table
from roomlens.sources.tables import table_path

log = logging.getLogger(__name__)


def listings_load_clean(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Typed listings table, with unparseable prices also in a quarantine table.

    Columns are picked by name, so the raw table may have any others.  A
    one-row ``report`` table counts the rows and the unparseable prices; the
    count is also logged.
    """
    typed = typed_listings(table(spark, tables_dir, "listings"))
    out = out_dir or new_run_dir(spark, "listings_load_clean")
    write_table(typed, f"{out}/listings")
    stored = spark.read.parquet(f"{out}/listings")
    raw = table(spark, tables_dir, "listings")
    bad_ids = stored.filter(~F.col("price_ok")).select("id")
    write_table(raw.join(bad_ids, "id", "left_semi"), f"{out}/quarantine")
    report = stored.agg(
        F.count("*").alias("n_rows"), F.count_if(~F.col("price_ok")).alias("n_unparseable_prices")
    )
    write_table(report, f"{out}/report")
    n_bad = spark.read.parquet(f"{out}/report").first()["n_unparseable_prices"]
    log.info("listings with unparseable price: %d", n_bad)
    return stored


def calendar_load_clean(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Typed calendar table; rows with an issue also go to a quarantine table."""
    typed = typed_calendar(table(spark, tables_dir, "calendar"), table(spark, tables_dir, "listings"))
    out = out_dir or new_run_dir(spark, "calendar_load_clean")
    write_table(typed, f"{out}/calendar")
    stored = spark.read.parquet(f"{out}/calendar")
    write_table(stored.filter(F.col("issue").isNotNull()), f"{out}/quarantine")
    return stored


def exports_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flat tables written as tab-separated exports and loaded back from them.

    The text files lie in ``exports``, the loaded tables in ``tables``.  The price
    of listings becomes whole dollars; all other values return as they were.
    The loaded listings are returned.
    """
    out = out_dir or new_run_dir(spark, "exports_load")
    for name in EXPORT_TYPES:
        write_export(table(spark, tables_dir, name), f"{out}/exports/{name}")
        loaded = load_export(spark, f"{out}/exports/{name}", name)
        write_table(with_price(loaded) if name == "listings" else loaded, table_path(f"{out}/tables", name))
    return table(spark, f"{out}/tables", "listings")
