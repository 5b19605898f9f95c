"""The flat rental tables as tab-separated exports.

An export is a folder of tab-separated text files, each with a header of column
names.  Loading takes columns by name and gives them the types below; columns
not named here stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomlens.sources.sinks import write_tsv
from roomlens.sources.tables import scan_tsv

#: Columns that are not text, per table.
EXPORT_TYPES = {
    "listings": {
        "id": "bigint",
        "scrape_id": "bigint",
        "last_scraped": "date",
        "host_id": "bigint",
        "host_since": "date",
        "latitude": "double",
        "longitude": "double",
        "accommodates": "int",
        "bathrooms": "double",
        "bedrooms": "int",
        "minimum_nights": "int",
        "number_of_reviews": "int",
        "review_scores_rating": "int",
        "reviews_per_month": "decimal(6,2)",
    },
    "calendar": {"listing_id": "bigint", "date": "date", "scraped_at": "timestamp"},
    "reviews": {"listing_id": "bigint", "id": "bigint", "date": "date", "reviewer_id": "bigint"},
    "listing_neighbourhoods": {"id": "bigint"},
}

#: A point in time with its microseconds and its distance from UTC.
INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_export(table: DataFrame, path: str) -> None:
    """Write a flat table as tab-separated text, one gzip file per partition.

    Timestamps are written with their offset from UTC, so that they name the same
    instant in every session; doubles with all digits they need.
    """
    instants = {f.name for f in table.schema if isinstance(f.dataType, T.TimestampType)}
    texts = [
        F.date_format(f"`{c}`", INSTANT).alias(c) if c in instants else F.col(f"`{c}`").cast("string")
        for c in table.columns
    ]
    write_tsv(table.select(*texts), path, single_file=False, compression="gzip")


def load_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table ``name`` from its export, typed.

    A value that does not fit its type becomes NULL; a line with too few or too
    many values fails the load.
    """
    return scan_tsv(spark, path, EXPORT_TYPES[name], strict=True)
