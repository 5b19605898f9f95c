"""Table scans.

The rental tables are stored one Parquet dataset per table in one folder
(``<folder>/listings.parquet`` and so on).  Scrapers also export them as
tab-separated text with a header; ``scan_tsv`` reads that form and types the
columns by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tab-separated text in which every value returns as it was: values with tabs,
# line breaks or quotes are quoted, quotes inside are doubled, an empty text is
# "" and NULL is nothing at all.
TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

RENTAL_TABLES = (
    "listings",
    "calendar",
    "reviews",
    "listing_neighbourhoods",
    "neighbourhood_shapes",
    "alternative_requests",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One rental table from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(folder, name))


def scan_tsv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """A tab-separated file or folder with headers, every column read as text.

    ``types`` maps column names to Spark SQL types; those columns are
    converted with ``try_cast`` so that dirty values become NULL.  The reader
    is never given a partial schema, since CSV schemas bind by position.

    Quoted values may hold tabs and line breaks, so a file is read by one task;
    large tables come as folders of many files.  With ``strict`` a line with
    too few or too many values fails the scan instead of being filled up.
    """
    options = TSV_OPTIONS | {
        "multiLine": True,
        # Files whose columns are in another order fail instead of shifting values.
        "enforceSchema": False,
        "mode": "FAILFAST" if strict else "PERMISSIVE",
        # Text equal to the NULL marker would be lost, so no text may equal it.
        "nullValue": uuid.uuid4().hex,
    }
    raw = spark.read.options(**options).csv(path)
    if not types:
        return raw
    return raw.select(
        *[
            F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
            for c in raw.columns
        ]
    )
