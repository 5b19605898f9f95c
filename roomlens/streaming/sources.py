"""Streaming reads of the rental tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def file_stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    A file stream needs a folder or a glob; a glob that names one dataset
    (file or folder) lets a single table be streamed as it is stored.
    """
    folder, name = posixpath.split(path.rstrip("/"))
    return f"{folder}/[{name[0]}]{name[1:]}"


def stream_table(
    spark: SparkSession,
    path: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet table read as a stream, with the schema of the stored table."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_stream_glob(path))
