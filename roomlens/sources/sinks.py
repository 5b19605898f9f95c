"""Result writers.

Top-k results are small, so by default they are written as a single part
file per output (``single_file=True``); large results keep their partitions.
Writers never overwrite unless asked: the default mode fails on an existing
path, so a rerun cannot silently replace a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.config import new_run_dir
from roomlens.sources.tables import TSV_OPTIONS

def _ordered(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    if keys:
        # One task per key group, rows sorted within it: one file per group,
        # already in the order the writer needs, so it adds no sort of its own.
        return df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return df.coalesce(1).sortWithinPartitions(*order_by) if order_by else df.coalesce(1)


def write_tsv(
    df: DataFrame,
    path: str,
    *,
    order_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    single_file: bool = True,
    compression: str = "none",
    mode: str = "errorifexists",
) -> None:
    """Write a headed tab-separated result.

    With ``partition_by`` every key gets its own folder holding one headed
    file in ``order_by`` order; otherwise the result is one part file when
    ``single_file`` is set.
    """
    out = df
    if partition_by or single_file:
        out = _ordered(df, list(partition_by), list(order_by))
    writer = out.write.mode(mode).options(**TSV_OPTIONS, emptyValue='""', compression=compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_term_scores(
    df: DataFrame,
    path: str,
    *,
    by: Sequence[str] = (),
    together: Sequence[str] = (),
    order_by: Sequence[str] = ("rank",),
    mode: str = "errorifexists",
) -> None:
    """Write ``term<TAB>score`` lines in rank order, without header or quoting.

    ``by`` names columns of few targets, such as neighbourhoods: each target gets
    its own folder with one file of its lines.  ``together`` names those of many,
    such as listings: a file then holds the lines of many targets one after
    another, each in rank order.  Without either there is one file.
    """
    keys = [*by, *together]
    lines = df.select(
        *keys,
        *order_by,
        F.concat_ws("\t", F.col("term"), F.col("score").cast("string")).alias("value"),
    )
    out = _ordered(lines, keys, list(order_by)).drop(*order_by, *together)
    writer = out.write.mode(mode)
    if by:
        writer = writer.partitionBy(*by)
    writer.text(path)


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write a table as Parquet."""
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Everything that uses the result then reads the stored rows instead of
    computing them again, also after an executor is lost.
    """
    folder = new_run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
