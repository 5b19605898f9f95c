"""Column profiles and category lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Nested values as JSON that keeps NULL fields and whole microseconds.
NESTED_AS_TEXT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _as_text(name: str, dtype: T.DataType) -> Column:
    """The stored value of a column as text; different values have different texts."""
    col = F.col("`" + name.replace("`", "``") + "`")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # -0.0 and 0.0 are one value; text would tell them apart.
        col = F.when(col == 0, F.lit(0.0).cast(dtype)).otherwise(col)
    elif isinstance(dtype, T.TimestampType):
        # An hour repeats in local time when clocks go back.
        col = F.unix_micros(col)
    elif isinstance(dtype, T.BinaryType):
        col = F.hex(col)
    elif isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        col = F.to_json(col, NESTED_AS_TEXT)
    return col.cast("string")


def _long_values(df: DataFrame) -> DataFrame:
    """One narrow ``(position, value)`` row per cell, values as text.

    Distinct values of a column map one-to-one to their text, so counting
    distinct texts counts distinct stored values.  Narrow rows keep the
    distinct-count shuffle small, where one aggregate per column would
    expand every row once per column.  Columns go by position, as their names
    may hold any character.
    """
    cells = [_as_text(f.name, f.dataType).alias(str(i)) for i, f in enumerate(df.schema)]
    return df.select(*cells).unpivot([], [str(i) for i in range(len(cells))], "position", "value")


def _chosen(df: DataFrame, cols: Sequence[str] | None) -> DataFrame:
    return df.select(*("`" + c.replace("`", "``") + "`" for c in cols)) if cols else df


def column_cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values of every column."""
    df = _chosen(df, cols)
    values = _long_values(df).filter(F.col("value").isNotNull())
    return _all_columns(df, values.groupBy("position").agg(F.count_distinct("value").alias("n_distinct")))


def approx_column_cardinality(
    df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL values of every column.

    Each task merges its values into a fixed-size sketch per column, so only
    sketches are shuffled, whatever the number of distinct values.
    """
    df = _chosen(df, cols)
    counted = _long_values(df).groupBy("position").agg(
        F.approx_count_distinct("value", rsd).alias("n_distinct")
    )
    return _all_columns(df, counted)


def _names(df: DataFrame) -> DataFrame:
    rows = [(str(i), name) for i, name in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(rows, "position string, column_name string")


def _all_columns(df: DataFrame, counted: DataFrame) -> DataFrame:
    # A column of only NULLs has no value rows; it still gets its 0.
    return (
        _names(df).join(F.broadcast(counted), "position", "left")
        .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
    )


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct stored values of each column (NULL is a value) and their number."""
    df = _chosen(df, cols)
    values = _long_values(df).distinct()
    counts = values.groupBy("position").agg(F.count("*").alias("n_values"))
    # One row per requested column: bounded broadcasts.
    return (
        values.join(F.broadcast(counts), "position")
        .join(F.broadcast(_names(df)), "position")
        .select("column_name", "value", "n_values")
    )
