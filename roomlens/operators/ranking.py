"""Top-k per group.

``top_k`` with a fixed ``k`` filters on ``row_number``; Catalyst then inserts
a partial ``WindowGroupLimit`` before the shuffle, so each task sends at most
``k`` rows per group and a hot group never lands whole in one task.

``top_n_by_column`` takes the limit from a column (a request's ``top_n``),
which Catalyst cannot push below the shuffle.  It ranks in two rounds: first
within ``(group, salt)`` buckets, keeping ``n`` rows per bucket, then within
the group over at most ``salt_buckets * n`` survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, numbered from 1."""
    if by:
        window = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= k
        )
    ranked = df.orderBy(*order).limit(k)
    window = Window.orderBy(*order)
    # At most k rows remain, so a global window over them is cheap.
    return ranked.withColumn(rank_col, F.row_number().over(window))


def top_n_by_column(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: Column,
    salt: Column,
    salt_buckets: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group, ``n`` read from a column.

    ``salt`` must be a column that spreads a group's rows (a hash of the row
    key); ``order`` must be a total order within the group so the result is
    deterministic.
    """
    bucket = F.pmod(salt, F.lit(salt_buckets))
    first = Window.partitionBy(*by, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_first", F.row_number().over(first))
        .filter(F.col("_first") <= n)
        .drop("_bucket", "_first")
    )
    final = Window.partitionBy(*by).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).filter(
        F.col(rank_col) <= n
    )
