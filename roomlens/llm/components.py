"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach from it.

    ``links`` has the long columns ``a`` and ``b``, in any order and with
    repeats.  Nodes without links, and links of a node to itself, give no row.

    Each round links all neighbours of a node to the smallest one, first those
    above the node and then those below.  The links turn into one star per
    component after about as many rounds as the logarithm of its size.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    current = written(links.where("a != b").select(high, low).distinct(), "components")
    state = _state(current)
    while True:
        both = current.select(F.col("high").alias("u"), F.col("low").alias("v")).union(
            current.select(F.col("low").alias("u"), F.col("high").alias("v"))
        )
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        up = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low"))
        up = up.distinct()
        below = up.groupBy("high").agg(F.min("low").alias("m"))
        down = (
            up.join(below, "high")
            .select(F.explode(F.array("high", "low")).alias("high"), F.col("m").alias("low"))
            .where("high != low")
            .distinct()
        )
        current = written(down, "components")
        before, state = state, _state(current)
        if state == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
