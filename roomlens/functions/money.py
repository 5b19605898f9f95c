"""Prices and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A US-currency price: a dollar sign, then digits and thousands commas.
# Everything from the first other character on (cents, text) is ignored.
PRICE_PATTERN = r"^\$([0-9,]*)"


def whole_dollars(text: Column) -> Column:
    """Whole dollars of a price text such as ``$1,250.99`` (gives 1250).

    Text that does not start with ``$`` followed by digits, or whose amount
    does not fit an int, gives NULL instead of failing the job.
    """
    digits = F.regexp_replace(F.regexp_extract(text, PRICE_PATTERN, 1), ",", "")
    return F.when(digits != "", digits).try_cast("int")


def round_half_up(value: Column) -> Column:
    """``floor(x + 0.5)`` as a long: halves go up, also for negative values."""
    return F.floor(value + F.lit(0.5)).cast("bigint")
