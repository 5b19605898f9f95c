"""Suggested prices: quality, independence of the own fold, and odd listings."""

import math
import os
import statistics

from pyspark.sql import functions as F

from roomlens.operators.pricing import DEFAULT_PRICE, price_suggestions
from roomlens.sources.tables import read_table


def test_suggestions_are_nearer_than_the_mean(spark, data_root):
    listings = read_table(spark, os.path.join(data_root, "sf0.1"), "listings")
    rows = price_suggestions(listings).collect()
    assert len(rows) == listings.count()
    assert all(0 < r.suggested_price < math.inf and r.fold == r.id % 5 for r in rows)
    priced = [r for r in rows if r.price]
    errors = [math.log(r.suggested_price / r.price) ** 2 for r in priced]
    spread = statistics.pstdev(math.log(r.price) for r in priced)
    assert math.sqrt(statistics.fmean(errors)) <= 0.7 * spread


def test_prices_of_a_fold_do_not_reach_its_own_suggestions(spark, sf001):
    listings = read_table(spark, sf001, "listings")
    dearer = listings.withColumn("price", F.when(F.col("id") % 5 == 2, F.lit("$9,000")).otherwise(F.col("price")))
    before, after = (
        {r.id: r.suggested_price for r in price_suggestions(df).collect()} for df in (listings, dearer)
    )
    assert all(math.isclose(before[i], after[i], rel_tol=1e-9) for i in before if i % 5 == 2)
    assert any(not math.isclose(before[i], after[i], rel_tol=1e-3) for i in before if i % 5 == 1)


def test_odd_listings_get_a_price(spark):
    schema = (
        "id bigint, price string, city string, room_type string, cleaning_fee string, "
        "accommodates int, bedrooms int, bathrooms double"
    )
    unpriced = [(i, p, None, "r", None, None, None, None) for i, p in enumerate([None, "", "85", "$0"])]
    rows = spark.createDataFrame(unpriced, schema)
    assert {r.suggested_price for r in price_suggestions(rows).collect()} == {math.exp(math.log(DEFAULT_PRICE))}
    one = rows.union(spark.createDataFrame([(9, "$50", "x", "r", "$5", 2_000_000_000, -1, math.nan)], schema))
    got = {r.id: (r.price, round(r.suggested_price, 6)) for r in price_suggestions(one).collect()}
    assert got == {0: (None, 50.0), 1: (None, 50.0), 2: (None, 50.0), 3: (0, 50.0), 9: (50, DEFAULT_PRICE)}
    assert price_suggestions(rows.where("false")).count() == 0
