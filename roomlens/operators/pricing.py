"""Price suggestions learned from comparable listings.

The logarithm of the price is a linear function of a listing's features.  Its
coefficients come from sums of products over all priced listings, which one
aggregation collects for every fold: the listings are read once for all
models, and only the sums reach the driver.

A listing never teaches its own suggestion: listings are dealt into folds by
their id, and each fold is priced by a model of the other folds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.functions import whole_dollars

FOLDS = 5

#: How many average listings are added to each group of comparable ones.
SHRINKAGE = 5.0

#: Weight that keeps coefficients small where listings say little about them.
RIDGE = 1.0

#: Suggested where no other fold has a priced listing.
DEFAULT_PRICE = 100.0


def _number(name: str, most: float) -> list[Column]:
    """The column within 0 and ``most``, and whether it is missing."""
    value = F.col(name).cast("double")
    usable = value.isNotNull() & ~F.isnan(value)
    inside = F.when(usable, F.greatest(F.lit(0.0), F.least(value, F.lit(most))))
    return [F.coalesce(inside, F.lit(0.0)), F.when(usable, 0.0).otherwise(1.0)]


def _features() -> list[Column]:
    """Numbers that describe a listing; ``_level`` is how comparable ones are priced."""
    fee = whole_dollars(F.col("cleaning_fee")).cast("double")
    has_fee = F.coalesce(fee > 0, F.lit(False))
    level = F.col("_level")
    return [
        F.lit(1.0),
        level,
        F.when(has_fee, F.log(fee)).otherwise(0.0),
        F.when(has_fee, level).otherwise(0.0),
        F.when(has_fee, 1.0).otherwise(0.0),
        *_number("accommodates", 16),
        *_number("bedrooms", 10),
        *_number("bathrooms", 10),
    ]


def _levels(priced: DataFrame) -> DataFrame:
    """``_level`` per ``model`` and kind of listing: the mean of ``_y`` in the other folds.

    The kinds are city and room type.  Small groups lean towards the mean of all.
    """
    sums = priced.groupBy("_city", "room_type", "fold").agg(F.sum("_y").alias("y"), F.count("*").alias("n"))
    others = sums.withColumn(
        "model", F.explode(F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda k: k != F.col("fold")))
    )
    whole = others.groupBy("model").agg((F.sum("y") / F.sum("n")).alias("_mean"))
    groups = others.groupBy("model", "_city", "room_type").agg(F.sum("y").alias("y"), F.sum("n").alias("n"))
    level = (F.col("y") + F.col("_mean") * SHRINKAGE) / (F.col("n") + SHRINKAGE)
    return groups.join(F.broadcast(whole), "model").select("model", "_city", "room_type", level.alias("_level"))


def _with_level(rows: DataFrame, levels: DataFrame, means: Column) -> DataFrame:
    same = [rows[c].eqNullSafe(levels[c]) for c in ("model", "_city", "room_type")]
    joined = rows.join(levels, same[0] & same[1] & same[2], "left").select(rows["*"], levels["_level"])
    return joined.withColumn("_level", F.coalesce("_level", F.get(means, F.col("model"))))


def _coefficients(sums: dict[int, list[float]], size: int) -> list[list[float]]:
    """The least-squares solution of each model; without any listing, the default price."""
    upper = np.triu_indices(size + 1)
    solved = []
    for model in range(FOLDS):
        if model not in sums:
            solved.append([float(np.log(DEFAULT_PRICE))] + [0.0] * (size - 1))
            continue
        products = np.zeros((size + 1, size + 1))
        products[upper] = sums[model]
        products = products + np.triu(products, 1).T
        ridge = np.diag([1e-9] + [RIDGE] * (size - 1))
        solved.append(np.linalg.solve(products[:size, :size] + ridge, products[:size, size]).tolist())
    return solved


def price_suggestions(listings: DataFrame) -> DataFrame:
    """``(id, price, fold, suggested_price)`` of every listing, priced or not.

    ``fold`` is the remainder of ``id`` by ``FOLDS``; prices of a fold have no
    influence on its own suggestions.  Suggestions lie between the lowest and the
    highest price of the other folds.  Missing features never drop a listing, and
    listings without a price above 0 teach nothing.
    """
    price = whole_dollars(F.col("price"))
    rows = listings.select(
        "id",
        price.alias("price"),
        F.pmod(F.col("id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.lower(F.trim("city")).alias("_city"),
        "room_type",
        "cleaning_fee",
        "accommodates",
        "bedrooms",
        "bathrooms",
        F.when(price > 0, F.log(price.cast("double"))).alias("_y"),
    )
    priced = rows.filter(F.col("_y").isNotNull())
    facts = {r["fold"]: r for r in priced.groupBy("fold").agg(
        F.sum("_y").alias("y"), F.count("*").alias("n"), F.min("_y").alias("least"), F.max("_y").alias("most")
    ).collect()}
    others = [[r for fold, r in facts.items() if fold != model] for model in range(FOLDS)]
    default = float(np.log(DEFAULT_PRICE))
    means = [sum(r["y"] for r in part) / sum(r["n"] for r in part) if part else default for part in others]
    means = F.array(*map(F.lit, means))
    levels = _levels(priced)

    features = _features()
    taught = priced.withColumn(
        "model", F.explode(F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda k: k != F.col("fold")))
    )
    values = [f"_x{i}" for i in range(len(features))] + ["_y"]
    taught = _with_level(taught, levels, means).select(
        "model", *(x.alias(name) for x, name in zip(features, values, strict=False)), "_y"
    )
    pairs = [(a, b) for i, a in enumerate(values) for b in values[i:]]
    products = taught.groupBy("model").agg(*(F.sum(F.col(a) * F.col(b)) for a, b in pairs))
    solved = _coefficients({r[0]: list(r[1:]) for r in products.collect()}, len(features))

    asked = _with_level(rows.withColumn("model", F.col("fold")), levels, means)
    weights = F.get(F.array(*(F.array(*map(F.lit, row)) for row in solved)), F.col("model"))
    predicted = sum((F.get(weights, F.lit(i)) * x for i, x in enumerate(features)), F.lit(0.0))
    least = F.array(*(F.lit(min((r["least"] for r in part), default=default)) for part in others))
    most = F.array(*(F.lit(max((r["most"] for r in part), default=default)) for part in others))
    bounded = F.least(F.greatest(predicted, F.get(least, F.col("model"))), F.get(most, F.col("model")))
    return asked.select("id", "price", "fold", F.exp(bounded).alias("suggested_price"))
