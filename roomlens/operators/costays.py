"""Listings that share guests.

Most guests stay at a few listings, so pairs of listings are counted through them.
A guest with very many stays (an agency, an account behind which many people book)
would give a pair for every two of its listings.  Such busy guests are compared by
class instead: listings with the same busy guests form one class, classes are
compared with each other, and only the few best members of a class take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.operators.ranking import top_k
from roomlens.sources.sinks import stored

#: A guest with more listings than this is busy; pairs through others number at most this for each stay.
BUSY_GUEST_LISTINGS = 100


def _common(stays: DataFrame, place: str) -> DataFrame:
    """``(place, other, common)`` in both directions for different places with a common guest."""
    left = stays.select("reviewer_id", F.col(place).alias("_a"))
    right = stays.select("reviewer_id", F.col(place).alias("_b"))
    once = left.join(right, "reviewer_id").filter("_a < _b").groupBy("_a", "_b").agg(F.count("*").alias("common"))
    both = F.explode(F.array(F.struct(F.col("_a").alias(place), F.col("_b").alias("other")),
                             F.struct(F.col("_b").alias(place), F.col("_a").alias("other"))))
    return once.select(both.alias("_pair"), "common").select("_pair.*", "common")


def _classes(busy: DataFrame) -> DataFrame:
    """``(listing_id, class)``: listings with the same busy guests share the smallest id among them."""
    # A set is told by its size and two independent 64-bit sums, so that none is ever collected.
    marks = [F.bit_xor(F.xxhash64("reviewer_id", F.lit(seed))).alias(f"_{seed}") for seed in (1, 2)]
    sets = busy.groupBy("listing_id").agg(F.count("*").alias("_n"), *marks)
    names = sets.groupBy("_n", "_1", "_2").agg(F.min("listing_id").alias("class"))
    return stored(sets.join(names, ["_n", "_1", "_2"]).select("listing_id", "class"), "guest_classes")


def guests_also_stayed(reviews: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """``(listing_id, rank, other_id, common_guests)``: the ``k`` listings that share most guests with each.

    A guest counts once for a listing, however often they stayed; reviews of
    unknown listings don't count.  Ties go to the smaller ``other_id``.
    """
    known = listings.select(F.col("id").alias("listing_id"))
    stays = stored(
        reviews.select("reviewer_id", "listing_id").distinct().join(known, "listing_id", "left_semi"), "guest_stays"
    )
    many = stays.groupBy("reviewer_id").agg(F.count("*").alias("n")).filter(F.col("n") > BUSY_GUEST_LISTINGS)
    busy_guests = stored(many.select("reviewer_id"), "busy_guests")
    few = _common(stays.join(busy_guests, "reviewer_id", "left_anti"), "listing_id")

    busy = stays.join(busy_guests, "reviewer_id", "left_semi")
    members = _classes(busy)
    # The smallest id names a class and has all of its busy guests.
    heads = busy.join(members.filter("listing_id = class"), "listing_id", "left_semi").withColumnRenamed(
        "listing_id", "class"
    )
    within = heads.groupBy("class").agg(F.count("*").alias("common"))
    classes = stored(
        _common(heads, "class").unionByName(within.select("class", F.col("class").alias("other"), "common")),
        "guest_class_pairs",
    )

    # Whoever is among the k best through busy guests alone is among the first k + 1 here:
    # one of them may be the listing itself.
    order = [F.desc("common"), F.asc("other")]
    near = top_k(classes, ["class"], order, k + 1, "_place").drop("_place")
    first = top_k(members, ["class"], [F.asc("listing_id")], k + 1, "_place").select(
        F.col("class").alias("other"), F.col("listing_id").alias("other_id")
    )
    best = top_k(near.join(first, "other"), ["class"], [F.desc("common"), F.asc("other_id")], k + 1, "_place")
    through_busy = (
        members.join(stored(best.select("class", "other_id", "common"), "guest_class_partners"), "class")
        .filter("listing_id <> other_id")
        .select("listing_id", "other_id", "common")
    )

    theirs = members.select(F.col("listing_id").alias("other_id"), F.col("class").alias("other"))
    through_few = (
        few.withColumnRenamed("other", "other_id")
        .join(members, "listing_id", "left")
        .join(theirs, "other_id", "left")
        .join(classes.withColumnRenamed("common", "more"), ["class", "other"], "left")
        .select("listing_id", "other_id", (F.col("common") + F.coalesce("more", F.lit(0))).alias("common"))
    )
    # A pair that both ways find has its whole count in the larger one.
    pairs = through_few.unionByName(through_busy).groupBy("listing_id", "other_id")
    ranked = top_k(
        pairs.agg(F.max("common").alias("common_guests")),
        ["listing_id"],
        [F.desc("common_guests"), F.asc("other_id")],
        k,
    )
    return ranked.select("listing_id", "rank", "other_id", "common_guests")
