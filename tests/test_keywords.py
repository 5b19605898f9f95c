"""Keywords of targets and score bands, and how terms in nearly every text are joined."""

import pytest

from roomlens.operators import tfidf

LISTINGS = "id bigint, description string"


def test_target_keywords_score_against_all_listings(spark):
    listings = spark.createDataFrame(
        [(1, "sunny loft, loft"), (2, "sunny park"), (3, "sunny"), (4, None), (5, " , ")], LISTINGS
    )
    mapping = spark.createDataFrame(
        [(1, "A"), (2, "A"), (2, "A"), (3, "B"), (4, "C"), (4, None)], "id bigint, neighbourhood string"
    )
    requests = spark.createDataFrame([(1,), (1,), (4,), (99,)], "anchor_id bigint")
    got = tfidf.target_keywords(requests, listings, mapping).collect()
    # Four documents; 'sunny' is in three of them, 'loft' and 'park' in one each.
    assert {(r.kind, r.target, r["rank"], r.term): r.score for r in got} == {
        ("listing", "1", 1, "loft"): 2 * 4 / (3 * 1),
        ("listing", "1", 2, "sunny"): 1 * 4 / (3 * 3),
        ("neighbourhood", "A", 1, "loft"): 2 * 4 / (4 * 1),
        ("neighbourhood", "A", 2, "park"): 2 * 4 / (4 * 1),
        ("neighbourhood", "A", 3, "sunny"): 3 * 4 / (4 * 3),
    }


def test_review_terms_per_score_band(spark):
    listings = spark.createDataFrame(
        [(1, "x", 93), (2, "x", 99), (3, "x", 100), (4, None, 90), (5, "x", None)],
        "id bigint, city string, review_scores_rating int",
    )
    reviews = spark.createDataFrame(
        [(1, "clean quiet"), (1, "clean quiet"), (2, "quiet"), (3, "quiet"), (4, "lost"), (5, "lost"), (3, None)],
        "listing_id bigint, comments string",
    )
    got = tfidf.review_sentiment_terms(reviews, listings).collect()
    assert {(r.city, r.score_band, r["rank"], r.term, r.score) for r in got} == {
        ("x", 90, 1, "clean", 2 * 2 / (2 * 1)),
        ("x", 90, 2, "quiet", 3 * 2 / (2 * 2)),
        ("x", 100, 1, "quiet", 1 * 2 / (1 * 2)),
    }


@pytest.fixture()
def small_partitions(spark):
    """Settings under which a few kilobytes count as a skewed partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.files.openCostInBytes": "1k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_term_in_every_text_is_split_over_tasks(spark, small_partitions):
    rows = spark.range(60_000).selectExpr("id", "concat('everywhere word', id % 400) AS description")
    scores = tfidf.listing_scores(rows)
    assert len(scores.collect()) == 120_000
    assert "skew=true" in scores._jdf.queryExecution().executedPlan().toString()
