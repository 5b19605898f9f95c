"""Operators on hand-made rows, and pruned joins against brute force."""

import math
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from roomlens.operators import guests, hosts, profile, tfidf
from roomlens.operators.calendar import current_calendar, fold_snapshot
from roomlens.operators.ranking import top_n_by_column


LISTING_SCHEMA = (
    "id bigint, name string, host_id bigint, host_name string, city string, room_type string, "
    "price int, amenities array<string>, latitude double, longitude double"
)
REQUEST_SCHEMA = (
    "request_id bigint, anchor_id bigint, date date, price_percent int, max_km double, "
    "top_n int, requested_at timestamp"
)


def _random_listings(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lat = rnd.choice([rnd.uniform(40.5, 41.0), rnd.uniform(-89.99, 89.99), 89.95, -89.95])
        lon = rnd.choice([rnd.uniform(-74.2, -73.7), rnd.uniform(-180, 180), 179.99, -179.99])
        if i % 17 == 0:
            lat = lon = None
        rows.append(
            (i, f"l{i}", i % 7, f"h{i % 7}", "c", rnd.choice(["A", "B"]), rnd.randint(50, 150),
             rnd.sample(["tv", "wifi", "kitchen", ""], rnd.randint(0, 3)), lat, lon)
        )
    return rows


def test_top_n_by_column_equals_plain_window(spark):
    rnd = random.Random(3)
    rows = [(g, i, rnd.randint(0, 5), rnd.randint(0, 4)) for g in range(6) for i in range(rnd.randint(0, 60))]
    df = spark.createDataFrame(rows, "g int, id int, score int, n int")
    df = df.withColumn("n", F.col("g") % 4)
    order = [F.desc("score"), F.asc("id")]
    got = top_n_by_column(df, ["g"], order, F.col("n"), F.xxhash64("id"), salt_buckets=5)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.col("n"))
    key = lambda r: (r.g, r.rank, r.id)
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


CAL_SCHEMA = "listing_id bigint, date date, available string, price string, scraped_at timestamp"


def _calendar_rows(seed):
    import datetime as dt

    rnd = random.Random(seed)
    base = dt.datetime(2016, 10, 1)
    rows = []
    for _ in range(600):
        rows.append(
            (rnd.randint(1, 8), dt.date(2017, 1, rnd.randint(1, 4)), rnd.choice(["t", "f", None]),
             rnd.choice(["$10.00", "$12.00", None]), base + dt.timedelta(hours=rnd.randint(0, 30)))
        )
    return rows + rows[:50]


def test_snapshot_fold_is_associative(spark):
    rows = _calendar_rows(5)
    whole = current_calendar(spark.createDataFrame(rows, CAL_SCHEMA))
    first = current_calendar(spark.createDataFrame(rows[:300], CAL_SCHEMA))
    second = spark.createDataFrame(rows[300:], CAL_SCHEMA).withColumn("n_rows", F.lit(1).cast("bigint"))
    merged = fold_snapshot(first.unionByName(second))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, merged.collect()))


def test_host_income_rules(spark):
    import datetime as dt

    listings = spark.createDataFrame(
        [
            (1, "n", 10, "Zed", "X", "A", 100, [], 0.0, 0.0),
            (2, "n", 10, "Amy", "X", "A", None, [], 0.0, 0.0),
            (3, "n", 11, "Bob", "X", "A", 50, [], 0.0, 0.0),
            (4, "n", 12, "Cy", "X", "A", 50, [], 0.0, 0.0),
            (5, "n", 13, "Di", "X", "A", 50, [], 0.0, 0.0),
            (6, "n", 14, "Ed", "X", "A", 50, [], 0.0, 0.0),
        ],
        LISTING_SCHEMA,
    )
    ts = dt.datetime(2016, 10, 1)
    cal = spark.createDataFrame(
        [(1, dt.date(2017, 1, d), f, None, ts) for d, f in [(1, "t"), (2, "t"), (3, "f")]]
        + [(k, dt.date(2017, 1, 1), "t", None, ts) for k in (2, 3, 4, 5, 6)]
        + [(4, dt.date(2017, 1, 1), "t", None, ts)],
        CAL_SCHEMA,
    )
    income = {(r.host_id, r.host_name, r.income) for r in hosts.host_income(cal, listings).collect()}
    # Host 10: 2 booked nights at 100; its name is the smallest of its listings.
    assert (10, "Amy", 200) in income
    assert (12, "Cy", 100) in income
    top = hosts.top_hosts_by_income(cal, listings, k=3).collect()
    assert [(r.rank, r.host_id) for r in top] == [(1, 10), (2, 12), (3, 11)]
    free = {(r.host_id, r.income) for r in hosts.host_income(cal, listings, flag="f").collect()}
    assert free == {(10, 100)}


def test_host_summary_fraction(spark):
    listings = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)], "id bigint, host_id bigint")
    row = hosts.host_summary(listings).collect()[0]
    assert (row.n_hosts, row.avg_listings, row.multi_listing_share) == (4, 1.25, 0.25)


def test_guests_group_by_id_not_name(spark):
    listings = spark.createDataFrame([(7, "X", 100)], "id bigint, city string, price int")
    # Two guests who share a name; one reviews twice.
    reviews = spark.createDataFrame(
        [(7, 1, 1, "Sam"), (7, 2, 1, "Sam"), (7, 3, 2, "Sam"), (8, 4, 3, "Gone")],
        "listing_id bigint, id bigint, reviewer_id bigint, reviewer_name string",
    )
    facts = guests.review_facts(reviews, listings)
    nights = {(r.reviewer_id, r.nights) for r in guests.guest_nights(facts).collect()}
    spend = {(r.reviewer_id, r.spent) for r in guests.guest_spend(facts).collect()}
    assert nights == {(1, 6), (2, 3)}
    assert spend == {(1, 600), (2, 300)}


CORPUS = [
    (1, "sun, sun loft", "A"),
    (2, "loft park", "A"),
    (3, "park view view", "B"),
    (4, "sun deck", None),
    (5, None, "B"),
    (6, None, "B"),
    (7, None, "C"),
]


@pytest.fixture()
def corpus(spark):
    listings = spark.createDataFrame([(i, d) for i, d, _ in CORPUS], "id bigint, description string")
    mapping = spark.createDataFrame([(i, n) for i, _, n in CORPUS], "id bigint, neighbourhood string")
    return listings, mapping


def _scores(df, key):
    return {(r[key], r.term): r.score for r in df.collect()} if key else {r.term: r.score for r in df.collect()}


def test_tfidf_listing(corpus):
    listings, _ = corpus
    s = _scores(tfidf.listing_keywords(listings), "id")
    assert s[(1, "sun")] == pytest.approx(4 / 3) and s[(1, "loft")] == pytest.approx(2 / 3)
    assert s[(2, "loft")] == 1 and s[(2, "park")] == 1
    ranks = {(r.id, r.rank): r.term for r in tfidf.listing_keywords(listings).collect()}
    assert ranks[(2, 1)] == "loft"
    compat = {(r.id, r.rank): r.term for r in tfidf.listing_keywords_float32(listings).collect()}
    assert compat[(2, 1)] == "park"


def test_tfidf_neighbourhoods(corpus):
    listings, mapping = corpus
    pooled = _scores(tfidf.neighbourhood_keywords_pooled(listings, mapping), "neighbourhood")
    assert pooled[("A", "sun")] == 1 and pooled[("A", "loft")] == 1 and pooled[("A", "park")] == 0.5
    docs = _scores(tfidf.neighbourhood_keywords_docs(listings, mapping), "neighbourhood")
    assert docs[("A", "sun")] == 1 and docs[("A", "loft")] == 1 and docs[("A", "park")] == 0.25
    corpus_scores = _scores(tfidf.corpus_keywords(listings, mapping), None)
    assert corpus_scores == pytest.approx({"sun": 6 / 5, "loft": 6 / 5, "park": 6 / 5, "view": 12 / 5})


def test_partition_count_does_not_change_results(spark, sf001):
    from roomlens.plans.reports import top_hosts_by_income

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, top_hosts_by_income(spark, sf001).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, top_hosts_by_income(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_drop_missing_and_lookup(spark):
    from roomlens.operators.cleaning import drop_missing, lookup_listings

    df = spark.createDataFrame(
        [(1, "a", "x"), (2, None, "y"), (3, "c", None)], "id bigint, description string, neighbourhood string"
    )
    assert [r.id for r in drop_missing(df, ["description", "neighbourhood"]).collect()] == [1]
    ids = spark.createDataFrame([(3,), (3,), (9,)], "id bigint")
    assert [tuple(r) for r in lookup_listings(df, ids, ["id", "description"]).collect()] == [(3, "c")]


def test_listings_load_writes_quarantine_and_report(spark, sf001, scratch):
    from roomlens.plans.loading import listings_load_clean

    out = os.path.join(scratch, "load")
    stored = listings_load_clean(spark, sf001, out_dir=out)
    bad = stored.filter(~F.col("price_ok")).count()
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == bad
    report = spark.read.parquet(os.path.join(out, "report")).first()
    assert (report.n_rows, report.n_unparseable_prices) == (stored.count(), bad)


def test_distinct_values_count_null_as_value(spark):
    from roomlens.operators.profile import column_cardinality, distinct_values

    df = spark.createDataFrame(
        [("Seattle", "A"), ("Seattle ", "A"), (None, "B"), ("Seattle", None)], "city string, room_type string"
    )
    got = {(r.column_name, r.value, r.n_values) for r in distinct_values(df, ["city", "room_type"]).collect()}
    assert got == {
        ("city", "Seattle", 3), ("city", "Seattle ", 3), ("city", None, 3),
        ("room_type", "A", 3), ("room_type", "B", 3), ("room_type", None, 3),
    }
    counts = {r.column_name: r.n_distinct for r in column_cardinality(df.withColumn("empty", F.lit(None).cast("string"))).collect()}
    assert counts == {"city": 2, "room_type": 2, "empty": 0}


def test_top_n_zero_or_null_gives_no_rows(spark):
    df = spark.createDataFrame(
        [(1, i, i, 0) for i in range(5)] + [(2, i, i, None) for i in range(5)] + [(3, i, i, 2) for i in range(5)],
        "g int, id int, score int, n int",
    )
    got = top_n_by_column(df, ["g"], [F.desc("score"), F.asc("id")], F.col("n"), F.xxhash64("id"))
    assert sorted((r.g, r.rank, r.id) for r in got.collect()) == [(3, 1, 4), (3, 2, 3)]


def test_profile_of_odd_names_and_types(spark):
    rows = [(["a, b"], 1477807200), (["a", "b"], 1477803600), (None, None)]
    df = spark.createDataFrame(rows, "`a.b` array<string>, seconds long").selectExpr(
        "`a.b`", "timestamp_seconds(seconds) AS `at``once`"
    )
    got = {r.column_name: r.n_distinct for r in profile.column_cardinality(df).collect()}
    assert got == {"a.b": 2, "at`once": 2}


def test_column_profile_tells_nested_microseconds_apart(spark):
    from roomlens.operators import profile

    df = spark.range(3).selectExpr(
        "array(timestamp_micros(id)) AS times", "struct(timestamp_micros(id), CAST(NULL AS int)) AS nested"
    )
    df = df.withColumn("local", F.array(F.expr("CAST(times[0] AS timestamp_ntz)")))
    got = {r.column_name: r.n_distinct for r in profile.column_cardinality(df.unionAll(df)).collect()}
    assert got == {"times": 3, "nested": 3, "local": 3}


def test_host_summary_of_no_listings(spark):
    row = hosts.host_summary(spark.createDataFrame([], "host_id long")).first()
    assert tuple(row) == (0, None, None)
