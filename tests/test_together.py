"""Shared guests, similar descriptions and joint rehousing on rows written by hand or drawn at random."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from roomlens.operators import costays
from roomlens.operators.rehousing import rehousing_plan

DAY = dt.date(2017, 5, 1)


@pytest.mark.parametrize("busy", [2, 5, 100])
def test_shared_guests_equal_a_plain_count_however_busy_guests_are(spark, monkeypatch, busy):
    monkeypatch.setattr(costays, "BUSY_GUEST_LISTINGS", busy)
    rng = random.Random(busy)
    stays = [(guest, rng.randrange(40)) for guest in range(30) for _ in range(rng.choice([1, 2, 4, 8]))]
    # Two guests who stayed nearly everywhere, and a listing that is not known.
    stays += [(guest, listing) for guest in (90, 91) for listing in range(guest - 88, 60)] + [(1, 999), (2, 999)]
    guests = defaultdict(set)
    for guest, listing in stays:
        guests[listing].add(guest)
    guests.pop(999)
    want = set()
    for a in guests:
        common = Counter({b: len(guests[a] & guests[b]) for b in guests if b != a})
        best = sorted((x for x in common.items() if x[1]), key=lambda x: (-x[1], x[0]))[:3]
        want |= {(a, rank, b, n) for rank, (b, n) in enumerate(best, 1)}
    reviews = spark.createDataFrame(stays + stays[:50], "reviewer_id bigint, listing_id bigint")
    listings = spark.range(60)
    got = list(map(tuple, costays.guests_also_stayed(reviews, listings, k=3).collect()))
    assert len(got) == len(want) and set(got) == want
    assert costays.guests_also_stayed(reviews.where("false"), listings).count() == 0


def test_no_listing_is_given_twice_for_a_night(spark):
    flat, room = "Entire home/apt", "Private room"
    listings = [(1, flat, 100, ["tv", "wifi"]), (2, flat, 50, ["tv", "wifi"]), (3, flat, 50, ["tv"]), (4, flat, 50, None)]
    listings += [(5, room, 100, ["tv"]), (6, room, 90, []), (7, flat, None, ["tv", "wifi"])]
    rows = [(i, "x", kind, price, amenities, 50.0, 4.0) for i, kind, price, amenities in listings]
    listings = spark.createDataFrame(
        rows, "id bigint, name string, room_type string, price int, amenities array<string>, latitude double, longitude double"
    )
    calendar = [(i, day, "f") for i in (1, 2, 3, 4, 6, 7) for day in (DAY, DAY + dt.timedelta(1))]
    calendar = spark.createDataFrame(calendar + calendar[:3], "listing_id bigint, date date, available string")
    asked = [
        (15, 1, DAY, 3),  # fourth for this night: nothing is left
        (11, 1, DAY, 1),
        (10, 1, DAY, 1),  # as early as the one above, with the smaller id
        (12, 1, DAY, 2),
        (13, 1, DAY + dt.timedelta(1), 5),
        (14, 5, DAY, 4),
        (16, 99, DAY, 1),  # an unknown anchor
    ]
    requests = spark.createDataFrame(
        [(r, a, day, 0, 1.0, 1, dt.datetime(2017, 4, at)) for r, a, day, at in asked],
        "request_id bigint, anchor_id bigint, date date, price_percent int, max_km double, top_n int, requested_at timestamp",
    )
    got = {r.request_id: (r.listing_id, r.number_of_common_amenities) for r in rehousing_plan(requests, listings, calendar).collect()}
    assert got == {10: (2, 2), 11: (3, 1), 12: (4, 0), 13: (2, 2), 14: (6, 0), 15: (None, None), 16: (None, None)}
    assert rehousing_plan(requests.where("false"), listings, calendar).count() == 0
