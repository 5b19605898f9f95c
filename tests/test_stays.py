"""Free runs, availability changes and monthly stays on rows written by hand."""

import datetime as dt
import random

from roomlens.operators.calendar import availability_changes, free_stays
from roomlens.operators.guests import monthly_stays

CALENDAR = "listing_id bigint, date date, available string, price string, scraped_at timestamp"
MORNING = dt.datetime(2016, 12, 1, 8)


def day(month, number, year=2016):
    return dt.date(year, month, number)


def test_free_runs_end_at_booked_missing_and_unflagged_nights(spark):
    later = MORNING + dt.timedelta(hours=1)
    nights = [(1, day(12, n), "f", None, MORNING) for n in (29, 30, 31)]
    nights += [(1, day(1, n, 2017), "f", None, MORNING) for n in (1, 3, 4, 6)]
    nights += [
        (1, day(1, 5, 2017), None, None, MORNING),
        (1, day(1, 4, 2017), "t", "$9", later),  # the later scrape counts
        (1, day(12, 30), "t", "$9", MORNING),  # a tie: free counts
        (2, day(12, 1), "f", None, MORNING),
        (3, day(12, 1), "f", None, MORNING),
    ]
    calendar = spark.createDataFrame(nights + nights[:2], CALENDAR)
    listings = spark.createDataFrame([(1, 2), (2, None), (4, 1)], "id bigint, minimum_nights int")
    got = sorted(map(tuple, free_stays(calendar, listings).collect()))
    assert got == [(1, day(12, 29), day(1, 1, 2017), 4), (2, day(12, 1), day(12, 1), 1)]
    assert free_stays(calendar.where("false"), listings).count() == 0


def test_changes_between_scrapes(spark):
    hours = [MORNING + dt.timedelta(hours=h) for h in range(60)]
    night = day(12, 2)
    rows = [
        (1, night, "f", None, hours[0]),
        (1, night, "f", None, hours[1]),
        (1, night, None, None, hours[2]),
        (1, night, "t", "$5", hours[3]),
        (1, night, "t", "$5", hours[4]),
        (1, night, "f", None, hours[4]),  # disagreeing rows of one scrape are free
        (1, night, "t", "$5", hours[50]),
        (2, night, "t", "$5", hours[0]),
    ]
    got = availability_changes(spark.createDataFrame(rows + rows, CALENDAR)).orderBy("changed_at").collect()
    assert [tuple(r) for r in got] == [
        (1, night, hours[3], hours[1], "booked", 1),
        (1, night, hours[4], hours[3], "released", 1),
        (1, night, hours[50], hours[4], "booked", -1),
    ]


def test_changes_over_many_days_equal_a_plain_comparison(spark):
    rng = random.Random(3)
    rows = [
        (k, day(12, 20), rng.choice("tf"), None, MORNING + dt.timedelta(minutes=rng.randrange(9000)))
        for k in range(3)
        for _ in range(150)
    ]
    want = []
    for k in range(3):
        flags = {}
        for _, _, flag, _, at in (r for r in rows if r[0] == k):
            flags[at] = min(flag, flags.get(at, "t"))
        times = sorted(flags)
        want += [(k, b, a) for a, b in zip(times, times[1:]) if flags[a] != flags[b]]
    got = availability_changes(spark.createDataFrame(rows, CALENDAR))
    assert sorted(map(tuple, got.select("listing_id", "changed_at", "previous_at").collect())) == sorted(want)


def test_monthly_stays_count_first_time_guests_and_the_year_before(spark):
    reviews = [
        (1, 10, day(3, 5, 2015), 7),
        (1, 10, day(3, 5, 2015), 7),  # a copy
        (1, 11, day(3, 9, 2015), 8),
        (2, 12, day(3, 1, 2016), 7),
        (2, 13, day(3, 2, 2016), 7),
        (1, 14, day(3, 31, 2016), 9),
        (3, 15, day(3, 1, 2016), 7),
        (9, 16, day(3, 1, 2016), 7),  # an unknown listing
    ]
    reviews = spark.createDataFrame(reviews, "listing_id bigint, id bigint, date date, reviewer_id bigint")
    listings = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id bigint, city string")
    got = monthly_stays(reviews, listings).collect()
    assert {tuple(r) for r in got} == {
        ("a", day(3, 1, 2015), 2, 2, 2, 0, None),
        ("a", day(3, 1, 2016), 3, 2, 1, 2, 0.5),
        (None, day(3, 1, 2016), 1, 1, 1, 0, None),
    }
