"""Host networks and the night price index on rows written by hand."""

import datetime as dt

from roomlens.operators.calendar import night_price_index
from roomlens.operators.networks import host_networks


def test_networks_reach_over_chains_of_texts(spark):
    n = 40
    # Hosts n to 1 in a chain: neighbours share one text.
    rows = [(h, f"text {k}") for h in range(1, n) for k in (h * 7 % n, (h + 1) * 7 % n)]
    rows += [(100, "Same"), (101, "same"), (102, None), (103, None), (104, " ...\n"), (105, " ...\n"), (106, "é"), (107, "é")]
    got = {r.host_id: tuple(r)[1:] for r in host_networks(spark.createDataFrame(rows, "host_id bigint, description string")).collect()}
    assert {got[h] for h in range(1, n)} == {(1, n - 1, 2 * (n - 1))}
    assert all(got[h] == (h, 1, 1) for h in range(100, 106))
    assert got[106] == got[107] == (106, 2, 2)
    assert host_networks(spark.createDataFrame([], "host_id bigint, description string")).count() == 0


def test_night_prices_against_the_usual_price(spark):
    at, days = dt.datetime(2016, 12, 1), [dt.date(2016, 12, d) for d in (24, 25, 26)]
    rows = [(1, days[0], "t", "$100", at), (1, days[1], "f", "$1,200.50", at), (1, days[2], "t", "$100", at)]
    rows += [(2, days[1], "t", "$50", at), (2, days[2], "t", "$70", at), (3, days[1], "t", "$5", at)]
    rows += [(2, days[1], "t", "$60", at + dt.timedelta(days=1)), (1, dt.date(2017, 1, 1), "t", None, at)]
    calendar = spark.createDataFrame(
        rows + rows[:1], "listing_id bigint, date date, available string, price string, scraped_at timestamp"
    )
    listings = spark.createDataFrame([(1, None), (2, None)], "id bigint, city string")
    got = {r.date: tuple(r)[2:] for r in night_price_index(calendar, listings).collect()}
    assert got == {
        days[0]: (1, 100.0, 1.0),
        days[1]: (2, 630.0, (12 + 60 / 65) / 2),
        days[2]: (2, 85.0, (1 + 70 / 65) / 2),
    }
