"""Tab-separated exports and GeoJSON files give every value back."""

import datetime as dt
import json
import os
import random

import pytest
from roomlens.plans.loading import exports_load
from roomlens.sources import load_export, read_table, write_export

# Characters that text files trip over, put together at random for the test.
TRICKY = ["\t", "\n", "\r", '"', "\\", " ", ",", "a", "é", "#", "\0", "\xa0", "N", "'", "😀", "﻿", "\x85"]


def test_texts_return_exactly(spark, scratch):
    rng = random.Random(1)

    def text():
        return None if rng.random() < 0.1 else "".join(rng.choices(TRICKY, k=rng.randrange(5)))

    rows = [(i, text()) for i in range(20_000)] + [(1, ""), (1, ""), (2, "\\N"), (None, None), (3, "x\t" * 200_000)]
    table = spark.createDataFrame(rows, "id bigint, neighbourhood string")
    write_export(table, scratch + "/export")
    back = load_export(spark, scratch + "/export", "listing_neighbourhoods")
    key = lambda r: (str(r[0]), str(r[1]))
    assert back.schema == table.schema
    assert sorted(map(tuple, back.collect()), key=key) == sorted(rows, key=key)


def test_numbers_and_instants_return_exactly(spark, scratch):
    at = dt.datetime(2016, 10, 30, 1, 30, 0, 123457)
    rows = [(1, dt.date(2016, 1, 2), "t", at), (2, dt.date(1, 1, 1), None, dt.datetime(1970, 1, 1))]
    table = spark.createDataFrame(rows, "listing_id bigint, date date, available string, scraped_at timestamp")
    write_export(table, scratch + "/calendar")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # The clock of the reading session shows the same hour twice that night.
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        loaded = load_export(spark, scratch + "/calendar", "calendar")
        micros = {r[0] for r in loaded.selectExpr("unix_micros(scraped_at)").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert micros == {r[0] for r in table.selectExpr("unix_micros(scraped_at)").collect()}
    places = spark.createDataFrame([(1, 0.1 + 0.2), (2, -1e-300), (3, None)], "id bigint, latitude double")
    write_export(places, scratch + "/listings")
    assert sorted(load_export(spark, scratch + "/listings", "listings").collect()) == sorted(places.collect())


def test_columns_are_found_by_name_and_torn_lines_fail(spark, scratch):
    # A made-up export whose columns are in another order, and one with a torn line.
    for name, text in {"good": 'neighbourhood\tid\n"a\nb"\t5\n', "torn": "id\tneighbourhood\n1\ta\n2\n"}.items():
        with open(f"{scratch}/{name}.tsv", "w") as file:
            file.write(text)
    row = load_export(spark, f"{scratch}/good.tsv", "listing_neighbourhoods").first()
    assert (row.id, row.neighbourhood) == (5, "a\nb")
    with pytest.raises(Exception):
        load_export(spark, f"{scratch}/torn.tsv", "listing_neighbourhoods").collect()


def test_all_tables_are_loaded_with_their_rows(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    exports_load(spark, tables, scratch + "/out")
    for name in ("calendar", "reviews", "listing_neighbourhoods"):
        source, loaded = read_table(spark, tables, name), read_table(spark, scratch + "/out/tables", name)
        assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in source.schema]
        assert loaded.exceptAll(source).count() == source.exceptAll(loaded).count() == 0
