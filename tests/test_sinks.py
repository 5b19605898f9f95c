"""Writers and scans round-trip their data."""

import os

import pytest
from pyspark.sql import functions as F

from roomlens.sources import scan_geojson, scan_tsv, shapes_to_geojson, write_term_scores, write_tsv
from roomlens.sources.tables import read_table


def test_tsv_round_trip_and_no_overwrite(spark, scratch):
    df = spark.createDataFrame(
        [(2, "b", 1.5), (1, "a\tb", None), (3, "c", 2.0)], "rank int, name string, score double"
    )
    path = os.path.join(scratch, "out.tsv")
    write_tsv(df, path, order_by=["rank"])
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    back = scan_tsv(spark, path, {"rank": "int", "score": "double"})
    assert [tuple(r) for r in back.collect()] == [(1, "a\tb", None), (2, "b", 1.5), (3, "c", 2.0)]
    with pytest.raises(Exception):
        write_tsv(df, path)


def test_tsv_per_key_files_in_rank_order(spark, scratch):
    df = spark.createDataFrame(
        [(1, 2, "x"), (1, 1, "y"), (2, 1, "z"), (1, 3, "w")], "request_id int, rank int, name string"
    )
    path = os.path.join(scratch, "alts")
    write_tsv(df, path, partition_by=["request_id"], order_by=["rank"])
    folder = os.path.join(path, "request_id=1")
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines == ["rank\tname", "1\ty", "2\tx", "3\tw"]


def test_term_score_lines(spark, scratch):
    df = spark.createDataFrame(
        [("A", 2, "park", 0.5), ("A", 1, "sun", 1.0), ("B", 1, "view", 2.0)],
        "neighbourhood string, rank int, term string, score double",
    )
    path = os.path.join(scratch, "terms")
    write_term_scores(df, path, by=["neighbourhood"])
    folder = os.path.join(path, "neighbourhood=A")
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, files[0])) as fh:
        assert fh.read().splitlines() == ["sun\t1.0", "park\t0.5"]


def test_geojson_round_trip(spark, sf001, scratch):
    shapes = read_table(spark, sf001, "neighbourhood_shapes")
    path = os.path.join(scratch, "shapes.geojson")
    shapes_to_geojson(shapes).write.text(path)
    back = scan_geojson(spark, path)
    key = lambda df: sorted(
        (r.properties.neighbourhood or "", r.geometry.type if r.geometry else "")
        for r in df.collect()
    )
    assert key(back) == key(shapes)
    parsed = back.filter(F.col("geometry").isNotNull()).select(
        F.from_json("geometry.coordinates", "array<array<array<array<double>>>>").alias("m"),
        F.from_json("geometry.coordinates", "array<array<array<double>>>").alias("p"),
    )
    assert parsed.filter(F.col("m").isNull() & F.col("p").isNull()).count() == 0


def test_scan_tsv_types_dirty_values_as_null(spark, scratch):
    path = os.path.join(scratch, "raw.tsv")
    with open(path, "w") as fh:
        # A made-up export: a junk id, an empty price and a non-numeric latitude.
        fh.write("id\tname\tlatitude\n1\tLoft\t40.7\nx\tStudio\t\n3\tRoom\tnorth\n")
    df = scan_tsv(spark, path, {"id": "bigint", "latitude": "double"})
    assert [tuple(r) for r in df.collect()] == [(1, "Loft", 40.7), (None, "Studio", None), (3, "Room", None)]


def test_term_score_lines_without_targets(spark, scratch):
    df = spark.createDataFrame([(2, "loft", 0.5), (1, "sun", 1.25)], "rank int, term string, score double")
    path = os.path.join(scratch, "corpus")
    write_term_scores(df, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        assert fh.read().splitlines() == ["sun\t1.25", "loft\t0.5"]
