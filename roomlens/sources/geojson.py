"""GeoJSON FeatureCollections of neighbourhood shapes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ``coordinates`` is declared as text: Polygon and MultiPolygon nest to
# different depths, so each row is parsed later according to its type.
FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "properties",
            T.StructType(
                [
                    T.StructField("neighbourhood", T.StringType()),
                    T.StructField("neighbourhood_group", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.StringType()),
                ]
            ),
        ),
    ]
)

COLLECTION = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(FEATURE)),
    ]
)


def scan_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Features of GeoJSON FeatureCollection files, one row per feature.

    The rows have the shape of the ``neighbourhood_shapes`` table:
    ``type, properties{neighbourhood, neighbourhood_group},
    geometry{type, coordinates}`` with the coordinates kept as JSON text.
    """
    collections = spark.read.schema(COLLECTION).json(path, multiLine=True)
    return collections.select(F.inline("features"))


def _finite(number: Column) -> Column:
    return F.coalesce(F.abs(number) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(number)


def _well_formed(depth: int, value: Column) -> Column:
    """Whether no level of the nested arrays is NULL and positions are numbers."""
    if depth == 0:
        return F.coalesce((F.size(value) >= 2) & F.forall(value, _finite), F.lit(False))
    return F.coalesce(F.forall(value, lambda x: _well_formed(depth - 1, x)), F.lit(False))


def _coordinates(geometry: Column) -> Column:
    """The coordinates as JSON arrays of numbers; NULL where they are not what the type needs."""
    text = geometry["coordinates"]
    polygon = F.from_json(text, "array<array<array<double>>>")
    parts = F.from_json(text, "array<array<array<array<double>>>>")
    return F.when(
        (geometry["type"] == "Polygon") & _well_formed(2, polygon), F.to_json(polygon)
    ).when((geometry["type"] == "MultiPolygon") & _well_formed(3, parts), F.to_json(parts))


def shapes_to_geojson(shapes: DataFrame) -> DataFrame:
    """The lines of one FeatureCollection per partition, from shape rows.

    Written with ``write.text``, every file is valid GeoJSON that ``scan_geojson``
    reads back.  Each feature is a line of its own and leaves the task as soon as
    it is made, so a file may outgrow the memory.  A geometry that is NULL, of
    another type than Polygon and MultiPolygon, or whose coordinates are not
    nested as its type requires is written as null.
    """
    coordinates = _coordinates(F.col("geometry"))
    keep_nulls = {"ignoreNullFields": "false"}
    feature = F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.coalesce(F.to_json("properties", keep_nulls), F.lit("null")),
        F.lit(',"geometry":'),
        F.coalesce(
            F.concat(F.lit('{"type":"'), F.col("geometry.type"), F.lit('","coordinates":'), coordinates, F.lit("}")),
            F.lit("null"),
        ),
        F.lit("}"),
    )
    return shapes.select(feature.alias("feature")).mapInArrow(_collection_lines, "value string")


def _collection_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = '{"type":"FeatureCollection","features":['
    for batch in batches:
        if batch.num_rows:
            lines = pc.binary_join_element_wise(
                pa.array([before] + [","] * (batch.num_rows - 1)), batch.column(0).cast(pa.string()), ""
            )
            yield pa.RecordBatch.from_arrays([lines], ["value"])
            before = ","
    end = "]}" if before == "," else before + "]}"
    yield pa.RecordBatch.from_arrays([pa.array([end])], ["value"])
