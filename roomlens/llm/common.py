"""Small helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.config import new_run_dir

#: Words are runs of characters other than the six ASCII white-space ones.
WORD_BREAK = r"[\x20\x09-\x0D]"


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a lambda is otherwise computed for every element.
    """
    return F.transform(F.array(value), body)[0]


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Later steps then start from the stored rows, also after an executor is lost.
    """
    folder = new_run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_rows(
    df: DataFrame,
    function: Callable[..., Iterator[tuple] | list[tuple]],
    schema: str,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """``function(*columns)`` for each batch of rows, as rows of ``schema``.

    The columns arrive as Python lists; ``function`` returns or yields tuples.
    """
    spark = df.sparkSession
    arrow_schema = _arrow_schema(spark, schema)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for at in range(0, batch.num_rows, rows_per_batch):
                part = batch.slice(at, rows_per_batch)
                rows = list(function(*(column.to_pylist() for column in part.columns)))
                if rows:
                    columns = zip(*rows, strict=True)
                    arrays = [
                        pa.array(column, type=field.type)
                        for column, field in zip(columns, arrow_schema, strict=True)
                    ]
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(batches, schema)


def _arrow_schema(spark, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def map_groups(
    df: DataFrame, keys: list[str], function: Callable[..., list[tuple]], schema: str
) -> DataFrame:
    """``function(*columns)`` for each group of rows with equal ``keys``.

    The columns other than the keys arrive as numpy arrays (of objects for text
    and binary).  Groups follow each other in a task, so many small ones are
    cheap; callers split groups that may outgrow a task.
    """
    arrow_schema = _arrow_schema(df.sparkSession, schema)
    n_keys = len(keys)

    def groups(columns: list[np.ndarray], edges: list[int]) -> Iterator[pa.RecordBatch]:
        rows = []
        for start, end in zip(edges, edges[1:], strict=False):
            rows += function(*(column[start:end] for column in columns[n_keys:]))
        if rows:
            arrays = [
                pa.array(column, type=field.type)
                for column, field in zip(zip(*rows, strict=True), arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []
        for batch in source:
            new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            if not len(new[0]):
                continue
            last = [waiting[-1][k][-1:] if waiting else new[k][:1] for k in range(n_keys)]
            changed = np.zeros(len(new[0]), dtype=bool)
            for k in range(n_keys):
                changed |= np.diff(new[k], prepend=last[k]) != 0
            edges = np.flatnonzero(changed).tolist()
            if edges and waiting:
                open_group = [np.concatenate(x) for x in zip(*waiting, [c[: edges[0]] for c in new], strict=True)]
                yield from groups(open_group, [0, len(open_group[0])])
                waiting = []
            elif edges:
                edges = [0, *edges]
            if edges:
                yield from groups(new, edges)
                new = [column[edges[-1] :] for column in new]
            waiting.append(new)
        if waiting:
            rest = [np.concatenate(x) for x in zip(*waiting, strict=True)]
            yield from groups(rest, [0, len(rest[0])])

    others = [column for column in df.columns if column not in keys]
    return (
        df.select(*keys, *others)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(batches, schema)
    )
