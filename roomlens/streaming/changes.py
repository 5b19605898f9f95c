"""Tables kept current by a stream as a log of changes.

Each micro-batch writes only its own changes: rows folded within the batch, such
as counts per key or the latest row per day.  The current table is the fold of
all changes, which readers compute, so the fold must give the same result in any
order and grouping.

So that readers meet few files, changes are merged in steps: every ``FAN``
batches become one folder, every ``FAN`` of those one more, and so on.  A row is
written again once per step, however long the stream runs.  Folders are named by
the first and last batch they cover and never deleted here; what is merged may
be expired by the storage's retention rules.

Writes are idempotent: a batch replayed after a failure writes the same folders
from the same rows.  Only folders whose write has finished count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Folders that are merged into one.
FAN = 8

#: An empty file in a folder: its write has finished.
COMMITTED = "_committed"


def changes_path(root: str, first: int, last: int) -> str:
    """The folder with the changes of the batches from ``first`` to ``last``."""
    return f"{root.rstrip('/')}/batches={first:012d}-{last:012d}"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
    context = df.sparkSession.sparkContext
    marker = context._jvm.org.apache.hadoop.fs.Path(path, COMMITTED)
    marker.getFileSystem(context._jsc.hadoopConfiguration()).create(marker, True).close()


def _committed(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    """First and last batch of every folder whose write has finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batches=*/{COMMITTED}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    names = [status.getPath().getParent().getName() for status in found]
    return [tuple(map(int, name.removeprefix("batches=").split("-"))) for name in names]


def current_folders(spark: SparkSession, root: str, first: int = 0, last: int | None = None) -> list[str]:
    """The fewest folders that hold the changes of all batches from ``first`` to ``last``."""
    spans = [(a, b) for a, b in _committed(spark, root) if a >= first and (last is None or b <= last)]
    chosen = []
    # From the newest batch back, the widest folder that ends there.
    for a, b in sorted(spans, key=lambda span: (-span[1], span[0])):
        if not chosen or b < chosen[-1][0]:
            chosen.append((a, b))
    return [changes_path(root, a, b) for a, b in chosen]


def write_changes(
    changes: DataFrame, root: str, batch_id: int, fold: Callable[[DataFrame], DataFrame]
) -> None:
    """Write the folded ``changes`` of one batch, and merge older ones when it is time."""
    spark = changes.sparkSession
    _write(changes, changes_path(root, batch_id, batch_id))
    width = FAN
    while (batch_id + 1) % width == 0:
        first = batch_id + 1 - width
        parts = spark.read.schema(changes.schema).parquet(*current_folders(spark, root, first, batch_id))
        _write(fold(parts), changes_path(root, first, batch_id))
        width *= FAN


def read_current(
    spark: SparkSession, root: str, schema: str, fold: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The fold of all changes so far; a single folder holds folded rows already."""
    folders = current_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders)
    return rows if len(folders) == 1 else fold(rows)


def read_changes(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All changes so far, to be folded by the reader; none before the first batch."""
    folders = current_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
