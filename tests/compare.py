"""Compare a job's result with its DuckDB reference query.

Rows are compared as multisets.  Doubles match within a relative 1e-9
(Spark and DuckDB may differ in the last bits of a transcendental
function); arrays, structs and timestamps compare by value.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from roomlens.sources.tables import RENTAL_TABLES, table_path


def duckdb_result(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RENTAL_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')"
        )
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        # Structs compare by their field values in order, as Spark rows do.
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def differences(
    spark: SparkSession, result: DataFrame, sql: str, tables_dir: str, limit: int = 5
) -> list[str]:
    """Human-readable differences between ``result`` and the reference query."""
    ref_cols, ref_rows = duckdb_result(sql, tables_dir)
    got_cols = result.columns
    problems = []
    if [c.lower() for c in ref_cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: {got_cols} vs reference {ref_cols}")
        return problems
    got = Counter(tuple(_norm(v) for v in row) for row in result.collect())
    ref = Counter(tuple(_norm(v) for v in row) for row in ref_rows)
    only_got = list((got - ref).elements())
    only_ref = list((ref - got).elements())
    # Pair up rows equal within the float tolerance.
    unmatched_ref = []
    for row in only_ref:
        for i, other in enumerate(only_got):
            if _close(row, other):
                del only_got[i]
                break
        else:
            unmatched_ref.append(row)
    if only_got or unmatched_ref:
        problems.append(
            f"{len(only_got)} rows only in result, {len(unmatched_ref)} only in reference "
            f"(of {sum(got.values())} and {sum(ref.values())})"
        )
        problems += [f"  result:    {r}" for r in sorted(only_got, key=repr)[:limit]]
        problems += [f"  reference: {r}" for r in sorted(unmatched_ref, key=repr)[:limit]]
    return problems
