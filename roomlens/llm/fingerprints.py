"""Order MinHash fingerprints: document sketches that follow edit distance.

A text is the set of its k-mers, each with the number of its occurrence, so
that repeats count.  A hash deals them into cells; in every cell the smallest
few are selected, put back into the order they have in the text, and hashed
together.  Two texts agree in a cell when they share the selected k-mers *in the
same order*, which moved or replaced passages break as edits do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes in a k-mer, cells of a fingerprint, and k-mers selected in a cell.
K, CELLS, SELECTED = 8, 64, 2

#: Documents that are put in order together, and groups of them at most.
GROUP_ROWS, MOST_GROUPS = 2_000, 10_000


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def fingerprint(text: str) -> np.ndarray:
    """The fingerprint of ``text``: a 16-bit number for each cell, 0 for an empty one.

    A text shorter than a k-mer counts as one, filled up; an empty text has none.
    """
    data = text.encode()
    if not data:
        return np.zeros(CELLS, dtype=np.uint16)
    count = max(1, len(data) - K + 1)
    kmers = np.ndarray(count, dtype="<u8", buffer=data.ljust(K, b"\0"), strides=(1,)).copy()
    place = np.argsort(kmers, kind="stable")
    ordered = kmers[place]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    number = np.arange(count) - np.repeat(first, np.diff(first, append=count))
    hashes = _mixed(ordered ^ _mixed(number.astype(np.uint64)))
    # Cells are ranges of the hash, so one order serves all of them.
    by_hash = np.argsort(hashes)
    edges = np.arange(CELLS, dtype=np.uint64) << np.uint64(64 - CELLS.bit_length() + 1)
    starts = np.searchsorted(hashes[by_hash], edges)
    chosen = starts[:, None] + np.arange(SELECTED)
    inside = chosen < np.append(starts[1:], count)[:, None]
    at = by_hash[np.minimum(chosen, count - 1)]
    in_text = np.where(inside, place[at], count)
    order = np.argsort(in_text, axis=1)
    values = np.take_along_axis(np.where(inside, ordered[at], np.uint64(0)), order, axis=1)
    total = np.zeros(CELLS, dtype=np.uint64)
    for column in values.T:
        total = _mixed(total ^ column) + np.uint64(1)
    short = (total >> np.uint64(48)).astype(np.uint16)
    return np.where(inside[:, 0], np.maximum(short, 1), 0).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal cells, among those filled in either; 1 for two empty texts."""
    filled = (a | b) != 0
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next document.

    Documents follow each other by descending ``doc_id``, those without one at
    the end, and the first follows the last.  Rows with the same ``doc_id`` are
    in an order that depends on their texts alone.  NULL texts are empty ones.

    The ids are cut into ranges, each of which is sorted by itself; the first
    document of the range below is added at the end of a range.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-1e300"))).alias("place"),
    )
    groups = min(MOST_GROUPS, 1 + rows.count() // GROUP_ROWS)
    shares = [i / groups for i in range(1, groups)]
    # A bucketizer needs one bound at least; 0 does no harm.
    bounds = sorted({0.0, *(rows.approxQuantile("place", shares, 0.2 / groups) if shares else [])})
    splits = [float("-inf"), *bounds, float("inf")]
    grouped = Bucketizer(splits=splits, inputCol="place", outputCol="group").transform(rows)

    # The document after the last of a group: the first one of the group below.
    firsts = sorted(grouped.groupBy("group").agg(F.max("place")).collect())
    follows = [(group, firsts[i - 1][1]) for i, (group, _) in enumerate(firsts)]
    heads = docs.sparkSession.createDataFrame(follows, "group double, place double")
    added = rows.join(F.broadcast(heads), "place").select("doc_id", "text", "place", "group", F.lit(True).alias("added"))
    order = Window.partitionBy("group").orderBy("added", F.desc("place"), F.desc("doc_id"), F.xxhash64("text"))
    return (
        grouped.select("doc_id", "text", "place", "group", F.lit(False).alias("added"))
        .union(added)
        .withColumn("next_text", F.lead("text").over(order))
        .where("NOT added")
        .select("doc_id", "text", "next_text")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def fingerprint_rows(doc_ids: list, texts: list, next_texts: list) -> Iterator[tuple]:
    """Per document: id, text, edited text and the fingerprints of both and of the next text."""
    known: dict[str, np.ndarray] = {}
    for doc_id, text, following in zip(doc_ids, texts, next_texts, strict=True):
        # The next document is often the row that comes next.
        own = known[text] if text in known else fingerprint(text)
        after = fingerprint(following)
        known = {following: after}
        changed = edited(text, following)
        yield doc_id, text, changed, own, fingerprint(changed), after
