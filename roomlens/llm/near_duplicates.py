"""Near-duplicate documents by an inverted join of MinHash signatures.

Documents are compared by their sets of word shingles.

1. Every set is hashed to a signature; documents with equal sets become one
   class, so that exact copies cost nothing further.
2. Classes are posted under the pairs of a signature coordinate and its value.
   Two signatures that agree often enough must share one of their rarest pairs,
   so only those are posted and the common ones are skipped.
3. Within each posting list, classes that agree in enough coordinates are linked
   by as few links as connect them, which gives groups of candidates.
4. Within each group, links are confirmed on the full sets, leaving out pairs
   that other links connect already.

Large lists and groups are split into blocks, and every pair of blocks meets in
a task of its own, so a task never holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.common import map_groups, written
from roomlens.llm.components import connected_components

#: Coordinates of a signature.
COORDINATES = 64

#: How often, at most, a pair of documents just similar enough is not compared.
MISSED = 1e-5

#: A coordinate's value is common when one in so many documents has it; there are
#: at most COORDINATES times as many common values, which are sent to all tasks.
COMMON = 10_000

#: Members of a block of signatures, and of a block of texts.
SIGNATURE_BLOCK, TEXT_BLOCK = 5_000, 1_000

#: Candidate documents whose ids are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000

_RANDOM = np.random.default_rng(20_240_229)
_FACTORS = _RANDOM.integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, COORDINATES, dtype=np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The hashes of the distinct ``words``-word shingles of ``text``, sorted.

    A to Z are lower-cased.  Fewer words are one shingle; none give none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    size = min(words, len(found))
    total = np.full(len(found) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = (total ^ hashes[i : len(found) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set of hashes."""
    least = [(hashes * a + b).min() for a, b in zip(_FACTORS, _OFFSETS, strict=True)]
    return (np.array(least, dtype=np.uint64) >> np.uint64(32)).astype(np.uint32)


def least_matches(similarity: float) -> int:
    """The coordinates in which all but ``MISSED`` of such similar signatures agree."""
    n, missed = 0, 0.0
    while True:
        missed += comb(COORDINATES, n) * similarity**n * (1 - similarity) ** (COORDINATES - n)
        if missed > MISSED:
            return max(1, n)
        n += 1


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``signature``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashes = shingles(text.as_py(), words)
                some = len(hashes) > 0
                set_id = xxhash.xxh3_128_digest(hashes.tobytes()) if some else None
                rows.append((len(hashes), set_id, signature(hashes).tobytes() if some else None))
            sizes, set_ids, signatures = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(set_ids, pa.binary()),
                    pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_id", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id binary, signature binary"
    )


def _values(signatures: pa.Array) -> np.ndarray:
    """Signatures as rows of numbers that name a coordinate and its value."""
    rows = np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint32)
    coordinate = np.arange(COORDINATES, dtype=np.int64) << 32
    return rows.reshape(-1, COORDINATES).astype(np.int64) | coordinate


def _common_values(classes: DataFrame) -> np.ndarray:
    """The common values, from the rarest to the most frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(_values(batch["signature"]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["value", "n"])

    least = max(2, classes.count() // COMMON)
    counts = (
        classes.select("signature")
        .mapInArrow(count, "value long, n long")
        .groupBy("value")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
        .toArrow()
    )
    values, n = (counts[x].to_numpy() for x in ("value", "n"))
    return values[np.lexsort((values, n))]


def _postings(classes: DataFrame, matches: int) -> DataFrame:
    """``value`` and ``doc_id``: each class under its rarest values."""
    common = _common_values(classes)
    order = np.argsort(common)
    known = common[order]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _values(batch["signature"])
            if len(known):
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                rank = np.where(known[at] == values, order[at] + 1, 0)
            else:
                rank = np.zeros_like(values)
            rarest = np.lexsort((values, rank), axis=1)[:, : COORDINATES - matches + 1]
            posted = np.take_along_axis(values, rarest, axis=1)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), posted.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(posted.ravel()), pa.array(doc_ids)], ["value", "doc_id"]
            )

    return classes.select("doc_id", "signature").mapInArrow(post, "value long, doc_id long")


def _in_blocks(members: DataFrame, key: str, block: int) -> DataFrame:
    """``members`` once for each pair of blocks of their group they belong to.

    ``size`` is the size of the group; it gives way to ``i`` and ``j``, which
    number the pair.  A group of up to ``block`` members stays one.
    """
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    others = [column for column in members.columns if column not in (key, "size")]
    return (
        members.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .where((F.col("own") != F.col("other")) | (blocks == 1))
        .select(key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), *others)
    )


def _spanning_links(
    doc_ids: np.ndarray, signatures: np.ndarray, matches: int, confirm: Callable | None = None
) -> list[tuple[int, int]]:
    """Links that connect all rows that a path of similar rows connects.

    Every row is compared with those not reached yet.  ``confirm(row, others)``
    tells which of the rows with enough matches are linked.
    """
    links = []
    rest = np.arange(len(doc_ids))
    reached: list[int] = []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        row = reached.pop()
        similar = (signatures[rest] == signatures[row]).sum(axis=1) >= matches
        if confirm and similar.any():
            similar[similar] = confirm(row, rest[similar])
        found = rest[similar].tolist()
        links += [(int(doc_ids[row]), int(doc_ids[other])) for other in found]
        reached += found
        rest = rest[~similar]
    return links


def _candidate_groups(classes: DataFrame, matches: int) -> DataFrame:
    """``doc_id``, ``group`` and its ``size``: classes that may be similar to another."""
    postings = _postings(classes, matches)
    sizes = postings.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    lists = postings.join(sizes, "value").join(classes.select("doc_id", "signature"), "doc_id")

    def link(doc_ids: np.ndarray, signatures: np.ndarray) -> list[tuple[int, int]]:
        rows = np.frombuffer(b"".join(signatures), dtype=np.uint32).reshape(-1, COORDINATES)
        return _spanning_links(doc_ids, rows, matches)

    blocks = _in_blocks(lists, "value", SIGNATURE_BLOCK)
    links = map_groups(blocks, ["value", "i", "j"], link, "a long, b long")
    stars = connected_components(links)
    members = stars.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).union(
        stars.select("component", "component").distinct()
    )
    return members.join(members.groupBy("group").agg(F.count("*").alias("size")), "group")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: the documents it is a near-duplicate of, as a class.

    Two documents are linked when their sets of ``words``-word shingles have
    ``100 * common >= percent * all``.  Columns: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links reach, itself included)
    and ``kept`` (whether that is the row's own).

    A text that is NULL or has no words is linked with nothing, nor is a row
    without ``doc_id``, which has no ``component_id`` and is kept.  Rows with the
    same ``doc_id`` count as linked.
    """
    matches = least_matches(percent / 100)
    sketched = written(sketches(docs, words), "near_duplicates")
    sets = sketched.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    classes = written(
        sets.groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.count("*").alias("n")),
        "near_duplicates",
    )
    groups = written(_candidate_groups(classes, matches), "near_duplicates")

    def confirmed(doc_ids: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
        all_hashes = [shingles(text, words) for text in texts]
        signatures = np.array([signature(hashes) for hashes in all_hashes])

        def confirm(row: int, others: np.ndarray) -> list[bool]:
            own = all_hashes[row]
            verdicts = []
            for other in others:
                hashes = all_hashes[other]
                common = len(np.intersect1d(own, hashes, assume_unique=True))
                verdicts.append(100 * common >= percent * (len(own) + len(hashes) - common))
            return verdicts

        return _spanning_links(doc_ids, signatures, matches, confirm)

    small = groups.count() <= BROADCAST_ROWS
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    members = texts.join(F.broadcast(groups) if small else groups, "doc_id")
    blocks = _in_blocks(members, "group", TEXT_BLOCK)
    links = map_groups(blocks, ["group", "i", "j"], confirmed, "a long, b long")
    components = connected_components(links)

    # Most documents are alone in their class and component and need no join.
    shared = (
        classes.join(components, classes["doc_id"] == components["node"], "left")
        .select("set_id", F.coalesce("component", "doc_id").alias("component_id"), "n", "node")
        .where("n > 1 OR node IS NOT NULL")
        .select("set_id", "component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketched.join(shared, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
