"""Best-fit packing of tokenized documents into sequences of fixed capacity.

The number of pieces of each length - at most ``capacity`` numbers, however
many documents there are - defines a configuration linear program: how often to
use each way of filling a sequence so that all pieces find a place in the fewest
sequences.  Multiplicative weights solve it approximately: every length has a
price, a knapsack dynamic program finds the best-paid filling at these prices,
and the prices of lengths fall when they are served and rise while they wait.
The mix of fillings is rounded down to whole sequences, and what is left is
packed by best fit, again filling by filling.  Spark then gives every piece its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.llm.common import written
from roomlens.llm.word_encoder import text_batches, word_encoder

#: Rounds of multiplicative weights, each adding one filling to the mix.
ROUNDS = 1000

#: How strongly a price reacts to being served.
RATE = 0.05

#: The part of the mix, and of the pieces of each length, that is used.  The mix
#: errs by a few pieces of each length; best fit evens that out with the rest.
SHARE = 0.5

#: Pieces ranked together before ranks are joined up.
BUCKET_ROWS = 200_000


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize ``doc_id`` and ``text`` and cut documents over ``capacity``.

    A document is its ids followed by ``end_id``; a NULL text is an empty one.
    Longer documents become pieces of exactly ``capacity`` tokens, only the
    first of which may be shorter.  Columns: ``doc_id``, ``piece`` (from 0),
    ``start``, ``length`` and ``ids_crc32``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in text_batches(batch):
                ids, bounds = encoder.encode_all(part["text"])
                ids = np.insert(ids, bounds[1:], np.uint32(end_id))
                sizes = np.diff(bounds) + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = sizes[row] - (pieces[row] - 1 - number) * capacity
                start = np.maximum(0, end - capacity)
                base = (np.cumsum(sizes) - sizes)[row]
                data = memoryview(ids.astype("<u4").tobytes())
                spans = zip((4 * (base + start)).tolist(), (4 * (base + end)).tolist(), strict=True)
                sums = [zlib.crc32(data[a:b]) for a, b in spans]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(row)),
                        pa.array(number, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(end - start, pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_filling(prices: np.ndarray, capacity: int) -> Counter:
    """The lengths, with repeats, of greatest total price that fit ``capacity``.

    ``prices[n]`` is the price of length ``n``; 0 leaves a length out.
    """
    value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        total = prices[: room + 1] + value[room::-1]
        choice[room] = best = int(total.argmax())
        value[room] = total[best]
    filling: Counter = Counter()
    room = capacity
    while room and choice[room]:
        filling[int(choice[room])] += 1
        room -= choice[room]
    return filling


def plan_fillings(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which filling so that ``counts[n]`` pieces of every length fit.

    Returns pairs of a number of sequences and a filling (length -> pieces).
    Their number depends on ``capacity``, not on the number of pieces.
    """
    left = counts.astype(np.int64).copy()
    plan = [(int(left[capacity]), {capacity: 1})] if left[capacity] else []
    left[capacity] = 0
    lengths = np.arange(capacity + 1)
    sequences = int(left @ lengths) / capacity
    if sequences >= ROUNDS:
        per_sequence = left / sequences
        weights = np.zeros(capacity + 1)
        mix: Counter = Counter()
        for _ in range(ROUNDS):
            prices = np.where(left > 0, lengths * np.exp(weights), 0)
            filling = best_filling(prices, capacity)
            mix[tuple(sorted(filling.items()))] += 1
            weights += RATE * per_sequence
            for length, pieces in filling.items():
                weights[length] -= RATE * pieces
        full = [x for x in mix.most_common() if sum(n * k for n, k in x[0]) == capacity]
        free = (left * SHARE).astype(np.int64)
        for filling, rounds in full:
            times = int(rounds * sequences * SHARE / ROUNDS)
            times = min([times, *(int(free[n]) // k for n, k in filling)])
            if times:
                plan.append((times, dict(filling)))
                for n, k in filling:
                    free[n] -= times * k
                    left[n] -= times * k
    while left.any():
        filling, room = Counter(), capacity
        while len(fitting := np.flatnonzero(left[: room + 1])):
            best = int(fitting[-1])
            pieces = min(room // best, int(left[best]) - filling[best])
            if not pieces:
                usable = [n for n in fitting.tolist() if left[n] > filling[n]]
                if not usable:
                    break
                best = usable[-1]
                pieces = min(room // best, int(left[best]) - filling[best])
            filling[best] += pieces
            room -= best * pieces
        times = min(int(left[n]) // k for n, k in filling.items())
        plan.append((times, dict(filling)))
        for n, k in filling.items():
            left[n] -= times * k
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    ``pieces`` has a ``length`` from 1 to ``capacity``.  Pieces of a sequence
    follow each other without gaps from offset 0.  Rows that are equal in all
    columns may swap places.  An empty table gives an empty one.
    """
    histogram = {n: c for n, c in pieces.groupBy("length").count().collect()}
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[list(histogram)] = list(histogram.values())
    plan = plan_fillings(counts, capacity)

    # For each length: ranks from ``first`` on go to a filling's sequences.
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter = Counter()
    sequence = 0
    for times, filling in plan:
        offset = 0
        for length, each in filling.items():
            slots.setdefault(length, []).append((used[length], each, sequence, offset))
            used[length] += times * each
            offset += each * length
        sequence += times
    tables = {length: np.array(rows, dtype=np.int64).T for length, rows in slots.items()}

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[x].to_numpy() for x in ("length", "rank"))
            sequence_id, offset = np.zeros_like(rank), np.zeros_like(rank)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(rows):
                    first, each, base, start = tables[int(length[rows[0]])]
                    slot = np.searchsorted(first, rank[rows], side="right") - 1
                    within = rank[rows] - first[slot]
                    sequence_id[rows] = base[slot] + within // each[slot]
                    offset[rows] = start[slot] + within % each[slot] * length[rows]
            kept = [batch[x] for x in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence_id), pa.array(offset)],
                names=[*names, "sequence_id", "offset"],
            )

    # One length may have most of the pieces: rank them within buckets, and add
    # the pieces of all buckets before.
    buckets = 1 + int(counts.sum()) // BUCKET_ROWS
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64(*pieces.columns), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("bucket")
    before = (
        keyed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", (F.sum("count").over(earlier) - F.col("count")).alias("before"))
    )
    inside = Window.partitionBy("length", "bucket").orderBy(*pieces.columns)
    ranked = (
        keyed.withColumn("number", F.row_number().over(inside))
        .join(before, ["length", "bucket"])
        .select(*pieces.columns, (F.col("before") + F.col("number") - 1).alias("rank"))
    )
    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize, cut and pack ``docs``; one row per piece with its place."""
    pieces = written(document_pieces(docs, tokenizer, end_id, capacity), "packing")
    return pack_pieces(pieces, capacity)
