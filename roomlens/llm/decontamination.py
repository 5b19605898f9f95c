"""Benchmark passages in training documents, found by winnowing.

A passage is ``span`` consecutive words of a benchmark item.  Of every ``span``
words, both sides keep the word group with the smallest hash as a fingerprint, so
that a shared passage always shares one.  Where a fingerprint of a document is
also one of the benchmark, the passages around it are compared.  An item shorter
than ``span`` words is one passage, all groups of that length being kept.

Documents are read once for each block of the benchmark.  Blocks are bounded, so
a task never holds more than one, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.llm.common import map_rows, written
from roomlens.llm.word_encoder import text_batches

#: What separates words, after A to Z are lower-cased: ASCII other than letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words of a fingerprint.
GROUP = 5

#: Benchmark words in a block, and in a piece of a very long item.
BLOCK_WORDS, PIECE_WORDS = 1_000_000, 100_000

FOUND = "n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<string>"
FOUND_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, and where each text's words start and end."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BREAKS)
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), dtype=np.uint64, count=len(distinct))
    which = coded.indices.to_numpy()
    filled = np.array([bool(word) for word in distinct], dtype=bool)[which]
    before = np.concatenate([[0], np.cumsum(filled)])
    offsets = split.offsets.to_numpy()
    return hashes[which[filled]], before[offsets - offsets[0]]


def group_hashes(words: np.ndarray, size: int, starts: np.ndarray | slice = slice(None)) -> np.ndarray:
    """The hashes of the groups of ``size`` words, of all or of those at ``starts``."""
    if isinstance(starts, slice):
        starts = np.arange(max(0, len(words) - size + 1))
    total = np.full(len(starts), size, dtype=np.uint64)
    for i in range(size):
        total = (total ^ words[starts + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """The places that hold the smallest of some ``window`` consecutive hashes."""
    if len(hashes) < window or window == 1:
        return np.arange(len(hashes))
    ends = len(hashes) - window + 1
    least = hashes[:ends].copy()
    for i in range(1, window):
        np.minimum(least, hashes[i : ends + i], out=least)
    kept = np.zeros(len(hashes), dtype=bool)
    for i in range(window):
        kept[i : ends + i] |= hashes[i : ends + i] == least
    return np.flatnonzero(kept)


def among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` occur in the sorted array ``known``, and where those lie in it."""
    at = np.searchsorted(known, values)
    at[at == len(known)] = 0
    found = known[at] == values if len(known) else np.zeros(len(values), dtype=bool)
    return found, at[found]


@dataclass
class Passages:
    """All benchmark passages of one length in a block.

    ``holders[owners[i]]`` numbers the items that hold passage ``i`` of ``hashes``.
    """

    length: int
    group: int
    fingerprints: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    holders: list[np.ndarray]

    @classmethod
    def of(cls, length: int, span: int, items: list[tuple[int, np.ndarray]]) -> Passages:
        group = min(GROUP, span) if length == span else length
        prints, hashes, numbers = [], [], []
        for number, words in items:
            groups = group_hashes(words, group)
            prints.append(groups[winnow(groups, length - group + 1)])
            hashes.append(group_hashes(words, length))
            numbers.append(np.full(len(hashes[-1]), number))
        pairs = np.unique(np.rec.fromarrays([np.concatenate(hashes), np.concatenate(numbers)], names="hash,owner"))
        known, first = np.unique(pairs.hash, return_index=True)
        # Passages with the same items share one list of them.
        lists: dict[bytes, int] = {}
        holders, owners = [], np.empty(len(known), dtype=np.int64)
        for i, held in enumerate(np.split(pairs.owner, first[1:])):
            key = held.tobytes()
            if key not in lists:
                lists[key] = len(holders)
                holders.append(held)
            owners[i] = lists[key]
        return cls(length, group, np.unique(np.concatenate(prints)), known, owners, holders)

    def find(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of passages in the texts, their texts, and which passages they are."""
        groups = group_hashes(words, self.group)
        window = self.length - self.group + 1
        places = winnow(groups, window)
        places = places[among(groups[places], self.fingerprints)[0]]
        starts = np.unique(places[:, None] - np.arange(window))
        starts = starts[(starts >= 0) & (starts + self.length <= len(words))]
        texts = np.searchsorted(firsts, starts, side="right") - 1
        inside = starts + self.length <= firsts[texts + 1]
        starts, texts = starts[inside], texts[inside]
        found, which = among(group_hashes(words, self.length, starts), self.hashes)
        return starts[found], texts[found], which


@dataclass
class Block:
    """A part of the benchmark: the names of its items and their passages by length."""

    names: list[str]
    passages: list[Passages]

    @classmethod
    def of(cls, items: pa.Table, span: int) -> Block:
        names = sorted(set(items["item"].to_pylist()))
        numbers = {name: i for i, name in enumerate(names)}
        by_length: dict[int, list] = {}
        for name, words in zip(items["item"].to_pylist(), items["words"].to_pylist(), strict=True):
            hashes = np.frombuffer(words, dtype=np.uint64)
            by_length.setdefault(min(span, len(hashes)), []).append((numbers[name], hashes))
        return cls(names, [Passages.of(length, span, some) for length, some in by_length.items()])

    def search(self, texts: pa.Array, before: list[dict] | None) -> list[tuple]:
        """``FOUND`` for each text, together with what other blocks found ``before``."""
        words, firsts = word_hashes(texts)
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        items: list[set] = [set() for _ in range(len(texts))]
        for passages in self.passages:
            starts, rows, which = passages.find(words, firsts)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + passages.length, -1)
            owners = np.unique(np.column_stack([rows, passages.owners[which]]), axis=0)
            for row, owner in owners.tolist():
                items[row].update(self.names[i] for i in passages.holders[owner].tolist())
        for row, earlier in enumerate(before or []):
            items[row].update(earlier["items"])
            for span in earlier["spans"]:
                edges[firsts[row] + span["start"]] += 1
                edges[firsts[row] + span["end"]] -= 1
        hit = np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]]).astype(np.int8)
        counts = np.concatenate([[0], np.cumsum(hit[1:-1], dtype=np.int64)])
        rows = []
        for row, (start, end) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)):
            n_hit, spans = int(counts[end] - counts[start]), []
            if n_hit:
                own = np.concatenate([[0], hit[start + 1 : end + 1], [0]])
                turns = np.flatnonzero(np.diff(own)).reshape(-1, 2).tolist()
                spans = [{"start": a, "end": b} for a, b in turns]
            rows.append((end - start, n_hit, spans, sorted(items[row])))
        return rows


def _item_words(benchmark: DataFrame, span: int) -> DataFrame:
    """``item`` and the hashes of its ``words``; long items in pieces that overlap."""

    def rows(names: list, texts: list) -> Iterator[tuple]:
        for name, text in zip(names, texts, strict=True):
            words = word_hashes(pa.array([text], pa.string()))[0]
            for start in range(0, max(1, len(words) - span + 1), PIECE_WORDS):
                piece = words[start : start + PIECE_WORDS + span - 1]
                if len(piece):
                    yield name, len(piece), piece.tobytes()

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    return map_rows(items, rows, "item string, n long, words binary")


def _search(block: Block, text: Column, before: Column | None = None) -> Column:
    """``FOUND`` of each text, with what ``before`` holds from other blocks."""

    def rows(texts: pa.Array, before: pa.Array | None) -> pa.Array:
        found, done = [], 0
        for part in text_batches(pa.RecordBatch.from_arrays([texts], ["text"])):
            earlier = before.slice(done, part.num_rows).to_pylist() if before is not None else None
            found += block.search(part["text"], earlier)
            done += part.num_rows
        return pa.array([dict(zip(FOUND_ARROW.names, row, strict=True)) for row in found], FOUND_ARROW)

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return rows(texts, None)

    @F.arrow_udf(FOUND)
    def search_on(texts: pa.Array, before: pa.Array) -> pa.Array:
        return rows(texts, before)

    return search(text) if before is None else search_on(text, before)


def find_passages(docs: DataFrame, benchmark: DataFrame, span: int = 10, column: str = "found") -> DataFrame:
    """``docs`` with the benchmark passages that each ``text`` holds, as the struct ``column``.

    ``n_words`` counts the words of the text and ``n_hit`` those inside any
    passage; ``spans`` are the stretches of hit words (the first, and the one after
    the last) and ``items`` the sorted ``item_id`` of the passages, as text.

    A text that is NULL or without words holds nothing.  Items without words have
    no passage; those without ``item_id`` are named by an empty text, and those
    with the same one count once.  Other columns pass as they are, but for one
    that is already called ``column``.
    """
    items = written(_item_words(benchmark, span), "benchmark_words")
    total = items.agg(F.sum("n")).first()[0] or 0
    n_blocks = -(-total // BLOCK_WORDS) or 1
    number = F.pmod(F.xxhash64("words"), F.lit(n_blocks))
    for i in range(n_blocks):
        block = Block.of(items.where(number == i).select("item", "words").toArrow(), span)
        docs = docs.withColumn(column, _search(block, F.col("text"), F.col(column) if i else None))
        if i + 1 < n_blocks:
            docs = written(docs, "benchmark_passages")
    return docs
