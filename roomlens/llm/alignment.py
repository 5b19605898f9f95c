"""Alignment of two tokenizers' tokens over the same texts, by interval coalescing.

Every token covers a range of bytes.  The tokens of both tokenizers are sorted by
their start, and a running maximum of the ends is kept: where a token starts at
that maximum, no token reaches over the border, and a new group begins.  Within
groups, tokens whose ranges overlap are linked.

Neither tokenizer has a token that goes on over a space after a visible character,
so texts are cut there, and each distinct stretch is tokenized and aligned once
as long as a worker remembers it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roomlens.llm.byte_bpe import byte_bpe
from roomlens.llm.common import written

#: Borders of the stretches.
BORDER = re.compile(r"(?<=\S)(?= )")

#: Stretches that a worker remembers, and the longest one in characters; as many
#: that were used before them are remembered too.
KEPT, KEPT_LENGTH = 150_000, 64

#: Characters of text that are aligned at once, but for longer texts.
PART = 1 << 20

#: Pairs of linked ids whose counts a task holds at once.
BLOCK_PAIRS = 2_000_000

#: A stretch: its numbers of tokens, its number of groups, the groups, its links.
Stretch = tuple[int, int, int, str, bytes]


class Aligner:
    """Aligns texts by a byte-level BPE rank file and a sentencepiece model."""

    def __init__(self, ranks: str, model: str) -> None:
        self._first = byte_bpe(ranks)
        with open(ranks, "rb") as lines:
            tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        self._first_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._second = SentencePieceProcessor(model_file=model)
        self._space = self._second.piece_to_id("\N{LOWER ONE EIGHTH BLOCK}")
        self._second_bytes = [self._piece(i) for i in range(self._second.vocab_size())]
        self._recent: dict[str, Stretch | None] = {}
        self._older: dict[str, Stretch | None] = {}

    def _piece(self, token: int) -> bytes:
        piece = self._second.id_to_piece(token)
        if self._second.is_byte(token):
            return bytes([int(piece[3:5], 16)])
        return b"" if self._second.is_control(token) else piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    def align(self, texts: list[str]) -> list[list[Stretch] | None]:
        """The stretches of each text behind a space.

        None for an empty text, and where the tokens of either tokenizer do not
        give back the bytes of the text.
        """
        cut = [BORDER.split(" " + text) if text else [] for text in texts]
        known = {}
        new = []
        for stretch in set(chain.from_iterable(cut)):
            if stretch in self._recent:
                known[stretch] = self._recent[stretch]
            elif stretch in self._older:
                known[stretch] = self._recent[stretch] = self._older[stretch]
            else:
                new.append(stretch)
        for stretch, aligned in zip(new, self._aligned(new), strict=True):
            known[stretch] = aligned
            if len(stretch) <= KEPT_LENGTH:
                self._recent[stretch] = aligned
        if len(self._recent) >= KEPT:
            self._older, self._recent = self._recent, {}
        found = [[known[stretch] for stretch in stretches] for stretches in cut]
        return [x if x and None not in x else None for x in found]

    def _aligned(self, stretches: list[str]) -> Iterator[Stretch | None]:
        firsts = [self._first.encode(stretch) for stretch in stretches]
        # The second tokenizer puts a space before each text itself, but for empty ones.
        seconds = self._second.encode([stretch[1:] for stretch in stretches], num_threads=1)
        seconds = [ids or [self._space] for ids in seconds]
        whole = [stretch.encode() for stretch in stretches]
        right = [
            b"".join(map(self._first_bytes.__getitem__, a)) == b"".join(map(self._second_bytes.__getitem__, b)) == text
            for a, b, text in zip(firsts, seconds, whole, strict=True)
        ]
        aligned = _coalesced(
            [a for a, good in zip(firsts, right, strict=True) if good],
            [b for b, good in zip(seconds, right, strict=True) if good],
            self._first_bytes,
            self._second_bytes,
        )
        return (next(aligned) if good else None for good in right)


def _ranges(all_ids: list[list[int]], token_bytes: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where their bytes end; where each text's ids start."""
    sizes = np.fromiter(map(len, all_ids), dtype=np.int64, count=len(all_ids))
    ids = np.fromiter(chain.from_iterable(all_ids), dtype=np.int64, count=int(sizes.sum()))
    lengths = np.fromiter(map(len, token_bytes), dtype=np.int64, count=len(token_bytes))
    return ids, np.cumsum(lengths[ids]), np.concatenate([[0], np.cumsum(sizes)])


def _coalesced(
    firsts: list[list[int]], seconds: list[list[int]], first_bytes: list[bytes], second_bytes: list[bytes]
) -> Iterator[Stretch]:
    """The aligned tokens of texts whose bytes both tokenizers give back."""
    a_ids, a_ends, a_texts = _ranges(firsts, first_bytes)
    b_ids, b_ends, b_texts = _ranges(seconds, second_bytes)
    if not len(a_ids):
        return
    a_starts, b_starts = np.concatenate([[0], a_ends[:-1]]), np.concatenate([[0], b_ends[:-1]])
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    begins = starts[order][np.flatnonzero(starts[order][1:] >= reached[:-1]) + 1]
    borders = np.concatenate([[0], begins, ends[-1:]])
    a_groups, b_groups = np.searchsorted(a_starts, borders), np.searchsorted(b_starts, borders)

    # Each token is linked with those that end after its start and start before its end.
    low = np.searchsorted(b_ends, a_starts, side="right")
    counts = np.searchsorted(b_starts, a_ends, side="left") - low
    a_links = np.concatenate([[0], np.cumsum(counts)])
    linked = np.repeat(low - a_links[:-1], counts) + np.arange(a_links[-1])
    pairs = (np.repeat(a_ids, counts) << 32 | b_ids[linked]).astype("<i8").tobytes()

    a_names, b_names = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
    a_edges, b_edges = a_groups.tolist(), b_groups.tolist()
    groups = [
        ",".join(a_names[a:c]) + "|" + ",".join(b_names[b:d])
        for a, b, c, d in zip(a_edges, b_edges, a_edges[1:], b_edges[1:], strict=False)
    ]
    group_edges = np.searchsorted(a_groups, a_texts).tolist()
    link_edges = (a_links[a_texts] * 8).tolist()
    a_sizes, b_sizes = np.diff(a_texts).tolist(), np.diff(b_texts).tolist()
    for i, (n_a, n_b) in enumerate(zip(a_sizes, b_sizes, strict=True)):
        start, end = group_edges[i : i + 2]
        yield n_a, n_b, end - start, ";".join(groups[start:end]), pairs[link_edges[i] : link_edges[i + 1]]


@lru_cache(maxsize=1)
def aligner(ranks: str, model: str) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    return Aligner(ranks, model)


def _parts(texts: list[str | None]) -> Iterator[list[str]]:
    """``texts`` in lists of about ``PART`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= PART:
            yield part
            part, size = [], 0
    if part:
        yield part


def align(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """The aligned tokens of every ``text``, as a byte-level BPE and a sentencepiece model cut it.

    One row per row of ``docs``: ``doc_id``; the numbers ``n_a`` and ``n_b`` of
    tokens, ``n_groups`` of groups and ``n_links`` of links; ``groups``, the ids of
    both sides in order, as in ``1,2|7;3|8,9``; and the different linked id pairs as
    ``pairs`` (the first id times 2**32, plus the second) with their number of links
    in ``times``.

    Both tokenizers see the text behind a space.  A text that is NULL or empty, or
    whose bytes either tokenizer does not give back, has no tokens.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = aligner(ranks, model)
        for batch in batches:
            done = 0
            for texts in _parts(batch["text"].to_pylist()):
                numbers, groups, pairs, times = [], [], [], []
                for stretches in worker.align(texts):
                    n_a, n_b, n_groups, names, links = zip(*stretches, strict=True) if stretches else [()] * 5
                    found, count = np.unique(np.frombuffer(b"".join(links), dtype="<i8"), return_counts=True)
                    numbers.append((sum(n_a), sum(n_b), sum(n_groups), int(count.sum())))
                    groups.append(";".join(names))
                    pairs.append(found)
                    times.append(count)
                edges = np.concatenate([[0], np.cumsum([len(x) for x in pairs])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(done, len(texts)),
                        *(pa.array(x, pa.int64()) for x in zip(*numbers, strict=True)),
                        pa.array(groups, pa.string()),
                        pa.ListArray.from_arrays(edges, np.concatenate(pairs).astype(np.int64)),
                        pa.ListArray.from_arrays(edges, np.concatenate(times).astype(np.int32)),
                    ],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
                )
                done += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "pairs array<long>, times array<int>",
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n`` (how many rows of ``aligned`` hold it) and whether that is the ``best``
    of its first id, ties included."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_first))


def _looked_up(known: np.ndarray, n: np.ndarray, best: np.ndarray) -> Column:
    """``n_best`` and ``count_sum`` of each row's links whose pair is ``known``."""

    @F.arrow_udf("n_best long, count_sum long")
    def look_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        values, weights = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        at = np.searchsorted(known, values)
        at[at == len(known)] = 0
        weights = weights * (known[at] == values) if len(known) else weights
        edges = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
        totals = [np.concatenate([[0], np.cumsum(weights * column[at])]) for column in (best, n)]
        return pa.StructArray.from_arrays(
            [pa.array(total[edges[1:]] - total[edges[:-1]], pa.int64()) for total in totals], ["n_best", "count_sum"]
        )

    return look_up("pairs", "times")


def with_agreement(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum``, in place of ``pairs`` and ``times``.

    Each link counts as often as rows hold its pair: ``count_sum`` adds that up, and
    ``n_best`` is the number of links with the highest count of their first id.

    ``aligned`` is used several times, so it should be a stored table.  The counts
    are looked up in blocks of at most about ``BLOCK_PAIRS``, one after another.
    """
    counts = written(link_counts(aligned), "link_counts")
    n_blocks = -(-counts.count() // BLOCK_PAIRS) or 1
    others = [column for column in aligned.columns if column not in ("pairs", "times")]
    scored = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i in range(n_blocks):
        block = counts.where(F.pmod(F.xxhash64("pair"), F.lit(n_blocks)) == i).orderBy("pair").toArrow()
        found = _looked_up(*(block[x].to_numpy() for x in ("pair", "n", "best")))
        scored = scored.withColumn("_found", found).withColumns(
            {name: F.col(name) + F.col(f"_found.{name}") for name in ("n_best", "count_sum")}
        )
        if i + 1 < n_blocks:
            scored = written(scored, "link_counts")
    return scored.select(*others, "n_best", "count_sum")
