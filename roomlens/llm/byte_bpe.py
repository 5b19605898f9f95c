"""Byte-level BPE encoding and decoding by a rank file and the tiktoken library.

Long texts are cut before encoding, at borders that no match of the split
pattern crosses: behind a visible character and before a white-space one.  The
ids are those of the whole text, and the library's work stays bounded.
Decoding joins raw bytes, so ids that hold part of a character are no problem.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.common import map_rows

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters after which a long text is cut at the next safe border.
PART = 50_000

#: The character before a safe border.
BORDER = re.compile(r"\S(?=[ \n\r\t])")


def parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in parts of ``size`` characters or a little more.

    A text without a safe border stays whole.
    """
    start = 0
    while len(text) - start > size and (border := BORDER.search(text, start + size)):
        yield text[start : border.end()]
        start = border.end()
    yield text[start:]


class ByteBpe:
    """Encodes and decodes texts by the ranks in a ``.tiktoken`` file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
            }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in parts(text):
            ids += self._encoding.encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self._encoding.decode_bytes(ids)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The worker's encoder for the rank file at ``path``."""
    return ByteBpe(path)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every ``text``; a NULL text is an empty one."""

    def rows(doc_ids: list, texts: list) -> Iterator[tuple]:
        bpe = byte_bpe(ranks)
        for doc_id, text in zip(doc_ids, texts, strict=True):
            yield doc_id, bpe.encode(text or "")

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return map_rows(columns, rows, "doc_id long, ids array<int>", rows_per_batch=512)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that each row's ``ids`` stand for."""

    def rows(doc_ids: list, all_ids: list) -> Iterator[tuple]:
        bpe = byte_bpe(ranks)
        for doc_id, ids in zip(doc_ids, all_ids, strict=True):
            yield doc_id, ids, bpe.decode(ids)

    columns = encoded.select("doc_id", "ids")
    schema = "doc_id long, ids array<int>, decoded binary"
    return map_rows(columns, rows, schema, rows_per_batch=512)
