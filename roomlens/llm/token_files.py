"""Token files: the ids of all documents, bit-packed, in ascending order of id.

Every id takes the fewest bits that hold the vocabulary, so the place of any
token in a file follows from its number, and numpy unpacks whole ranges at
once.  A file holds one range of ``doc_id``:

====================  =====================================================
part                  content
====================  =====================================================
blocks                ``BLOCK`` ids each (the last one fewer), packed from
                      the lowest bit up and padded to whole bytes
block offsets         where each block starts, unsigned 64-bit
documents             ``doc_id`` of each document, signed 64-bit
document starts       tokens of the file before each document and in all,
                      unsigned 64-bit
footer                magic ``TOKPACK1``, bits per id, ids per block, number
                      of blocks, documents and tokens, unsigned 64-bit
====================  =====================================================

All numbers are little-endian.  The files lie in a shared folder; a table lists
them in order with the number of tokens before each.  A task that is run again
writes a file of its own, and the table names only the files that count.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.config import new_run_dir
from roomlens.llm.common import written
from roomlens.llm.word_encoder import text_batches, word_encoder

MAGIC = b"TOKPACK1"
FOOTER = struct.Struct("<8s5Q")

#: Ids in a block; a multiple of eight, so that blocks end on whole bytes.
BLOCK = 1 << 16


def bits_for(vocabulary_size: int) -> int:
    """The fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, from the lowest bit up."""
    octets = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    each = np.unpackbits(octets, axis=1, bitorder="little")[:, :bits]
    return np.packbits(each, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids that ``pack`` put into ``data``."""
    octets = np.frombuffer(data, dtype=np.uint8)
    wide = np.zeros((count, 4), dtype=np.uint8)
    if bits % 8 == 0:
        wide[:, : bits // 8] = octets[: count * bits // 8].reshape(count, -1)
    else:
        each = np.unpackbits(octets, count=count * bits, bitorder="little").reshape(count, bits)
        packed = np.packbits(each, axis=1, bitorder="little")
        wide[:, : packed.shape[1]] = packed
    return wide.view("<u4").ravel()


class TokenFileWriter:
    """Writes documents one after another; memory holds less than two blocks."""

    def __init__(self, path: str, bits: int) -> None:
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        self._out = system.open_output_stream(place)
        self._bits = bits
        self._rest = np.empty(0, dtype=np.uint32)
        self._offsets: list[int] = []
        self._documents: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.tokens = 0

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents; ``ids`` has those of all of them in a row."""
        self._documents.append(doc_ids.astype("<i8"))
        self._lengths.append(lengths)
        self.tokens += len(ids)
        waiting = np.concatenate([self._rest, ids])
        whole = len(waiting) // BLOCK * BLOCK
        for at in range(0, whole, BLOCK):
            self._block(waiting[at : at + BLOCK])
        self._rest = waiting[whole:]

    def _block(self, ids: np.ndarray) -> None:
        self._offsets.append(self._out.tell())
        self._out.write(pack(ids, self._bits))

    def close(self) -> int:
        """Finish the file and return its number of documents."""
        if len(self._rest):
            self._block(self._rest)
        documents = np.concatenate([np.empty(0, "<i8"), *self._documents])
        starts = np.concatenate([[0], *self._lengths]).cumsum().astype("<u8")
        self._out.write(np.array(self._offsets, dtype="<u8").tobytes())
        self._out.write(documents.tobytes() + starts.tobytes())
        sizes = (self._bits, BLOCK, len(self._offsets), len(documents), self.tokens)
        self._out.write(FOOTER.pack(MAGIC, *sizes))
        self._out.close()
        return len(documents)


class TokenFile:
    """Random access to the ids of one token file."""

    def __init__(self, path: str) -> None:
        system, place = fs.FileSystem.from_uri(path)
        self._in = system.open_input_file(place)
        end = self._in.size() - FOOTER.size
        magic, *sizes = FOOTER.unpack(self._in.read_at(FOOTER.size, end))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        self._bits, self._block, blocks, documents, self.tokens = sizes
        at = end - 8 * (blocks + 2 * documents + 1)
        index = self._in.read_at(end - at, at)
        self._offsets = np.frombuffer(index, "<u8", blocks)
        self.documents = np.frombuffer(index, "<i8", documents, 8 * blocks)
        self.starts = np.frombuffer(index, "<u8", documents + 1, 8 * (blocks + documents))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from token ``start`` up to ``stop``."""
        parts = [np.empty(0, dtype=np.uint32)]
        for block in range(start // self._block, -(-stop // self._block) if stop > start else 0):
            first = block * self._block
            count = min(self._block, self.tokens - first)
            size = -(-count * self._bits // 8)
            data = self._in.read_at(size, int(self._offsets[block]))
            part = unpack(data, self._bits, count)
            parts.append(part[max(0, start - first) : stop - first])
        return np.concatenate(parts)

    def groups(self, tokens: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Documents in groups of about ``tokens`` ids: doc ids, starts, all their ids."""
        starts = self.starts.astype(np.int64)
        edges = np.flatnonzero(np.diff(starts[:-1] // tokens, prepend=-1, append=-1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            yield self.documents[a:b], starts[a : b + 1], self.ids(int(starts[a]), int(starts[b]))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``doc_id`` and ``text`` into token files under ``folder``.

    Each document is its ids followed by ``end_id``; a NULL text is an empty
    one, and rows without a ``doc_id`` are left out, as they have no place in
    the order.  Repeated ids stay next to each other.  Returns the table of
    files: ``shard`` (their order), ``path``, ``documents``, ``tokens`` and
    ``start``, the tokens in all files before.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.tokens"
        writer = None
        for batch in batches:
            writer = writer or TokenFileWriter(path, bits_for(encoder.vocabulary_size))
            for part in text_batches(batch):
                ids, bounds = encoder.encode_all(part["text"])
                writer.add(
                    part["doc_id"].to_numpy(),
                    np.diff(bounds) + 1,
                    np.insert(ids, bounds[1:], np.uint32(end_id)),
                )
        if writer:
            row = {"shard": shard, "path": path, "documents": writer.close(), "tokens": writer.tokens}
            yield pa.RecordBatch.from_pylist([row])

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    files = (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "shard long, path string, documents long, tokens long")
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return written(files, "token_files").withColumn(
        "start", F.coalesce(F.sum("tokens").over(before), F.lit(0))
    )


def read_documents(files: DataFrame) -> DataFrame:
    """One row per stored document, from the files alone.

    ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(batch[x].to_pylist() for x in ("path", "start")), strict=True):
                for doc_ids, starts, ids in TokenFile(path).groups():
                    data = memoryview(ids.astype("<u4").tobytes())
                    at = (4 * (starts - starts[0])).tolist()
                    sums = [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:], strict=False)]
                    columns = [doc_ids, starts[:-1] + before, np.diff(starts), np.array(sums)]
                    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    return (
        files.select("path", "start")
        .repartition(max(1, files.count()))
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def new_folder(docs: DataFrame) -> str:
    """A fresh shared folder for token files."""
    return new_run_dir(docs.sparkSession, "token_files")
