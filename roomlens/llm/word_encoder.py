"""Token ids of whole texts, each distinct word being tokenized once per worker.

A byte-level BPE never merges across the matches of its split pattern, and no
match crosses the border between a visible character and the space after it.
Texts can therefore be cut there, and the ids of every piece kept for its next
occurrence.  The ids equal those of ``Tokenizer.encode`` on the whole text.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from roomlens.llm.byte_bpe import PATTERN, parts

#: Recently used pieces whose ids a worker keeps, about 200 bytes each; as many
#: that were used before them are kept too.
KEPT_PIECES = 100_000

#: Characters of the longest piece that is kept.
KEPT_LENGTH = 64

#: Bytes of text encoded at once.
BATCH_BYTES = 8 << 20


def _byte_characters() -> str:
    """The character by which byte-level vocabularies write each byte value.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b) if b in visible else chr(next(hidden)) for b in range(256))


def _ranks(path: str) -> tuple[dict[bytes, int], int]:
    """The bytes and ids of a byte-level BPE file's tokens, and the size of its vocabulary."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], {token["content"] for token in content["added_tokens"]}
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids in {path} do not follow the order of its merges")
    byte = {character: value for value, character in enumerate(_byte_characters())}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    return ranks, len(vocabulary.keys() | added)


class WordEncoder:
    """Encodes texts by a byte-level BPE file of the tokenizers library.

    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str) -> None:
        ranks, self.vocabulary_size = _ranks(path)
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        #: Text between spaces -> its ids; first the recently used.
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of one text as little-endian unsigned 32-bit integers."""
        return b"".join(array("I", self._encoding.encode_ordinary(part)).tobytes() for part in parts(text))

    def _piece(self, text: str) -> bytes:
        return self._recent.get(text) or self._look_up(text)

    def _look_up(self, text: str) -> bytes:
        ids = self._older.get(text) or array("I", self._encoding.encode_ordinary(text)).tobytes()
        if len(text) <= KEPT_LENGTH:
            if len(self._recent) >= KEPT_PIECES:
                self._older, self._recent = self._recent, {}
            self._recent[text] = ids
        return ids

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end.

        NULL counts as an empty text.
        """
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        firsts = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        which = coded.indices.to_numpy().astype(np.int64)
        # A cut before a space that follows white space could split a match.
        unsafe = np.array([not x or x[-1].isspace() for x in distinct] or [False])
        whole = np.zeros(len(texts), dtype=bool)
        whole[np.searchsorted(firsts, np.flatnonzero(unsafe[which]), side="right") - 1] = True
        ids = [b"" if bad else self._piece(" " + x) for x, bad in zip(distinct, unsafe, strict=False)]
        # The first piece has no space before it; an unsafe text is one piece.
        which[np.repeat(whole, np.diff(firsts))] = len(ids)
        ids.append(b"")
        which[firsts[:-1]] = np.arange(len(texts)) + len(ids)
        for row, at in enumerate(firsts[:-1].tolist()):
            ids.append(self.encode(texts[row].as_py() if whole[row] else split.values[at].as_py()))
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        counts = sizes[which]
        ends = np.cumsum(counts)
        places = np.repeat(starts[which] - ends + counts, counts)
        places += np.arange(len(places))
        bounds = np.concatenate([[0], ends])[firsts]
        return np.frombuffer(b"".join(ids), dtype="<u4")[places], bounds


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for the tokenizer file at ``path``."""
    return WordEncoder(path)


def text_batches(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``BATCH_BYTES`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        yield batch.slice(start, end - start)
