"""Aligned tokens of two tokenizers against a plain comparison of their byte ranges."""

import hashlib
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roomlens.llm import alignment, queries
from roomlens.llm.common import tokenizer_file

TEXTS = [
    "The quick brown fox, naïve café — 東京 😀.",
    "two  spaces\n\nand lines \n end ",
    "<|endoftext|> <s> </s> are plain text here",
    "under\N{LOWER ONE EIGHTH BLOCK}line",  # the second tokenizer gives a space for this sign
    " leading and trailing ",
    "\t\r\n \0",
    "a" * 3000,
    "",
    None,
    "The quick brown fox, naïve café — 東京 😀.",
]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


class Model:
    """Every pair of tokens is compared."""

    def __init__(self):
        self.a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = (b for b in range(256) if b not in visible)
        self.byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def ranges(self, ids, token_bytes):
        start, found = 0, []
        for token in ids:
            end = start + len(token_bytes(token))
            found.append((start, end, token))
            start = end
        return found

    def bytes_a(self, token):
        return bytes(self.byte[c] for c in self.a.id_to_token(token))

    def bytes_b(self, token):
        piece = self.b.id_to_piece(token)
        if self.b.is_byte(token):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    def align(self, text):
        a = self.a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = self.b.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(map(self.bytes_a, a)) != whole or b"".join(map(self.bytes_b, b)) != whole:
            a = b = []
        a, b = self.ranges(a, self.bytes_a), self.ranges(b, self.bytes_b)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        groups, start = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            sides = [",".join(str(t) for s, e, t in side if start <= s < end) for side in (a, b)]
            groups.append("|".join(sides))
            start = end
        return a, b, groups, links

    def table(self, texts):
        aligned = [self.align(text) for text in texts]
        counts = Counter(pair for *_, links in aligned for pair in set(links))
        best = defaultdict(int)
        for (a, _), n in counts.items():
            best[a] = max(best[a], n)
        return [
            (
                len(a),
                len(b),
                len(groups),
                len(links),
                sum(counts[x] == best[x[0]] for x in links),
                sum(counts[x] for x in links),
                hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
            )
            for a, b, groups, links in aligned
        ]


def test_every_document_equals_the_plain_comparison(spark, scratch):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a string").write.parquet(scratch + "/documents.parquet")
    got = {r.doc_id: r for r in queries.token_alignment(spark, scratch).collect()}
    want = Model().table(TEXTS)
    assert want[3][0] == 0 and want[1][0] > 0
    assert [tuple(got[i][c] for c in COLUMNS) for i in range(len(TEXTS))] == want


def test_counts_in_blocks_and_forgotten_stretches_change_nothing(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS * 3)), "doc_id long, text string")
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align(docs, *files)
    whole = sorted(map(tuple, alignment.with_agreement(aligned).collect()))
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 40)
    assert sorted(map(tuple, alignment.with_agreement(aligned).collect())) == whole
    worker = alignment.Aligner(*files)
    before = worker.align([text or "" for text in TEXTS])
    monkeypatch.setattr(alignment, "KEPT", 2)
    small = alignment.Aligner(*files)
    assert [small.align([text or ""])[0] for text in TEXTS] == before


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    assert queries.token_alignment(spark, scratch).count() == 0


def test_a_file_of_ranks_holds_the_ids_of_the_vocabulary():
    text = " ".join(x for x in TEXTS if x)
    first = alignment.Aligner(tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))._first
    assert first.encode(text) == Model().a.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 1000])
def test_texts_come_in_bounded_parts(monkeypatch, size):
    monkeypatch.setattr(alignment, "PART", size)
    parts = list(alignment._parts(TEXTS))
    assert [text for part in parts for text in part] == [text or "" for text in TEXTS]
