"""Benchmark passages in documents against a search of every place."""

import hashlib
import random
import re

from roomlens.llm import decontamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def model(text, items, span=10):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        passages = {tuple(item[i : i + span]) for i in range(max(1, len(item) - span + 1))} if item else set()
        for size in {len(p) for p in passages}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in passages:
                    hit.update(range(i, i + size))
                    names.add(name)
    return len(own), hit, sorted(names)


def tables(spark, seed=1):
    """Texts of few different words, so that passages are often shared in part."""
    rng = random.Random(seed)

    def text(n):
        return "".join(rng.choice(["Aa", "b", "ñ9", "é", "c"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))

    items = [text(rng.choice([1, 3, 9, 10, 11, 14, 40])) for _ in range(25)] + ["", None, "...", "b b"]
    ids = [*range(len(items) - 2), 0, None]
    texts = [text(rng.choice([0, 1, 5, 12, 60, 300])) for _ in range(60)] + [None, "", "?!", "x y z"]
    texts += [text(20) + items[i].upper() + text(5) for i in range(10)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(list(zip(ids, items)), "item_id long, text string")
    named = [("" if i is None else str(i), words(item)) for i, item in zip(ids, items)]
    return docs, benchmark, texts, named


def test_passages_equal_a_search_of_every_place(spark, scratch):
    docs, benchmark, texts, items = tables(spark)
    docs.write.parquet(scratch + "/documents.parquet")
    benchmark.write.parquet(scratch + "/benchmark.parquet")
    got = {r.doc_id: r for r in queries.benchmark_passages(spark, scratch).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n_words, hit, names = model(text, items)
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        assert tuple(got[i])[1:] == (n_words, len(hit), len(names), digest, bool(hit))


def test_blocks_and_pieces_of_the_benchmark_change_nothing(spark, monkeypatch):
    docs, benchmark, texts, items = tables(spark, seed=2)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 120)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 7)
    found = decontamination.find_passages(docs, benchmark)
    assert found.columns == ["doc_id", "text", "n_hit", "found"]
    for row in found.collect():
        _, hit, names = model(texts[row.doc_id], items)
        assert {i for s in row.found.spans for i in range(s.start, s.end)} == hit
        assert row.found["items"] == names and row.n_hit == 5
        assert all(a.end < b.start for a, b in zip(row.found.spans, row.found.spans[1:]))


def test_shared_passages_of_any_place_are_found_in_long_texts(spark):
    rng = random.Random(3)
    story = [f"w{rng.randrange(10**6)}" for _ in range(50_000)]
    items = [(i, " ".join(story[i * 900 + i : i * 900 + i + 10])) for i in range(50)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(story)), (1, " ".join(story))], "doc_id long, text string")
    rows = decontamination.find_passages(docs, benchmark).collect()
    assert [(r.found.n_words, r.found.n_hit, len(r.found["items"])) for r in rows] == [(50_000, 500, 50)] * 2


def test_empty_tables(spark):
    docs, benchmark, texts, _ = tables(spark)
    clean = decontamination.find_passages(docs, benchmark.where("false")).collect()
    assert len(clean) == len(texts) and all(r.found.n_hit == 0 and r.found.spans == [] for r in clean)
    assert decontamination.find_passages(docs.where("false"), benchmark).count() == 0
