"""The stages of the corpus pipeline keep the columns of their input."""

import random

import corpus_pipeline


def test_stages_return_columns_with_clashing_names_unchanged(spark, scratch):
    rng = random.Random(5)
    names = ["doc_id", "text", "n_words", "toxicity", "secrets", "_key", "a.b", "n_chars"]
    # Invented texts; the last one holds a made-up credential.
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(6)]
    texts[5] += " password = abcdefghijkl0123"
    rows = [(i, text, f"n{i}", f"t{i}", f"s{i}", f"k{i}", f"d{i}", len(text)) for i, text in enumerate(texts)]
    types = ["long", "string", "string", "string", "string", "string", "string", "int"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, types))
    docs = spark.createDataFrame(rows, schema)
    labels = [(i, int(i == 9)) for i in range(3)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(scratch + "/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == names
    got = sorted(map(tuple, docs.collect()))
    assert [row[:1] + row[2:7] for row in got] == [row[:1] + row[2:7] for row in rows]
    assert [row[1] for row in got[:5]] == texts[:5]
    assert "abcdefghijkl0123" not in got[5][1] and got[5][7] == len(got[5][1])


def test_a_toxic_text_goes_and_clashing_columns_stay(spark, scratch):
    # Invented words stand for insults.
    clean = [(i, f"friendly words about gardens number{i} and more", "x") for i in range(40)]
    toxic = [(100 + i, f"you grumblefink and snorkwaddler number{i} again", "x") for i in range(20)]
    docs = spark.createDataFrame(clean + toxic, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i >= 100)) for i, *_ in clean + toxic], "doc_id long, toxic int")
    labels.write.parquet(scratch + "/labels.parquet")
    kept = corpus_pipeline.reject_toxic(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept)) == clean
