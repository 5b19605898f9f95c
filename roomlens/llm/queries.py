"""The text operators applied to whole tables of a folder, with digests of their results."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.llm import (
    alignment,
    byte_bpe,
    decontamination,
    fingerprints,
    lm_scoring,
    near_duplicates,
    packing,
    page_text,
    quality_rules,
    secret_scan,
    token_files,
    toxicity,
    whitening,
)
from roomlens.llm.common import map_rows, tokenizer_file, written
from roomlens.sources.tables import read_table

#: The end-of-document id and capacity of packed training sequences.
PACKED_END, CAPACITY = 2, 1024

#: The end-of-document id in token files.
STORED_END = 0


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), PACKED_END, CAPACITY)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict under the current policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.rejected("base").alias("base_failed"),
        (~quality_rules.rejected("v1")).alias("kept"),
        "failed_rules",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
        )

    of_base = F.filter("secrets", lambda x: x["kind"].isin(*base))
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of_base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back from them."""
    docs = read_table(spark, tables_dir, "documents")
    folder = token_files.new_folder(docs)
    files = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), STORED_END, folder)
    return token_files.read_documents(files)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's ids by the multilingual ranks, and what they decode to, as checksums."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles, as classes."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicates(docs, words=3, percent=85)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_on_labels(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    texts = page_text.extract_pages(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""

    def rows(*columns: list) -> Iterator[tuple]:
        for doc_id, text, changed, own, of_changed, after in fingerprints.fingerprint_rows(*columns):
            yield (
                doc_id,
                len(text),
                sha256(changed.encode()).hexdigest(),
                own.tobytes().hex(),
                of_changed.tobytes().hex(),
                fingerprints.likeness(own, of_changed),
                fingerprints.likeness(own, after),
            )

    docs = read_table(spark, tables_dir, "documents")
    return map_rows(
        fingerprints.with_next(docs),
        rows,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable each document is, learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = lm_scoring.score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), *columns)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual the links between their tokens are."""
    docs = read_table(spark, tables_dir, "documents")
    files = (tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = alignment.align(docs, *files).withColumn("groups_sha256", digest).drop("groups")
    return alignment.with_agreement(written(aligned, "token_alignment"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document repeats for ten words or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each.

    Entries are put on a grid of whole numbers first, so that sums are exact.
    """
    on_grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("double") + 100_000)
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    embeddings = read_table(spark, tables_dir, "embeddings").where(finite)
    embeddings = written(embeddings.select("vec_id", on_grid.alias("vector")), "embeddings")
    model = whitening.fit(embeddings.select("vector"), components=8)
    if model is None:
        empty = "vec_id long, component int, n long, deviation long, whitened double, explained double"
        return spark.createDataFrame([], empty + ", identity_error double")
    explained = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues))
    n, sums = model.n, model.sums.astype(np.int64)

    @F.arrow_udf("long")
    def deviation(vectors: pa.Array) -> pa.Array:
        differences = n * whitening.rows_of(vectors, len(sums))[0].astype(np.int64) - sums
        return pa.array((differences**2).sum(axis=1))

    rows = embeddings.select(
        "vec_id",
        deviation("vector").alias("deviation"),
        F.posexplode(whitening.whitened(F.col("vector"), model)).alias("at", "whitened"),
    )
    return rows.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "at").alias("explained"),
        F.lit(whitening.identity_error(embeddings.select("vector"), model)).alias("identity_error"),
    )
