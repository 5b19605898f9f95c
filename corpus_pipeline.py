"""From raw documents to packed training sequences, stage by stage.

``STAGES`` names the stages in order.  Each takes the documents that the stage
before kept and returns those it keeps, with the same columns; the last one
returns the packed sequences.  ``run`` stores the result of every stage as
Parquet in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.llm import near_duplicates, packing, quality_rules, secret_scan, toxicity
from roomlens.llm.common import tokenizer_file, written
from roomlens.sources.tables import read_table

#: The end-of-document id and capacity of the sequences.
END, CAPACITY = 2, 1024


def _private(docs: DataFrame) -> DataFrame:
    """``docs`` with names of their own for all columns but ``doc_id`` and ``text``.

    Columns that an operator adds can then not replace any of the input.
    """
    return docs.toDF(*(c if c in ("doc_id", "text") else f"_column_{i}" for i, c in enumerate(docs.columns)))


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    own = _private(docs)
    ledger = quality_rules.rule_ledger(own)
    return ledger.where(~quality_rules.rejected("v1")).select(*own.columns).toDF(*docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labels takes for clean.

    All of them if the labels do not tell toxic texts from others.
    """
    model = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    if not model.weights:
        return docs
    own = _private(docs)
    clean = toxicity.with_score(own, model).where("toxicity < 0.5")
    return clean.select(*own.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets cut out of their texts."""
    own = _private(docs)
    found = secret_scan.find_secrets(own)
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        n_chars = own.columns[docs.columns.index("n_chars")]
        clean = clean.withColumn(n_chars, F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*own.columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END, CAPACITY)


STAGES = [
    ("quality rules", reject_low_quality),
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus_pipeline/" + name.replace(" ", "_"))
    return docs
