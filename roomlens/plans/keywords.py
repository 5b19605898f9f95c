"""TF-IDF keyword jobs over listing descriptions and review comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomlens.config import new_run_dir
from roomlens.operators import tfidf
from roomlens.operators.geo import assign_neighbourhoods, flatten_polygons
from roomlens.plans.inputs import table
from roomlens.sources.sinks import write_table, write_term_scores


def _write_keywords(
    spark: SparkSession,
    result: DataFrame,
    job: str,
    out_dir: str | None,
    by: Sequence[str] = (),
    together: Sequence[str] = (),
) -> DataFrame:
    # The table is written once; the term lines are derived from it, and the
    # returned frame reads it back instead of recomputing the scores.
    out = out_dir or new_run_dir(spark, job)
    write_table(result, f"{out}/table")
    table_rows = spark.read.parquet(f"{out}/table")
    write_term_scores(table_rows, f"{out}/terms", by=by, together=together)
    return table_rows


def description_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token array of every described listing."""
    return tfidf.description_tokens(table(spark, tables_dir, "listings"))


def listing_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequency of every term of every description."""
    return tfidf.listing_term_frequency(table(spark, tables_dir, "listings"))


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and inverse document frequency of every term."""
    return tfidf.term_document_frequency(table(spark, tables_dir, "listings"))


def approx_term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequencies of the terms in at least 1% of descriptions."""
    return tfidf.frequent_terms(table(spark, tables_dir, "listings"), min_share=0.01)


def listing_tfidf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of every term of every description, without a top-k cut."""
    return tfidf.listing_scores(table(spark, tables_dir, "listings")).select(
        "id", "term", "score"
    )


def listing_keywords(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The 100 best terms of each listing, written as term and score lines."""
    result = tfidf.listing_keywords(table(spark, tables_dir, "listings"))
    return _write_keywords(spark, result, "listing_keywords", out_dir, together=["id"])


def listing_keywords_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing keywords in 32-bit float steps with the later-first tie order."""
    return tfidf.listing_keywords_float32(table(spark, tables_dir, "listings"))


def neighbourhood_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled token counts of each mapped neighbourhood."""
    return tfidf.neighbourhood_term_counts(
        table(spark, tables_dir, "listings"), table(spark, tables_dir, "listing_neighbourhoods")
    )


def tagged_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with their mapped neighbourhood."""
    return tfidf.tagged_listings(
        table(spark, tables_dir, "listings"), table(spark, tables_dir, "listing_neighbourhoods")
    )


def neighbourhood_keywords_pooled(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Top terms of each neighbourhood's pooled descriptions against single listings."""
    result = tfidf.neighbourhood_keywords_pooled(
        table(spark, tables_dir, "listings"), table(spark, tables_dir, "listing_neighbourhoods")
    )
    return _write_keywords(spark, result, "neighbourhood_keywords_pooled", out_dir, ["neighbourhood"])


def neighbourhood_keywords_docs(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Top terms of each neighbourhood, each neighbourhood one document."""
    result = tfidf.neighbourhood_keywords_docs(
        table(spark, tables_dir, "listings"), table(spark, tables_dir, "listing_neighbourhoods")
    )
    return _write_keywords(spark, result, "neighbourhood_keywords_docs", out_dir, ["neighbourhood"])


def corpus_keywords(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Top terms of all mapped listings pooled into one document."""
    result = tfidf.corpus_keywords(
        table(spark, tables_dir, "listings"), table(spark, tables_dir, "listing_neighbourhoods")
    )
    return _write_keywords(spark, result, "corpus_keywords", out_dir)


def city_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top terms of each city, its descriptions pooled into one document."""
    return tfidf.city_keywords(table(spark, tables_dir, "listings"))


def review_comment_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top terms of each listing's pooled review comments."""
    return tfidf.review_comment_keywords(table(spark, tables_dir, "reviews"))


def polygon_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top terms per neighbourhood, listings placed by polygon, each one document."""
    listings = table(spark, tables_dir, "listings")
    placed = assign_neighbourhoods(listings, flatten_polygons(table(spark, tables_dir, "neighbourhood_shapes")))
    bags = tfidf.bag_term_counts(tfidf.mapped_tokens(listings, placed), "neighbourhood", marked=True)
    return tfidf.bag_keywords(bags, "neighbourhood")


def target_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top terms of the listings that requests ask about and of their neighbourhoods."""
    return tfidf.target_keywords(
        table(spark, tables_dir, "alternative_requests"),
        table(spark, tables_dir, "listings"),
        table(spark, tables_dir, "listing_neighbourhoods"),
    )


def review_sentiment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top review terms per city and review score band."""
    return tfidf.review_sentiment_terms(
        table(spark, tables_dir, "reviews"), table(spark, tables_dir, "listings")
    )
