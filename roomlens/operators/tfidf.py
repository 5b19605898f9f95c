"""TF-IDF keywords of listings, neighbourhoods, cities and review texts.

The score is ``tf * idf`` with ``tf = n / vocab`` and ``idf = n_docs / df``,
computed as one division ``(n * n_docs) / (vocab * df)`` so equal ratios tie
exactly:

* ``n`` - occurrences of the term in the bag of words,
* ``vocab`` - distinct tokens of the bag, the empty token included,
* ``n_docs`` - documents of the corpus, ``df`` - documents containing the term.

There is no logarithm, smoothing, stemming or stop list.  The empty token
counts towards ``vocab`` but is never scored.

Term counts are long ``(key, term, n)`` rows, so a bag of any size is spread
over tasks; nothing is collected to the driver.  They are written once and read
back for vocabularies, frequencies and scores: each text is read and tokenized
once, and counts meet frequencies as two stored tables, which lets adaptive
execution split the join where a term is in nearly every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.functions import word_tokens
from roomlens.operators.ranking import top_k
from roomlens.sources.sinks import stored

TOP_TERMS = 100


def _score(n: Column, n_docs: Column, vocab: Column, df: Column) -> Column:
    return (n * n_docs).cast("double") / (vocab * df).cast("double")


def document_tokens(df: DataFrame, key: str, text: str = "description") -> DataFrame:
    """``(key, tokens, vocab)`` for rows with a non-NULL text."""
    texts = df.filter(F.col(text).isNotNull()).select(key, text)
    return texts.select(key, word_tokens(F.col(text)).alias("tokens")).withColumn(
        "vocab", F.size(F.array_distinct("tokens")).cast("bigint")
    )


def description_tokens(listings: DataFrame) -> DataFrame:
    """Token array and token count of every described listing."""
    docs = document_tokens(listings, "id")
    return docs.select("id", "tokens", F.size("tokens").alias("n_tokens"))


def _explode(tokens: Column) -> Column:
    # An outer explode: for an inner one Catalyst infers a non-empty-array
    # filter and pushes it below the projection, which runs the tokenizer a
    # second time.  Empty arrays give a NULL term, dropped by the callers.
    return F.explode_outer(tokens)


def _with_marker(tokens: Column) -> Column:
    # One NULL "term" per text marks that the text exists, so texts without
    # any token still count as documents, read from the same term counts.
    return _explode(F.concat(tokens, F.array(F.lit(None).cast("string"))))


def document_term_counts(docs: DataFrame, key: str) -> DataFrame:
    """``(key, vocab, term, n)`` for every distinct token of every document.

    Each document also gets one row with a NULL term, its marker.
    """
    return (
        docs.select(key, "vocab", _with_marker(F.col("tokens")).alias("term"))
        .groupBy(key, "vocab", "term")
        .agg(F.count("*").alias("n"))
    )


def _scored_terms(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("term").isNotNull() & (F.col("term") != ""))


def _marker_count(counts: DataFrame) -> Column:
    return counts.filter(F.col("term").isNull()).select(F.count("*")).scalar()


def _frequency(scored_terms: DataFrame) -> DataFrame:
    """``(term, df)``: how many keys have each term, as a stored table."""
    return stored(scored_terms.groupBy("term").agg(F.count("*").alias("df")), "term_frequencies")


def listing_counts(listings: DataFrame) -> DataFrame:
    """The term counts of every description with their markers, as a stored table."""
    return stored(document_term_counts(document_tokens(listings, "id"), "id"), "term_counts")


def document_frequency(docs: DataFrame) -> DataFrame:
    """``(term, df)``: documents containing each non-empty term.

    Tokens are de-duplicated inside each document first, so each task sends
    one partial count per distinct term.
    """
    return (
        docs.select(_explode(F.array_distinct("tokens")).alias("term"))
        .filter(F.col("term") != "")
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )


def corpus_size(docs: DataFrame) -> Column:
    """Number of documents, as a scalar subquery."""
    return docs.select(F.count("*")).scalar()


def listing_term_frequency(listings: DataFrame) -> DataFrame:
    """``(id, term, n, vocab, tf)`` for every non-empty term of every description."""
    docs = document_tokens(listings, "id")
    counts = _scored_terms(document_term_counts(docs, "id"))
    return counts.select(
        "id",
        "term",
        "n",
        "vocab",
        (F.col("n").cast("double") / F.col("vocab")).alias("tf"),
    )


def term_document_frequency(listings: DataFrame) -> DataFrame:
    """``(term, df, n_docs, idf)`` over listing descriptions.

    Descriptions without any token still count as documents.
    """
    docs = document_tokens(listings, "id")
    n_docs = corpus_size(docs)
    return document_frequency(docs).select(
        "term",
        "df",
        n_docs.alias("n_docs"),
        (n_docs.cast("double") / F.col("df")).alias("idf"),
    )


def frequent_terms(listings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Document frequencies of the terms in at least ``min_share`` of documents.

    Counts are exact; the share threshold drops the long tail of rare terms,
    which is what makes the table small enough to ship to every task.
    """
    docs = document_tokens(listings, "id")
    n_docs = corpus_size(docs)
    return (
        document_frequency(docs)
        .filter(F.col("df").cast("double") >= F.lit(min_share) * n_docs)
        .select(
            "term",
            "df",
            n_docs.alias("n_docs"),
            (n_docs.cast("double") / F.col("df")).alias("idf"),
        )
    )


def listing_scores(listings: DataFrame) -> DataFrame:
    """``(id, term, score, n, vocab, df)`` of every term of every description."""
    counts = listing_counts(listings)
    terms = _scored_terms(counts)
    return terms.join(_frequency(terms), "term").select(
        "id",
        "term",
        _score(F.col("n"), _marker_count(counts), F.col("vocab"), F.col("df")).alias("score"),
        "n",
        "vocab",
        "df",
    )


def listing_keywords(listings: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` best terms of each listing, ties by term (byte order)."""
    scores = listing_scores(listings)
    ranked = top_k(scores, ["id"], [F.desc("score"), F.asc("term")], k)
    return ranked.select("id", "rank", "term", "score")


def listing_keywords_float32(listings: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Listing keywords in 32-bit float steps, ties to the later-first term.

    ``tf``, ``idf`` and their product are each rounded to 32 bits; among
    equal scores the term whose first occurrence comes later ranks first.
    Each step is computed in double and rounded once to float, which gives
    the exact 32-bit result for these operations.
    """
    docs = document_tokens(listings, "id")
    counts = (
        docs.select(
            "id",
            "vocab",
            F.posexplode_outer(F.concat("tokens", F.array(F.lit(None).cast("string")))).alias(
                "pos", "term"
            ),
        )
        .groupBy("id", "vocab", "term")
        .agg(F.count("*").alias("n"), F.min("pos").alias("first_pos"))
    )
    counts = stored(counts, "term_counts")
    terms = _scored_terms(counts)
    n_docs = _marker_count(counts)
    tf = (F.col("n").cast("float").cast("double") / F.col("vocab").cast("float").cast("double")).cast("float")
    idf = (n_docs.cast("float").cast("double") / F.col("df").cast("float").cast("double")).cast("float")
    score = (tf.cast("double") * idf.cast("double")).cast("float").cast("double")
    scored = terms.join(_frequency(terms), "term").select(
        "id", "term", "first_pos", score.alias("score")
    )
    ranked = top_k(scored, ["id"], [F.desc("score"), F.desc("first_pos")], k)
    return ranked.select("id", "rank", "term", "score")


# ---------------------------------------------------------------------------
# Bags: several texts pooled under one key (neighbourhood, city, listing).


def bag_term_counts(docs: DataFrame, key: str, marked: bool = False) -> DataFrame:
    """``(key, term, n)``: every distinct token of each bag, the empty one too.

    ``docs`` holds ``(key, tokens)`` rows; a text listed twice under a key
    counts twice.  With ``marked`` each bag also gets one NULL-term row.
    """
    if marked:
        rows = docs.select(key, _with_marker(F.col("tokens")).alias("term"))
    else:
        rows = docs.select(key, _explode(F.col("tokens")).alias("term")).filter(
            F.col("term").isNotNull()
        )
    return rows.groupBy(key, "term").agg(F.count("*").alias("n"))


def bag_keywords(
    counts: DataFrame,
    key: str,
    k: int = TOP_TERMS,
    dfreq: DataFrame | None = None,
    n_docs: Column | None = None,
) -> DataFrame:
    """Top ``k`` terms of each bag, from its ``(key, term, n)`` counts with markers.

    By default each bag is one document: ``n_docs`` is the number of keys
    with a text and ``df`` the number of bags holding the term.  Pass
    ``dfreq`` (``term, df``) and ``n_docs`` to score the bags against
    another corpus, such as single listings.
    """
    counts = stored(counts, "bag_counts")
    tokens = counts.filter(F.col("term").isNotNull())
    vocab = tokens.groupBy(key).agg(F.count("*").alias("vocab"))
    scored_terms = _scored_terms(counts)
    if dfreq is None:
        dfreq = _frequency(scored_terms)
    if n_docs is None:
        n_docs = _marker_count(counts)
    scored = scored_terms.join(dfreq, "term").join(vocab, key).select(
        key, "term", _score(F.col("n"), n_docs, F.col("vocab"), F.col("df")).alias("score")
    )
    ranked = top_k(scored, [key], [F.desc("score"), F.asc("term")], k)
    return ranked.select(key, "rank", "term", "score")


def mapped_tokens(
    listings: DataFrame, mapping: DataFrame, key: str = "neighbourhood"
) -> DataFrame:
    """``(key, tokens)``: described listings once per map row with a key."""
    docs = document_tokens(listings, "id")
    named = mapping.filter(F.col(key).isNotNull()).select("id", key)
    return docs.join(named, "id").select(key, "tokens")


def _mapped_counts(counts: DataFrame, mapping: DataFrame, key: str = "neighbourhood") -> DataFrame:
    """``(key, term, n)`` with markers: listing counts pooled, once per map row with a key."""
    named = mapping.filter(F.col(key).isNotNull()).groupBy("id", key).agg(F.count("*").alias("times"))
    pooled = counts.join(named, "id").groupBy(key, "term")
    return pooled.agg(F.sum(F.col("n") * F.col("times")).alias("n"))


def neighbourhood_term_counts(listings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Pooled token counts of each mapped neighbourhood, empty token included."""
    return bag_term_counts(mapped_tokens(listings, mapping), "neighbourhood")


def neighbourhood_keywords_pooled(
    listings: DataFrame, mapping: DataFrame, k: int = TOP_TERMS
) -> DataFrame:
    """Neighbourhood bags scored against single listings as documents."""
    counts = listing_counts(listings)
    bags = _mapped_counts(counts, mapping)
    dfreq = _frequency(_scored_terms(counts))
    return bag_keywords(bags, "neighbourhood", k, dfreq, _marker_count(counts))


def neighbourhood_keywords_docs(
    listings: DataFrame, mapping: DataFrame, k: int = TOP_TERMS
) -> DataFrame:
    """Neighbourhood bags, each neighbourhood one document."""
    bags = bag_term_counts(mapped_tokens(listings, mapping), "neighbourhood", marked=True)
    return bag_keywords(bags, "neighbourhood", k)


def corpus_keywords(
    listings: DataFrame, mapping: DataFrame, k: int = TOP_TERMS
) -> DataFrame:
    """All mapped listings pooled into one bag, scored against single listings.

    ``n_docs`` is the number of map rows with a neighbourhood, repeats
    included, and ``vocab`` comes from a one-row aggregate rather than a
    window over a single partition.
    """
    documents = listing_counts(listings)
    named = mapping.filter(F.col("neighbourhood").isNotNull())
    times = named.groupBy("id").agg(F.count("*").alias("times"))
    counts = (
        documents.filter(F.col("term").isNotNull())
        .join(times, "id")
        .groupBy("term")
        .agg(F.sum(F.col("n") * F.col("times")).alias("n"))
    )
    counts = stored(counts, "bag_counts")
    # The bag is one group, so its vocabulary is a one-row aggregate.
    vocab = counts.select(F.count("*")).scalar()
    n_docs = named.select(F.count("*")).scalar()
    scored = (
        counts.filter(F.col("term") != "")
        .join(_frequency(_scored_terms(documents)), "term")
        .select("term", _score(F.col("n"), n_docs, vocab, F.col("df")).alias("score"))
    )
    ranked = top_k(scored, [], [F.desc("score"), F.asc("term")], k)
    return ranked.select("rank", "term", "score")


def city_keywords(listings: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Each city's descriptions pooled into one document per city."""
    docs = document_tokens(listings.filter(F.col("city").isNotNull()), "city")
    return bag_keywords(bag_term_counts(docs, "city", marked=True), "city", k)


def review_comment_keywords(reviews: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Each listing's review comments pooled into one document per listing."""
    docs = document_tokens(reviews, "listing_id", text="comments")
    return bag_keywords(bag_term_counts(docs, "listing_id", marked=True), "listing_id", k)


def target_keywords(
    requests: DataFrame, listings: DataFrame, mapping: DataFrame, k: int = TOP_TERMS
) -> DataFrame:
    """Top ``k`` terms of the listings that requests ask about, and of their neighbourhoods.

    ``kind`` is ``listing`` (``target``: its id) or ``neighbourhood`` (``target``:
    the name that the map gives an anchor).  Terms are scored against all
    listings, but only texts of the targets are counted and shuffled.
    """
    docs = stored(document_tokens(listings, "id"), "listing_tokens")
    anchors = requests.select(F.col("anchor_id").alias("id")).distinct()
    named = mapping.filter(F.col("neighbourhood").isNotNull()).select("id", "neighbourhood")
    asked = named.join(anchors, "id", "left_semi").select("neighbourhood").distinct()

    def targets(rows: DataFrame, kind: str, name: Column) -> DataFrame:
        return rows.select("id", F.struct(F.lit(kind).alias("kind"), name.alias("target")).alias("bag"))

    wanted = targets(anchors, "listing", F.col("id").cast("string")).union(
        targets(named.join(asked, "neighbourhood"), "neighbourhood", F.col("neighbourhood"))
    )
    bags = bag_term_counts(docs.join(wanted, "id"), "bag", marked=True)
    dfreq = stored(document_frequency(docs), "term_frequencies")
    return bag_keywords(bags, "bag", k, dfreq, corpus_size(docs)).select("bag.*", "rank", "term", "score")


def review_sentiment_terms(reviews: DataFrame, listings: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Top ``k`` review terms per city and score band of the reviewed listings.

    A band is the listing's review score rounded down to a multiple of 10.  All
    comments of a city's band are one document, compared with the other bands of
    the city.  Listings without city or score are left out.
    """
    band = (F.floor(F.col("review_scores_rating") / 10) * 10).cast("int")
    rated = listings.select(
        F.col("id").alias("listing_id"), F.struct("city", band.alias("score_band")).alias("bag")
    ).filter(F.col("bag.city").isNotNull() & F.col("bag.score_band").isNotNull())
    comments = reviews.filter(F.col("comments").isNotNull()).select("listing_id", "comments")
    docs = comments.join(rated, "listing_id").select("bag", word_tokens(F.col("comments")).alias("tokens"))
    counts = stored(bag_term_counts(docs, "bag", marked=True).select("bag.*", "term", "n"), "bag_counts")
    # Bags and cities are few, so their figures are small tables.
    bags = counts.groupBy("city", "score_band").agg(F.count("term").alias("vocab"))
    corpora = bags.groupBy("city").agg(F.count("*").alias("n_docs"))
    terms = _scored_terms(counts)
    dfreq = stored(terms.groupBy("city", "term").agg(F.count("*").alias("df")), "term_frequencies")
    scored = (
        terms.join(dfreq, ["city", "term"])
        .join(bags, ["city", "score_band"])
        .join(corpora, "city")
        .withColumn("score", _score(F.col("n"), F.col("n_docs"), F.col("vocab"), F.col("df")))
    )
    ranked = top_k(scored, ["city", "score_band"], [F.desc("score"), F.asc("term")], k)
    return ranked.select("city", "score_band", "rank", "term", "score")


def tagged_listings(listings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Listings with their mapped neighbourhood; unmapped listings drop out."""
    named = mapping.filter(F.col("neighbourhood").isNotNull()).select("id", "neighbourhood")
    return listings.select("id", "city", "description").join(named, "id").select(
        "id", "neighbourhood", "city", "description"
    )
