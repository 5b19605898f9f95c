"""Column functions against plain-Python models of their rules, on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomlens.functions import amenity_list, whole_dollars, word_tokens

NOT_KEPT = re.compile(r"[^a-zA-Z0-9 -]")


def split_dropping_trailing(text, sep):
    """Split at ``sep``; trailing empty pieces are dropped, ``''`` stays ``['']``."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_tokens(text):
    return [NOT_KEPT.sub("", p).lower() for p in split_dropping_trailing(text.replace(",", " "), " ")]


def model_amenities(text):
    return [NOT_KEPT.sub("", p).lower().strip() for p in text.split(",")]


def model_price(text):
    m = re.match(r"\$([0-9,]*)", text)
    if not m:
        return None
    digits = m.group(1).replace(",", "")
    if not digits or int(digits) > 2**31 - 1:
        return None
    return int(digits)


# Letters, digits, separators and characters the cleaning must drop.
ALPHABET = st.sampled_from(list("aZ9 ,-!\t\né{}\"/") + ["😀", "  ", ",,"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=14).map("".join), min_size=1, max_size=60)


def _apply(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_tokens_follow_the_model(spark, texts):
    assert _apply(spark, word_tokens, texts) == [model_tokens(t) for t in texts]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_amenities_follow_the_model(spark, texts):
    assert _apply(spark, amenity_list, texts) == [model_amenities(t) for t in texts]


PRICES = st.lists(
    st.one_of(
        st.builds(lambda a, b: f"${a:,}.{b:02d}", st.integers(0, 10**12), st.integers(0, 99)),
        st.lists(st.sampled_from(list("$0123456789,. a-")), max_size=10).map("".join),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(PRICES)
def test_prices_follow_the_model(spark, texts):
    assert _apply(spark, whole_dollars, texts) == [model_price(t) for t in texts]
