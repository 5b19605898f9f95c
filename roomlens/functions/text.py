"""Description tokens and amenity lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a token or amenity keeps: ASCII letters, digits, space and hyphen.
NOT_KEPT = r"[^a-zA-Z0-9 -]"
# The same, keeping the commas that separate amenities.
KEPT_WITH_COMMAS = r"[^a-zA-Z0-9 ,-]"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def word_tokens(text: Column) -> Column:
    """Lower-case ASCII word tokens of a free text.

    Commas become spaces and the text is split at every single space; each
    piece then loses every character outside ``[a-zA-Z0-9 -]`` and is
    lower-cased.  Empty pieces stay as the empty token, except trailing ones,
    which are dropped before cleaning.  So ``'Cozy, sunny loft!'`` gives
    ``[cozy, '', sunny, loft]``, ``'wow !'`` gives ``[wow, '']``, ``' , '``
    gives ``[]`` and ``''`` gives ``['']``.  NULL stays NULL.

    Cleaning never removes a space, so the whole text is cleaned and
    lower-cased once and then split: the same pieces as cleaning each piece,
    at one regex pass per text instead of one per token.
    """
    spaced = F.rtrim(F.translate(text, ",", " "))
    cleaned = F.lower(F.regexp_replace(spaced, NOT_KEPT, ""))
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when((spaced == "") & (text != ""), _empty_strings())
        .otherwise(F.split(cleaned, " ", -1))
    )


def amenity_list(text: Column) -> Column:
    """Normalised amenity phrases of a braced list such as ``{TV,"Cable TV"}``.

    The text is split at every comma; each piece keeps only ``[a-zA-Z0-9 -]``,
    is lower-cased and trimmed.  Order and repeats are kept: ``{TV,tv}`` gives
    ``[tv, tv]`` and ``{}`` gives ``['']``.  Cleaning keeps the commas, so it
    runs once over the whole text.
    """
    cleaned = F.lower(F.regexp_replace(text, KEPT_WITH_COMMAS, ""))
    return F.transform(F.split(cleaned, ",", -1), lambda p: F.trim(p))


def multiset_overlap(left: Column, right: Column) -> Column:
    """Size of the multiset intersection of two string arrays.

    Each shared item counts the smaller of its two multiplicities, so
    ``[tv, tv, x]`` against ``[tv, tv]`` is 2.  A NULL array gives 0.
    """
    shared = F.array_intersect(left, right)
    total = F.aggregate(
        shared,
        F.lit(0),
        lambda acc, item: acc
        + F.least(
            F.size(F.filter(left, lambda a: a == item)),
            F.size(F.filter(right, lambda b: b == item)),
        ),
    )
    return F.coalesce(total, F.lit(0))
