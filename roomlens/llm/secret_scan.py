"""Finds secrets in texts with a trigram inverted index.

For every rule, the parse tree of its regular expression tells which runs of
three characters a match must contain: a Boolean query, "all trigrams of one of
these words".  Documents are posted under the trigrams that some rule asks for,
the postings are intersected per rule, and only the documents left are read by
the expression itself.  A rule without mandatory trigrams reads all texts.

Only built-in column functions and joins are used.  Spans are counted in
characters (code points), with the end exclusive.
"""

from __future__ import annotations

import re._constants as node
import re._parser as parser
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.llm.common import let


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key: from its first line through its last one, or without that,
#: through its headers and base64 lines.  Line breaks may be escaped or spaces.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])++(?:Proc-Type|DEK-Info): [^\s\\]++)*+"
    r"(?:(?:\s|\\[nr])++[A-Za-z0-9+/]{40,}+={0,2}+)*+"
    r"(?:(?:\s|\\[nr])++[A-Za-z0-9+/]++(?:={1,2}+|(?=\s*(?:[\r\n]|$))))?+)"
)

#: In the order in which spans with the same start are listed.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}", least=16),
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
)

#: Alternatives that a part of a pattern may expand to before it counts as open.
MOST_WORDS = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match contains all of at least one set.

    Empty if a match can do without trigrams.
    """
    runs = _literal_runs(parser.parse(pattern))
    queries = {
        frozenset(run[i : i + 3] for run in way for i in range(len(run) - 2)) for way in runs
    }
    return [] if frozenset() in queries else sorted(queries, key=sorted)


def _literal_runs(tree) -> list[tuple[str, ...]]:
    """Ways to match ``tree``: literal runs in order, with any text between them."""
    ways: list[tuple[str, ...]] = [("",)]
    for kind, value in tree:
        if kind is node.LITERAL:
            options = [(chr(value).lower(),)]
        elif kind is node.SUBPATTERN:
            options = _literal_runs(value[-1])
        elif kind is node.BRANCH:
            options = [way for branch in value[1] for way in _literal_runs(branch)]
        elif kind is node.MAX_REPEAT and value[:2] == (0, 1):
            options = [("",), *_literal_runs(value[2])]
        elif kind is node.AT:
            options = [("",)]
        else:
            options = [("", "")]
        joined = {(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(ways, options)}
        ways = sorted(joined) if len(joined) <= MOST_WORDS else [(*way, "") for way in ways]
    return ways


def candidates(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """``_key`` and ``kinds``, the rules whose trigram query a text of ``texts`` meets."""
    wanted = [
        (rule.kind, way, trigram, len(trigrams))
        for rule in rules
        for way, trigrams in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(trigrams)
    ]
    query = texts.sparkSession.createDataFrame(
        wanted, "kind string, way int, trigram string, needed int"
    )
    trigrams = F.array(*(F.lit(trigram) for trigram in sorted({row[2] for row in wanted})))
    postings = texts.select(
        "_key",
        F.explode(
            let(F.lower("text"), lambda text: F.filter(trigrams, lambda x: F.contains(text, x)))
        ).alias("trigram"),
    ).distinct()
    return (
        postings.join(F.broadcast(query), "trigram")
        .groupBy("_key", "kind", "way", "needed")
        .count()
        .where(F.col("count") == F.col("needed"))
        .groupBy("_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _matches(rule: Rule) -> Column:
    """Of each match in ``text``: the size of the text before it, of itself and of its group."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length).alias("measured"),
    )


def _spans(texts: DataFrame, rules: dict[int, Rule]) -> DataFrame:
    """``_key``, ``start``, ``rank``, ``end`` and ``kind`` of all matches in ``texts``.

    Where ``texts`` has ``kinds``, a text is only read by the rules named there.
    """
    found = []
    for rank, rule in rules.items():
        reads = F.col("text").rlike(rule.pattern)
        if "kinds" in texts.columns:
            reads = F.array_contains("kinds", rule.kind) & reads
        columns = {"rank": F.lit(rank), "kind": F.lit(rule.kind), "least": F.lit(rule.least)}
        columns["matches"] = F.when(reads, _matches(rule))
        found.append(F.struct(*(column.alias(name) for name, column in columns.items())))
    before = Window.partitionBy("_key", "rank").orderBy("at")
    return (
        texts.select("_key", F.explode(F.array(*found)).alias("of"))
        .select("_key", "of.rank", "of.kind", "of.least", F.posexplode("of.matches").alias("at", "match"))
        .select("_key", "rank", "kind", "least", "at", "match.*")
        .distinct()
        # Text and matches alternate, so the sizes up to a match add up to its end.
        .withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(before))
        .where(F.col("measured") >= F.col("least"))
        .select("_key", (F.col("end") - F.col("size")).alias("start"), "rank", "end", "kind")
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: the spans of all rules by start, then rule.

    Each span has ``start``, ``rank`` (of the rule), ``end`` and ``kind``.  Texts
    without secrets, empty or NULL ones have an empty array.  Repeated rows stay,
    with equal results.  Columns of ``docs`` named ``secrets`` or ``_key`` are
    replaced or dropped.
    """
    # Equal keys mean equal texts, also where a doc_id is repeated or NULL.
    key = F.struct(F.coalesce(docs["doc_id"], F.lit(-1)).alias("id"), F.xxhash64(docs["text"]).alias("text"))
    keyed = docs.withColumn("_key", key)
    texts = keyed.select("_key", "text")
    indexed = {i: rule for i, rule in enumerate(rules) if trigram_query(rule.pattern)}
    unindexed = {i: rule for i, rule in enumerate(rules) if i not in indexed}
    parts = []
    if indexed:
        parts.append(_spans(texts.join(candidates(texts, [*indexed.values()]), "_key"), indexed))
    if unindexed:
        parts.append(_spans(texts, unindexed))
    spans = reduce(DataFrame.unionByName, parts)
    secrets = F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind")))
    of_text = spans.groupBy("_key").agg(secrets.alias("_secrets"))
    return (
        keyed.join(of_text, "_key", "left")
        .withColumn("secrets", F.coalesce("_secrets", F.array().cast(of_text.schema["_secrets"].dataType)))
        .drop("_key", "_secrets")
    )


def redacted(text: Column, secrets: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``text`` with ``<removed>`` in place of every secret that ``find_secrets`` found."""

    def without(rule: Rule, text: Column) -> Column:
        pattern = F.lit(rule.pattern)
        matches = F.arrays_zip(
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("measured"),
        )
        parts = F.zip_with(
            F.split(text, rule.pattern, -1),
            matches,
            lambda gap, match: F.concat(
                gap,
                F.when(F.length(match["measured"]) >= rule.least, F.lit("<removed>")).otherwise(
                    F.coalesce(match["all"], F.lit(""))
                ),
            ),
        )
        has = F.exists(secrets, lambda secret: secret["kind"] == rule.kind)
        return F.when(has, F.array_join(parts, "")).otherwise(text)

    # Whole keys first: other rules may match, and so break up, a part of one.
    for rule in sorted(rules, key=lambda rule: rule.pattern != PRIVATE_KEY):
        text = let(text, partial(without, rule))
    return text
