"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps what was measured
and one bit per failed rule; a policy is a named set of rules, so that changing
it, comparing versions or asking what a single rule rejects only touches the
bits, never the texts.

Everything is a column expression on the document's own row: no shuffle, and
memory for one text at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.llm.common import WORD_BREAK, let

#: Words in a window that is looked for elsewhere in the text.
WINDOW = 5

#: Characters that markup, tables and code have more of than prose.
SYMBOLS = r"[#*$%&|<>]"

#: Rules in the order of their bits; a document fails where the expression holds.
#: Add new rules at the end, so that stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 20 * n_words",
}

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "long_words"),
}


def mask(policy: str) -> int:
    """The bits of the rules in ``policy``."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def repeated_words(words: Column) -> Column:
    """Words that lie in a window found twice or more in ``words``."""

    def covered(windows: Column) -> Column:
        # Equal windows become neighbours; their places then tell the words.
        placed = F.sort_array(F.transform(windows, lambda w, at: F.struct(w.alias("w"), at.alias("at"))))
        places = let(
            placed,
            lambda all_: F.filter(
                all_,
                lambda x, i: F.coalesce(x.w == F.get(all_, i - 1).w, F.lit(False))
                | F.coalesce(x.w == F.get(all_, i + 1).w, F.lit(False)),
            ),
        )
        ordered = F.sort_array(F.transform(places, lambda x: x["at"]))
        steps = let(
            ordered,
            lambda at: F.transform(
                at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    windows = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    )


def measurements(text: Column) -> Column:
    """What the rules need to know about a text, as one struct; NULL counts as empty."""

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK + "+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        let(words, of_words).alias("words"),
        let(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements and ``failed_rules``, a bit for each failed rule.

    Columns of ``docs`` that have the name of a measurement are replaced.  A
    NULL or empty text has no words and fails ``few_words``; each row is judged
    by itself, so repeated rows get equal results.
    """
    names = ["n_words", "word_chars", "n_repeat_words", "n_symbols", "n_lines", "n_dup_lines"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in {*names, "failed_rules"}]
    measured = docs.select(*kept, measurements(docs["text"]).alias("_measured")).select(
        *kept, "_measured.words.*", "_measured.lines.*", "_measured.n_symbols"
    )
    bits = [
        F.when(F.expr(failed), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
        for bit, failed in enumerate(RULES.values())
    ]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failed_rules", total)


def rejected(policy: str) -> Column:
    """Whether a row of the ledger fails a rule of ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents it ``rejects``, and those ``only`` it rejects.

    ``only`` is what dropping the rule from the policy would bring back.
    """
    failures = ledger.select(F.col("failed_rules").bitwiseAND(F.lit(mask(policy))).alias("bits"))
    counts = failures.groupBy("bits").count()
    rules = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
            for bit, rule in enumerate(RULES)
            if rule in POLICIES[policy]
        )
    )
    return (
        counts.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("rejects"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only"),
        )
    )
