"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document; its outcome is one bit of ``failures``, stored
beside the measurements it was judged by. A policy is a named, versioned set of rules, so
applying another version, or finding out what a single rule costs, is bit arithmetic on the
ledger and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.columns import let, split_words

WINDOW_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: Rule name -> condition on the measures under which a document fails. The position of a rule
#: is its bit, so new rules are only ever appended.
RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "mostly_symbols": "n_symbols > 0.1 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "duplicate_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
}

#: Policy version -> names of the rules it applies.
POLICIES = {
    "base": ("too_short", "repeated_words"),
    "v1": ("too_short", "repeated_words", "mostly_symbols", "odd_word_length", "duplicate_lines"),
}


def rule_mask(names: Sequence[str]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found at least twice in the text.

    Windows are compared by 64-bit hash. Most texts repeat none, which a hash set tells; only
    for the others are windows sorted, and the words they cover counted by position.
    """

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(sorted_windows: Column) -> Column:
            twin = lambda w, k: (F.get(sorted_windows, k - 1)["h"] == w["h"]) | (F.get(sorted_windows, k + 1)["h"] == w["h"])
            return F.array_sort(
                F.transform(F.filter(sorted_windows, lambda w, k: F.coalesce(twin(w, k), F.lit(False))), lambda w: w["i"])
            )

        def length(starts: Column) -> Column:
            reach = F.transform(
                starts, lambda s, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW_WORDS)))
            )
            return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

        return let(let(placed, positions), length)

    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW_WORDS))
        )
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return F.when(F.size(words) > WINDOW_WORDS, let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)).otherwise(0)


def quality_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measures (long) and ``failures`` (bits of failed rules).

    Measures: ``n_words`` between blanks, ``word_chars`` their code points, ``n_symbols``
    characters of ``#*$%&|<>``, ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an
    earlier line, ``n_repeat_words`` words in eight-word windows that the text repeats.

    A null or empty text measures 0 throughout. Rows stay apart whatever their ids; other
    columns of ``docs`` are not read. Nothing is shuffled.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column), text.alias("_text"), split_words(text, r"[\x20\x09-\x0D]+").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = rows.select(
        F.col(id_column),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.struct(F.size(found).alias("n"), F.size(F.array_distinct(found)).alias("n_distinct"))).alias("_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
    ).select(
        F.col(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        (F.col("_lines.n") - F.col("_lines.n_distinct")).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.col("_lines.n").cast("long").alias("n_lines"),
    )
    failures = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit).cast("long")).otherwise(0))
    return measured.withColumn("failures", failures)


def passes(policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(rule_mask(policies[policy])) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """Per policy and rule: documents failing the rule, and those no other rule would reject.

    The ledger shrinks to one row per distinct bit pattern before policies are applied.
    """
    patterns = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    applied = patterns.select(
        "n",
        "failures",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(rule_mask([r])).cast("long").alias("bit"), F.lit(rule_mask(names)).cast("long").alias("mask"))
                    for p, names in policies.items()
                    for r in names
                ]
            )
        ).alias("p"),
    )
    failed = F.col("failures").bitwiseAND(F.col("p.mask"))
    return applied.groupBy("p.policy", "p.rule").agg(
        F.sum(F.when(failed.bitwiseAND(F.col("p.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(failed == F.col("p.bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
    )
