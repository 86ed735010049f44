"""Quality rules kept as a ledger: every rule is judged once, policies are applied afterwards.

The ledger holds the measurements of a text and one bit for each rule that it fails. A
policy is a version and a set of rules, so changing it, or asking what one rule
costs, reads only the bits and never a text again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import BREAKS, bound, split_words

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in the windows whose repetition counts.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A name and the condition, over the measurements, under which a text fails."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """The rules that a version of the filter applies."""

    version: str
    rules: tuple[str, ...]


#: Bits follow this order; add new rules at the end, so that stored ledgers stay readable.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("capitals", "10 * n_capitals > 4 * word_chars"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)
BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard", tuple(r.name for r in RULES))


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more, first occurrences included."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        same = lambda p, k, j: F.coalesce(F.get(p, k)["h"] == F.get(p, j)["h"], F.lit(False))
        twice = bound(placed, lambda p: F.sort_array(F.transform(F.filter(p, lambda x, k: same(p, k, k - 1) | same(p, k, k + 1)), lambda x: x["at"])))
        spans = bound(twice, lambda at: F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(spans, F.lit(0), lambda total, x: total + x)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    window = lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0))), lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, WINDOW)]))
    return bound(bound(hashes, window), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def quality_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs``, the measurements of every text, and ``failed``, the bits of the rules it fails.

    Measurements: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_capitals`` (A-Z),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words in windows of five that occur twice or more). A NULL text measures 0
    throughout. Rows are judged on their own, so repeated rows repeat.
    """
    body = F.coalesce(docs[text], F.lit(""))
    without = lambda characters: F.length(body) - F.length(F.translate(body, characters, ""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.trim(F.translate(line, BREAKS, " " * len(BREAKS))) != "")
    measured = docs.select(
        *[docs[c] for c in keep], F.length(F.translate(body, " " + BREAKS, "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"), without(CAPITALS).cast("long").alias("n_capitals"),
        bound(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).alias("different"))).alias("__lines"),
        bound(split_words(body), lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("repeated"))).alias("__words"),
    )
    measured = measured.select(
        *keep, F.col("__words.n").alias("n_words"), "word_chars", "n_symbols", "n_capitals", F.col("__lines.n").alias("n_lines"),
        (F.col("__lines.n") - F.col("__lines.different")).alias("n_dup_lines"), F.col("__words.repeated").alias("n_repeat_words"),
    )
    failed = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    return measured.withColumn("failed", failed)


def fails(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a row of a ledger fails a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(_mask(policy, rules)).cast("long")) != 0


def _mask(policy: Policy, rules: Sequence[Rule]) -> int:
    return sum(1 << i for i, rule in enumerate(rules) if rule.name in policy.rules)


def ablations(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of a policy does: ``failing`` texts, and those that it ``alone`` keeps out."""
    mask = F.col("failed").bitwiseAND(F.lit(_mask(policy, rules)).cast("long"))
    patterns = ledger.groupBy(mask.alias("bits")).agg(F.count("*").alias("n"))  # one row for each combination
    names = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(rules) if r.name in policy.rules]
    each = patterns.select("bits", "n", F.inline(F.array(*names)))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failing"), F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("alone")
    ).select(F.lit(policy.version).alias("policy"), "rule", "failing", "alone")
