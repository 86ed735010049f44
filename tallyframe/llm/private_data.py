"""Personal data in texts: fixed patterns, and identifiers that their contexts give away.

E-mail addresses, IP addresses, card and phone numbers found by pattern are seeds. The words
before and after a seed, each alone and both together, are lexical patterns, whatever the seed
looks like. Patterns and the tokens beside their words form a graph, over which confidence
spreads in turns: a pattern is as good as its tokens, a token as good as its best pattern.
Tokens of confident patterns are identifiers too, in forms that no fixed pattern knows, such
as local phone numbers and account numbers.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.checkpoints import checkpointed
from tallyframe.llm.places import cut, pieces, replaced, running
from tallyframe.llm.words import BREAKS, bound

KINDS = ("email", "ip", "card", "phone")
# Each pattern starts where a run of its characters does, or where the last match ended (\G),
# and gives nothing back, so that a long run is read once and not again from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text that must occur for a pattern to match.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Stand for every character of a seed, by its kind, while other tokens are sought; Unicode keeps them out of texts.
SEEDS = "\ufdd0\ufdd1\ufdd2\ufdd3"
_INSIDE = r"[\p{L}\p{M}0-9@._%+#/-]"
# A number without letters, to the end of its word.
_NUMBER = r"[+(]{0,2}+[0-9]++(?:[()./-]{1,2}+[0-9]++)*+\)?+(?![()._%+#/-]*+[\p{L}\p{M}0-9@])"
#: Seeds; groups of hexadecimal digits between colons; numbers, also in groups with a blank between; other words with a
#: digit or an @ sign; and the end of the text. Each starts where a run of its characters does, so that a long run is read once.
TOKEN = (
    rf"[{SEEDS}]++|(?<!{_INSIDE})(?:[0-9A-Fa-f]{{1,4}}+(?:::?+[0-9A-Fa-f]{{1,4}}+){{2,}}+(?!{_INSIDE})"
    rf"|{_NUMBER}(?:\x20{_NUMBER})*+|[\p{{L}}\p{{M}}._%+#/-]*+[0-9@]{_INSIDE}*+)|\z"
)
#: What may stand between a token and the words beside it.
AROUND = " " + string.punctuation
#: Shorter tokens, such as years and version numbers, need the words on both sides: one word is no sign of an identifier.
LONG = 6
SPAN = "array<struct<kind: string, start: int, end: int>>"
#: Turns of scoring; weight of doubt against a rare pattern; confidence that makes a token an identifier.
TURNS = 3
DOUBT = 1.0
CONFIDENT = 0.9


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number of up to 19 digits passes the Luhn check: every second digit from the right is doubled."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(d == "", 0).otherwise(
        F.when(i % 2 == 0, F.ascii(d) - 48).otherwise((F.ascii(d) - 48) * 2 - F.when(d >= "5", 9).otherwise(0))
    ))
    return F.aggregate(places, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        small = lambda part: F.regexp_like(part, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
        return F.forall(F.split(found, r"\."), small)
    size = F.length(_digits(found))
    return size.between(9, 15) if kind == "phone" else F.when(size.between(13, 19), _luhn(_digits(found))).otherwise(False)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, left to right: ``start`` and ``end`` in characters, ``found``, and the text ``gap`` before."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def placed(pairs: Column) -> Column:
        before = running(F.transform(pairs, lambda x: F.length(x["gap"]) + F.length(x["found"])), lambda total, x: total + x)
        start = lambda x, at: at + F.length(x["gap"])
        return F.zip_with(pairs, before, lambda x, at: F.struct(
            start(x, at).alias("start"), (start(x, at) + F.length(x["found"])).alias("end"), x["found"].alias("found"), x["gap"].alias("gap")
        ))

    pairs = F.zip_with(between, found, lambda gap, x: F.struct(gap.alias("gap"), x.alias("found")))
    return bound(F.filter(pairs, lambda x: x["found"].isNotNull()), placed)  # the text after the last match has none


def known_spans(text: Column) -> Column:
    """Spans of all kinds in ``KINDS`` that the fixed patterns find, by kind and start."""
    none = F.array().cast(SPAN)

    def of(kind: str) -> Column:
        good = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["found"]))
        spans = F.transform(good, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(F.contains(text, F.lit(HINTS[kind])), spans).otherwise(none)

    return F.concat(*map(of, KINDS))


def _tokens(text: Column, spans: Column) -> Column:
    """Identifier-like tokens with their place, their lexical patterns and, for a known span, its kind as ``seed``.

    A known span is one token, blanks included. Tokens without a pattern are left out.
    """
    order, marks = F.array(*map(F.lit, KINDS)), F.array(*map(F.lit, SEEDS))
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).cast("int").alias("kind"), s["end"].alias("end"))))
    plain = F.translate(text, BREAKS + SEEDS, " " * len(BREAKS + SEEDS))
    hidden = replaced(plain, by_place, lambda s, at: F.repeat(F.element_at(marks, s["kind"]), s["end"] - F.greatest(at, s["start"])))

    def described(m: Column, after: Column, parts: Column) -> Column:
        kind = F.get(order, F.array_position(marks, F.left(m["found"], F.lit(1))).cast("int") - 1)
        seed = kind.isNotNull()
        whole = F.rtrim(m["found"], F.lit("._%+#/-()"))
        token = F.ltrim(whole, F.lit("._%#/-"))
        start = F.when(seed, m["start"]).otherwise(m["start"] + F.length(whole) - F.length(token))
        end = F.when(seed, m["end"]).otherwise(start + F.length(token))
        left = F.lower(F.substring_index(F.rtrim(m["gap"], F.lit(AROUND)), " ", -1))
        right = F.lower(F.rtrim(F.substring_index(F.ltrim(after["gap"], F.lit(AROUND)), " ", 1), F.lit(AROUND)))
        before, after_it = F.when(left != "", F.concat(left, F.lit(" _"))), F.when(right != "", F.concat(F.lit("_ "), right))
        alone = end - start >= LONG
        return F.struct(
            start.alias("start"), end.alias("end"), F.when(seed, cut(parts, m["start"], m["end"])).otherwise(token).alias("token"),
            F.array_compact(F.array(F.when(alone, before), F.when(alone, after_it), F.concat(before, after_it))).alias("patterns"), kind.alias("seed"),
        )

    # The match at the end of the text only holds what follows the last token.
    tokens = bound(matches(hidden, TOKEN), lambda all: bound(F.when(F.size(spans) > 0, pieces(text)), lambda parts: F.zip_with(
        all, F.slice(all, 2, F.size(all)), lambda m, after: described(m, after, parts)
    )))
    return F.filter(tokens, lambda t: (F.size(t["patterns"]) > 0) & (t["end"] > t["start"]))


def confident_patterns(tokens: DataFrame, turns: int = TURNS, confidence: float = CONFIDENT) -> DataFrame:
    """Patterns that identifiers fill, with their score as ``worth`` and the commonest kind of their tokens, from rows of ``token``, ``pattern`` and ``seed``.

    A pattern's score is the mean score of its different tokens, with ``DOUBT`` tokens of score 0 added;
    a token that is no seed takes the score and the kind of its best pattern. So a pattern without
    a seed counts too, if its tokens are known from others.
    """
    edges = checkpointed(tokens.groupBy("pattern", "token").agg(F.max("seed").alias("seed")))
    scored = edges.withColumn("score", F.when(F.col("seed").isNotNull(), 1.0).otherwise(0.0)).withColumn("kind", F.col("seed"))
    for turn in range(turns):
        patterns = scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + DOUBT)).alias("worth"), F.mode("kind", deterministic=True).alias("kind"))
        patterns = checkpointed(patterns.where("kind is not null"))
        if turn < turns - 1:
            best = edges.where("seed is null").join(patterns, "pattern").groupBy("token").agg(F.max(F.struct("worth", "kind")).alias("best"))
            scored = edges.join(best, "token", "left").select(
                "pattern", F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("best.worth", F.lit(0.0))).alias("score"), F.coalesce("seed", "best.kind").alias("kind")
            )
    return patterns.where(F.col("worth") >= confidence)


def find_private_data(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``known_spans`` and ``private_spans``.

    Spans have a ``kind`` of ``KINDS``, a ``start`` and an ``end`` in characters, the end exclusive, and
    come by kind, then start. ``known_spans`` are those that the fixed patterns find, without overlap
    within a kind; ``private_spans`` adds those that context gives away, which touch no known one. An
    empty or NULL text has none. Patterns are learned from all rows; repeated rows count once and
    repeat in the result.
    """
    body = F.coalesce(docs[text], F.lit(""))
    none = F.array().cast(SPAN)
    # No identifier is without a digit or an @ sign.
    hinted = F.regexp_like(body, F.lit("[0-9@]"))
    found = docs.select(*[docs[c].alias(f"keep_{i}") for i, c in enumerate(keep)], F.when(hinted, body).alias("__text"))
    found = found.withColumn("known", F.when(F.col("__text").isNotNull(), known_spans(F.col("__text"))).otherwise(none))
    found = found.withColumn("tokens", F.when(F.col("__text").isNotNull(), _tokens(F.col("__text"), F.col("known"))))
    found = checkpointed(found.drop("__text").withColumn("row", F.monotonically_increasing_id()))
    tokens = found.select("row", F.explode("tokens").alias("t")).select("row", "t.*").withColumn("pattern", F.explode("patterns")).drop("patterns")
    patterns = confident_patterns(tokens)
    best = tokens.where("seed is null").join(patterns, "pattern").groupBy("row", "start", "end").agg(F.max(F.struct("worth", "kind")).alias("best"))
    more = best.groupBy("row").agg(F.collect_list(F.struct(F.col("best.kind").alias("kind"), "start", "end")).alias("more"))
    order = F.array(*map(F.lit, KINDS))
    every = F.transform(F.concat("known", F.coalesce("more", none)), lambda s: F.struct(F.array_position(order, s["kind"]).alias("at"), s["start"].alias("start"), s["end"].alias("end")))
    spans = F.transform(F.sort_array(every), lambda s: F.struct(F.element_at(order, s["at"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(more, "row", "left").select(
        *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)], F.col("known").alias("known_spans"), spans.alias("private_spans")
    )


def redacted(text: Column, spans: Column) -> Column:
    """A text with each span replaced by its kind in square brackets; of overlapping spans the first counts."""
    by_place = F.transform(
        F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["start"].alias("start"), (-s["back"]).alias("end"), s["kind"].alias("kind")),
    )
    return replaced(text, by_place, lambda s, at: F.when(s["start"] >= at, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))
