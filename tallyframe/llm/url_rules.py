"""URL filtering by fixed rules, and by association rules mined from the URLs that these decide.

FP-growth finds combinations of URL tokens that go with one verdict. Rules of enough support
and confidence are matched by an inverted index from tokens to rules, once for
each combination of known tokens rather than for each URL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.checkpoints import checkpointed

#: Share of the labelled URLs that a rule must hold for.
SUPPORT = 0.01
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains and a start of the path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def decide(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, else NULL."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def url_tokens(host: Column, path: Column) -> Column:
    """Different tokens of a URL: names in its host and in its path, marked apart."""
    names = lambda text, by, mark: F.transform(F.array_remove(F.split(text, by), ""), lambda x: F.concat(F.lit(mark), x))
    return F.array_distinct(F.concat(names(host, r"\.", "."), names(path, "/", "/")))


def common_tokens(labelled: DataFrame, support: float) -> dict[str, str]:
    """Tokens in at least this share of the rows, each with the name of its class.

    Tokens that occur in just the same rows form a class, named after the first of them: in
    a rule, one says as much as all. So the names of a deep path that many URLs share count as one
    item, not as one for every combination. Each row holds at most as many common tokens as it has tokens, which
    bounds the list at that number divided by the support.
    """
    rows = labelled.select("tokens", F.xxhash64(F.monotonically_increasing_id()).alias("row"))
    found = rows.select("row", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"), F.bit_xor("row").alias("rows"))
    common = found.where(F.col("n") >= support * labelled.count()).orderBy("token").collect()
    first: dict[tuple[int, int], str] = {}
    return {r.token: first.setdefault((r.n, r.rows), r.token) for r in common}


def in_classes(tokens: Column, classes: dict[str, str]) -> Column:
    """The classes of those tokens that have one."""
    if not classes:
        return F.array().cast("array<string>")
    of = F.create_map(*[F.lit(x) for pair in classes.items() for x in pair])
    return F.array_distinct(F.array_compact(F.transform(tokens, lambda t: F.try_element_at(of, t))))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = 0.8) -> DataFrame:
    """Association rules from ``tokens`` to a ``verdict``: ``needs``, ``verdict``, ``confidence``, ``support``.

    A rule that needs more tokens than another one with the same verdict and at least its
    confidence is left out. Support is the share of labelled rows that hold the tokens and the verdict.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("=") & ~F.exists("antecedent", lambda x: x.startswith("=")))
    rules = checkpointed(rules.select(F.array_sort("antecedent").alias("needs"), F.expr("substring(consequent[0], 2)").alias("verdict"), "confidence", "support"))
    shorter = rules.select(F.col("needs").alias("fewer"), F.col("verdict").alias("v"), F.col("confidence").alias("c"), F.explode("needs").alias("token"))
    longer = rules.select("*", F.explode("needs").alias("token"))
    # Rules that share a token are compared; a shorter one inside a longer one shares all of its own.
    covered = longer.join(shorter, "token").where("v = verdict and c >= confidence and size(fewer) < size(needs) and size(array_except(fewer, needs)) = 0")
    return rules.join(covered.select("needs", "verdict").distinct(), ["needs", "verdict"], "left_anti")


def match_rules(combinations: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict for each array of ``tokens``: that of the matching rule of highest confidence, then support, then fewest tokens."""
    index = rules.select("*", F.explode("needs").alias("token"))
    hits = combinations.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    whole = hits.groupBy("tokens", "needs", "verdict", "confidence", "support").agg(F.count("*").alias("n")).where("n = size(needs)")
    best = F.max_by("verdict", F.struct("confidence", "support", -F.size("needs"), "verdict"))
    return whole.groupBy("tokens").agg(best.alias("mined"))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """The verdict on every URL: ``id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fixed rule decides. The URLs it decides are the labels from which token
    rules are mined, and these judge the rest; where none matches, or none was found, the
    verdict is ``default``. A NULL URL or one without ``://`` has an empty host and path. Rows
    are judged on their own, so repeated rows repeat.
    """
    host, path = host_and_path(pages[url])
    split = pages.select(pages[id].alias("id"), host.alias("host"), path.alias("path"))
    judged = split.withColumn("fixed", decide(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    judged = checkpointed(judged)
    labelled = judged.where("fixed is not null").select("tokens", F.col("fixed.verdict").alias("verdict"))
    result = judged.withColumn("mined", F.lit(None).cast("string"))
    if not labelled.isEmpty():
        classes = common_tokens(labelled, SUPPORT)
        mined = checkpointed(mine_rules(labelled.withColumn("tokens", in_classes(F.col("tokens"), classes)), SUPPORT))
        judged = judged.withColumn("tokens", F.when(F.col("fixed").isNull(), F.array_sort(in_classes(F.col("tokens"), classes))))
        verdicts = match_rules(judged.where("tokens is not null").select("tokens").distinct(), mined)
        result = judged.join(verdicts, "tokens", "left")
    return result.select(F.col("id").alias(id), "host", "path", F.col("fixed.name").alias("rule"), F.coalesce("fixed.verdict", "mined", F.lit(default)).alias("verdict"))
