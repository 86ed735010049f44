"""Places of personal data against a plain search, in random and very long texts. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tallyframe.llm import private_data
from tallyframe.llm.places import running

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, found):
    digits = [int(d) for d in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_search(text):
    return [(kind, m.start(), m.end()) for kind in PLAIN for m in re.finditer(PLAIN[kind], text or "") if is_valid(kind, m[0])]


def plain_redaction(text, spans):
    done, at = "", 0
    for start, end, kind in sorted(((s.start, s.end, s.kind) for s in spans), key=lambda s: (s[0], -s[1], s[2])):
        if start >= at:
            done += text[at:start] + f"[{kind.upper()}]"
        at = max(at, end)
    return done + text[at:]


def test_running_totals_over_many_blocks(spark):
    numbers = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(9000)), lambda x: x % 7).alias("n"))
    total, largest = numbers.select(running(F.col("n"), lambda a, b: a + b), running(F.col("n"), lambda a, b: F.greatest(a, b))).first()
    assert total == [sum(i % 7 for i in range(1, k)) for k in range(1, 9001)]
    assert largest == [min(k, 6) for k in range(9000)]
    assert spark.range(1).select(running(F.array().cast("array<int>"), lambda a, b: a + b)).first()[0] == []


def test_known_spans_and_redaction_equal_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["10.0.0.", "7", "255", "256", ".", "@", "a@b.co", "x-y", " ", "-", "+", "+1 (555) 010-1999", "4111 1111 1111 1111", "4111111111111112", "é", "🎉", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += ["", None, "no numbers", texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = private_data.find_private_data(docs, keep=("doc_id", "text"))
    rows = found.withColumn("clean", private_data.redacted(F.col("text"), F.col("private_spans"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.known_spans] == plain_search(r.text)
        assert r.clean == (None if r.text is None else plain_redaction(r.text, r.private_spans))


def test_a_text_with_very_many_addresses(spark):
    text = "🎉" + " ".join(f"host 10.{i % 250}.{i // 250}.7 up" for i in range(50_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = private_data.find_private_data(docs, keep=("text",))
    row = found.withColumn("clean", private_data.redacted(F.col("text"), F.col("private_spans"))).first()
    assert [tuple(s) for s in row.known_spans] == plain_search(text)
    assert row.clean == plain_redaction(text, row.private_spans)


def test_a_table_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert private_data.find_private_data(docs).collect() == []
