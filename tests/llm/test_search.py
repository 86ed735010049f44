"""Ranked search against scores of all documents. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tallyframe.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(held, known, item, k):
    """Scores every document: ``held`` has the term counts of each, ``known`` the documents that hold a term."""
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    scores = []
    for i, c in held:
        score = 0
        for term in terms(item):
            if c[term]:
                df = known[term]
                m = 25 + 75 * c.total() * n_docs // total
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        if score > 0 and i is not None:
            scores.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]


ODD = ["", None, " .\n", "Äpfel äpfel ÄPFEL", "a_b a-b`c{d}", "x\x00y 中文 中文!", "long " * 20000 + "tail", "same words here", "same words here", "same words here"]


@pytest.mark.parametrize("parts", [1, 4])
def test_results_equal_those_of_scoring_everything(spark, parts):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    texts = ODD + [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randint(1, 60))) for _ in range(1500)]
    docs = [*enumerate(texts), (None, "w1 w2 w3"), (3, "w5 w6")]
    items = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(30)] + [None, "", "w1 w1 w1 w50", "same WORDS, here?", "äpfel 中文", "unheard"]
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, score string, n int").repartition(parts)
    asked = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id int, text string")
    found = {}
    for r in search.search(table, asked).orderBy("item_id", "rank", "doc_id").collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    held = [(i, Counter(terms(t))) for i, t in docs]
    known = Counter(t for _, c in held for t in c)
    for i, item in enumerate(items):
        assert found.get(i, []) == brute_force(held, known, item, 10), item


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "a")], "item_id string, text string")
    none = search.search(docs, asked.where("false"))
    assert none.columns == ["item_id", "rank", "doc_id", "score"] and none.collect() == []
    assert search.search(docs.where("false"), asked).collect() == []
    assert [r.item_id for r in search.search(docs, asked).collect()] == ["q"]
