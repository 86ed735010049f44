"""Corpus operators on very large counts, deep URLs, text without blanks and clashing columns. All inputs are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import mixing, order_minhash, url_rules
from tallyframe.llm.queries import URL_RULES


def test_budget_of_a_very_large_source():
    lengths, counts = np.array([1000, 3000]), np.array([10**9, 10**9])
    budget = 2 * 10**12 + 7000
    taken = mixing.fit_budget(lengths, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all() and int((lengths * taken).sum()) == budget


def test_one_inserted_character_in_text_without_blanks(spark):
    rng = random.Random(2)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000))
    row = spark.createDataFrame([(text, "新" + text, text[:1000] + "新" + text[1000:], text[::-1])], "a string, b string, c string, d string")
    near = row.select(*[order_minhash.likeness(order_minhash.signature(F.col("a")), order_minhash.signature(F.col(c))) for c in "abcd"]).first()
    assert near[0] == 1 and near[1] > 0.8 and near[2] > 0.8 and near[3] == 0


def test_deep_paths_that_many_urls_share(spark):
    deep = "/".join(f"p{i}" for i in range(20))
    urls = [f"http://a{i}.com/{'de' if i % 2 else 'fr'}/{deep if i % 2 else 'x'}/{i}" for i in range(100)] + ["http://b.net/p7/1", "http://b.net/x/1", "http://b.net/y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_rules.filter_urls(pages, URL_RULES).collect()}
    assert [rows[i].verdict for i in range(100, 103)] == ["block", "allow", "allow"]
    assert [rows[i].rule for i in range(100)] == ["com/fr/", "com/de/"] * 50


def test_language_stage_leaves_all_columns_alone(spark):
    rows = [(i, t, "en", i + 0.25, "mine") for i, t in enumerate(["the house and the water", "and then the light was with them", "123", None] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [r for r in rows if r[1] and r[1] != "123"]


def test_only_the_text_is_sent_to_python(spark):
    # Arrow has no form for this kind of interval, so a row that left Spark whole would fail.
    docs = spark.range(3).selectExpr("id", "if(id = 1, '12', concat('text ', id)) as text", "'en' as lang", "make_interval(0, 1) as kept_for")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    assert {tuple(r) for r in kept.selectExpr("id", "text", "string(kept_for)").collect()} == {(0, "text 0", "1 months"), (2, "text 2", "1 months")}
