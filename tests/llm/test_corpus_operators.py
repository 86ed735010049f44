"""Corpus operators against brute-force versions, exact round trips and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyframe.llm import bpe, languages, mixing, near_duplicates, order_minhash, private_data, quality, sharding, token_counts, url_rules
from tallyframe.llm.queries import URL_RULES, tokenizer_path

COLUMNS = "doc_id long, text string, lang string, source string, n_words int, tokens string"
ODD = ["", None, " \n\t ", "don't  stop", "a" * 3000, "naïve 中文 ²½ 🎉<|endoftext|>x", "'re 're ''re", "tab\tand\r\nbreaks  \n", "\x1c\x85​ x"]


def frame(spark, texts, **more):
    rows = [(i, t, more.get("lang", [None] * len(texts))[i], more.get("source", [None] * len(texts))[i], -1, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def random_texts(n, seed=3):
    rng = random.Random(seed)
    parts = [*" \n'stmdre1²é中!.", "the", " and", "ing", "'ll", "<|endoftext|>", "  "]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(n)]


def test_tokens_and_counts_equal_the_library(spark):
    texts = ODD + random_texts(500)
    docs = frame(spark, texts)
    library = Tokenizer.from_file(tokenizer_path())
    encoded = bpe.encode(docs, tokenizer_path())
    rows = bpe.decode(encoded, tokenizer_path(), into="back").select("doc_id", "tokens", "back").collect()
    counts = dict(token_counts.count_tokens(docs, tokenizer_path()).select("doc_id", "n_tokens").collect())
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.tokens), "<u4").tolist() == ids
        assert r.back == library.decode(ids, skip_special_tokens=False)
        assert counts[r.doc_id] == len(ids)


def repeated_words(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)})


def test_quality_measurements_and_policies(spark):
    texts = [*ODD, "Der " * 50, "a b c d e f g\na b c d e f g\n\nx", "## | $$ words & more words here and there again <b>", "one two three four five six seven eight nine ten eleven"]
    ledger = quality.quality_ledger(frame(spark, texts))
    rows = ledger.withColumn("base", quality.fails(quality.BASE)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated_words(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
    effects = {r.rule: (r.failing, r.alone) for r in quality.ablations(ledger, quality.BASE).collect()}
    alone = sum(r.failed & 3 == 1 for r in rows)
    assert effects["few_words"] == (sum(r.failed & 1 for r in rows), alone)


def test_fingerprints_follow_edits(spark):
    words = [f"w{i * 7919 % 997}" for i in range(300)]
    text, moved = " ".join(words), " ".join(words[150:] + words[:150])
    row = spark.createDataFrame([(text, text + " end", moved, " ".join(reversed(words)))], "a string, b string, c string, d string")
    near = row.select(*[order_minhash.likeness(order_minhash.signature(F.col("a")), order_minhash.signature(F.col(c))) for c in "abcd"]).first()
    assert near[0] == 1 and near[1] > near[2] > near[3]
    made = order_minhash.fingerprint_documents(frame(spark, [*ODD, text, text])).collect()
    assert len(made) == len(ODD) + 2
    last = {r.doc_id: r for r in made}
    assert last[len(ODD)].fingerprint == last[len(ODD) + 1].fingerprint


@pytest.mark.parametrize("n", [0, 1, 2, 5, 100])
def test_shards_are_even_and_gapless(spark, n):
    rows = sharding.shard_rows(frame(spark, ["x"] * n), 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert len(rows) == n and all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_languages_on_held_out_texts(spark):
    words = {"en": "the and with water thought house light nothing", "de": "und der nicht wasser gedanke haus licht schon", "fr": "les dans avec eau pensée maison lumière rien"}
    rng = random.Random(5)
    make = lambda lang: " ".join(rng.choices(words[lang].split(), k=30))
    langs = [lang for lang in words for _ in range(30)]
    model = languages.fit_languages(frame(spark, [make(lang) for lang in langs], lang=langs))
    texts = [make(lang) for lang in langs] + [make("en") + " " + make("de"), None, "123 !", ""]
    rows = {r.doc_id: r for r in languages.identify_languages(frame(spark, texts), model).collect()}
    assert all(rows[i].lang_pred == lang for i, lang in enumerate(langs))
    assert {s.lang for s in rows[90].lang_shares} == {"en", "de"}
    assert [rows[i].lang_pred for i in (91, 92, 93)] == ["und"] * 3


def test_texts_without_any_known_language_stay(spark):
    docs = frame(spark, ["some words", "слова", "123 !", "", None])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_url_rules(spark):
    urls = [f"https://a{i}.Example.com/{p}/x{i}?q" for i in range(40) for p in ("de", "fr")] + ["http://x.example.net/de/1", "http://example.org/en/12#a", "http://b.org", None, "no scheme", "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_rules.filter_urls(pages, URL_RULES).collect()}
    assert len(rows) == len(urls)
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("a0.example.com", "/de/x0", "com/de/", "block")
    assert rows[80].rule is None and rows[80].verdict == "block"  # mined: the token "de"
    assert [rows[i].rule for i in range(81, 86)] == ["example.org/en/1", None, None, None, "org/"]


def groups(texts):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


@pytest.mark.parametrize("early", [True, False], ids=["groups merged first", "large buckets alone"])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, early):
    if not early:
        # No group is merged before the last step, which deals its meetings into many parts.
        monkeypatch.setattr(near_duplicates, "FANS", ())
        monkeypatch.setattr(near_duplicates, "FEW", 3)
        monkeypatch.setattr(near_duplicates, "MEETING", 15)
    rng = random.Random(11)
    texts = [None, "", "short text", "Short  TEXT"]
    for _ in range(4):
        base = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(120)] = f"e{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    expected, sizes = groups(texts)
    rows = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.component_id, r.n_shingles) for r in rows) == [(i, g, sizes[i]) for i, g in enumerate(expected)]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_private_data_known_and_discovered(spark):
    # Made-up people, numbers and member codes.
    texts = [f"Write to user{i}@mail.example.com or call +1 (555) 010-{1000 + i} from 10.0.0.{i}." for i in range(20)]
    texts += [f"card 4111111111111111 account 7{i:02d}4111 card 4111111111111112 ip 300.1.1.1" for i in range(3)]
    texts += [f"server 10.1.0.{100 + i} is up" for i in range(30)] + ["server 10.1.0.999 is up", None, "", "plain"]
    rows = {r.doc_id: r for r in private_data.find_private_data(frame(spark, texts)).collect()}
    assert [s.kind for s in rows[3].known_spans] == ["email", "ip", "phone"]
    assert [(s.kind, texts[20][s.start : s.end]) for s in rows[20].known_spans] == [("card", "4111111111111111")]
    assert not rows[53].known_spans and not rows[54].private_spans and not rows[56].private_spans
    assert [(s.kind, s.start, s.end) for s in rows[53].private_spans] == [("ip", 7, 17)]
    clean = spark.createDataFrame([("tell a@b.co now", [("email", 5, 11)])], "t string, s array<struct<kind: string, start: int, end: int>>")
    assert clean.select(private_data.redacted(F.col("t"), F.col("s"))).first()[0] == "tell [EMAIL] now"


def test_private_data_in_new_forms_is_found_by_context(spark):
    # Made-up phone, card and account numbers.
    texts = [f"Please call +1 (555) 010-{1000 + i} before noon" for i in range(30)]
    luhn = lambda n: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(str(n)))) % 10 == 0
    texts += [f"paid from 4111 1111 1111 {n % 10000} to us" for n in range(4111111111111000, 4111111111111400) if luhn(n)]
    new = {"Please call 555 010 1999 before noon": ("phone", "555 010 1999"), "Please call (555) 010-1998, before noon": ("phone", "(555) 010-1998"),
           "paid from 70021984 to us": ("card", "70021984"), "paid from: DE89-3704-0044, to us": ("card", "DE89-3704-0044"),
           "Then call 555 010 1997 again": ("phone", "555 010 1997")}
    plain = ["Please wait 20 minutes", "version 2.0 of 2021", "paid 70 to us"]
    found = private_data.find_private_data(frame(spark, [*texts, *new, *plain])).where(F.col("doc_id") >= len(texts)).orderBy("doc_id").collect()
    assert [[(s.kind, t[s.start : s.end]) for s in r.private_spans] for r, t in zip(found, new)] == [[x] for x in new.values()]
    assert not any(r.known_spans for r in found) and not any(r.private_spans for r in found[len(new) :])


def test_private_data_spreads_to_patterns_without_seeds(spark):
    # Made-up numbers: seeds and others in one context, the others and a new one in a second context.
    rows = [(f"seed {i}", "call _ now", "phone") for i in range(400)] + [(f"other {i}", p, None) for i in range(40) for p in ("call _ now", "member _ left")]
    rows += [("new", "member _ left", None), ("2021", "in _ we", None)]
    patterns = private_data.confident_patterns(spark.createDataFrame(rows, "token string, pattern string, seed string"))
    assert sorted(map(tuple, patterns.select("pattern", "kind").collect())) == [("call _ now", "phone"), ("member _ left", "phone")]


def test_source_mix_meets_targets(spark):
    rng = random.Random(2)
    texts = ["w " * rng.randint(1, 60) for _ in range(400)] + [None, ""]
    sources = [rng.choice(["a", "a", "a", "b", None]) for _ in texts]
    docs = frame(spark, texts, source=sources)
    rows = mixing.mix_sources(docs).select("doc_id", "source", "size", "target", "copies").collect()
    assert len(rows) == len(texts) and all(0 <= r.copies <= 3 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) < 1


def test_budget_is_met_exactly_where_it_can_be():
    assert (mixing.fit_budget(np.array([7, 5]), np.array([3, 2]), 19) * [7, 5]).sum() == 19
    assert (mixing.fit_budget(np.array([10]), np.array([5]), 34) * 10).sum() == 30
