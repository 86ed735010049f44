"""Operators against brute-force versions on small random inputs built by the test."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.calendar import parse_day_month_year, sunday_week
from tallyframe.functions.exact import exact_ratio
from tallyframe.operators.pairs import ordered_pairs, pair_gap_histogram, pair_gap_totals
from tallyframe.operators.percentiles import approx_percentiles, rank_percentiles


def _half_away(fr: Fraction, digits: int) -> float:
    scaled = fr * 10**digits
    sign = -1 if scaled < 0 else 1
    q = (2 * abs(scaled.numerator) + scaled.denominator) // (2 * scaled.denominator)
    return sign * q / 10**digits


def test_exact_ratio_matches_fractions(spark):
    rng = random.Random(7)
    cases = [(23, 80, 1, 100), (201, 200, 2, 1), (-1, 8, 2, 1), (1, -8, 2, 1), (5, 0, 1, 1), (0, 7, 2, 100)]
    cases += [(rng.randint(-10**12, 10**12), rng.randint(1, 10**9) * rng.choice([1, -1]), rng.randint(0, 4), rng.choice([1, 100])) for _ in range(300)]
    df = spark.createDataFrame(cases, "n bigint, d bigint, k int, s int")
    got = []
    for k in range(5):
        for s in (1, 100):
            part = df.where((F.col("k") == k) & (F.col("s") == s)).select("n", "d", "k", "s", exact_ratio("n", "d", k, s).alias("r"))
            got += [tuple(r) for r in part.collect()]
    assert len(got) == len(cases)
    for n, d, k, s, r in got:
        expected = None if d == 0 else _half_away(Fraction(n * s, d), k)
        assert r == expected, (n, d, k, s, r, expected)
    # Doubles would give 28.7 here; the exact half rounds up.
    assert spark.range(1).select(exact_ratio(F.lit(23), F.lit(80), 1, 100)).first()[0] == 28.8


def test_sunday_week_and_day_month_year_parsing(spark):
    days = [dt.date(1995, 1, 1) + dt.timedelta(days=i) for i in range(0, 12000, 7)] + [dt.date(2020, 8, 31), dt.date(2018, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", sunday_week("d").alias("w"))
    for d, w in df.collect():
        assert w == int(d.strftime("%U")), d
    # Made-up date texts, some broken on purpose.
    texts = {
        "31/8/20": dt.date(2020, 8, 31),
        "31/08/2020": dt.date(2020, 8, 31),
        "1/1/70": dt.date(1970, 1, 1),
        "1/1/69": dt.date(2069, 1, 1),
        "2/1/95": dt.date(1995, 1, 2),
        "31/2/2020": None,
        "2020-08-31": None,
        "": None,
        "week 14": None,
        " 31/8/20": None,
        "31/8/020": None,
        None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_day_month_year("t").alias("d"))
    assert {t: d for t, d in df.collect()} == texts


def _events(rng, n_keys=12, n_rows=150):
    rows = []
    for _ in range(n_rows):
        k = rng.randint(1, n_keys)
        day = None if rng.random() < 0.05 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 500))
        rows.append((k, rng.choice([0, 1, 2, 3, 3, None]), day))
    return rows


def _label(gap, width=30, bins=12):
    if gap is None or gap > width * bins:
        return None
    if gap <= width:
        return f"0-{width}"
    k = -(-gap // width)
    return f"{(k - 1) * width + 1}-{k * width}"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pair_statistics_match_listed_pairs(spark, seed):
    rng = random.Random(seed)
    rows = _events(rng)
    df = spark.createDataFrame(rows, "k bigint, p int, d date")
    froms = [(k, d) for k, p, d in rows if p == 0]
    tos = [(k, d) for k, p, d in rows if p == 3]
    pairs = [(a, b) for ka, a in froms for kb, b in tos if ka == kb]
    gaps = [None if a is None or b is None else (b - a).days for a, b in pairs]

    totals = pair_gap_totals(df, "k", "d", F.col("p") == 0, F.col("p") == 3).first()
    dated = [g for g in gaps if g is not None]
    assert (int(totals.pairs), int(totals.gap_sum)) == (len(dated), sum(dated))

    hist = {r.bin: r.pairs for r in pair_gap_histogram(df, "k", "d", F.col("p") == 0, F.col("p") == 3, 30, 12).collect()}
    expected = {}
    for g in gaps:
        expected[_label(g)] = expected.get(_label(g), 0) + 1
    assert hist == expected

    listed = sorted(
        (ka, a, b) for ka, a in froms for kb, b in tos if ka == kb and a is not None and b is not None and a < b
    )
    got = sorted(tuple(r) for r in ordered_pairs(df, "k", "d", F.col("p") == 0, F.col("p") == 3).collect())
    assert got == listed


@pytest.mark.parametrize("seed", [6, 7])
def test_rank_percentiles_match_sorted_lists(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice("abcde"), rng.randint(-5, 40)) for _ in range(rng.randint(1, 200))]
    rows += [("f", 1), ("g", 1), ("g", 2), ("h", 3), ("h", 1), ("h", 2), ("i", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    expected = {}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        seen = set()
        for p, label in ((Fraction(1, 2), "Median"), (Fraction(4, 5), "80th Percentile"), (Fraction(19, 20), "95th Percentile")):
            r = int((2 * n * p.numerator + p.denominator) // (2 * p.denominator))
            if r in seen:
                continue
            seen.add(r)
            expected[(g, label)] = vals[r - 1]
    got = {(r.g, r.metric): r.value for r in rank_percentiles(df, ["g"], "v").collect()}
    assert got == expected

    approx = approx_percentiles(df, ["g"], "v").collect()
    for r in approx:
        vals = groups[r.g]
        p = {"Median": 0.5, "80th Percentile": 0.8, "95th Percentile": 0.95}[r.metric]
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        # Below 100 values no rank can lie within 0.01 n of p n, so allow one rank there.
        assert ranks and min(abs(k - p * len(vals)) for k in ranks) <= max(0.01 * len(vals), 1)


@pytest.mark.parametrize("scale", [1, 10**12])
def test_rank_percentiles_on_large_groups_and_wide_ranges(spark, scale):
    rng = random.Random(scale)
    rows = [("big", rng.randint(-3000, 3000)) for _ in range(20_000)]
    rows += [("ties", 7) for _ in range(5_000)] + [("ties", 8) for _ in range(5_001)]
    rows += [("tiny", 1), ("tiny", 2)] + [(None, rng.randint(0, 50)) for _ in range(300)]
    rows = [(g, v * scale) for g, v in rows] + [("one far out", v) for v in [*range(1000), 4 * 10**18]]
    df = spark.createDataFrame(rows, "g string, v bigint")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    expected = {}
    for g, vals in groups.items():
        vals.sort()
        n, seen = len(vals), set()
        for p, label in ((Fraction(1, 2), "Median"), (Fraction(4, 5), "80th Percentile"), (Fraction(19, 20), "95th Percentile")):
            r = int((2 * n * p.numerator + p.denominator) // (2 * p.denominator))
            if r not in seen:
                seen.add(r)
                expected[(g, label)] = vals[r - 1]
    got = {(r.g, r.metric): r.value for r in rank_percentiles(df, ["g"], "v").collect()}
    assert got == expected
