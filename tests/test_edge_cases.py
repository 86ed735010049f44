"""Small hand-built inputs with expected values worked out by hand.

They cover ties, repeated rows, unknown ids, NULLs and exact rounding.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyframe.plans import allocation, ledger, sales, subscriptions
from tallyframe.sources.schemas import CUSTOMER_NODES, CUSTOMER_TRANSACTIONS, PLANS, REGIONS, SUBSCRIPTIONS, WEEKLY_SALES

D = dt.date.fromisoformat
TS = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

PLAN_ROWS = [
    (0, "trial", Decimal("0.00")),
    (1, "basic monthly", Decimal("9.90")),
    (2, "pro monthly", Decimal("19.90")),
    (3, "pro annual", Decimal("199.00")),
    (4, "churn", None),
]
EVENTS = {
    1: [(0, "2020-01-01"), (4, "2020-01-08")],
    2: [(0, "2020-01-01"), (1, "2020-01-08"), (3, "2020-01-31")],
    3: [(0, "2020-01-01"), (3, "2020-02-01")],
    4: [(0, "2020-01-01"), (2, "2020-01-08"), (1, "2020-06-01"), (3, "2021-01-01")],
    5: [(0, "2020-12-31")],
    6: [(0, "2021-01-01"), (2, "2021-01-08")],
}


def _subs(spark, extra=()):
    rows = [(c, p, D(d), TS) for c, evs in EVENTS.items() for p, d in evs]
    rows += [(c, p, D(d) if d else None, TS) for c, p, d in extra]
    return spark.createDataFrame(rows, SUBSCRIPTIONS)


@pytest.fixture
def plans(spark):
    return spark.createDataFrame(PLAN_ROWS, PLANS)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def _as_dict(df, key=0):
    return {r[key]: tuple(r)[key + 1 :] for r in df.collect()}


def test_subscription_reports(spark, plans):
    subs = _subs(spark)
    assert subscriptions.customer_journey(subs, plans).count() == 14
    assert _one(subscriptions.customer_count(subs)) == (6,)
    assert _as_dict(subscriptions.monthly_trial_starts(subs)) == {
        "2020-01-01": (4,), "2020-12-01": (1,), "2021-01-01": (1,)
    }
    assert _as_dict(subscriptions.plan_events_after(subs, plans)) == {
        "trial": (1,), "pro monthly": (1,), "pro annual": (1,)
    }
    assert _one(subscriptions.churn_rate(subs)) == (6, 16.7)
    assert _one(subscriptions.churn_after_trial(subs, plans)) == (1, 17.0)
    assert _as_dict(subscriptions.plan_after_trial(subs, plans)) == {
        "pro monthly": (2, 33.3), "basic monthly": (1, 16.7), "pro annual": (1, 16.7), "churn": (1, 16.7)
    }
    assert _as_dict(subscriptions.plan_mix_at(subs, plans)) == {
        "pro annual": (2, 40.0), "trial": (1, 20.0), "basic monthly": (1, 20.0), "churn": (1, 20.0)
    }
    assert _one(subscriptions.annual_plan_events(subs, plans)) == (2,)
    assert _one(subscriptions.monthly_to_annual(subs)) == (1,)
    assert _one(subscriptions.avg_days_between(subs)) == (142.0,)
    assert _as_dict(subscriptions.days_between_bins(subs)) == {"0-30": (1,), "31-60": (1,), None: (1,)}
    assert [tuple(r) for r in subscriptions.downgrades(subs).collect()] == [(4, D("2020-01-08"), D("2020-06-01"))]


def test_unknown_plan_changes_each_denominator_differently(spark, plans):
    subs = _subs(spark, [(7, 9, "2020-03-01")])
    assert _one(subscriptions.churn_after_trial(subs, plans)) == (1, 14.0)
    assert _as_dict(subscriptions.plan_after_trial(subs, plans))["churn"] == (1, 16.7)
    assert _as_dict(subscriptions.plan_mix_at(subs, plans))["pro annual"] == (2, 33.3)


def test_repeated_annual_event_multiplies_pairs(spark, plans):
    subs = _subs(spark, [(3, 3, "2020-03-01")])
    assert _one(subscriptions.annual_plan_events(subs, plans)) == (3,)
    assert _one(subscriptions.avg_days_between(subs)) == (122.0,)
    assert _as_dict(subscriptions.days_between_bins(subs))["31-60"] == (2,)


def test_same_day_tie_breaks_on_plan_id(spark, plans):
    subs = _subs(spark, [(5, 1, "2020-12-31")])
    assert _as_dict(subscriptions.plan_after_trial(subs, plans))["basic monthly"] == (2, 33.3)
    assert _as_dict(subscriptions.plan_mix_at(subs, plans))["basic monthly"] == (2, 40.0)


def test_customer_lifetime_days(spark, plans):
    extra = [
        # Same-day first events, churn, then a return that does not extend the lifetime.
        (7, 2, "2020-03-01"), (7, 1, "2020-03-01"), (7, 4, "2020-03-11"), (7, 1, "2020-04-01"),
        (8, 4, "2020-05-05"),  # churn as the only event
        (9, 9, "2020-06-01"),  # unknown plan id
        (10, None, "2019-01-01"), (10, 1, None), (10, 1, "2020-07-01"),  # unusable rows are skipped
        (1, 0, "2020-01-01"),  # repeated row
    ]
    got = _as_dict(subscriptions.customer_lifetime_days(_subs(spark, extra), plans))
    # The log ends 2021-01-08; customers 2-4 never churn and live 373 days.
    assert got == {
        0: ("trial", 6, 1, 190.2),  # (7 + 3 * 373 + 8 + 7) / 6
        1: ("basic monthly", 2, 1, 100.5),  # (10 + 191) / 2
        4: ("churn", 1, 1, 0.0),
        9: (None, 1, 0, 221.0),
    }


def test_empty_inputs_give_one_row_for_global_aggregates(spark, plans):
    empty = spark.createDataFrame([], SUBSCRIPTIONS)
    assert _one(subscriptions.customer_count(empty)) == (0,)
    assert _one(subscriptions.churn_rate(empty)) == (0, None)
    assert _one(subscriptions.avg_days_between(empty)) == (None,)
    assert subscriptions.monthly_trial_starts(empty).count() == 0


NODE_ROWS = [
    (1, 0, 1, "2020-01-01", "2020-01-11"),
    (1, 0, 2, "2020-01-12", "2020-01-14"),
    (1, 0, 1, "2020-01-15", "2020-01-20"),
    (1, 0, 3, "2020-01-21", "9999-12-31"),
    (2, 0, 1, "2020-01-01", "2020-01-08"),
    (2, 0, 2, "2020-01-09", "2020-01-29"),
    (3, 1, 1, "2020-01-01", "2020-01-04"),
    (3, 1, 2, "2020-01-05", None),
]


def test_allocation_reports(spark):
    nodes = spark.createDataFrame(
        [(c, r, n, D(s), D(e) if e else None) for c, r, n, s, e in NODE_ROWS], CUSTOMER_NODES
    )
    regions = spark.createDataFrame([(0, "AFRICA"), (1, "AMERICA")], REGIONS)
    assert _one(allocation.unique_nodes(nodes)) == (3,)
    assert _as_dict(allocation.nodes_per_region(nodes, regions)) == {"AFRICA": (3,), "AMERICA": (2,)}
    assert _as_dict(allocation.customers_per_region(nodes, regions)) == {"AFRICA": (2,), "AMERICA": (1,)}
    assert _one(allocation.avg_days_in_node(nodes)) == (9.0,)
    got = {(r.region_name, r.metric): r.value for r in allocation.node_days_percentiles(nodes, regions).collect()}
    assert got == {
        ("AFRICA", "Median"): 7,
        ("AFRICA", "80th Percentile"): 15,
        ("AFRICA", "95th Percentile"): 20,
        ("AMERICA", "Median"): 3,
    }


LEDGER_ROWS = [
    (1, "01-05", "deposit", 60),
    (1, "01-05", "deposit", 60),
    (1, "01-20", "purchase", 20),
    (1, "02-10", "deposit", 5),
    (1, "04-01", "deposit", 95),
    (2, "01-03", "withdrawal", 100),
    (2, "02-03", "deposit", 150),
    (3, "01-02", "deposit", 10),
    (3, "01-03", "deposit", 10),
    (3, "01-04", "purchase", 10),
    (3, "01-05", "withdrawal", 10),
    (3, "02-01", "deposit", 40),
]


@pytest.fixture
def txns(spark):
    rows = [(c, D(f"2020-{d}"), t, a, TS) for c, d, t, a in LEDGER_ROWS]
    return spark.createDataFrame(rows, CUSTOMER_TRANSACTIONS)


def test_ledger_reports(txns):
    assert _as_dict(ledger.txn_type_totals(txns)) == {
        "deposit": (430, 8), "purchase": (30, 2), "withdrawal": (110, 2)
    }
    assert _one(ledger.avg_deposits(txns)) == (75.0, 3.0)
    assert _as_dict(ledger.monthly_active_depositors(txns)) == {"2020-01-01": (1,)}
    balances = {(r[0], r[1]): r[2] for r in ledger.monthly_closing_balances(txns).collect()}
    assert balances == {
        (1, D("2020-01-31")): 100, (1, D("2020-02-29")): 105, (1, D("2020-04-30")): 200,
        (2, D("2020-01-31")): -100, (2, D("2020-02-29")): 50,
        (3, D("2020-01-31")): 0, (3, D("2020-02-29")): 40,
    }
    # 100 -> 105 is exactly 5% (not more); -100 -> 50 starts negative; 0 -> 40 is dropped.
    assert _one(ledger.balance_growth_share(ledger.monthly_closing_balances(txns))) == (0.3333,)


def test_ledger_dirty_types(spark):
    # Made-up rows: letter-case and spacing variants of the type, a NULL type and a NULL amount.
    rows = [
        (9, D("2020-03-01"), "Deposit", 10, TS),
        (9, D("2020-03-02"), "DEPOSIT", 10, TS),
        (9, D("2020-03-03"), " deposit", 7, TS),
        (9, D("2020-03-04"), None, 1, TS),
        (9, D("2020-03-05"), "deposit", None, TS),
        (9, None, "deposit", 100, TS),
    ]
    t = spark.createDataFrame(rows, CUSTOMER_TRANSACTIONS)
    assert [tuple(r) for r in ledger.monthly_closing_balances(t).collect()] == [(9, D("2020-03-31"), 12)]
    summary = _one(ledger.customer_ledger_summary(t))
    assert summary == (9, 6, D("2020-03-01"), D("2020-03-05"), 1, 120, 8, 112)
    assert _as_dict(ledger.monthly_active_depositors(t)) == {"2020-03-01": (1,)}
    totals = _as_dict(ledger.txn_type_totals(t))
    assert totals["deposit"] == (120, 4) and totals[" deposit"] == (7, 1) and totals[None] == (1, 1)


SALES_ROWS = [
    ("31/8/20", "Retail", "C1", 200, 201),
    ("31/08/2020", "Shopify", "F3", 0, 99),
    ("1/1/2018", "Retail", "null", 4, 10),
    ("2/1/95", "Retail", None, None, 30),
    ("31/2/2020", "Retail", "F2", 1, 60),
]


@pytest.fixture
def clean(spark):
    rows = [(w, "ASIA", p, s, "New", t, v) for w, p, s, t, v in SALES_ROWS]
    return sales.clean_weekly_sales(spark.createDataFrame(rows, WEEKLY_SALES))


def test_clean_weekly_sales(clean):
    got = [tuple(r) for r in clean.select("week_date", "week_number", "age_band", "demographic", "avg_transaction").collect()]
    assert got == [
        (D("2020-08-31"), 35, "Young Adults", "Couples", 1.01),
        (D("2020-08-31"), 35, "Retirees", "Families", None),
        (D("2018-01-01"), 0, "unknown", "unknown", 2.5),
        (D("1995-01-02"), 1, "unknown", "unknown", None),
        (None, None, "Middle Aged", "Families", 60.0),
    ]
    assert clean.columns == list(sales.CLEAN_COLUMNS)


def test_sales_reports(clean):
    assert set(r[0] for r in sales.week_day_names(clean).collect()) == {"Monday", None}
    assert [tuple(r) for r in sales.rows_by_year(clean).collect()] == [(None, 1), (1995, 0), (2018, 1), (2020, 2)]
    assert [tuple(r)[1:] for r in sales.sales_by_region_month(clean).collect()] == [(None, 60), (1, 40), (8, 300)]
    assert _as_dict(sales.rows_by_platform(clean)) == {"Retail": (4,), "Shopify": (1,)}
    share = {(r[0], r[1]): (r[2], r[3]) for r in sales.platform_monthly_share(clean).collect()}
    assert share == {(2020, 8): (67.0, 33.0), (2018, 1): (100.0, None), (1995, 1): (100.0, None), (None, None): (100.0, None)}
    demo = _as_dict(sales.demographic_yearly_share(clean))
    assert demo == {2020: (67.0, 33.0, None), 1995: (None, None, 100.0), 2018: (None, None, 100.0), None: (None, 100.0, None)}
    assert [tuple(r) for r in sales.retail_contribution_by_band(clean).collect()] == [
        ("Young Adults", "Couples", 201, 66.78),
        ("Middle Aged", "Families", 60, 19.93),
        ("unknown", "unknown", 40, 13.29),
    ]
    sizes = {(r[0], r[1]): r[2] for r in sales.transaction_size_by_year_platform(clean).collect()}
    assert sizes == {(None, "Retail"): 60.0, (1995, "Retail"): None, (2018, "Retail"): 3.0, (2020, "Retail"): 1.0, (2020, "Shopify"): None}
    years = [r[0] for r in sales.transaction_size_by_year_platform(clean).collect()]
    assert years == sorted(years, key=lambda y: (y is not None, y))
