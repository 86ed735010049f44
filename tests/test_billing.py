"""Billing, revenue, retention, balances over time and churn risk on small inputs worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tallyframe.plans import billing, journeys, ledger, sales
from tallyframe.sources.schemas import CUSTOMER_TRANSACTIONS, PLANS, SUBSCRIPTIONS, WEEKLY_SALES

D = dt.date.fromisoformat
TS = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def plans(spark):
    prices = [(0, "trial", "0.00"), (1, "basic monthly", "9.90"), (2, "pro monthly", "19.90"), (3, "pro annual", "199.00"), (4, "churn", None)]
    return spark.createDataFrame([(i, n, p and Decimal(p)) for i, n, p in prices], PLANS)


def log(spark, events):
    rows = [(c, p, d and D(d), TS) for c, p, d in events]
    return spark.createDataFrame(rows + rows[:2], SUBSCRIPTIONS)


def test_payments_keep_the_start_day_after_short_months(spark, plans):
    events = [
        (1, 0, "2020-01-24"), (1, 1, "2020-01-31"), (1, 4, "2020-05-31"),  # charged until the day before churn
        (2, 3, "2020-02-29"),  # a leap day: next year on the 28th
        (3, 1, "2020-03-01"), (3, 2, "2020-03-01"), (3, 9, "2020-04-02"),  # the first plan ends on its start day
        (4, None, "2020-01-01"), (4, 2, None), (5, 0, "2021-02-28"),
    ]
    rows = billing.customer_payments(log(spark, events), plans).orderBy("customer_id", "payment_date").collect()
    assert [(r.customer_id, str(r.payment_date), r.payment_number, r.plan_id, str(r.amount)) for r in rows] == [
        (1, "2020-01-31", 1, 1, "9.90"), (1, "2020-02-29", 2, 1, "9.90"), (1, "2020-03-31", 3, 1, "9.90"), (1, "2020-04-30", 4, 1, "9.90"),
        (2, "2020-02-29", 1, 3, "199.00"), (2, "2021-02-28", 2, 3, "199.00"),
        (3, "2020-03-01", 1, 2, "19.90"), (3, "2020-04-01", 2, 2, "19.90"),
    ]


REVENUE = [
    (1, 1, "2020-01-31"), (1, 2, "2020-02-10"), (1, 4, "2020-03-01"), (1, 1, "2020-04-30"),  # up, away, back
    (2, 3, "2020-02-01"), (2, 1, "2020-04-05"),  # from 16.58 a month to 9.90
    (3, 0, "2020-01-05"), (3, 1, "2020-02-03"), (3, 4, "2020-02-20"), (3, 2, "2020-03-31"),  # paid only within February
]


def test_revenue_and_its_movements(spark, plans):
    subs = log(spark, REVENUE)
    held = {(str(r.month_end)[:7], r.plan_name): (r.customer_count, str(r.monthly_revenue)) for r in billing.plan_revenue_by_month(subs, plans).collect()}
    assert held == {
        ("2020-01", "basic monthly"): (1, "9.90"), ("2020-01", "trial"): (1, "0.00"),
        ("2020-02", "pro monthly"): (1, "19.90"), ("2020-02", "pro annual"): (1, "16.58"),
        ("2020-03", "pro monthly"): (1, "19.90"), ("2020-03", "pro annual"): (1, "16.58"),
        ("2020-04", "pro monthly"): (1, "19.90"), ("2020-04", "basic monthly"): (2, "19.80"),
    }
    moved = {(str(r.month_end)[:7], r.movement): (r.customers, str(r.revenue_change)) for r in billing.revenue_movements_by_month(subs, plans).collect()}
    assert moved == {
        ("2020-01", "new"): (1, "9.90"), ("2020-02", "expansion"): (1, "10.00"), ("2020-02", "new"): (1, "16.58"),
        ("2020-03", "lost"): (1, "-19.90"), ("2020-03", "new"): (1, "19.90"),
        ("2020-04", "returning"): (1, "9.90"), ("2020-04", "contraction"): (1, "-6.68"),
    }


def test_retention_counts_returns(spark):
    rows = billing.subscriber_retention_by_cohort(log(spark, REVENUE)).collect()
    assert sorted((r.cohort_month, r.months_since, r.cohort_customers, r.paying_customers, r.retention_percentage) for r in rows) == [
        ("2020-01-01", 0, 1, 1, 100.0), ("2020-01-01", 1, 1, 1, 100.0), ("2020-01-01", 2, 1, 0, 0.0), ("2020-01-01", 3, 1, 1, 100.0),
        ("2020-02-01", 0, 2, 1, 50.0), ("2020-02-01", 1, 2, 2, 100.0), ("2020-02-01", 2, 2, 2, 100.0),
    ]


def ledger_rows(spark, rows):
    at = lambda day: dt.datetime.combine(D(day), dt.time(12), dt.timezone.utc)
    return spark.createDataFrame([(c, d and D(d), t, a, at(r)) for c, d, t, a, r in rows], CUSTOMER_TRANSACTIONS)


def test_average_balances_over_all_days(spark):
    txns = ledger_rows(spark, [
        (1, "2020-01-22", "deposit", 310, "2020-01-22"), (1, "2020-03-31", "purchase", 320, "2020-03-31"),
        (2, "2020-02-01", "withdrawal", 29, "2020-02-01"), (2, "2020-02-29", "Deposit", 30, "2020-02-29"), (2, None, "deposit", 5, "2020-01-01"),
    ])
    rows = ledger.monthly_average_balances(txns).collect()
    assert sorted((r.customer_id, str(r.end_of_month), r.average_balance, r.lowest_balance, r.highest_balance) for r in rows) == [
        (1, "2020-01-31", 100.0, 0, 310), (1, "2020-02-29", 310.0, 310, 310), (1, "2020-03-31", 299.68, -10, 310),
        (2, "2020-02-29", -27.97, -29, 1), (2, "2020-03-31", 1.0, 1, 1),
    ]


def test_balances_as_known_on_past_days(spark):
    txns = ledger_rows(spark, [
        (1, "2020-01-10", "deposit", 100, "2020-01-10"), (1, "2020-02-05", "purchase", 30, "2020-02-05"),
        (1, "2020-01-20", "deposit", 7, "2020-02-10"),  # late: revises January and February
        (1, "2020-02-06", "deposit", 0, "2020-02-11"),  # changes nothing
        (1, "2020-01-21", "purchase", 7, "2020-02-12"),  # back to the first balance
        (1, "2020-03-01", "deposit", 1, "2020-02-28"),  # recorded ahead of its day
    ])
    rows = ledger.closing_balance_history(txns).collect()
    assert sorted((str(r.end_of_month)[:7], str(r.known_from), str(r.known_to), r.closing_balance) for r in rows) == [
        ("2020-01", "2020-01-10", "2020-02-10", 100), ("2020-01", "2020-02-10", "2020-02-12", 107), ("2020-01", "2020-02-12", "None", 100),
        ("2020-02", "2020-02-05", "2020-02-10", 70), ("2020-02", "2020-02-10", "2020-02-12", 77), ("2020-02", "2020-02-12", "None", 70),
        ("2020-03", "2020-02-28", "None", 71),
    ]


def test_change_impact_adds_up(spark):
    slices = [("8/6/20", "North", "Retail", "C1", "New", 1, 200), ("15/6/20", "North", "Retail", "F3", "New", 1, 150), ("15/6/20", "South", "Retail", None, "Guest", 1, None), ("1/1/20", "North", "Retail", "C1", "New", 1, 9)]
    rows = sales.sales_change_impact(sales.clean_weekly_sales(spark.createDataFrame(slices, WEEKLY_SALES))).collect()
    found = {(r.dimension, r.value): tuple(r)[3:] for r in rows}
    assert {r.calendar_year for r in rows} == {2020} and len(found) == len(rows) == 12
    assert found["total", "all"] == (200, 150, -50, -25.0) == found["platform", "Retail"]
    assert found["region", "South"] == (0, 0, 0, None) and found["age_band", "Retirees"] == (0, 150, 150, None)


def test_journeys_need_not_be_consecutive(spark):
    rows = journeys.frequent_plan_journeys(log(spark, [(1, 0, "2020-01-01"), (1, 1, "2020-01-08"), (1, 1, "2020-02-08"), (2, 0, "2020-01-01"), (2, 4, "2020-01-02"), (3, 2, "2020-01-01")]), 34).collect()
    assert rows == []
    rows = journeys.frequent_plan_journeys(log(spark, [(1, 0, "2020-01-01"), (1, 1, "2020-01-08"), (1, 1, "2020-02-08"), (2, 0, "2020-01-01"), (2, 4, "2020-01-02"), (2, 1, "2020-01-03"), (3, 2, "2020-01-01")]), 34)
    assert [tuple(r) for r in rows.collect()] == [("0>1", 2, 66.7)]


def test_churn_risk_learns_when_customers_leave(spark):
    """Most customers leave in their fourth month on the basic plan; the annual plan is never left within the year."""
    rng = random.Random(8)
    events = []
    for c in range(3000):
        start = D("2020-01-01") + dt.timedelta(days=rng.randint(0, 500))
        plan = rng.choice([1, 3])
        events.append((c, plan, str(start)))
        if plan == 1 and rng.random() < 0.7:
            events.append((c, 4, str(start + dt.timedelta(days=rng.randint(100, 119)))))
    as_of = D("2021-03-31")
    scores = {r.customer_id: r for r in journeys.churn_risk_scores(log(spark, events), as_of).collect()}
    earlier = [e for e in events if D(e[2]) <= as_of]
    assert {r.customer_id: r for r in journeys.churn_risk_scores(log(spark, earlier), as_of).collect()} == scores
    leaves = {c: D(d) for c, p, d in events if p == 4}
    assert set(scores) == {c for c, p, d in earlier if p != 4 and leaves.get(c, D("2099-01-01")) > as_of}
    left = [s.churn_probability for c, s in scores.items() if as_of < leaves.get(c, as_of) <= as_of + dt.timedelta(days=90)]
    stayed = [s.churn_probability for c, s in scores.items() if not as_of < leaves.get(c, as_of) <= as_of + dt.timedelta(days=90)]
    assert all(0 <= p <= 1 for p in left + stayed)
    assert sum((a > b) + (a == b) / 2 for a in left for b in stayed) / (len(left) * len(stayed)) > 0.9
    assert abs(sum(left + stayed) / len(scores) - len(left) / len(scores)) < 0.03


def test_empty_tables(spark, plans):
    none, txns = log(spark, [(1, 1, None)]).where("false"), ledger_rows(spark, [(1, None, "deposit", 1, "2020-01-01")])
    for subs in (none, log(spark, [(1, 1, None)])):
        made = [billing.customer_payments(subs, plans), billing.plan_revenue_by_month(subs, plans), billing.revenue_movements_by_month(subs, plans)]
        made += [billing.subscriber_retention_by_cohort(subs), journeys.frequent_plan_journeys(subs), journeys.churn_risk_scores(subs, D("2021-01-01"))]
        assert all(df.collect() == [] for df in made)
    assert ledger.monthly_average_balances(txns).collect() == ledger.closing_balance_history(txns).collect() == []
