"""Physical plans: no Python UDF, no cartesian product, filters and columns reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from tallyframe.plans import allocation, ledger, sales, subscriptions

from .conftest import data_dir

MODULES = (subscriptions, allocation, ledger, sales)
RUNNERS = {name: getattr(m, name) for m in MODULES for name in dir(m) if name.startswith("run_")}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = _plan(RUNNERS[name](spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_year_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(subscriptions.run_annual_plan_events_2020(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(start_date,2020-01-01)" in plan and "LessThan(start_date,2021-01-01)" in plan
    assert "ReadSchema: struct<plan_id:int,start_date:date>" in plan


def test_dimension_joins_are_broadcast(spark):
    plan = _plan(allocation.run_nodes_per_region(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan


def test_second_event_is_limited_per_customer_before_the_shuffle(spark):
    plan = _plan(subscriptions.run_plan_after_trial(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_reports_keep_their_order(spark):
    base = data_dir("sf0.01")
    years = [r[0] for r in sales.run_rows_by_year(spark, base).collect()]
    assert years == sorted(years, key=lambda y: (y is not None, y))
    pairs = [(r[0], r[1]) for r in sales.run_sales_by_region_month(spark, base).collect()]
    assert pairs == sorted(pairs, key=lambda p: (p[0], p[1] is not None, p[1]))
    pcts = [r[3] for r in sales.run_retail_contribution_by_band(spark, base).collect()]
    assert pcts == sorted(pcts, reverse=True)
