"""Carried state over missed and repeated days, stream landing from folders, audits and pruning."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fraudlens.operators import identity, reconcile
from fraudlens.plans.common import in_months, windowed_auths

R = dt.date(2024, 6, 1)


def _sales(df):
    return {r.family_id: (r.sale_count, r.sale_amount, r.decline_count) for r in df.collect()}


def test_equal_tables_with_repeated_keys_do_not_differ(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, None)], "k int, v string")
    assert reconcile.data_diff(df, df, "k").count() == 0
    other = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, None)], "k int, v string")
    assert [(r.left_v, r.right_v) for r in reconcile.data_diff(df, other, "k").collect()] == [("b", "c")]


def test_groups_without_any_complete_row_stay(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "b", None), (2, "c", None), (2, "d", "x")], "g int, v string, p string")
    assert sorted(r.v for r in identity.prefer_complete(df, [(("g",), "p")]).collect()) == ["a", "b", "d"]


def test_month_filter_reaches_the_scan(spark, sf001):
    plan = windowed_auths(spark, sf001, R, 30)._jdf.queryExecution().executedPlan().treeString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "In(yy, [" in pushed and "In(mm, [" in pushed and ",05," in pushed and "04" not in pushed
    months = spark.createDataFrame([("23", "11"), ("23", "12"), ("24", "01"), ("24", "12")], "yy string, mm string")
    assert months.where(in_months(dt.date(2023, 12, 3), dt.date(2024, 1, 2))).count() == 2
