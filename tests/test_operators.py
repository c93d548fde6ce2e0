"""Operator edge cases on small hand-built rows: window edges, ties, nulls, idle days,
merges, protection, scoring, retention and reconciliation."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from fraudlens.operators import clean, reconcile
from fraudlens.operators import windows as W
from fraudlens.operators.windows import WindowSpec
from fraudlens.sources.sinks import retention_plan

EV = "card_token string, age int, outcome_code string, amount decimal(19,2), cat string"


def events(spark, rows):
    return spark.createDataFrame(rows, EV)


def test_window_edges_and_empty_windows(spark):
    df = events(spark, [("t", 0, "SA", Decimal("5"), None), ("t", 1, "SA", Decimal("2"), None),
                        ("t", 7, "SA", None, None), ("t", 8, "SA", Decimal("9"), None),
                        ("t", 3, "DA", Decimal("4"), None)])
    sale = F.col("outcome_code") == "SA"
    specs = [WindowSpec("c_{n}d", W.COUNT, (1, 7), sale), WindowSpec("s_{n}d", W.SUM, (1, 7), sale, F.col("amount")),
             WindowSpec("m_{n}d", W.MEAN, (1, 7), sale, F.col("amount")),
             WindowSpec("d_{n}d", W.STD, (1, 7), F.col("outcome_code") == "XX", F.col("amount"))]
    r = W.aggregate_windows(df, specs, "card_token").collect()[0]
    # Age 0 (the run day) never counts; age 7 is inside the 7-day window; a null amount adds 0.
    assert (r.c_1d, r.c_7d) == (1, 2)
    assert (r.s_1d, r.s_7d) == (Decimal("2.00"), Decimal("2.00"))
    assert (r.m_1d, r.m_7d) == (2.0, 2.0)
    assert r.d_1d is None and r.d_7d is None


def test_two_level_counts_fact_in_both_entities(spark):
    df = events(spark, [("t1", 1, "SA", Decimal("3"), None), ("t2", 1, "SA", Decimal("4"), None)])
    emap = spark.createDataFrame([("t1", "A"), ("t1", "B"), ("t2", "B")], "card_token string, family_id string")
    specs = [WindowSpec("s_{n}d", W.SUM, (1,), F.lit(True), F.col("amount")),
             WindowSpec("sd_{n}d", W.STD, (1,), F.lit(True), F.col("amount"))]
    out = {r.family_id: r for r in W.aggregate_windows(df, specs, "card_token", entity_map=emap,
                                                       entity_key="family_id").collect()}
    assert out["A"].s_1d == Decimal("3.00") and out["B"].s_1d == Decimal("7.00")
    assert out["A"].sd_1d == 0.0 and out["B"].sd_1d == pytest.approx(0.5)


def test_daily_volatility_counts_idle_days(spark):
    # Amounts 3 and 7 on two days of a five-day window, three idle days.
    df = events(spark, [("t", 1, "SA", Decimal("3"), None), ("t", 4, "SA", Decimal("7"), None),
                        ("t", 9, "SA", Decimal("100"), None)])
    r = W.daily_volatility(df, F.col("amount"), (5,), "card_token").collect()[0]
    assert r.daily_amount_std_5d == pytest.approx(2.756810, abs=1e-6)
    assert r.daily_count_std_5d == pytest.approx(math.sqrt(2 / 5 - (2 / 5) ** 2))


def test_active_day_stats_example(spark):
    df = events(spark, [("t", 2, "SA", None, None), ("t", 5, "SA", None, None), ("t", 5, "SA", None, None),
                        ("t", 5, "SA", None, None), ("t", 1, "SA", None, None)])
    r = W.active_day_stats(df, "card_token").collect()[0]
    assert (r.active_day_count_mean, r.active_day_count_std) == (2.0, 1.0)


def test_new_counterparty_example(spark):
    rows = [("t", 1, "SA", Decimal("5"), "X"), ("t", 1, "SA", Decimal("7"), "Y"), ("t", 1, "SA", Decimal("9"), "Z"),
            ("t", 91, "SA", Decimal("1"), "X"), ("t", 92, "SA", Decimal("1"), "Y")]
    r = W.new_counterparty_amount(events(spark, rows), F.col("cat"), F.col("amount"), "card_token").collect()[0]
    assert r.new_merchant_amount_1d == Decimal("16.00")


def test_top_values_keep_ties(spark):
    rows = [("t", 1, "SA", Decimal("10"), "A"), ("t", 2, "SA", Decimal("10"), "B"), ("t", 3, "SA", Decimal("4"), "C")]
    r = W.top_values(events(spark, rows), F.col("cat"), F.col("amount"), (5,), "card_token",
                     "top_{n}d", "amt_{n}d").collect()[0]
    assert r.top_5d == ["A", "B"] and r.amt_5d == 2.0


def test_distinct_in_windows_youngest_age(spark):
    rows = [("t", 1, "SA", None, "05"), ("t", 6, "SA", None, "05"), ("t", 6, "SA", None, "01"),
            ("t", 2, "SA", None, " "), ("t", 2, "SA", None, None)]
    r = W.distinct_in_windows(events(spark, rows), F.col("cat"), (1, 7), "n_{n}d", "card_token").collect()[0]
    assert (r.n_1d, r.n_7d) == (1, 2)


def test_last_n_orders_and_limits(spark):
    df = spark.createDataFrame([("t", i, f"a{i}") for i in range(15)], "card_token string, ts int, auth_id string")
    r = W.last_n(df, "card_token", ("ts", "auth_id"), ("auth_id",), 10).collect()[0]
    assert [e.auth_id for e in r.last_auths] == [f"a{i}" for i in range(14, 4, -1)]


def test_replays_keep_earliest_load(spark):
    df = spark.createDataFrame([("a", 1, dt.date(2024, 1, 3)), ("a", 1, dt.date(2024, 1, 1)),
                                ("a", 2, dt.date(2024, 1, 2)), (None, None, dt.date(2024, 1, 5)),
                                (None, None, dt.date(2024, 1, 4))], "id string, v int, load_date date")
    out = sorted(clean.drop_replays(df).collect(), key=lambda r: (r.id or "", r.v or 0))
    assert [(r.id, r.v, r.load_date.day) for r in out] == [(None, None, 4), ("a", 1, 1), ("a", 2, 2)]


def test_retention_example(spark):
    d = [dt.date(2024, 2, 1), dt.date(2024, 2, 2), dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 7, 1)]
    stored = spark.createDataFrame([(x,) for x in d], "snapshot_date date")
    out = sorted(r.snapshot_date for r in retention_plan(stored, dt.date(2024, 6, 1)).collect())
    assert out == [dt.date(2024, 2, 2), dt.date(2024, 3, 2)]


def test_reconcile_planted_differences(spark):
    schema = "k string, a int, b string"
    left = spark.createDataFrame([("1", 1, "x"), ("2", 2, None), ("3", 3, "z"), ("4", 4, "w")], schema)
    right = spark.createDataFrame([("1", 1, "x"), ("2", 2, "y"), ("4", 5, "w"), ("5", 5, "v"), ("5", 5, "v")],
                                  schema)
    diff = {r.k: r.status for r in reconcile.data_diff(left, right, "k").collect()}
    assert diff == {"2": "changed", "3": "left_only", "4": "changed", "5": "right_only"}
    assert reconcile.data_diff(left, left, "k").count() == 0
    s = reconcile.pair_summary("p", left, right.withColumn("a", F.col("a").cast("bigint")), "k").collect()[0]
    assert (s.left_rows, s.right_rows, s.schema_diffs, s.duplicate_keys, s.data_diffs, s.passed) == \
        (4, 5, 1, 1, 4, False)
    self_s = reconcile.pair_summary("p", left, left, "k").collect()[0]
    assert self_s.passed


def test_duplicate_keys_conflicts_count_null_as_value(spark):
    df = spark.createDataFrame([("1", "a", None), ("1", "a", "x"), ("2", "b", "y"), ("3", None, "z"),
                                ("3", None, "z")], "k string, c1 string, c2 string")
    out = {r.k: (r.dup_count, r.conflicting_columns) for r in reconcile.duplicate_keys(df, "k").collect()}
    assert out == {"1": (2, ["c2"]), "3": (2, [])}


def test_schema_diff_ignores_nullability(spark):
    a = spark.createDataFrame([(1, "x")], "i int, s string")
    b = spark.createDataFrame([(1, 2.0)], "i int not null, d double")
    out = {r.column_name: (r.status, r.left_type, r.right_type) for r in reconcile.schema_diff(a, b).collect()}
    assert out == {"s": ("left_only", "string", None), "d": ("right_only", None, "double")}
