"""Invariants of the rolled state, the stream landing and the physical plans."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from fraudlens.plans import account_features

R = dt.date(2024, 6, 1)
D = dt.date(2024, 5, 28)


def _by_family(df):
    return {r.family_id: r for r in df.collect()}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, account_features.account_window_totals(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(map(tuple, account_features.account_window_totals(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == seven


def test_rows_on_or_after_run_day_change_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="feeds-")
    for name in ("card_tokens", "card_accounts"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    auths = spark.read.parquet(os.path.join(sf001, "card_auths.parquet"))
    # Copies of real rows moved to the run day and later: they must not count.
    later = (auths.limit(50).withColumn("auth_id", F.concat("auth_id", F.lit("-late")))
             .withColumn("yy", F.lit("24")).withColumn("mm", F.lit("06"))
             .withColumn("dd", F.when(F.rand(7) < 0.5, F.lit("01")).otherwise(F.lit("15"))))
    auths.unionByName(later).write.parquet(os.path.join(root, "card_auths.parquet"))
    base = sorted(map(tuple, account_features.account_window_totals(spark, sf001, R).collect()))
    more = sorted(map(tuple, account_features.account_window_totals(spark, root, R).collect()))
    assert base == more


def test_plans_stay_in_the_jvm(spark, sf001):
    df = account_features.account_window_totals(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "ReadSchema: struct<card_token:string,yy:string,mm:string,dd:string>" in \
        df._jdf.queryExecution().executedPlan().treeString()


def _msg(i, value, ts=dt.datetime(2024, 6, 1, 12, 0)):
    return (f"k{i}", value, "decisions", 0, i, ts, 0)
