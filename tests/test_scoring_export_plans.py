"""Rule tiers, the serving layout, and plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from fraudlens.operators import windows as W
from fraudlens.operators.windows import WindowSpec
from fraudlens.sources import read_snapshot, write_snapshot

TIER_SCHEMA = ("family_id string, online_count_share_90d double, balance double, daily_count_std_30d double, "
               "top_mcc_amount_per_day_30d double, special_count_90d bigint, special_count_60d bigint, "
               "mode81_count_share_30d double, sales_per_day_7d double, decline_count_30d bigint, "
               "cases_nfp bigint, network string")


def test_hot_key_is_folded_before_the_shuffle(spark):
    # One card token carries a third of the rows.
    n = 3000
    rows = [("hot" if i % 3 == 0 else f"t{i}", 1 + i % 30, "SA", i % 7 * 1.0) for i in range(n)]
    df = spark.createDataFrame(rows, "card_token string, age int, outcome_code string, amount double")
    spec = [WindowSpec("c_{n}d", W.COUNT, (7, 30), F.col("outcome_code") == "SA")]
    out = W.aggregate_windows(df, spec, "card_token")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and plan.index("partial_count") > plan.index("Exchange")
    hot = out.where("card_token = 'hot'").collect()[0]
    assert hot.c_30d == n // 3


def test_snapshot_reads_prune_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="prune-"), "t")
    df = spark.createDataFrame([(1,)], "v int")
    for d in ("2024-05-01", "2024-05-02"):
        write_snapshot(df, path, d)
    plan = read_snapshot(spark, path, "2024-05-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
