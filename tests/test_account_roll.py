"""The account state rolled from new data alone, against a computation over all history."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from fraudlens.plans import auth_store

R = dt.date(2024, 6, 1)


def test_a_new_day_does_not_move_the_history(spark, sf001):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "auths")
    auth_store.build_store(spark, sf001, store, dt.date(2024, 5, 30), buckets=8)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = auth_store.first_loads(spark, sf001, store, dt.date(2024, 5, 31))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    history = plan[plan.index("stored_auths_") - 400:]
    assert "Bucketed: true" in history and "Exchange" not in history.split("SortMergeJoin")[-1]
