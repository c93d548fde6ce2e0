"""Stored day totals, claim totals that are corrected, marks of complete tables, and comparisons of repeated rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import reconcile
from fraudlens.plans import account_features, catch_up, day_totals
from fraudlens.sources.sinks import covered_through, mark_covered
from fraudlens.sources.tables import latest_snapshot
from tests.compare import assert_matches_sql

R = dt.date(2024, 6, 1)


def new_path(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="totals-"), name)


@pytest.fixture(scope="module")
def before(spark, sf001):
    """A copy of the feeds as they stood at the start of the run day."""
    root = tempfile.mkdtemp(prefix="feeds-")
    for name in ("card_auths", "card_tokens", "card_accounts", "fraud_cases"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "card_auths":
            rows = rows.where(F.col("load_date") < F.lit(R))
        if name == "fraud_cases":
            rows = rows.where(F.col("modified_ts") < F.lit(R))
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def test_day_totals(spark, sf01):
    df = day_totals.card_day_totals_load(spark, sf01)
    assert assert_matches_sql(df, day_totals.CARD_DAY_TOTALS_SQL, sf01, ["card_token", "event_date"]) > 0


def test_windows_added_up_from_days_of_several_runs(spark, sf001, before):
    path = new_path("days")
    for day in (dt.date(2024, 5, 28), dt.date(2024, 5, 29), R):
        found = day_totals.account_windows_from_day_totals(spark, sf001, day, path)
    rows = {r["family_id"]: r for r in found.collect()}
    for job in (account_features.account_window_totals, account_features.account_auth_shares,
                account_features.account_ticket_moments):
        want = job(spark, before).collect()
        assert len(want) == len(rows)
        for row in want:
            for name, value in row.asDict().items():
                other = rows[row["family_id"]][name]
                assert other == value or float(other) == pytest.approx(float(value), rel=1e-9, abs=1e-6), name


def test_windows_read_no_authorizations_of_stored_days(spark, sf001):
    path = new_path("days")
    day_totals.card_day_totals_load(spark, sf001, path=path)
    plan = day_totals.account_windows_from_day_totals(spark, sf001, path=path)._jdf.queryExecution().toString()
    assert "card_auths" not in plan


def test_a_run_that_stopped_halfway_is_repeated(spark, sf001):
    path = new_path("windows")
    mark_covered(spark, path, dt.date(2024, 5, 29))
    # What a stopped run leaves: the last of its partitions, but not the first ones.
    (catch_up.window_totals_by_day(spark, sf001, dt.date(2024, 5, 31), R).write.partitionBy("run_day").parquet(f"{path}/part"))
    os.rename(f"{path}/part/run_day=2024-06-01", f"{path}/run_day=2024-06-01")
    found = catch_up.account_feature_catch_up(spark, sf001, R, path)
    assert {r[0] for r in found.select("run_day").distinct().collect()} == {dt.date(2024, 5, 30), dt.date(2024, 5, 31), R}
    assert covered_through(spark, path) == R


def test_newest_partition_alone_is_read(spark):
    path = new_path("snapshots")
    spark.range(30).selectExpr("id", "date_add(date'2024-01-01', int(id % 3)) as snapshot_date").write.partitionBy(
        "snapshot_date").parquet(path)
    newest = latest_snapshot(spark.read.parquet(path))
    assert newest.count() == 10 and newest.select("snapshot_date").distinct().count() == 1
    scan = newest._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "subquery" in scan.lower()


def test_repeated_rows_and_null_keys(spark):
    rows = [(None, "a", 1.0)] * 3 + [("k", None, None)] * 5 + [("k", "b", 2.0), ("m", "c", 3.0)]
    table = spark.createDataFrame(rows, "id string, v string, n double")
    fewer = spark.createDataFrame(rows[:7] + rows[8:], table.schema)
    assert reconcile.data_diff(table, table, "id").count() == 0
    assert reconcile.repeated_row_diff(table, table).count() == 0
    assert reconcile.tolerant_diff(table, table, "id", ["v", "n"]).count() == 0
    assert [tuple(r)[:2] for r in reconcile.data_diff(table, fewer, "id").collect()] == [("k", "left_only")]
    assert [tuple(r) for r in reconcile.repeated_row_diff(table, fewer).collect()] == [("k", None, None, 5, 4)]
    assert reconcile.tolerant_diff(fewer, table, "id", ["v", "n"]).count() == 1
