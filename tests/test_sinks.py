"""Readers and writers: snapshot overwrite, retention drops, delimited text, months, JDBC."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from fraudlens.plans import loads
from fraudlens.sources import (read_delimited, read_jdbc, read_recent_months, read_snapshot, schema_from_names,
                               write_jdbc, write_snapshot)
from fraudlens.sources.tables import latest_snapshot

# In-process Derby database in memory: no server and no port.
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_snapshot_rewrite_replaces_only_its_day(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    a = spark.createDataFrame([(1,), (2,)], "v int")
    write_snapshot(a, path, "2024-05-01")
    write_snapshot(a, path, "2024-05-02")
    write_snapshot(a.limit(1), path, "2024-05-02")
    assert read_snapshot(spark, path, "2024-05-01").count() == 2
    assert read_snapshot(spark, path, "2024-05-02").count() == 1
    newest = latest_snapshot(spark.read.parquet(path))
    assert {r.snapshot_date for r in newest.collect()} == {dt.date(2024, 5, 2)}


def test_delimited_reader_drops_malformed(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "x.csv")
    with open(path, "w") as f:
        f.write("id|code|amount\n1|007|2.5\nnot-a-number|x|y\n3| 01|4\n")
    schema = schema_from_names(["id", "code", "amount"], {"id": "bigint", "*ount": "double"})
    assert [f.dataType.simpleString() for f in schema.fields] == ["bigint", "string", "double"]
    rows = read_delimited(spark, path, schema, sep="|", mode="DROPMALFORMED").collect()
    assert [(r.id, r.code) for r in rows] == [(1, "007"), (3, " 01")]


def test_recent_months_bounds(spark):
    df = spark.createDataFrame([(d,) for d in (dt.date(2024, 3, 31), dt.date(2024, 4, 1), dt.date(2024, 6, 30),
                                               dt.date(2024, 7, 1))], "cycle_date date")
    out = sorted(r.cycle_date for r in read_recent_months(df, "cycle_date", dt.date(2024, 6, 15), 3).collect())
    assert out == [dt.date(2024, 4, 1), dt.date(2024, 6, 30)]


def test_jdbc_truncate_and_reload(spark):
    url = "jdbc:derby:memory:fraudlens_sinks;create=true"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    write_jdbc(df, url, "SINK_DEMO", DERBY)
    write_jdbc(df.where("id = 2"), url, "SINK_DEMO", DERBY)
    assert [r.ID if "ID" in r.asDict() else r.id for r in read_jdbc(spark, url, "SINK_DEMO", DERBY).collect()] == [2]


def test_table_loads_round_trip(spark, sf001):
    base = tempfile.mkdtemp(prefix="loads-")
    c = loads.load_claims(spark, sf001, f"{base}/claims")
    t = loads.load_claim_transactions(spark, sf001, f"{base}/claims", f"{base}/claim_txns")
    assert c.count() > 0 and t.select("case_id").join(
        c.selectExpr("trim(case_id) AS case_id"), "case_id", "left_anti").count() == 0
    risk = loads.load_risk_tables(spark, sf001, f"{base}/risk")
    assert set(risk) == set(loads.RISK_TABLES) and all(df.count() > 0 for df in risk.values())
    before = risk["merchant_risk"].count()
    again = loads.load_risk_tables(spark, sf001, f"{base}/risk")
    assert again["merchant_risk"].count() == before
    scores = loads.load_name_scores(spark, sf001, f"{base}/model", f"{base}/names")
    assert spark.read.parquet(f"{base}/model").count() == 729 and scores.count() > 0
    assert loads.load_customer_losses(spark, sf001, f"{base}/losses").count() > 0


def test_month_folders_skip_missing_months(spark):
    from pyspark.sql import types as T
    from fraudlens.sources.tables import read_month_folders
    root = tempfile.mkdtemp(prefix="months-")
    for month, rows in (("2024-04", "1,a\n"), ("2024-06", "2,b\n3,c\n"), ("2024-02", "9,z\n")):
        os.makedirs(os.path.join(root, month))
        with open(os.path.join(root, month, "part.csv"), "w") as f:
            f.write("id,v\n" + rows)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    got = sorted(r.id for r in read_month_folders(spark, root, schema, dt.date(2024, 6, 10), 3).collect())
    assert got == [1, 2, 3]
    assert read_month_folders(spark, root, schema, dt.date(2023, 6, 10), 3).count() == 0


@pytest.mark.parametrize("load", [
    loads.claim_table, loads.claim_transaction_table, loads.customer_loss_table, loads.customer_profile_table, loads.identity_tables,
    loads.merchant_risk_table, loads.prefix6_merchant_risk_table, loads.prefix6_activity_table, loads.char_model_table,
    loads.name_score_table])
def test_loads_write_their_tables(spark, sf001, load):
    path = os.path.join(tempfile.mkdtemp(prefix="loads-"), "table")
    for _ in range(2):
        rows = load(spark, sf001, path=path).count()
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/xref" if load is loads.identity_tables else path)
    assert stored.count() == rows > 0
