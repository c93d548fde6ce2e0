"""Jobs and operators on a few hand-made rows whose results can be told by reading them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from fraudlens.operators import clean, identity
from fraudlens.sources.tables import read_lookback

RUN_DAY = dt.date(2024, 6, 1)
# Made-up keys for these tests.
OLD_KEY, NEW_KEY = "old key of tests", "new key of tests"


def test_reference_mapping_takes_newest_complete_application(spark):
    names = ("system_code", "principal", "agent", "prefix6", "dealer", "branch", "application_key", "warehouse_client_id")
    accounts = spark.createDataFrame([
        ("7002", "p", "a", "400000", "d", " ", "k1", "w1"), ("7002", "p", "a", "400000", "d", None, "k2", "w1"),
        ("7003", "q", "a", "400000", "d", "b", "k3", "w2"), ("7003", "r", "a", "400000", "d", "b", "none", "w3"),
        ("1001", "s", "a", "400000", "d", "b", "k1", "w4"), ("7002", " ", "a", "400000", "d", "b", "k1", "w5")],
        ", ".join(f"{n} string" for n in names))
    at = lambda d: dt.datetime(2024, 1, d)
    applications = spark.createDataFrame([
        ("k1", "APPROVED", "old", "D", "gold", "US", at(1)), ("k1", "approved ", "new", "D", "gold", "US", at(5)),
        ("k1", "DECLINED", "no", "D", "gold", "US", at(9)), ("k2", "APPROVED", "new", "D", None, "US", at(5)),
        ("k3", "APPROVED", "c", " ", "blue", None, at(2)), ("k3", "APPROVED", "c", " ", "blue", "CA", at(2))],
        "application_key string, decision string, client_id string, dealer_name string, product string, country string, "
        "load_ts timestamp_ntz")
    found = {(r["principal"], r["client_id"], r["dealer_name"], r["country"], r["product"])
             for r in identity.reference_mapping(accounts, applications).collect()}
    assert found == {("p", "new", "D", "US", "gold"), ("q", "c", None, "CA", "blue"), ("r", None, None, None, None)}


def test_peer_features_follow_the_family_prefix(spark):
    accounts = spark.createDataFrame([("4000001111",), ("4000001111",), (" 4000002222",), ("5111119999",)], "family_id string")
    claims = spark.createDataFrame([("400000", 7)], "prefix6 string, cases int")
    activity = spark.createDataFrame([("511111", 0.5)], "prefix6 string, share double")
    found = sorted(tuple(r) for r in identity.peer_features(accounts, [claims, activity])
                   .select(F.trim("family_id"), "prefix6", "cases", "share").collect())
    assert found == [("4000001111", "400000", 7, None), ("4000002222", "400000", 7, None), ("5111119999", "511111", None, 0.5)]


def test_id_lists_as_text_and_as_arrays(spark):
    text = spark.createDataFrame([(1, "[a, b]"), (2, None)], "n int, ids string")
    assert [tuple(r) for r in clean.explode_ids(text, "ids").collect()] == [(1, "a"), (1, "b")]
    arrays = spark.createDataFrame([(1, ["a", "b"]), (2, [])], "n int, ids array<string>")
    found = clean.explode_ids(arrays, "ids", outer=True, alias="id").select("n", "id").collect()
    assert [tuple(r) for r in found] == [(1, "a"), (1, "b"), (2, None)]


def test_defaults_shards_and_missing_keys(spark):
    rows = spark.createDataFrame([(1, float("nan"), None), (2, 0.5, "x")], "id int, share double, code string")
    assert [tuple(r) for r in clean.fill_defaults(rows, {"share": -1.0, "code": "?"}).orderBy("id").collect()] == [
        (1, -1.0, "?"), (2, 0.5, "x")]
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "id int, extra string")
    right = spark.createDataFrame([("z", 2), ("z", 3)], "other string, id int")
    assert clean.union_shards([left, right], ["id"]).count() == 6
    assert {r["id"] for r in clean.union_shards([left, right], ["id"], distinct=True).collect()} == {1, 2, 3, None}
    missing = clean.missing_keys(left.select("id"), right.select("id")).collect()
    assert sorted([r["id"] for r in missing], key=str) == [1, None]


def test_look_back_ends_before_the_run_day(spark, tmp_path):
    days = [(age, RUN_DAY - dt.timedelta(days=age)) for age in (-1, 0, 1, 7, 8)]
    spark.createDataFrame(days, "age int, day date").write.parquet(str(tmp_path / "days"))
    ages = lambda n: {r["age"] for r in read_lookback(spark, str(tmp_path / "days"), "day", RUN_DAY, n).collect()}
    assert ages(7) == {1, 7} and ages(None) == {1, 7, 8}
