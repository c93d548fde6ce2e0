"""Investigation, risk tier and catch-up jobs against their reference SQL and laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fraudlens.plans import account_features_sql, catch_up, investigation, investigation_sql as S, risk_tiers
from fraudlens.plans.common import DEFAULT_RUN_DAY
from tests.compare import _same, assert_matches_sql, assert_same_rows_sql, duck

KEYED = [
    (investigation.common_purchase_merchants, S.COMMON_PURCHASE_MERCHANTS_SQL, "merchant_id"),
    (investigation.decision_fraud_outcomes, S.DECISION_FRAUD_OUTCOMES_SQL, ["transaction_date", "decision"]),
    (investigation.linked_account_groups, S.LINKED_ACCOUNT_GROUPS_SQL, "family_id"),
    (risk_tiers.account_risk_tier_thresholds, S.ACCOUNT_RISK_TIER_THRESHOLDS_SQL, "family_id"),
]


@pytest.mark.parametrize("job,sql,key", KEYED, ids=[k[0].__name__ for k in KEYED])
def test_matches_sql(spark, sf01, job, sql, key):
    assert assert_matches_sql(job(spark, sf01), sql, sf01, key) > 0


def test_auth_velocity_matches_sql(spark, sf001):
    assert assert_same_rows_sql(investigation.auth_velocity(spark, sf001), S.AUTH_VELOCITY_SQL, sf001) > 0


def test_caught_up_days_equal_their_own_runs(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    first = catch_up.account_feature_catch_up(spark, sf001, DEFAULT_RUN_DAY - dt.timedelta(days=2), store,
                                              DEFAULT_RUN_DAY - dt.timedelta(days=4)).collect()
    rows = first + catch_up.account_feature_catch_up(spark, sf001, DEFAULT_RUN_DAY, store).collect()
    days = sorted({r.run_day for r in rows})
    assert days == [DEFAULT_RUN_DAY - dt.timedelta(days=n) for n in (3, 2, 1, 0)]
    for day in days[::3]:
        con = duck(sf001)
        path = os.path.join(sf001, "card_auths.parquet")
        con.execute(f"CREATE OR REPLACE VIEW card_auths AS SELECT * FROM read_parquet('{path}') WHERE load_date < DATE '{day}'")
        sql = account_features_sql.ACCOUNT_WINDOW_TOTALS_SQL.replace(account_features_sql.R, f"DATE '{day}'")
        expected = {r[0]: r[1:] for r in con.execute(sql).fetchall()}
        found = {r.family_id: tuple(r)[2:] for r in rows if r.run_day == day}
        assert found.keys() == expected.keys()
        assert all(_same(found[k], expected[k]) for k in found)


def test_serving_rows_take_the_riskiest_account(spark):
    tiers = spark.createDataFrame(
        [("f2", "X", 0.145, 1e15, None, 2, None, 3.5, 3), ("f1", None, -0.145, 5.0, 1.0, 1, 2, 2.5, 2), ("f3", "X", 0.5, 1.0, 1.0, 1, 1, 1.0, 1)],
        "family_id string, network string, online_count_share_90d double, balance double, daily_amount_std_30d double,"
        "special_count_90d long, cases_nfp long, top_mcc_amount_per_day_90d double, tier int")
    cards = spark.createDataFrame([("f1", "a"), ("f2", "a"), ("f1", "b"), ("f3", "c"), ("f1", " ")], "family_id string, card_token string")
    rows = {r.card_token: r for r in risk_tiers.serving_layout(tiers, cards).collect()}
    assert rows.keys() == {"a", "b"}
    assert (rows["a"].tier, str(rows["a"].online_share_90d), rows["a"].balance, rows["a"].claim_cases) == (3, "0.15", None, None)
    assert (str(rows["b"].online_share_90d), str(rows["b"].top_category_per_day_90d), rows["b"].foreign_1d) == ("-0.15", "3", "")


def test_backtest_covers_every_account(spark, sf01):
    day = dt.date(2024, 5, 1)
    found = risk_tiers.risk_tier_backtest(spark, sf01, day).orderBy("tier").collect()
    families = risk_tiers.account_risk_tier_thresholds(spark, sf01, day, as_known=True)
    assert [r.tier for r in found] == list(range(6))
    assert sum(r.accounts for r in found) == families.count() == families.select(F.col("family_id")).distinct().count()
    assert sum(r.claim_cases for r in found) > 0
