"""Claim, risk-table and identity jobs against their reference SQL."""

from __future__ import annotations

import pytest

from fraudlens.plans import claims as C
from fraudlens.plans import claims_sql as CS
from fraudlens.plans import identity_jobs as I
from fraudlens.plans import identity_sql as IS
from tests.compare import assert_matches_sql, assert_same_rows_sql

KEYED = [
    (C.account_claim_totals, CS.ACCOUNT_CLAIM_TOTALS_SQL, "family_id"),
    (C.prefix6_claim_windows, CS.PREFIX6_CLAIM_WINDOWS_SQL, "prefix6"),
    (C.prefix6_activity_load, CS.PREFIX6_ACTIVITY_LOAD_SQL, "prefix6"),
    (C.merchant_risk_load, CS.MERCHANT_RISK_LOAD_SQL, "merchant_id"),
    (C.merchant_name_risk_load, CS.MERCHANT_NAME_RISK_LOAD_SQL, "merchant_name"),
    (C.merchant_category_risk_load, CS.MERCHANT_CATEGORY_RISK_LOAD_SQL, "merchant_category"),
    (C.prefix12_risk_load, CS.PREFIX12_RISK_LOAD_SQL, "prefix12"),
    (C.same_day_multi_card_claims, CS.SAME_DAY_MULTI_CARD_CLAIMS_SQL, "customer_id"),
    (C.customer_loss_load, CS.CUSTOMER_LOSS_LOAD_SQL, "customer_id"),
    (I.live_family_cards, IS.LIVE_FAMILY_CARDS_SQL, ["family_id", "card_id"]),
    (I.account_profile, IS.ACCOUNT_PROFILE_SQL, "family_id"),
    (I.account_credit_position, IS.ACCOUNT_CREDIT_POSITION_SQL, "family_id"),
    (I.identity_xref_load, IS.IDENTITY_XREF_LOAD_SQL, ["card_id", "card_token", "customer_id"]),
    (I.org_account_keys, IS.ORG_ACCOUNT_KEYS_SQL,
     ["system_code", "principal", "agent", "prefix6", "dealer", "branch", "application_key"]),
]

KEYLESS = [
    (C.fraud_case_load, CS.FRAUD_CASE_LOAD_SQL),
    (I.latest_card_statement, IS.LATEST_CARD_STATEMENT_SQL),
    (I.latest_approved_application, IS.LATEST_APPROVED_APPLICATION_SQL),
    (I.recent_statement_cycles, IS.RECENT_STATEMENT_CYCLES_SQL),
]


@pytest.mark.parametrize("job,sql,key", KEYED, ids=[k[0].__name__ for k in KEYED])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_keyed_matches_sql(spark, scale, job, sql, key):
    import os
    from tests.conftest import data_root
    root = os.path.join(data_root(), scale)
    assert assert_matches_sql(job(spark, root), sql, root, key) > 0


@pytest.mark.parametrize("job,sql", KEYLESS, ids=[k[0].__name__ for k in KEYLESS])
def test_keyless_matches_sql(spark, sf01, job, sql):
    assert assert_same_rows_sql(job(spark, sf01), sql, sf01) > 0


def test_identity_xref_covers_every_card(spark, sf01):
    from pyspark.sql import functions as F
    from fraudlens.plans.common import feed
    x = I.identity_xref_load(spark, sf01).select("card_id").distinct()
    cards = feed(spark, sf01, "card_accounts").select(F.trim("card_id").alias("card_id")).distinct()
    assert x.exceptAll(cards).count() == 0 and cards.exceptAll(x).count() == 0


def test_transactions_belong_to_claims(spark, sf01):
    claims = C.fraud_case_load(spark, sf01)
    lines = C.fraud_case_transaction_load(spark, sf01, claims)
    assert lines.count() > 0
    assert lines.select("case_id").join(claims.selectExpr("trim(case_id) AS case_id"), "case_id",
                                        "left_anti").count() == 0
