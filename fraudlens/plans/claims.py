"""Claim jobs: current claims, claim transactions, claim totals and risk tables.

Risk tables set authorization volume against fraud claims per grain -- merchant
id, merchant name, merchant category, 12-digit card prefix, and 6-digit prefix
with merchant id -- over five trailing windows. Both sides are aggregated to
the grain before a single full join; a hot merchant is folded by partial
aggregation, and no raw authorization row is joined to anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import codes
from fraudlens.operators import claims as C
from fraudlens.operators import identity
from fraudlens.operators import windows as W
from fraudlens.operators.windows import WindowSpec
from fraudlens.plans.common import amount_col, is_auth, DEFAULT_RUN_DAY, H5, family_map, feed, windowed_auths

CLAIM_COLUMNS = ("case_id", "card_token", "family_id", "modified_ts", "queue_group", "loss_type",
                 "reported_date", "open_ts", "close_ts", "reopen_ts", "gross", "net")


def current_claims(spark: SparkSession, root: str) -> DataFrame:
    return C.current_claims(feed(spark, root, "fraud_cases"))


def fraud_case_load(spark: SparkSession, root: str) -> DataFrame:
    """Current fraud claims per card and case with their account family attached."""
    claims = current_claims(spark, root).join(family_map(spark, root), "card_token")
    return claims.select(*CLAIM_COLUMNS).distinct()


def fraud_case_transaction_load(spark: SparkSession, root: str, claims: DataFrame | None = None) -> DataFrame:
    """Fraud-typed disputed transactions of current claims, with card token and family."""
    claims = claims if claims is not None else fraud_case_load(spark, root)
    lines = C.fraud_lines(claims, feed(spark, root, "case_transactions"))
    return lines.select("case_id", "card_token", "family_id", "fraud_type", "trace_id", "currency", "ts",
                        "amount", "merchant_id", "merchant_name", "merchant_category")


def account_claim_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per family: distinct cases in five loss classes, gross and net of first-party and other claims."""
    keyed = current_claims(spark, root).join(family_map(spark, root), "card_token")
    return C.claim_class_totals(keyed, "family_id").select(
        "family_id", "cases_lost_stolen", "cases_cnp", "cases_other", "cases_fp", "cases_nfp",
        "gross_fp", "net_fp", "gross_nfp", "net_nfp")


def _claim_prefixes(spark, root, n: int = 6) -> DataFrame:
    cards = identity.token_cards(feed(spark, root, "card_tokens"))
    return cards.select("card_token", F.substring("card_id", 1, n).alias(f"prefix{n}")).distinct()


def prefix6_claim_windows(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Per 6-digit prefix: distinct cases and gross of first-party and other losses over five windows."""
    keyed = current_claims(spark, root).join(_claim_prefixes(spark, root, 6), "card_token")
    return C.claim_windows(keyed, "prefix6", run_day, H5)


def prefix6_activity_load(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY,
                          events: DataFrame | None = None) -> DataFrame:
    """Per 6-digit prefix: authorization count and amount over five windows, all merchants.

    ``events`` may pass already prepared replay-free windowed authorizations.
    """
    events = events if events is not None else windowed_auths(spark, root, run_day, 90)
    events = events.where(is_auth() & (F.col("age") <= 90)).withColumn(
        "prefix6", codes.card_prefix("card_number", 6))
    specs = [WindowSpec("auth_count_{n}d", W.COUNT, H5), WindowSpec("auth_amount_{n}d", W.SUM, H5, value=amount_col(), scale=2)]
    return W.aggregate_windows(events, specs, "prefix6")


def account_peer_prefix_features(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY,
                                 events: DataFrame | None = None) -> DataFrame:
    """Prefix-level activity and claim features copied onto each family by its card prefix."""
    act = prefix6_activity_load(spark, root, run_day, events).select(
        "prefix6", *[F.col(f"auth_count_{n}d").alias(f"prefix_auth_count_{n}d") for n in H5],
        *[F.col(f"auth_amount_{n}d").alias(f"prefix_auth_amount_{n}d") for n in H5])
    clm = prefix6_claim_windows(spark, root, run_day).select(
        "prefix6", *[F.col(f"cases_nfp_{n}d").alias(f"prefix_cases_nfp_{n}d") for n in H5],
        *[F.col(f"gross_nfp_{n}d").alias(f"prefix_gross_nfp_{n}d") for n in H5])
    out = identity.peer_features(feed(spark, root, "card_accounts"), [act, clm])
    return out.select("family_id", "prefix6", *[c for c in out.columns if c not in ("family_id", "prefix6")])


# --- risk tables ----------------------------------------------------------

def _auth_grain_side(spark, root, run_day, grain_exprs: dict) -> DataFrame:
    events = windowed_auths(spark, root, run_day, 90).where(is_auth() & codes.non_blank("merchant_id"))
    for name, expr in grain_exprs.items():
        events = events.withColumn(name, expr)
    for name in grain_exprs:
        events = events.where(codes.non_blank(name))
    specs = [WindowSpec("auth_count_{n}d", W.COUNT, H5), WindowSpec("auth_amount_{n}d", W.SUM, H5, value=amount_col(), scale=2)]
    return W.aggregate_windows(events, specs, list(grain_exprs))


def _fraud_grain_side(spark, root, run_day, grain_exprs: dict, with_cards: bool = False) -> DataFrame:
    claims = current_claims(spark, root)
    lines = C.fraud_lines(claims, feed(spark, root, "case_transactions"))
    if with_cards:
        lines = lines.join(identity.token_cards(feed(spark, root, "card_tokens")), "card_token")
    for name, expr in grain_exprs.items():
        lines = lines.withColumn(name, expr)
    for name in grain_exprs:
        lines = lines.where(codes.non_blank(name))
    net = C.case_amounts(claims).select("case_id", "case_net")
    return C.fraud_side(lines, list(grain_exprs), run_day, H5, net)


def _risk(spark, root, run_day, auth_grain: dict, fraud_grain: dict, with_cards=False) -> DataFrame:
    auth = _auth_grain_side(spark, root, run_day, auth_grain)
    fraud = _fraud_grain_side(spark, root, run_day, fraud_grain, with_cards)
    return C.risk_table(auth, fraud, list(auth_grain))


def merchant_risk_load(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Per merchant id: authorization volume against fraud claims over five windows."""
    g = {"merchant_id": F.trim("merchant_id")}
    return _risk(spark, root, run_day, g, g)


def merchant_name_risk_load(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Per merchant name (trimmed, upper-cased): authorization volume against fraud claims."""
    g = {"merchant_name": F.upper(F.trim("merchant_name"))}
    return _risk(spark, root, run_day, g, g)


def merchant_category_risk_load(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Per merchant category code: authorization volume against fraud claims."""
    g = {"merchant_category": F.trim("merchant_category")}
    return _risk(spark, root, run_day, g, g)


def prefix12_risk_load(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Per 12-digit card prefix: authorization volume against fraud claims."""
    return _risk(spark, root, run_day, {"prefix12": codes.card_prefix("card_number", 12)},
                 {"prefix12": F.substring("card_id", 1, 12)}, with_cards=True)


def prefix6_merchant_risk_load(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Per (6-digit prefix, merchant id): authorization volume against fraud claims."""
    return _risk(spark, root, run_day,
                 {"prefix6": codes.card_prefix("card_number", 6), "merchant_id": F.trim("merchant_id")},
                 {"prefix6": F.substring("card_id", 1, 6), "merchant_id": F.trim("merchant_id")},
                 with_cards=True)


# --- customers ------------------------------------------------------------

def _customer_claims(spark, root) -> DataFrame:
    """Current claims keyed to (customer, card) through the token vault and matches."""
    claims = current_claims(spark, root)
    cards = identity.token_cards(feed(spark, root, "card_tokens"))
    custs = identity.card_customers(feed(spark, root, "customer_matches"))
    return claims.join(cards, "card_token").join(custs, "card_id")


def _same_day(keyed: DataFrame) -> DataFrame:
    per_day = keyed.groupBy("customer_id", "reported_date").agg(F.countDistinct("card_id").alias("_cards"))
    return per_day.groupBy("customer_id").agg(
        F.max(F.when(F.col("_cards") >= 2, 1).otherwise(0)).cast("int").alias("multi_card_same_day"),
        F.max("_cards").cast("bigint").alias("max_cards_same_day"))


def same_day_multi_card_claims(spark: SparkSession, root: str) -> DataFrame:
    """Customers flagged when they reported claims on two or more cards on one day."""
    return _same_day(_customer_claims(spark, root))


def customer_loss_load(spark: SparkSession, root: str) -> DataFrame:
    """Per linked customer: write-offs by type and fraud claims by loss class, with a same-day flag."""
    links = identity.card_customers(feed(spark, root, "customer_matches"))
    stmts = feed(spark, root, "card_statements")
    st = F.trim("status")
    wo = (stmts.where(st.isin([c for _, c in codes.WRITEOFF_CLASSES]) & F.col("writeoff").isNotNull())
          .withColumn("card_id", F.trim("card_id")).distinct())
    wo_agg = (wo.join(links, "card_id").groupBy("customer_id").agg(
        *[F.sum(F.when(F.trim("status") == c, F.col("writeoff"))).alias(f"writeoff_{n}")
          for n, c in codes.WRITEOFF_CLASSES],
        F.sum("writeoff").alias("writeoff_total"), F.count(F.lit(1)).alias("writeoff_count")))
    keyed = _customer_claims(spark, root)
    names = {"cases_fp": "claims_first_party", "cases_nfp": "claims_non_first_party",
             "cases_lost_stolen": "claims_lost_stolen", "cases_cnp": "claims_cnp", "cases_other": "claims_other"}
    cls = C.claim_class_totals(keyed, "customer_id", amount_classes=(), names=names)
    same = _same_day(keyed).select("customer_id", "multi_card_same_day")
    out = (links.select("customer_id").distinct().join(wo_agg, "customer_id", "left")
           .join(cls, "customer_id", "left").join(same, "customer_id", "left"))
    zero = {f"writeoff_{n}": 0.0 for n, _ in codes.WRITEOFF_CLASSES}
    zero.update({"writeoff_total": 0.0, "writeoff_count": 0, "multi_card_same_day": 0})
    zero.update({v: 0 for v in names.values()})
    return out.fillna(zero).select(
        "customer_id", "writeoff_fraud", "writeoff_bankrupt", "writeoff_aged", "writeoff_other",
        "writeoff_total", F.col("writeoff_count").cast("bigint").alias("writeoff_count"),
        "claims_lost_stolen", "claims_cnp", "claims_other", "claims_first_party", "claims_non_first_party",
        F.col("multi_card_same_day").cast("int").alias("multi_card_same_day"))
