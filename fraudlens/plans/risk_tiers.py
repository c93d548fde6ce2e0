"""Risk tiers at fixed thresholds, the serving table built from them, and a test of the tiers against later fraud."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions import codes
from fraudlens.functions.dates import as_date
from fraudlens.operators import claims as C
from fraudlens.operators import identity
from fraudlens.operators import windows as W
from fraudlens.plans import account_features as AF
from fraudlens.plans.common import (DEFAULT_RUN_DAY, amount_col, auth_accounts, family_map, feed, is_sale,
                                    on_accounts_all, windowed_auths)
from fraudlens.session import scratch_path
from fraudlens.sources.sinks import write_table

FAMILY = "family_id"
TOKEN = "card_token"


@dataclass(frozen=True)
class TierThresholds:
    """Limits of the tier rules; bands leave their ends out."""

    special_count_60d: int = 1
    mode81_share_30d: float = 0.1
    sales_per_day_7d: float = 1.0
    decline_count_30d: int = 1
    online_share_90d: float = 0.005
    balance: tuple[float, float] = (100.0, 2000.0)
    daily_amount_std_30d: tuple[float, float] = (20.0, 100.0)
    top_category_per_day_90d: float = 10.0
    special_count_90d: int = 1


def _tier_specs() -> list[W.WindowSpec]:
    windows = {"special_count_{n}d": (60, 90), "decline_count_{n}d": (30,), "mode81_count_share_{n}d": (30,),
               "online_count_share_{n}d": (90,), "sales_per_day_{n}d": (7,)}
    known = AF.window_total_specs() + AF.share_specs() + AF.sales_per_day_specs()
    return [replace(s, windows=windows[s.name]) for s in known if s.name in windows]


def _networks(accounts: DataFrame, networks: DataFrame) -> DataFrame:
    """Per family, the alphabetically last network of its open cards."""
    cards = (accounts.where((F.trim(FAMILY) != codes.PLACEHOLDER_FAMILY) & identity.open_row())
             .select(FAMILY, F.trim("card_id").alias("card_id")).distinct())
    named = (networks.where(codes.non_blank("network"))
             .groupBy(F.trim("card_id").alias("card_id")).agg(F.max(F.trim("network")).alias("network")))
    return cards.join(named, "card_id", "left").groupBy(FAMILY).agg(F.max("network").alias("network"))


def account_risk_tier_thresholds(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY,
                                 thresholds: TierThresholds = TierThresholds(), as_known: bool = False) -> DataFrame:
    """Per family with an open card: its 0 to 5 risk tier and the values that decide it.

    With ``as_known`` only authorizations loaded, statements closed and case
    versions made before the run day are used, as a job on that day had them.
    """
    r, t = as_date(run_day), thresholds
    auths, statements, cases = (feed(spark, root, n) for n in ("card_auths", "card_statements", "fraud_cases"))
    if as_known:
        auths, statements, cases = (df.where(F.col(c) < F.lit(r)) for df, c in (
            (auths, "load_date"), (statements, "cycle_date"), (cases, "modified_ts")))
    accounts, fmap = feed(spark, root, "card_accounts"), family_map(spark, root)
    events = windowed_auths(spark, root, r, 90, auths=auths)
    entity = {"entity_map": fmap, "entity_key": FAMILY}
    main = W.aggregate_windows(events, _tier_specs(), TOKEN, **entity)
    daily = W.daily_volatility(events, amount_col(), (30,), TOKEN, predicate=is_sale(), **entity)
    top = W.top_values(events, codes.blank_to_null("merchant_category"), amount_col(), (90,), TOKEN, "top_mcc_{n}d",
                       "top_mcc_amount_per_day_{n}d", **entity)
    active = on_accounts_all(auth_accounts(spark, root, r, fmap, auths=auths), [
        (main, ["special_count_60d", "special_count_90d", "decline_count_30d", "sales_per_day_7d"]),
        (daily.select(FAMILY, "daily_amount_std_30d"), []), (top.select(FAMILY, "top_mcc_amount_per_day_90d"), [])])
    claims = C.claim_class_totals(C.current_claims(cases).join(fmap, TOKEN), FAMILY, classes=("nfp",), amount_classes=())
    out = (_networks(accounts, feed(spark, root, "card_networks")).join(active, FAMILY, "left")
           .join(identity.statement_position(accounts, statements).select(FAMILY, "balance"), FAMILY, "left")
           .join(claims, FAMILY, "left"))

    value = lambda name: F.coalesce(F.col(name), F.lit(0))
    inside = lambda col, band: F.coalesce((col > band[0]) & (col < band[1]), F.lit(False))
    signs = (value("special_count_60d") >= t.special_count_60d, value("mode81_count_share_30d") >= t.mode81_share_30d,
             value("sales_per_day_7d") >= t.sales_per_day_7d, value("decline_count_30d") >= t.decline_count_30d)
    out = out.withColumn("indicator_count", sum((s.cast("int") for s in signs), F.lit(0)))
    cases_nfp, signals = value("cases_nfp"), F.col("indicator_count")
    online = value("online_count_share_90d") >= t.online_share_90d
    steady = (inside(F.col("balance"), t.balance) & inside(value("daily_amount_std_30d"), t.daily_amount_std_30d)
              & (value("top_mcc_amount_per_day_90d") < t.top_category_per_day_90d)
              & (value("special_count_90d") >= t.special_count_90d))
    tier = (F.when(online & steady, 5).when(online & ((cases_nfp >= 3) | ((cases_nfp >= 2) & (signals >= 2))), 4)
            .when(online & (cases_nfp >= 1) & (signals >= 3), 3).when(online, 2)
            .when(F.col("network").isNotNull(), 1).otherwise(0))
    return out.select(FAMILY, "network", "online_count_share_90d", "balance", "daily_amount_std_30d",
                      "top_mcc_amount_per_day_90d", "special_count_90d", "cases_nfp", "indicator_count", tier.alias("tier"))


# Columns of the serving table: name, source and type.
SERVING_COLUMNS = (
    ("online_share_90d", "online_count_share_90d", "decimal(14,2)"),
    ("balance", "balance", "decimal(14,2)"),
    ("amount_std_30d", "daily_amount_std_30d", "decimal(14,2)"),
    ("special_count_90d", "special_count_90d", "decimal(14,2)"),
    ("claim_cases", "cases_nfp", "decimal(14,0)"),
    ("top_category_per_day_90d", "top_mcc_amount_per_day_90d", "decimal(14,0)"),
)


def serving_layout(tiers: DataFrame, card_families: DataFrame, min_tier: int = 2) -> DataFrame:
    """One row per card token of accounts at or above ``min_tier``, in the serving table's columns.

    A token of several accounts takes the one of the highest tier, then of the
    smallest family id. Decimals round half up; values too large become null.
    """
    first = Window.partitionBy(TOKEN).orderBy(F.col("tier").desc(), FAMILY)
    one = (tiers.where(F.col("tier") >= min_tier).join(card_families.where(codes.non_blank(TOKEN)), FAMILY)
           .withColumn("place", F.row_number().over(first)).where("place = 1"))
    return one.select(TOKEN, "network", *[F.col(c).try_cast(kind).alias(name) for name, c, kind in SERVING_COLUMNS],
                      F.lit("").alias("foreign_1d"), F.lit("").alias("prior_tier"), "tier",
                      F.current_timestamp().alias("load_ts"))


def serving_account_layout(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, out_path: str | None = None) -> DataFrame:
    """Replace the serving table with the accounts of tier 2 or more, one row per card token, and read it back.

    The table lies at ``out_path`` (default: a new folder on shared storage).
    """
    open_cards = (feed(spark, root, "card_accounts")
                  .where((F.trim(FAMILY) != codes.PLACEHOLDER_FAMILY) & identity.open_row())
                  .select(FAMILY, F.trim("card_id").alias("card_id")).distinct())
    tokens = open_cards.join(identity.token_cards(feed(spark, root, "card_tokens")), "card_id").select(FAMILY, TOKEN).distinct()
    rows = serving_layout(account_risk_tier_thresholds(spark, root, run_day), tokens)
    path = out_path or scratch_path(spark, "serving-accounts")
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def risk_tier_backtest(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, days: int = 30) -> DataFrame:
    """Per tier on the run day, the accounts whose first fraud report came in the ``days`` days from then on."""
    r = as_date(run_day)
    tiers = account_risk_tier_thresholds(spark, root, r, as_known=True).select(FAMILY, "tier")
    claims = C.current_claims(feed(spark, root, "fraud_cases"))
    later = (claims.groupBy("case_id").agg(F.min("reported_date").alias("reported"), F.max("gross").alias("gross"))
             .where((F.col("reported") >= F.lit(r)) & (F.col("reported") < F.lit(r + dt.timedelta(days=days)))))
    held = (claims.select("case_id", TOKEN).distinct().join(family_map(spark, root), TOKEN)
            .select("case_id", FAMILY).distinct().join(later, "case_id").join(tiers, FAMILY))
    claimed = held.select("tier", FAMILY).distinct().groupBy("tier").agg(F.count(F.lit(1)).alias("claimed_accounts"))
    cases = (held.select("tier", "case_id", "gross").distinct().groupBy("tier")
             .agg(F.count(F.lit(1)).alias("claim_cases"), F.sum("gross").alias("claim_gross")))
    every = spark.range(6).select(F.col("id").cast("int").alias("tier"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (every.join(tiers.groupBy("tier").agg(F.count(F.lit(1)).alias("accounts")), "tier", "left")
            .join(claimed, "tier", "left").join(cases, "tier", "left")
            .select("tier", count("accounts"), count("claimed_accounts"), count("claim_cases"),
                    F.coalesce("claim_gross", F.lit(0.0)).alias("claim_gross"),
                    F.when(F.col("accounts") > 0, F.coalesce("claimed_accounts", F.lit(0)) / F.col("accounts"))
                    .alias("claim_rate")))
