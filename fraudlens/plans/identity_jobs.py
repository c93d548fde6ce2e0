"""Identity and reference jobs: cross-reference, live families, statements, applications,
account profile, credit position, organisation keys and caller authentication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import codes
from fraudlens.functions.dates import as_date, date_from_epoch_ms
from fraudlens.operators import clean, identity
from fraudlens.operators import windows as W
from fraudlens.operators.windows import WindowSpec
from fraudlens.plans.common import DEFAULT_RUN_DAY, family_map, feed
from fraudlens.sources.tables import read_recent_months


def identity_xref_load(spark: SparkSession, root: str, min_score: int = codes.MIN_MATCH_SCORE) -> DataFrame:
    """Card -> token -> customer cross-reference over every card of the master."""
    return identity.identity_xref(feed(spark, root, "card_accounts"), feed(spark, root, "card_tokens"),
                                  feed(spark, root, "customer_matches"), min_score)


def publish_identity_tables(spark: SparkSession, root: str, out_root: str) -> None:
    """Replace the cross-reference and the latest statement and approved application tables."""
    identity_xref_load(spark, root).write.mode("overwrite").parquet(f"{out_root}/identity_xref")
    latest_card_statement(spark, root).write.mode("overwrite").parquet(f"{out_root}/latest_statement")
    latest_approved_application(spark, root).write.mode("overwrite").parquet(f"{out_root}/latest_application")


def live_family_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every card of each family that still has at least one open card."""
    return clean.live_families(feed(spark, root, "card_accounts")).select("family_id", "card_id", "is_open")


def latest_card_statement(spark: SparkSession, root: str) -> DataFrame:
    """Each card's newest statement cycle, all tied rows kept."""
    return identity.latest_card_statement(feed(spark, root, "card_statements")).select(
        "card_id", "cycle_date", "status", "credit_limit", "balance", "writeoff")


def latest_approved_application(spark: SparkSession, root: str) -> DataFrame:
    """Each application's newest approved version, ties kept."""
    return identity.latest_approved_application(feed(spark, root, "credit_applications")).select(
        "application_key", "decision", "entered_date", "credit_limit", "client_id", "dealer_name",
        "product", "country", "load_ts")


def recent_statement_cycles(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, n: int = 3) -> DataFrame:
    """Statement cycles of the run day's month and the n - 1 months before it."""
    s = read_recent_months(feed(spark, root, "card_statements"), "cycle_date", run_day, n)
    return s.withColumn("card_id", F.trim("card_id")).select(
        "card_id", "cycle_date", "status", "credit_limit", "balance", "writeoff")


def account_profile(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Per family with an open card: open cards, tokens, customers, prefixes and dates."""
    return identity.account_profile(feed(spark, root, "card_accounts"), feed(spark, root, "card_tokens"),
                                    feed(spark, root, "customer_matches"), run_day)


def account_credit_position(spark: SparkSession, root: str) -> DataFrame:
    """Per family with an open card: limit, balance, open-to-buy, utilisation and original limit."""
    return identity.credit_position(feed(spark, root, "card_accounts"), feed(spark, root, "card_statements"),
                                    feed(spark, root, "credit_applications"))


def org_account_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct six-part organisation keys of the organisation systems."""
    return identity.org_account_keys(feed(spark, root, "card_accounts"))


def org_reference_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Organisation key -> client, dealer, country and product from the newest approved application."""
    return identity.reference_mapping(feed(spark, root, "card_accounts"), feed(spark, root, "credit_applications"))


def auth_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Raw authorizations trimmed, padded, timed and free of replays."""
    return clean.normalize_auths(feed(spark, root, "card_auths"))


AUTH_CHECKS = (("otp", "otp", "result"), ("kba", "kba", "result"), ("kba2", "kba", "result_2"),
               ("voice", "voice", "result"))


def account_authentication_outcomes(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY,
                                    windows=(1, 7, 30)) -> DataFrame:
    """Passed and failed caller checks of four kinds per family over 1, 7 and 30 days.

    The three feeds arrive as one table; the two results of the knowledge
    feed are unpivoted so every check kind is one (kind, result) row, and one
    aggregate counts all kinds and windows.
    """
    r = as_date(run_day)
    checks = feed(spark, root, "auth_checks").distinct()
    kinds = F.explode(F.filter(F.array(*[
        F.when(F.col("feed") == fd, F.struct(F.lit(name).alias("kind"),
                                             F.upper(F.trim(F.col(col))).alias("res")))
        for name, fd, col in AUTH_CHECKS]), lambda x: x.isNotNull()))
    rows = (checks.withColumn("check_date", date_from_epoch_ms("epoch_ms"))
            .where(F.col("check_date") < F.lit(r))
            .select("session_id", "check_date", kinds.alias("k"))
            .select("session_id", "check_date", "k.kind", "k.res"))
    sessions = feed(spark, root, "call_sessions")
    keyed = identity.bridge_events(rows, sessions).withColumn("age", F.datediff(F.lit(r), "check_date"))
    specs = []
    for name, _, _ in AUTH_CHECKS:
        is_kind = F.col("kind") == name
        specs.append(WindowSpec(name + "_pass_{n}d", W.COUNT, windows, is_kind & (F.col("res") == "P")))
        specs.append(WindowSpec(name + "_fail_{n}d", W.COUNT, windows, is_kind & (F.col("res") == "F")))
    fmap = family_map(spark, root)
    block = W.aggregate_windows(keyed, specs, "card_token", entity_map=fmap, entity_key="family_id")
    # Accounts: any check dated before the run day that reaches a family.
    tokens = (identity.bridge_events(checks.withColumn("check_date", date_from_epoch_ms("epoch_ms"))
                                     .where(F.col("check_date") < F.lit(r)).select("session_id"), sessions)
              .select("card_token").distinct())
    accts = tokens.join(fmap, "card_token").select("family_id").distinct()
    out = accts.join(block, "family_id", "left")
    return out.fillna(0)
