"""Customer jobs: 30-day sale profile, its publication, and its inheritance by accounts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import codes
from fraudlens.functions.protect import protect
from fraudlens.operators import identity
from fraudlens.operators import reconcile
from fraudlens.operators import windows as W
from fraudlens.operators.windows import WindowSpec
from fraudlens.plans.common import amount_col, DEFAULT_RUN_DAY, is_sale, feed, windowed_auths
from fraudlens.session import scratch_path
from fraudlens.sources.sinks import write_jdbc, write_snapshot, write_table
from fraudlens.sources.tables import latest_snapshot

PROFILE_VALUES = ("amount_mean_30d", "amount_std_30d", "daily_count_mean_30d", "daily_count_std_30d",
                  "count_30d", "count_1d", "foreign_1d")
KEY_CONF = "spark.fraudlens.protection.key"


def protection_key(spark: SparkSession, key: str | None = None) -> str:
    """The caller's key, else the session setting, else a fresh random key for this run only."""
    if key:
        return key
    conf = spark.conf.get(KEY_CONF, None)
    if conf:
        return conf
    return os.urandom(16).hex()


def customer_profile_values(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY,
                            exempt_strategy: str = "EXM", events: DataFrame | None = None) -> DataFrame:
    """Per linked customer: 30-day sale mean, deviation and count, yesterday's count,
    foreign use yesterday, and active-day statistics (missing numbers 0, foreign N).

    ``events`` may pass replay-free authorizations of at least the last 31 days, with their age.
    """
    tmap = identity.token_customers(feed(spark, root, "card_tokens"), feed(spark, root, "customer_matches"))
    events = windowed_auths(spark, root, run_day, 31) if events is None else events.where(F.col("age") <= 31)
    foreign = (is_sale() & F.coalesce(F.col("merchant_country") != codes.HOME_COUNTRY, F.lit(False))
               & F.coalesce(F.col("strategy") != exempt_strategy, F.lit(False)))
    specs = [WindowSpec("amount_mean_{n}d", W.MEAN, (30,), is_sale(), amount_col(), scale=2),
             WindowSpec("amount_std_{n}d", W.STD, (30,), is_sale(), amount_col(), scale=2),
             WindowSpec("count_{n}d", W.COUNT, (30, 1), is_sale()),
             WindowSpec("foreign_{n}d", W.COUNT, (1,), foreign)]
    block = W.aggregate_windows(events, specs, "card_token", entity_map=tmap, entity_key="customer_id")
    active = W.active_day_stats(events, "card_token", 2, 31, predicate=is_sale(), entity_map=tmap,
                                entity_key="customer_id", mean_name="daily_count_mean_30d",
                                std_name="daily_count_std_30d")
    custs = identity.card_customers(feed(spark, root, "customer_matches")).select("customer_id").distinct()
    out = custs.join(block, "customer_id", "left").join(active, "customer_id", "left")
    return out.select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in
          ("amount_mean_30d", "amount_std_30d", "daily_count_mean_30d", "daily_count_std_30d")],
        F.coalesce("count_30d", F.lit(0)).cast("bigint").alias("count_30d"),
        F.coalesce("count_1d", F.lit(0)).cast("bigint").alias("count_1d"),
        F.when(F.coalesce("foreign_1d", F.lit(0)) > 0, "Y").otherwise("N").alias("foreign_1d"))


def customer_profile_30d_load(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY,
                              events: DataFrame | None = None) -> DataFrame:
    """The customer's 30-day profile on each of its linked open cards."""
    accounts = feed(spark, root, "card_accounts")
    open_cards = accounts.where(identity.open_row()).select(F.trim("card_id").alias("card_id")).distinct()
    links = identity.card_customers(feed(spark, root, "customer_matches")).join(open_cards, "card_id")
    vals = customer_profile_values(spark, root, run_day, events=events)
    return links.join(vals, "customer_id").select("customer_id", "card_id", *PROFILE_VALUES)


def write_customer_profile(spark: SparkSession, root: str, target: str, run_day=DEFAULT_RUN_DAY) -> None:
    """Write the day's profile snapshot partition, replacing a rerun of the same day."""
    write_snapshot(customer_profile_30d_load(spark, root, run_day), target, run_day)


def customer_feature_inheritance(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY,
                                 events: DataFrame | None = None) -> DataFrame:
    """Each family carries the maximum of its customers' 30-day profiles."""
    per_customer = customer_profile_30d_load(spark, root, run_day, events).select(
        "customer_id", *PROFILE_VALUES).distinct()
    return identity.inherit_features(feed(spark, root, "card_accounts"), feed(spark, root, "customer_matches"),
                                     per_customer, list(PROFILE_VALUES))


def publish_profile(snapshots: DataFrame, key: str, sample: int = 20):
    """Newest snapshot, key-audited and with the card id protected.

    Returns (rows to publish, null-key sample, duplicate-key sample).
    """
    newest = latest_snapshot(snapshots, "snapshot_date").drop("load_ts")
    clean_rows, nulls, dups = reconcile.key_audit(newest, ["customer_id", "card_id"], sample)
    out = clean_rows.select("customer_id", *[c for c in PROFILE_VALUES],
                            protect("card_id", key).alias("protected_card_id"), "snapshot_date")
    return out, nulls, dups


def customer_profile_publish(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY,
                             snapshot_path: str | None = None, key: str | None = None,
                             jdbc_url: str | None = None, table: str = "customer_profile",
                             properties: dict | None = None, audit_path: str | None = None) -> DataFrame:
    """Rows of the newest profile snapshot as published to the serving table.

    Up to 20 rows of each defect are stored as ``null_keys`` and
    ``duplicate_keys`` below ``audit_path`` (default: the shared checkpoint folder).

    Reads the snapshot table at ``snapshot_path``; without one, the run day's
    profile is staged as that table below the shared checkpoint folder. With
    ``jdbc_url`` the serving table is truncated and reloaded in batches.
    """
    if snapshot_path is None:
        snapshot_path = scratch_path(spark, "customer-profile")
        write_customer_profile(spark, root, snapshot_path, run_day)
    snaps = spark.read.parquet(snapshot_path)
    if jdbc_url and not (key or spark.conf.get(KEY_CONF, None)):
        raise ValueError("publishing to a database needs a protection key, or nobody can reverse its tokens")
    out, nulls, dups = publish_profile(snaps, protection_key(spark, key))
    audit = audit_path or scratch_path(spark, "profile-audit")
    write_table(nulls, f"{audit}/null_keys")
    write_table(dups, f"{audit}/duplicate_keys")
    if jdbc_url:
        write_jdbc(out, jdbc_url, table, properties)
    return out
