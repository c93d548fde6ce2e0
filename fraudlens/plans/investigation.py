"""Jobs for fraud investigation: card velocity, points of compromise, decision outcomes, linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import codes
from fraudlens.functions.dates import as_date, date_from_parts
from fraudlens.operators import identity
from fraudlens.operators.components import connected_components
from fraudlens.operators.velocity import card_velocity
from fraudlens.plans.claims import current_claims, fraud_case_transaction_load
from fraudlens.plans.common import DEFAULT_RUN_DAY, family_map, feed, is_auth
from fraudlens.plans.identity_jobs import auth_normalize
from fraudlens.streaming import decisions


def auth_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per sale or decline, what the same card did in the ten minutes, hour and day before it."""
    return card_velocity(auth_normalize(spark, root).where(is_auth() & F.col("event_ts").isNotNull()))


def common_purchase_merchants(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, n: int = 90) -> DataFrame:
    """Per merchant, the cards used there within ``n`` days before they were reported for fraud, against all its cards.

    A card's report day is its first report of another loss than first-party
    fraud. Disputed sales themselves are no exposure. ``lift`` sets the
    merchant's share of exposed cards against the share among all cards.
    """
    r = as_date(run_day)
    sales = (feed(spark, root, "card_auths")
             .where(codes.in_codes(F.trim("outcome_code"), codes.SALE_CODES) & codes.non_blank("merchant_id"))
             .select("auth_id", "card_token", F.trim("merchant_id").alias("merchant_id"),
                     date_from_parts("yy", "mm", "dd").alias("day")).where(F.col("day") < F.lit(r)))
    reported = (current_claims(spark, root)
                .where((F.trim("loss_type") != codes.LOSS_FIRST_PARTY) & (F.col("reported_date") < F.lit(r)))
                .groupBy("card_token").agg(F.min("reported_date").alias("reported")))
    disputed = feed(spark, root, "case_transactions").select(F.col("trace_id").alias("auth_id"))
    ahead = F.datediff("reported", "day")
    exposures = (sales.join(reported, "card_token").where((ahead >= 1) & (ahead <= n)).join(disputed, "auth_id", "left_anti")
                 .groupBy("merchant_id", "card_token").agg(F.min("day").alias("first"), F.max("day").alias("last")))
    # One row per card and merchant before a busy merchant's cards are counted.
    cards = (sales.select("merchant_id", "card_token").distinct()
             .join(exposures, ["merchant_id", "card_token"], "left"))
    overall = (cards.groupBy("card_token").agg(F.max(F.col("first").isNotNull().cast("int")).alias("exposed"))
               .agg(F.avg("exposed").alias("overall")))
    merchants = cards.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count("first").alias("exposed_cards"),
        F.min("first").alias("first_exposure"), F.max("last").alias("last_exposure"))
    share = F.col("exposed_cards") / F.col("cards")
    return merchants.crossJoin(F.broadcast(overall)).select(
        "merchant_id", "cards", "exposed_cards", share.alias("exposed_share"),
        F.when(F.col("overall") > 0, share / F.col("overall")).alias("lift"), "first_exposure", "last_exposure")


def decision_fraud_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per day and decision, the decided transactions and those later disputed as fraud, by count and amount.

    A transaction counts once, by its newest message.
    """
    messages = (decisions.parse_messages(feed(spark, root, "decision_stream"))
                .where(F.col("parse_ok") & codes.non_blank("transaction_id")))
    newest = messages.groupBy("transaction_id").agg(
        F.max_by(F.struct("transaction_date", "decision"), F.struct("timestamp", "topic", "partition", "offset"))
        .alias("last")).select("transaction_id", "last.*")
    amounts = (feed(spark, root, "card_auths").groupBy(F.col("auth_id").alias("transaction_id"))
               .agg(F.max("amount").alias("amount"), F.lit(True).alias("known")))
    fraud = (fraud_case_transaction_load(spark, root).select(F.col("trace_id").alias("transaction_id")).distinct()
             .withColumn("fraud", F.lit(True)))
    amount, is_fraud = F.coalesce("amount", F.lit(0)), F.coalesce("fraud", F.lit(False))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(29,2)")
    return (newest.join(amounts, "transaction_id", "left").join(fraud, "transaction_id", "left")
            .groupBy("transaction_date", "decision").agg(
                F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("known").isNull()).alias("unknown_transactions"),
                total(amount).alias("amount"), F.count_if(is_fraud).alias("fraud_transactions"),
                total(F.when(is_fraud, amount)).alias("fraud_amount"))
            .withColumn("fraud_rate", F.col("fraud_transactions") / F.col("transactions")))


def linked_account_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts connected through shared customers over any number of steps, with each group's totals.

    Every account of a customer is linked with the customer's smallest one, so
    a customer with many accounts adds as many links, not all pairs.
    """
    accounts = feed(spark, root, "card_accounts")
    cards = (accounts.where((F.trim("family_id") != codes.PLACEHOLDER_FAMILY) & identity.open_row())
             .select("family_id", F.trim("card_id").alias("card_id")).distinct())
    held = (cards.join(identity.card_customers(feed(spark, root, "customer_matches")), "card_id")
            .select("family_id", "customer_id").distinct())
    smallest = held.groupBy("customer_id").agg(F.min("family_id").alias("first"))
    groups = connected_components(held.join(smallest, "customer_id"), "family_id", "first")
    families = (cards.select("family_id").distinct().join(groups.withColumnRenamed("node", "family_id"), "family_id", "left")
                .select("family_id", F.coalesce("component", "family_id").alias("group_id")))
    balances = identity.statement_position(accounts, feed(spark, root, "card_statements")).select("family_id", "balance")
    cases = current_claims(spark, root).join(family_map(spark, root), "card_token").select("family_id", "case_id")
    count = lambda rows, key, name: (rows.join(families, "family_id").select("group_id", key).distinct()
                                     .groupBy("group_id").agg(F.count(F.lit(1)).alias(name)))
    totals = (families.join(balances, "family_id", "left").groupBy("group_id")
              .agg(F.count(F.lit(1)).alias("group_accounts"),
                   F.coalesce(F.sum("balance"), F.lit(0.0)).alias("group_balance"))
              .join(count(held, "customer_id", "group_customers"), "group_id", "left")
              .join(count(cases, "case_id", "group_cases"), "group_id", "left"))
    return families.join(totals, "group_id").select(
        "family_id", "group_id", "group_accounts", F.coalesce("group_customers", F.lit(0)).alias("group_customers"),
        "group_balance", F.coalesce("group_cases", F.lit(0)).alias("group_cases"))
