"""Table loads: the jobs that replace published tables from the feeds.

Each load computes one job's result and replaces its table -- whole for
current-state tables, only the run day's partition for daily tables -- and
returns the table as read back, so downstream jobs start from storage. Jobs
that take ``path`` write a new folder on shared storage when none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.dates import as_date
from fraudlens.plans import claims, customer, identity_jobs, scoring_jobs
from fraudlens.plans.common import DEFAULT_RUN_DAY, feed
from fraudlens.session import scratch_path
from fraudlens.sources.sinks import write_snapshot, write_table
from fraudlens.sources.tables import latest_snapshot, read_snapshot

RISK_TABLES = {
    "merchant_risk": claims.merchant_risk_load,
    "merchant_name_risk": claims.merchant_name_risk_load,
    "merchant_category_risk": claims.merchant_category_risk_load,
    "prefix12_risk": claims.prefix12_risk_load,
    "prefix6_merchant_risk": claims.prefix6_merchant_risk_load,
    "prefix6_activity": claims.prefix6_activity_load,
}


def _replace(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path, "overwrite")
    return df.sparkSession.read.parquet(path)


def load_claims(spark: SparkSession, root: str, path: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Write the day's snapshot of current fraud claims (replacing a rerun of the day)."""
    write_snapshot(claims.fraud_case_load(spark, root), path, run_day)
    return read_snapshot(spark, path, run_day)


def load_claim_transactions(spark: SparkSession, root: str, claims_path: str, path: str) -> DataFrame:
    """Replace the claim transaction table from the newest claim snapshot."""
    newest = latest_snapshot(spark.read.parquet(claims_path)).drop("load_ts", "snapshot_date")
    return _replace(claims.fraud_case_transaction_load(spark, root, newest), path)


def load_customer_losses(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Replace the customer loss table."""
    return _replace(claims.customer_loss_load(spark, root), path)


def load_customer_profiles(spark: SparkSession, root: str, path: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Write the day's customer profile partition."""
    customer.write_customer_profile(spark, root, path, run_day)
    return read_snapshot(spark, path, run_day)


def load_risk_tables(spark: SparkSession, root: str, out_root: str, run_day=DEFAULT_RUN_DAY) -> dict:
    """Replace the run day's partition of every risk table and of the prefix activity table."""
    out = {}
    for name, job in RISK_TABLES.items():
        path = f"{out_root.rstrip('/')}/{name}"
        write_snapshot(job(spark, root, run_day), path, run_day)
        out[name] = read_snapshot(spark, path, run_day)
    return out


def load_name_scores(spark: SparkSession, root: str, model_path: str, scores_path: str,
                     threshold: float = scoring_jobs.DEFAULT_THRESHOLD) -> DataFrame:
    """Store the character-pair model, then score every merchant name with the stored model."""
    model = scoring_jobs.store_char_model(spark, root, model_path)
    scores = scoring_jobs.gibberish_merchant_flagging(spark, root, threshold, model=model)
    return _replace(scores, scores_path)


def _stored(df: DataFrame, name: str, path: str | None, run_day=None) -> DataFrame:
    """Write a job's rows as its table, or as the run day's partition of it, and read them back."""
    spark, path = df.sparkSession, path or scratch_path(df.sparkSession, name)
    if run_day is None:
        write_table(df, path, "overwrite")
        return spark.read.schema(df.schema).parquet(path)
    write_snapshot(df, path, run_day)
    rows = spark.read.schema(df.schema.add("snapshot_date", "date")).parquet(path)
    return rows.where(F.col("snapshot_date") == F.lit(as_date(run_day))).drop("snapshot_date")


def claim_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the table of current fraud claims."""
    return _stored(claims.fraud_case_load(spark, root), "claims", path)


def claim_transaction_table(spark: SparkSession, root: str, path: str | None = None,
                            claims_path: str | None = None) -> DataFrame:
    """Replace the table of disputed transactions, from the stored claims or else from newly written ones."""
    current = spark.read.parquet(claims_path) if claims_path else claim_table(spark, root)
    return _stored(claims.fraud_case_transaction_load(spark, root, current), "claim-transactions", path)


def customer_loss_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the table of customer losses."""
    return _stored(claims.customer_loss_load(spark, root), "customer-losses", path)


def customer_profile_table(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, path: str | None = None) -> DataFrame:
    """Write the run day's partition of the customer profiles."""
    return _stored(customer.customer_profile_30d_load(spark, root, run_day), "customer-profiles", path, run_day)


def identity_tables(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the cross-reference of cards, tokens and customers, and the tables that go with it; return the first.

    The latest statements and latest approved applications of the same cards
    are written beside it, as ``statements`` and ``applications``.
    """
    path = path or scratch_path(spark, "identity")
    xref = _stored(identity_jobs.identity_xref_load(spark, root), "xref", f"{path}/xref")
    cards = xref.select("card_id").distinct()
    write_table(identity_jobs.latest_card_statement(spark, root).join(cards, "card_id", "left_semi"), f"{path}/statements")
    keys = (feed(spark, root, "card_accounts").withColumn("card_id", F.trim("card_id")).join(cards, "card_id", "left_semi")
            .select("application_key").distinct())
    write_table(identity_jobs.latest_approved_application(spark, root).join(keys, "application_key", "left_semi"),
                f"{path}/applications")
    return xref


def char_model_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Train the character-pair model and replace its table."""
    return _stored(scoring_jobs.char_bigram_model(spark, root), "name-model", path)


def name_score_table(spark: SparkSession, root: str, path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Store the character-pair model, score every merchant name with it, and replace the table of scores."""
    model = char_model_table(spark, root, model_path)
    return _stored(scoring_jobs.gibberish_merchant_flagging(spark, root, model=model), "name-scores", path)


def merchant_risk_table(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, path: str | None = None) -> DataFrame:
    """Write the run day's partition of the risk table per merchant id."""
    return _stored(claims.merchant_risk_load(spark, root, run_day), "merchant-risk", path, run_day)


def merchant_name_risk_table(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, path: str | None = None) -> DataFrame:
    """Write the run day's partition of the risk table per merchant name."""
    return _stored(claims.merchant_name_risk_load(spark, root, run_day), "merchant-name-risk", path, run_day)


def merchant_category_risk_table(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, path: str | None = None) -> DataFrame:
    """Write the run day's partition of the risk table per merchant category."""
    return _stored(claims.merchant_category_risk_load(spark, root, run_day), "merchant-category-risk", path, run_day)


def prefix12_risk_table(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, path: str | None = None) -> DataFrame:
    """Write the run day's partition of the risk table per 12-digit card prefix."""
    return _stored(claims.prefix12_risk_load(spark, root, run_day), "prefix12-risk", path, run_day)


def prefix6_merchant_risk_table(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, path: str | None = None) -> DataFrame:
    """Write the run day's partition of the risk table per 6-digit card prefix and merchant."""
    return _stored(claims.prefix6_merchant_risk_load(spark, root, run_day), "prefix6-merchant-risk", path, run_day)


def prefix6_activity_table(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, path: str | None = None) -> DataFrame:
    """Write the run day's partition of the activity per 6-digit card prefix."""
    return _stored(claims.prefix6_activity_load(spark, root, run_day), "prefix6-activity", path, run_day)
