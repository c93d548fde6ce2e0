"""Fraud claims: current case versions, loss classes, claim windows and risk tables.

Claims are reduced to one row per (grain value, case) before counting, so a
case is counted once per grain value however many versions, cards or
disputed lines it has, and each counted case adds its gross or net once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import codes
from fraudlens.functions.dates import age_in_days, in_window
from fraudlens.operators.identity import latest_per_key

LOSS_CLASSES = (
    ("lost_stolen", codes.LOSS_LOST_STOLEN),
    ("cnp", codes.LOSS_CARD_NOT_PRESENT),
    ("other", codes.LOSS_OTHER),
)


def current_claims(cases: DataFrame, excluded_queues=codes.EXCLUDED_QUEUES) -> DataFrame:
    """Kept fraud case versions.

    Versions not flagged as possible fraud are dropped first; then, per
    (card_token, case_id), the versions with the newest ``modified_ts`` are
    kept (ties kept); finally versions without a queue or in an excluded
    queue are dropped. A case whose newest version is not fraud therefore
    falls back to its newest fraud version.
    """
    flagged = cases.where(F.trim("possible_fraud") == "Y")
    return in_fraud_queues(latest_per_key(flagged, ["card_token", "case_id"], "modified_ts"), excluded_queues)


def in_fraud_queues(versions: DataFrame, excluded_queues=codes.EXCLUDED_QUEUES) -> DataFrame:
    """Case versions that stand in a queue of fraud work."""
    return versions.where(F.col("queue_group").isNotNull() & ~F.trim("queue_group").isin(list(excluded_queues)))


def case_amounts(claims: DataFrame) -> DataFrame:
    """Per case: the largest gross and net among its kept versions."""
    return claims.groupBy("case_id").agg(F.max("gross").alias("case_gross"), F.max("net").alias("case_net"))


def class_flags(loss_type: Column, first_party: str = codes.LOSS_FIRST_PARTY) -> dict:
    """Loss-class predicates of a (trimmed) loss type."""
    lt = F.trim(loss_type)
    flags = {name: F.coalesce(lt.isin(list(vals)), F.lit(False)) for name, vals in LOSS_CLASSES}
    flags["fp"] = F.coalesce(lt == first_party, F.lit(False))
    flags["nfp"] = F.coalesce(lt != first_party, F.lit(False))
    return flags


def claim_class_totals(keyed_claims: DataFrame, key: str, classes=("lost_stolen", "cnp", "other", "fp", "nfp"),
                       amount_classes=("fp", "nfp"), names: dict | None = None) -> DataFrame:
    """Distinct cases per loss class and each class's gross and net (each case once) per key."""
    names = names or {}
    flags = class_flags(F.col("loss_type"))
    per_case = keyed_claims.groupBy(key, "case_id").agg(
        *[F.bool_or(flags[c]).alias(f"_{c}") for c in set(classes) | set(amount_classes)])
    per_case = per_case.join(case_amounts(keyed_claims), "case_id")
    aggs = [F.count_if(F.col(f"_{c}")).alias(names.get(f"cases_{c}", f"cases_{c}")) for c in classes]
    for c in amount_classes:
        aggs.append(F.coalesce(F.sum(F.when(F.col(f"_{c}"), F.col("case_gross"))), F.lit(0.0))
                    .alias(names.get(f"gross_{c}", f"gross_{c}")))
        aggs.append(F.coalesce(F.sum(F.when(F.col(f"_{c}"), F.coalesce("case_net", F.lit(0.0)))), F.lit(0.0))
                    .alias(names.get(f"net_{c}", f"net_{c}")))
    return per_case.groupBy(key).agg(*aggs)


def claim_windows(keyed_claims: DataFrame, key, run_day, windows, date_col: str = "reported_date",
                  classes=("fp", "nfp")) -> DataFrame:
    """Per key: distinct cases and gross per class in each window (age = R - report date)."""
    keys = [key] if isinstance(key, str) else list(key)
    flags = class_flags(F.col("loss_type"))
    age = age_in_days(run_day, date_col)
    top = max(windows)
    rows = keyed_claims.where(in_window(age, top)).withColumn("_age", age)
    per_case = rows.groupBy(*keys, "case_id").agg(
        *[F.min(F.when(flags[c], F.col("_age"))).alias(f"_a_{c}") for c in classes])
    per_case = per_case.join(case_amounts(keyed_claims), "case_id")
    aggs = []
    for c in classes:
        aggs += [F.count_if(F.col(f"_a_{c}") <= n).alias(f"cases_{c}_{n}d") for n in windows]
        aggs += [F.coalesce(F.sum(F.when(F.col(f"_a_{c}") <= n, F.col("case_gross"))), F.lit(0.0))
                 .alias(f"gross_{c}_{n}d") for n in windows]
    return per_case.groupBy(*keys).agg(*aggs)


def fraud_lines(claims: DataFrame, case_transactions: DataFrame) -> DataFrame:
    """Fraud-typed disputed lines joined to the distinct claim identities on trimmed case id."""
    ids = claims.select(F.trim("case_id").alias("case_id"), "card_token", *(
        ["family_id"] if "family_id" in claims.columns else [])).distinct()
    lines = (case_transactions.where(codes.non_blank("fraud_type"))
             .withColumn("case_id", F.trim("case_id")).withColumn("fraud_type", F.trim("fraud_type"))
             .distinct())
    return lines.join(ids, "case_id")


def fraud_side(lines: DataFrame, grain_cols, run_day, windows, case_net: DataFrame) -> DataFrame:
    """Distinct fraud cases and their net (each case once) per grain value and window.

    ``lines`` carry the grain columns, ``case_id`` and the line time ``ts``;
    grain values are counted when seen within the longest window.
    """
    age = age_in_days(run_day, F.to_date("ts"))
    top = max(windows)
    per_case = (lines.where(in_window(age, top)).withColumn("_age", age)
                .groupBy(*grain_cols, "case_id").agg(F.min("_age").alias("_age"))
                .join(case_net, "case_id", "left"))
    aggs = [F.count_if(F.col("_age") <= n).alias(f"fraud_count_{n}d") for n in windows]
    aggs += [F.coalesce(F.sum(F.when(F.col("_age") <= n, F.coalesce("case_net", F.lit(0.0)))), F.lit(0.0))
             .alias(f"fraud_net_{n}d") for n in windows]
    return per_case.groupBy(*grain_cols).agg(*aggs)


def risk_table(auth_side: DataFrame, fraud: DataFrame, grain_cols) -> DataFrame:
    """Full join of the two sides on the grain: a side without the value stays null."""
    return auth_side.join(fraud, list(grain_cols), "full")
