"""Catching up stored daily account features after missed runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import codes
from fraudlens.functions.dates import as_date, date_from_parts
from fraudlens.operators import clean
from fraudlens.plans.account_state import covered_days
from fraudlens.plans.common import DEFAULT_RUN_DAY, H6, family_map, feed, in_months, is_decline, is_sale
from fraudlens.session import scratch_path
from fraudlens.sources.sinks import covered_through, mark_covered

MEASURES = ("sale_count", "sale_amount", "decline_count", "special_count")


def window_totals_by_day(spark: SparkSession, root: str, after, run_day) -> DataFrame:
    """Window totals of every run day after ``after`` up to ``run_day``, each from what was loaded before that day.

    Authorizations are reduced per card, event day and first load day once;
    these small rows then go to every run day that sees them.
    """
    start, end = as_date(after) + dt.timedelta(days=1), as_date(run_day)
    oldest, newest = start - dt.timedelta(days=max(H6)), end - dt.timedelta(days=1)
    raw, fmap = feed(spark, root, "card_auths").where(F.col("load_date") < F.lit(end)), family_map(spark, root)
    rows = clean.drop_replays(clean.normalize_auth_columns(raw.where(in_months(oldest, newest)))
                              .where(F.col("event_date").between(F.lit(oldest), F.lit(newest))))
    parts = rows.groupBy("card_token", "event_date", "load_date").agg(
        F.count_if(is_sale()).alias("sale_count"), F.sum(F.when(is_sale(), F.col("amount"))).alias("sale_amount"),
        F.count_if(is_decline()).alias("decline_count"),
        F.count_if(F.col("outcome_code") == codes.SPECIAL_OUTCOME).alias("special_count"))
    first = F.greatest(F.date_add(F.greatest("event_date", "load_date"), 1), F.lit(start))
    last = F.least(F.date_add("event_date", max(H6)), F.lit(end))
    parts = parts.withColumn("first", first).withColumn("last", last).where("first <= last").withColumn(
        "run_day", F.explode(F.sequence("first", "last")))
    age = F.datediff("run_day", "event_date")
    names = [f"{m}_{n}d" for m in MEASURES for n in H6]
    totals = (parts.groupBy("card_token", "run_day")
              .agg(*[F.sum(F.when(age <= n, F.col(m))).alias(f"{m}_{n}d") for m in MEASURES for n in H6])
              .join(fmap, "card_token").groupBy("run_day", "family_id").agg(*[F.sum(c).alias(c) for c in names]))
    known = (raw.select("card_token", F.greatest(date_from_parts("yy", "mm", "dd"), "load_date").alias("known"),
                        date_from_parts("yy", "mm", "dd").alias("day"))
             .where(F.col("day").isNotNull() & (F.col("known") < F.lit(end)))
             .groupBy("card_token").agg(F.min("known").alias("known"))
             .join(fmap, "card_token").groupBy("family_id").agg(F.min("known").alias("known")))
    accounts = known.select("family_id", F.explode(F.sequence(
        F.greatest(F.date_add("known", 1), F.lit(start)), F.lit(end))).alias("run_day"))
    kind = lambda name: "decimal(29,2)" if name.startswith("sale_amount") else "bigint"
    return accounts.join(totals, ["run_day", "family_id"], "left").select(
        "run_day", "family_id", *[F.coalesce(c, F.lit(0)).cast(kind(c)).alias(c) for c in names])


def account_feature_catch_up(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, path: str | None = None,
                             stored_through=None) -> DataFrame:
    """Write the window totals of all run days missing from the store up to ``run_day``, and return those days' rows.

    The store at ``path`` has one partition per run day; the days after its
    newest complete one are added and no complete day changes; days of a run
    that stopped halfway are written again. A store without any day (by
    default a new folder on shared storage) starts after ``stored_through``,
    a week before the run day unless given.
    """
    end = as_date(run_day)
    path = path or scratch_path(spark, "daily-window-totals")
    after = covered_through(spark, path)
    if after is None:
        stored = covered_days(spark, path, "run_day")
        after = stored[-1] if stored else as_date(stored_through or end - dt.timedelta(days=7))
        # Set before the first write: partitions that a stopped run leaves behind must not count as its last day.
        mark_covered(spark, path, after)
    if after < end:
        (window_totals_by_day(spark, root, after, end).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(path))
        mark_covered(spark, path, end)
    rows = spark.read.parquet(path).where((F.col("run_day") > F.lit(after)) & (F.col("run_day") <= F.lit(end)))
    return rows.select("run_day", *[c for c in rows.columns if c != "run_day"])
