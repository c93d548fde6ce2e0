"""Totals per card and day, stored once, from which every trailing window is added up.

The store has one partition per load day. It holds, per card and event day, the
totals of the authorizations first loaded on that day, so a new load day adds a
partition and never rewrites one, however late its authorizations are. A daily
run then reads one small row per card, day and load day of its look-back window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import codes
from fraudlens.functions.dates import as_date
from fraudlens.operators.incremental import check_delta
from fraudlens.plans.common import (DEFAULT_RUN_DAY, H5, H6, family_map, is_auth, is_decline, is_sale, lifetime_auths,
                                    on_accounts)
from fraudlens.session import scratch_path
from fraudlens.sources.sinks import covered_through, mark_covered

SUBSETS = ("online", "mode81", "foreign")
KINDS = {"sale_count": "bigint", "sale_amount": "decimal(29,2)", "sale_amounts": "bigint", "sale_squares": "decimal(38,4)",
         "decline_count": "bigint", "special_count": "bigint",
         **{f"{name}_{what}": kind for name in ("auth", *SUBSETS)
            for what, kind in (("count", "bigint"), ("amount", "decimal(29,2)"))}}

# Stated, since a partitioned table without rows has no schema of its own.
STORE_SCHEMA = ", ".join(["card_token string", "event_date date", *[f"{c} {kind}" for c, kind in KINDS.items()], "load_date date"])


def _sums(prefix_of=lambda c: F.col(c), suffix: str = "") -> list:
    return [F.coalesce(F.sum(prefix_of(c)), F.lit(0)).cast(kind).alias(c + suffix) for c, kind in KINDS.items()]


def day_totals(auths: DataFrame, *keys: str) -> DataFrame:
    """Additive totals of replay-free authorizations per key."""
    amount = F.coalesce("amount", F.lit(0))
    subsets = {"auth": F.lit(True), "online": F.trim("channel_tag") == "ON", "mode81": F.col("entry_mode") == "81",
               "foreign": F.col("merchant_country") != codes.HOME_COUNTRY}
    values = {"sale_count": F.when(is_sale(), 1), "sale_amount": F.when(is_sale(), amount),
              "sale_amounts": F.when(is_sale() & F.col("amount").isNotNull(), 1),
              "sale_squares": F.when(is_sale(), F.col("amount") * F.col("amount")),
              "decline_count": F.when(is_decline(), 1),
              "special_count": F.when(F.col("outcome_code") == codes.SPECIAL_OUTCOME, 1)}
    for name, chosen in subsets.items():
        values[f"{name}_count"] = F.when(is_auth() & chosen, 1)
        values[f"{name}_amount"] = F.when(is_auth() & chosen, amount)
    return auths.groupBy(*keys).agg(*_sums(lambda c: values[c]))


def store_day_totals(spark: SparkSession, root: str, path: str, through_day) -> None:
    """Add the load days up to ``through_day`` that the store lacks; a new store starts with all history.

    Days count as stored only once all their partitions are in place, so an
    interrupted run is repeated as a whole.
    """
    covered, through = covered_through(spark, path), as_date(through_day)
    start = None if covered is None else covered + dt.timedelta(days=1)
    if start is not None:
        if through < start:
            return
        check_delta(covered, start)
    rows = lifetime_auths(spark, root, through + dt.timedelta(days=1), start, keep_event_date=True)
    totals = day_totals(rows.where("event_date is not null"), "load_date", "card_token", "event_date")
    (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(path))
    mark_covered(spark, path, through)


def read_day_totals(spark: SparkSession, path: str, run_day, max_age: int | None = None) -> DataFrame:
    """Totals per card and event day of everything loaded before the run day, optionally of a look-back window only."""
    r = as_date(run_day)
    rows = spark.read.schema(STORE_SCHEMA).parquet(path).where(F.col("load_date") < F.lit(r))
    if max_age is not None:
        rows = rows.where((F.col("event_date") >= F.lit(r - dt.timedelta(days=max_age))) & (F.col("event_date") < F.lit(r)))
    return rows.groupBy("card_token", "event_date").agg(*_sums())


def card_day_totals_load(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, path: str | None = None) -> DataFrame:
    """Bring the stored day totals up to the run day and return them, one row per card and event day.

    ``path`` is the store (by default a new folder on shared storage); only
    load days after its newest one are read from the authorizations.
    """
    path = path or scratch_path(spark, "card-day-totals")
    store_day_totals(spark, root, path, as_date(run_day) - dt.timedelta(days=1))
    return read_day_totals(spark, path, run_day)


def account_windows_from_day_totals(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY,
                                    path: str | None = None) -> DataFrame:
    """Per account: window totals, shares of online, keyed and foreign authorizations, and ticket means and deviations.

    Added up from the stored day totals, with the values of the jobs that read
    all authorizations. One row per account that has an authorization dated
    before the run day and loaded before it.
    """
    r = as_date(run_day)
    path = path or scratch_path(spark, "card-day-totals")
    store_day_totals(spark, root, path, r - dt.timedelta(days=1))
    fmap = family_map(spark, root)
    days = read_day_totals(spark, path, r, max(H6)).withColumn("age", F.datediff(F.lit(r), "event_date"))
    parts = [(c, kind, n) for c, kind in KINDS.items() for n in H6]
    sums = (days.groupBy("card_token").agg(*[F.sum(F.when(F.col("age") <= n, F.col(c))).alias(f"_{c}_{n}") for c, _, n in parts])
            .join(fmap, "card_token").groupBy("family_id")
            .agg(*[F.coalesce(F.sum(f"_{c}_{n}"), F.lit(0)).cast(kind).alias(f"_{c}_{n}") for c, kind, n in parts]))
    totals = ("sale_count", "sale_amount", "decline_count", "special_count")
    out = [F.col(f"_{c}_{n}").alias(f"{c}_{n}d") for c in totals for n in H6]
    for name in SUBSETS:
        for what in ("count", "amount"):
            base = lambda n: F.col(f"_auth_{what}_{n}").cast("double")
            out += [F.when(base(n) != 0, F.col(f"_{name}_{what}_{n}") / base(n)).alias(f"{name}_{what}_share_{n}d") for n in H5]
    for n in H5:
        size, total = F.col(f"_sale_amounts_{n}"), F.col(f"_sale_amount_{n}")
        spread = (size * F.col(f"_sale_squares_{n}") - total * total).cast("double")
        out += [F.when(size > 0, total.cast("double") / size).alias(f"sale_mean_{n}d"),
                F.when(size > 0, F.sqrt(F.greatest(spread, F.lit(0.0))) / size).alias(f"sale_std_{n}d")]
    known = (spark.read.schema(STORE_SCHEMA).parquet(path).where((F.col("event_date") < F.lit(r)) & (F.col("load_date") < F.lit(r)))
             .select("card_token").distinct().join(fmap, "card_token").select("family_id").distinct())
    return on_accounts(known, sums.select("family_id", *out), [f"{c}_{n}d" for c in totals for n in H6])


CARD_DAY_TOTALS_SQL = """
WITH rows AS (
  SELECT card_token, try_strptime('20' || yy || mm || dd, '%Y%m%d')::DATE AS event_date, trim(outcome_code) AS outcome, amount,
         trim(channel_tag) AS channel, lpad(trim(entry_mode), 2, '0') AS mode, merchant_country AS country
  FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM card_auths WHERE load_date < DATE '2024-06-01')),
marked AS (
  SELECT *, outcome IN ('SA', 'SB', 'SC') AS sale, outcome IN ('DA', 'DB', 'DC') AS decline, coalesce(amount, 0) AS value
  FROM rows WHERE event_date IS NOT NULL)
SELECT card_token, event_date,
  count(*) FILTER (sale) AS sale_count, coalesce(sum(value) FILTER (sale), 0) AS sale_amount,
  count(amount) FILTER (sale) AS sale_amounts, coalesce(sum(amount::DECIMAL(19, 2)::DOUBLE * amount::DOUBLE) FILTER (sale), 0) AS sale_squares,
  count(*) FILTER (decline) AS decline_count, count(*) FILTER (outcome = 'XS') AS special_count,
  count(*) FILTER (sale OR decline) AS auth_count, coalesce(sum(value) FILTER (sale OR decline), 0) AS auth_amount,
  count(*) FILTER ((sale OR decline) AND channel = 'ON') AS online_count,
  coalesce(sum(value) FILTER ((sale OR decline) AND channel = 'ON'), 0) AS online_amount,
  count(*) FILTER ((sale OR decline) AND mode = '81') AS mode81_count,
  coalesce(sum(value) FILTER ((sale OR decline) AND mode = '81'), 0) AS mode81_amount,
  count(*) FILTER ((sale OR decline) AND country <> '840') AS foreign_count,
  coalesce(sum(value) FILTER ((sale OR decline) AND country <> '840'), 0) AS foreign_amount
FROM marked GROUP BY ALL
"""
