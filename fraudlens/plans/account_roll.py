"""The carried account state: lifetime sums, newest authorizations and claims, rolled forward from each day's new data alone.

A roll reads one load day of the feeds. New authorizations come from the
replay-free store, their sums are added to the carried ones, their newest
entries merged into the carried lists, and claims are corrected where a newer
case version asks for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.dates import as_date
from fraudlens.operators import incremental as I
from fraudlens.operators import windows as W
from fraudlens.plans import auth_store
from fraudlens.plans.account_state import FAMILY, TOKEN
from fraudlens.plans.claim_state import merge_claim_totals
from fraudlens.plans.common import DEFAULT_RUN_DAY, family_map, is_auth
from fraudlens.session import scratch_path
from fraudlens.sources.sinks import covered_through, mark_covered, write_snapshot
from fraudlens.sources.tables import read_snapshot

LIST, ORDER = "last_auths", ("event_ts", "auth_id")


def account_state(auths: DataFrame, fmap: DataFrame, n: int = 10) -> DataFrame:
    """Additive lifetime sums and the ``n`` newest sales and declines per account, of replay-free authorizations."""
    sums = I.rekey_partials(I.lifetime_partials(auths, TOKEN), fmap, TOKEN, FAMILY)
    newest = W.last_n(auths.where(is_auth() & F.col("event_ts").isNotNull()), TOKEN, ORDER, ("auth_id", "event_ts", "amount"), n,
                      entity_map=fmap, entity_key=FAMILY, name=LIST)
    return sums.join(newest, FAMILY, "left")


def merge_states(carried: DataFrame, delta: DataFrame, n: int = 10) -> DataFrame:
    """The state of the authorizations of both: sums added, lists merged by time."""
    lists = I.merge_last_n(carried.select(FAMILY, LIST), delta.select(FAMILY, LIST), FAMILY, LIST, ORDER, n)
    return I.add_partials(carried, delta, FAMILY).join(lists.where(F.size(LIST) > 0), FAMILY, "left")


def _stored(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    return read_snapshot(spark, f"{path}/accounts", day, "state_day").drop("state_day")


def roll_accounts(spark: SparkSession, root: str, path: str, through_day) -> dt.date:
    """Roll the stored state to ``through_day``, one missed load day after the other; return the day before the last roll.

    Without a stored state the first one is made from all history through the
    day before ``through_day``. Each day is marked only after it is complete,
    so a stopped roll goes on where it was.
    """
    through, fmap, auths = as_date(through_day), family_map(spark, root), f"{path}/auths"
    covered = covered_through(spark, f"{path}/accounts")
    if covered is None:
        covered = through - dt.timedelta(days=1)
        if covered_through(spark, auths) is None:
            auth_store.build_store(spark, root, auths, covered)
        write_snapshot(account_state(spark.read.parquet(auths), fmap), f"{path}/accounts", covered, "state_day")
        mark_covered(spark, f"{path}/accounts", covered)
    while covered < through:
        day = covered + dt.timedelta(days=1)
        if covered_through(spark, auths) < day:
            auth_store.ingest_load_day(spark, root, auths, day)
        delta = account_state(auth_store.stored_day(spark, auths, day), fmap)
        write_snapshot(merge_states(_stored(spark, path, covered), delta), f"{path}/accounts", day, "state_day")
        mark_covered(spark, f"{path}/accounts", day)
        covered = day
    return through - dt.timedelta(days=1)


def account_delta_rollforward(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, path: str | None = None) -> DataFrame:
    """Roll the account state forward with everything loaded since the last run, up to the day before the run day.

    ``path`` holds the state and the store of authorizations (by default new
    folders on shared storage, filled from history first). Returns per account
    the lifetime statistics, whether the last day left it unchanged, updated
    it or brought it in, its ten newest authorizations, and its claim totals.
    """
    path, last = path or scratch_path(spark, "account-roll"), as_date(run_day) - dt.timedelta(days=1)
    before = roll_accounts(spark, root, path, last)
    state, fmap = _stored(spark, path, last), family_map(spark, root)
    active = auth_store.stored_day(spark, f"{path}/auths", last).select(TOKEN).distinct().join(fmap, TOKEN)
    earlier = spark.read.parquet(f"{path}/auths").where(F.col("load_date") <= F.lit(before)).select(TOKEN).distinct().join(fmap, TOKEN)
    claims = merge_claim_totals(spark, root, run_day, last, f"{path}/claims").drop("changed")
    return (I.finalize_lifetime(state).join(I.classify_keys(earlier.select(FAMILY), active.select(FAMILY), FAMILY), FAMILY, "left")
            .join(state.select(FAMILY, LIST), FAMILY, "left").join(claims, FAMILY, "left"))
