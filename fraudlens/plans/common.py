"""Shared inputs of the jobs: feed tables, normalised facts and entity maps.

Every job takes the folder holding the feed tables (``<root>/<name>.parquet``)
and a run day ``R``. Ages are whole days before R; window n means
1 <= age <= n, so facts dated R or later never count.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import codes
from fraudlens.functions.dates import as_date
from fraudlens.operators import clean, identity
from fraudlens.sources.tables import read_table

# Run day used when a job is started without one: the first day after the
# spring reporting period of the sample feeds.
DEFAULT_RUN_DAY = dt.date(2024, 6, 1)

H5 = (1, 7, 30, 60, 90)
H6 = (1, 2, 7, 30, 60, 90)



def is_sale():
    """Sale: an approved authorization (trimmed outcome code)."""
    return F.col("outcome_code").isin(list(codes.SALE_CODES))


def is_decline():
    """Decline: a refused authorization."""
    return F.col("outcome_code").isin(list(codes.DECLINE_CODES))


def is_auth():
    """Authorization: a sale or a decline."""
    return F.col("outcome_code").isin(list(codes.AUTH_CODES))


def amount_col():
    return F.col("amount")


def feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def family_map(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (card_token, family_id), placeholder family excluded."""
    return identity.token_families(feed(spark, root, "card_tokens"), feed(spark, root, "card_accounts"))


def auth_rows(spark: SparkSession, root: str) -> DataFrame:
    """Authorizations with trimmed codes, padded entry modes, event_ts and event_date (replays kept)."""
    return clean.normalize_auth_columns(feed(spark, root, "card_auths"))


def in_months(first: dt.date, last: dt.date):
    """Filter on the raw year and month parts that Parquet can use to skip row groups."""
    months: dict[int, list[str]] = {}
    for at in range(12 * first.year + first.month - 1, 12 * last.year + last.month):
        months.setdefault(at // 12, []).extend(_number_texts(at % 12 + 1))
    return reduce(lambda a, b: a | b, [F.col("yy").isin(_number_texts(year % 100)) & F.col("mm").isin(names)
                                       for year, names in months.items()])


def _number_texts(n: int) -> list[str]:
    """How a feed may write a number of up to two digits: padded or not, with a space on either side or none."""
    return sorted({text for digits in (f"{n:02d}", str(n)) for text in (digits, f" {digits}", f"{digits} ")})


def windowed_auths(spark: SparkSession, root: str, run_day, max_age: int = 90,
                   store: str | None = None, auths: DataFrame | None = None, columns=None) -> DataFrame:
    """Replay-free authorizations with 1 <= age <= max_age, plus an ``age`` column.

    The age filter runs before replay removal: replays share their event
    date, so only the window's rows are shuffled for de-duplication. With
    ``store`` (a replay-free authorization store, see
    :mod:`fraudlens.plans.auth_store`) the rows are read from it and need no
    de-duplication at all. ``auths`` are raw authorizations to use in place of
    the whole feed. Jobs that name the ``columns`` they use, event_date among
    them, shuffle only these.
    """
    r = as_date(run_day)
    window = (F.col("event_date") >= F.lit(r - dt.timedelta(days=max_age))) & (F.col("event_date") < F.lit(r))
    if store is not None:
        rows = spark.read.parquet(store).where(window)
    else:
        auths = auths if auths is not None else feed(spark, root, "card_auths")
        raw = auths.where(in_months(r - dt.timedelta(days=max_age), r - dt.timedelta(days=1)))
        rows = clean.drop_replays(clean.normalize_auth_columns(raw).where(window), columns=columns)
    return rows.withColumn("age", F.datediff(F.lit(r), F.col("event_date")))


def auth_accounts(spark: SparkSession, root: str, run_day, fmap: DataFrame | None = None,
                  store: str | None = None, auths: DataFrame | None = None) -> DataFrame:
    """Families with any authorization dated before the run day (the account list).

    Needs only the token and date parts, so the scan reads four columns (two
    from a replay-free store); the distinct tokens are reduced map-side before
    being joined to the family map.
    """
    r = as_date(run_day)
    from fraudlens.functions.dates import date_from_parts
    if store is not None:
        toks = spark.read.parquet(store).where(F.col("event_date") < F.lit(r)).select("card_token").distinct()
    else:
        toks = ((auths if auths is not None else feed(spark, root, "card_auths"))
                .where(date_from_parts("yy", "mm", "dd") < F.lit(r))
                .select("card_token").distinct())
    fmap = fmap if fmap is not None else family_map(spark, root)
    return toks.join(fmap, "card_token").select("family_id").distinct()


def on_accounts(accounts: DataFrame, block: DataFrame, zero_cols=(), key: str = "family_id") -> DataFrame:
    """Left-join a feature block to the account list; ``zero_cols`` default to 0."""
    return on_accounts_all(accounts, [(block, zero_cols)], key)


def on_accounts_all(accounts: DataFrame, blocks, key: str = "family_id") -> DataFrame:
    """Left-join several (block, columns that default to 0) to the account list, with one projection."""
    out, columns = accounts, [F.col(c) for c in accounts.columns]
    for block, zero_cols in blocks:
        out = out.join(block, key, "left")
        columns += [F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name) if f.name in set(zero_cols)
                    else F.col(f.name) for f in block.schema if f.name != key]
    return out.select(*columns)


def lifetime_auths(spark: SparkSession, root: str, loaded_before=None, loaded_from=None,
                   keep_event_date: bool = False, columns=None) -> DataFrame:
    """Replay-free authorizations whose earliest load date is in [loaded_from, loaded_before).

    Copies loaded on or after ``loaded_before`` cannot change which rows
    qualify, so they are filtered out before the de-duplicating shuffle. A
    lower bound needs the earlier copies: a row of the range counts only when
    no identical row was loaded before it. Jobs that name the ``columns`` they
    use shuffle only these.
    """
    rows = clean.normalize_auth_columns(feed(spark, root, "card_auths"), keep_event_date=keep_event_date)
    if loaded_before is not None:
        rows = rows.where(F.col("load_date") < F.lit(as_date(loaded_before)))
    return clean.drop_replays(rows, columns=columns, since=None if loaded_from is None else as_date(loaded_from))
