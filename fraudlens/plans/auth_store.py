"""A replay-free authorization store, maintained one load day at a time.

Each authorization is stored once, in the partition of its first load date,
with the normalised columns, ``event_ts`` and ``event_date``. Window jobs
that read the store skip the de-duplicating shuffle entirely. Beside the
partitions lies a narrow table of what is stored, bucketed by trace id and row
hash: a new load day is shuffled into these buckets and compared with them, so
adding it reads only that day of the feed and never moves the history.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.dates import as_date
from fraudlens.operators import clean
from fraudlens.operators.incremental import check_delta
from fraudlens.plans.common import feed, lifetime_auths
from fraudlens.sources.sinks import covered_through, mark_covered

PARTITION = "load_date"
BUCKETS = 32


def _write(df: DataFrame, store: str) -> None:
    # Few files per day, while a large day is still written by many tasks.
    (df.hint("rebalance", PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(store))


def _row_key(df: DataFrame) -> Column:
    """Hash of all columns but the load date; nulls are told apart from other values and from each other's places."""
    names = sorted(c for c in df.columns if c != PARTITION)
    return F.xxhash64(*names, *[F.col(c).isNull() for c in names]).alias("row_key")


def seen_table(spark: SparkSession, store: str, buckets: int = BUCKETS) -> str:
    """Catalog name of the store's bucketed table of trace ids and row hashes, registered where it is not yet.

    The number of buckets is that of the first call for a store.
    """
    name = f"stored_auths_{hashlib.sha256(store.encode()).hexdigest()[:16]}"
    if not spark.catalog.tableExists(name):
        if covered_through(spark, store) is None:
            spark.range(1).selectExpr(f"{buckets} as buckets").write.mode("overwrite").parquet(f"{store}/_buckets")
        buckets = spark.read.parquet(f"{store}/_buckets").first()[0]
        spark.sql(f"CREATE TABLE {name} (auth_id STRING, row_key BIGINT, load_date DATE) USING parquet "
                  f"CLUSTERED BY (auth_id, row_key) INTO {buckets} BUCKETS LOCATION '{store}/_seen'")
    return name


def _remember(spark: SparkSession, rows: DataFrame, store: str, buckets: int = BUCKETS) -> None:
    keys = rows.select(F.coalesce("auth_id", F.lit("")).alias("auth_id"), _row_key(rows), PARTITION)
    table = seen_table(spark, store, buckets)
    # Dealt as the buckets are, so that every task writes one file.
    n = spark.read.parquet(f"{store}/_buckets").first()[0]
    keys.repartition(n, "auth_id", "row_key").write.insertInto(table)


def build_store(spark: SparkSession, root: str, store: str, through_day, buckets: int = BUCKETS) -> None:
    """Write every authorization first loaded on or before ``through_day``; ``buckets`` should grow with the history."""
    rows = lifetime_auths(spark, root, as_date(through_day) + dt.timedelta(days=1), keep_event_date=True)
    _write(rows, store)
    _remember(spark, spark.read.schema(rows.schema).parquet(store), store, buckets)
    mark_covered(spark, store, through_day)


def first_loads(spark: SparkSession, root: str, store: str, day) -> DataFrame:
    """Authorizations of one load day that no earlier day has, from that day of the feed and the store's buckets."""
    d = F.lit(as_date(day))
    rows = clean.drop_replays(clean.normalize_auth_columns(feed(spark, root, "card_auths").where(F.col(PARTITION) == d)))
    # Only earlier days count: an interrupted run may have left keys of this one.
    seen = spark.table(seen_table(spark, store)).where(F.col(PARTITION) < d).select("auth_id", "row_key")
    keyed = rows.withColumns({"_id": F.coalesce("auth_id", F.lit("")), "_key": _row_key(rows)})
    return keyed.join(seen, (keyed["_id"] == seen["auth_id"]) & (keyed["_key"] == seen["row_key"]), "left_anti").select(rows.columns)


def stored_day(spark: SparkSession, store: str, day) -> DataFrame:
    """The authorizations first loaded on one day."""
    return spark.read.parquet(store).where(F.col(PARTITION) == F.lit(as_date(day)))


def ingest_load_day(spark: SparkSession, root: str, store: str, day) -> int:
    """Add the authorizations first loaded on ``day``; refuses days already covered or a gap."""
    check_delta(covered_through(spark, store), day)
    _write(first_loads(spark, root, store, day), store)
    rows = stored_day(spark, store, day)
    _remember(spark, rows, store)
    mark_covered(spark, store, day)
    return rows.count()
