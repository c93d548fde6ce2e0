"""Writers and snapshot retention."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.dates import as_date


def stamp_snapshot(df: DataFrame, run_day, date_col: str = "snapshot_date") -> DataFrame:
    """Add the load time and the snapshot date columns."""
    return (df.withColumn("load_ts", F.current_timestamp())
              .withColumn(date_col, F.lit(as_date(run_day))))


def write_snapshot(df: DataFrame, target: str, run_day, date_col: str = "snapshot_date",
                   is_table: bool = False) -> None:
    """Replace only the run day's partition of a path (or catalog table).

    Dynamic partition overwrite makes a rerun of the same day idempotent and
    leaves every other day untouched.
    """
    out = stamp_snapshot(df, run_day, date_col)
    if is_table:
        spark = df.sparkSession
        cols = spark.table(target).columns
        (out.select(*cols).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").insertInto(target))
        return
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col).parquet(target))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Unpartitioned Parquet; empty results still produce a readable table."""
    df.write.mode(mode).parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Truncate and reload a relational table in batches."""
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("truncate", "true")
              .option("batchsize", str(batch_size)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def retention_plan(stored_dates: DataFrame, run_day, keep_days: int = 90,
                   date_col: str = "snapshot_date") -> DataFrame:
    """Stored dates older than ``run_day - keep_days`` that are not a month's first day."""
    cutoff = as_date(run_day) - dt.timedelta(days=keep_days)
    d = F.col(date_col)
    return (stored_dates.select(d.alias("snapshot_date")).where(d.isNotNull()).distinct()
            .where((F.col("snapshot_date") < F.lit(cutoff))
                   & (F.dayofmonth("snapshot_date") != 1)))


def empty_catalog_partitions(spark: SparkSession, table: str,
                             date_col: str = "snapshot_date") -> DataFrame:
    """Catalog partitions of ``table`` that hold no rows."""
    listed = spark.sql(f"SHOW PARTITIONS {table}")
    parts = listed.select(
        F.to_date(F.regexp_extract("partition", rf"{date_col}=([0-9-]+)", 1)).alias(date_col))
    present = spark.table(table).select(date_col).distinct()
    return parts.join(present, date_col, "left_anti")


def drop_table_partitions(spark: SparkSession, table: str, dates,
                          date_col: str = "snapshot_date") -> int:
    """Drop the given date partitions of a catalog table; returns how many were requested."""
    days = sorted({as_date(d) for d in dates})
    for d in days:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({date_col} = DATE'{d}')")
    return len(days)


def mark_covered(spark: SparkSession, path: str, day) -> None:
    """Record that all partitions of a table through ``day`` are in place.

    Written after them, so a run that stops halfway leaves the old mark and the
    next one repeats its days. The mark is kept beside the partitions, in a
    folder that readers of the table skip, and also covers days without rows.
    """
    # A new file stands before the old ones are ignored: the latest day counts.
    spark.createDataFrame([(as_date(day),)], "covered_through date").coalesce(1).write.mode("append").parquet(f"{path}/_covered")


def covered_through(spark: SparkSession, path: str) -> dt.date | None:
    """The last day that a table covers completely; None before the first mark."""
    try:
        return spark.read.parquet(f"{path}/_covered").agg(F.max("covered_through")).first()[0]
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
