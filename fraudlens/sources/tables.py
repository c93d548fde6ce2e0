"""Readers.

Every reader returns a lazy DataFrame; filters on partition columns are
written against the bare column so Spark prunes partitions and pushes the
remaining predicates into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.functions.dates import as_date

AUDIT_COLUMNS = ("load_ts",)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One feed table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_lookback(spark: SparkSession, source: str, date_col: str, run_day,
                  days: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows with ``date_col`` in [run_day - days, run_day), or all before run_day.

    ``source`` is a catalog table name when ``fmt`` is ``"table"``, else a path.
    """
    df = spark.table(source) if fmt == "table" else spark.read.format(fmt).load(source)
    r = as_date(run_day)
    cond = F.col(date_col) < F.lit(r)
    if days is not None:
        cond = cond & (F.col(date_col) >= F.lit(r - dt.timedelta(days=days)))
    return df.where(cond)


def read_snapshot(spark: SparkSession, path: str, day, date_col: str = "snapshot_date",
                  drop=AUDIT_COLUMNS) -> DataFrame:
    """One day's partition of a snapshot table, without audit columns."""
    df = spark.read.parquet(path).where(F.col(date_col) == F.lit(as_date(day)))
    return df.drop(*[c for c in drop if c in df.columns])


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the newest ``date_col`` value.

    The value comes from a scalar subquery in the filter, so only the newest
    partition of a partitioned table is read.
    """
    return df.where(F.col(date_col) == df.agg(F.max(date_col)).scalar())


def schema_from_names(columns, type_rules=None, default=T.StringType()) -> T.StructType:
    """Struct type from a list of names; ``type_rules`` maps a name, or ``*suffix``, to a type.

    Names not matched by a rule keep the default string type, which preserves
    leading zeros of codes and identifiers.
    """
    rules = {k: (T._parse_datatype_string(v) if isinstance(v, str) else v)
             for k, v in dict(type_rules or {}).items()}
    fields = []
    for name in columns:
        dtype = rules.get(name)
        if dtype is None:
            dtype = next((t for k, t in rules.items() if k.startswith("*") and name.endswith(k[1:])),
                         default)
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def read_delimited(spark: SparkSession, path, schema: T.StructType, sep: str = ",",
                   header: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Delimited text with a fixed schema; ``mode`` is PERMISSIVE or DROPMALFORMED."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", str(header).lower())
            .option("mode", mode).csv(path))


def month_starts(run_day, n: int) -> list[dt.date]:
    """First days of the run day's month and the n - 1 months before it, oldest first."""
    r = as_date(run_day)
    out = []
    y, m = r.year, r.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        y, m = (y, m - 1) if m > 1 else (y - 1, 12)
    return out[::-1]


def read_recent_months(df: DataFrame, date_col: str, run_day, n: int = 3) -> DataFrame:
    """Rows of the run day's calendar month and the n - 1 months before it.

    Months without rows simply contribute nothing; the bounds are literals,
    so a partitioned table prunes to exactly these months.
    """
    starts = month_starts(run_day, n)
    r = as_date(run_day)
    nxt = dt.date(r.year + (r.month == 12), r.month % 12 + 1, 1)
    return df.where((F.col(date_col) >= F.lit(starts[0])) & (F.col(date_col) < F.lit(nxt)))


def existing_month_folders(spark: SparkSession, root: str, run_day, n: int = 3) -> list[str]:
    """Paths of ``<root>/yyyy-MM*`` folders for the last n months that exist (storage listing only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    found = []
    for start in month_starts(run_day, n):
        statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{start:%Y-%m}*"))
        found += [st.getPath().toString() for st in (statuses or [])]
    return sorted(found)


def read_month_folders(spark: SparkSession, root: str, schema: T.StructType, run_day, n: int = 3,
                       sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited files of the last n monthly folders, skipping months that have no folder.

    One read over all existing folders, so the files of every month are
    scanned in parallel; with no folder at all the result is empty.
    """
    paths = existing_month_folders(spark, root, run_day, n)
    if not paths:
        return spark.createDataFrame([], schema)
    return read_delimited(spark, paths, schema, sep=sep, header=header)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """A whole relational table; give a numeric partition column to read it in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()
