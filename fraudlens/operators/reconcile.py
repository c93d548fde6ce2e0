"""Reconciliation of two versions of a table: schema, counts, duplicate keys and values.

Every check is a distributed aggregate or join; the only rows that reach the
driver are the one-row summaries and bounded samples.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_COLUMNS = ("load_ts", "snapshot_date")


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def schema_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Columns present on one side only, or with different types (nullability ignored)."""
    spark = left.sparkSession
    schema = "column_name string, t string"
    lt = spark.createDataFrame([(f.name, _type_name(f.dataType)) for f in left.schema.fields], schema)
    rt = spark.createDataFrame([(f.name, _type_name(f.dataType)) for f in right.schema.fields], schema)
    j = lt.alias("l").join(rt.alias("r"), "column_name", "full")
    status = (F.when(F.col("r.t").isNull(), "left_only").when(F.col("l.t").isNull(), "right_only")
              .otherwise("changed"))
    return (j.where(~F.col("l.t").eqNullSafe(F.col("r.t")))
            .select("column_name", status.alias("status"), F.col("l.t").alias("left_type"),
                    F.col("r.t").alias("right_type")))


def count_check(left: DataFrame, right: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Row counts of both sides, per partition value when ``partition_col`` is given."""
    if partition_col is None:
        lc = left.agg(F.count(F.lit(1)).alias("left_rows"))
        rc = right.agg(F.count(F.lit(1)).alias("right_rows"))
        j = lc.crossJoin(rc)
    else:
        lc = left.groupBy(partition_col).agg(F.count(F.lit(1)).alias("left_rows"))
        rc = right.groupBy(partition_col).agg(F.count(F.lit(1)).alias("right_rows"))
        j = lc.join(rc, partition_col, "full")
    cols = ([partition_col] if partition_col else []) + [
        F.coalesce("left_rows", F.lit(0)).alias("left_rows"), F.coalesce("right_rows", F.lit(0)).alias("right_rows")]
    out = j.select(*cols)
    return out.withColumn("matched", F.col("left_rows") == F.col("right_rows"))


def duplicate_keys(df: DataFrame, key) -> DataFrame:
    """Repeated keys, their row counts and the sorted non-key columns with conflicting values.

    A column conflicts when it takes two or more distinct values among the
    key's rows, null counting as a value of its own: its minimum and maximum
    differ, or it is null on some rows but not on all. These are plain
    aggregates, so no per-column distinct expansion is needed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    aggs = [F.count(F.lit(1)).alias("dup_count")]
    for c in others:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
    g = df.groupBy(*keys).agg(*aggs).where(F.col("dup_count") > 1)

    def conflict(c):
        some_null = (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("dup_count"))
        return some_null | ~F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}"))

    conflicts = F.array_compact(F.array(*[F.when(conflict(c), F.lit(c)) for c in others])) \
        if others else F.array().cast("array<string>")
    return g.select(*keys, "dup_count", F.sort_array(conflicts).alias("conflicting_columns"))


def data_diff(left: DataFrame, right: DataFrame, key, cols=None,
              exclude=AUDIT_COLUMNS) -> DataFrame:
    """Keyed rows that differ, side by side, null-safely; one-sided keys included.

    ``status`` is left_only, right_only or changed. Compared columns default
    to every shared non-key, non-audit column. Null keys are equal, too. Rows
    may repeat: those that both sides have equally often are no difference,
    and what is left over of a key is paired in the order of its values. So a
    table never differs from itself, and one row that is missing is one row
    of the result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if cols is None:
        cols = [c for c in left.columns if c in right.columns and c not in keys and c not in exclude]

    def counted(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy(*[F.col(c).alias(f"{name}_{c}") for c in [*keys, *cols]])
                .agg(F.count(F.lit(1)).alias(f"_{name}_rows")))

    def left_over(df: DataFrame, name: str, other: str) -> DataFrame:
        more = F.col(f"_{name}_rows") - F.coalesce(f"_{other}_rows", F.lit(0))
        rows = df.where(more > 0).select(*[f"{name}_{c}" for c in [*keys, *cols]],
                                         F.explode(F.sequence(F.lit(1).cast("long"), more)).alias("_copy"))
        nth = F.row_number().over(Window.partitionBy(*[f"{name}_{k}" for k in keys]).orderBy(*[f"{name}_{c}" for c in cols], "_copy"))
        return rows.select("*", nth.alias(f"_{name}_nth")).drop("_copy")

    equal = lambda names: reduce(lambda a, b: a & b, [F.col(f"left_{c}").eqNullSafe(F.col(f"right_{c}")) for c in names])
    both = counted(left, "left").join(counted(right, "right"), equal([*keys, *cols]), "full")
    j = left_over(both, "left", "right").join(left_over(both, "right", "left"),
                                              equal(keys) & (F.col("_left_nth") == F.col("_right_nth")), "full")
    status = (F.when(F.col("_right_nth").isNull(), "left_only").when(F.col("_left_nth").isNull(), "right_only")
              .otherwise("changed"))
    side_cols = []
    for c in cols:
        side_cols += [f"left_{c}", f"right_{c}"]
    return j.select(*[F.coalesce(f"left_{k}", f"right_{k}").alias(k) for k in keys], status.alias("status"), *side_cols)


def repeated_row_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each row that occurs more often in one table than in the other, with both counts.

    Rows are compared over all columns of ``left`` as they stand; null equals
    null. Counting before the shuffle folds rows that repeat very often.
    """
    columns = left.columns
    sides = (left.withColumns({"_l": F.lit(1), "_r": F.lit(0)})
             .unionByName(right.select(*columns).withColumns({"_l": F.lit(0), "_r": F.lit(1)})))
    return (sides.groupBy(*columns).agg(F.sum("_l").alias("left_count"), F.sum("_r").alias("right_count"))
            .where("left_count != right_count"))


def duplicate_key_values(df: DataFrame, key, texts: dict) -> DataFrame:
    """Per repeated key and column, the values that contradict each other.

    ``texts`` gives each compared column as a text expression. A first pass
    finds the keys with a contradiction by plain aggregates; only their rows
    are gathered in the second. Columns: the keys, ``column_name``,
    ``column_values`` (different texts, ascending), ``null_rows`` and ``key_rows``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = df.select(*keys, *[t.alias(f"_t_{c}") for c, t in texts.items()])
    differs = reduce(lambda a, b: a | b, [
        (F.min(f"_t_{c}") != F.max(f"_t_{c}")) | ((F.count(f"_t_{c}") > 0) & (F.count(f"_t_{c}") < F.count(F.lit(1)))) for c in texts])
    found = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("key_rows"), differs.alias("_differs"))
             .where("_differs").select(*[F.col(k).alias(f"_k_{k}") for k in keys], "key_rows"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_t_{c}").alias("value")) for c in texts]))
    counted = (rows.join(found, same).select(*keys, "key_rows", cells.alias("_cell"))
               .groupBy(*keys, "key_rows", "_cell.column_name", "_cell.value").agg(F.count(F.lit(1)).alias("_rows")))
    values = (counted.groupBy(*keys, "key_rows", "column_name")
              .agg(F.sort_array(F.collect_list("value")).alias("column_values"),
                   F.sum(F.when(F.col("value").isNull(), F.col("_rows")).otherwise(0)).alias("null_rows")))
    return (values.where((F.size("column_values") > 1) | (F.size("column_values") == 1) & (F.col("null_rows") > 0))
            .select(*keys, "column_name", "column_values", "null_rows", "key_rows"))


def tolerant_diff(left: DataFrame, right: DataFrame, key: str, cols) -> DataFrame:
    """Diff on trimmed keys treating null as empty; each side rendered as '|'-joined text.

    Dates render as yyyy-MM-dd and nulls as ''. Each side's full row count is
    attached to every output row. Repeated keys are treated as in :func:`data_diff`.
    """
    def render(df):
        parts = [F.trim(F.col(key))] + [
            F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd") if isinstance(df.schema[c].dataType, T.DateType)
                       else F.col(c).cast("string"), F.lit("")) for c in cols]
        return df.select(F.trim(F.col(key)).alias(key), F.concat_ws("|", *parts).alias("_row"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_v_{c}") for c in cols])

    lc = left.agg(F.count(F.lit(1)).alias("left_table_rows"))
    rc = right.agg(F.count(F.lit(1)).alias("right_table_rows"))
    values = ["_row", *[f"_v_{c}" for c in cols]]
    out = data_diff(render(left), render(right), key, values).select(
        key, "status", F.col("left__row").alias("left_row"), F.col("right__row").alias("right_row"))
    return out.crossJoin(lc).crossJoin(rc)


def key_audit(df: DataFrame, key, sample: int = 20):
    """Rows with a non-null key, each distinct row once; plus bounded samples of offenders.

    Returns (clean rows, up to ``sample`` null-key rows, up to ``sample``
    duplicated keys with their counts). Samples are ordered deterministically.
    """
    keys = [key] if isinstance(key, str) else list(key)
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    nulls = df.where(null_key).orderBy(*df.columns).limit(sample)
    present = df.where(~null_key)
    dups = (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            .orderBy(F.col("rows").desc(), *keys).limit(sample))
    return present.distinct(), nulls, dups


def numbers_by_value(df: DataFrame, keys, cols) -> DataFrame:
    """Distinct rows with integers as bigint and other numbers as double, so that types do not count as differences."""
    out = []
    for c in cols:
        t = df.schema[c].dataType
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            out.append(F.col(c).cast("bigint").alias(c))
        elif isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*keys, *out).distinct()


def _repeated_key_count(df: DataFrame, keys) -> DataFrame:
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).alias("_dups")))


def pair_summary(name: str, left: DataFrame, right: DataFrame, key) -> DataFrame:
    """One row: both counts, schema, duplicate-key and value discrepancy counts, and a pass flag.

    Values compare null-safely; numbers compare by value across integer widths.
    Every figure is a one-row aggregate, combined by cross joins of single rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    shared = [c for c in left.columns if c in right.columns and c not in keys]
    counts = (left.agg(F.count(F.lit(1)).alias("left_rows"))
              .crossJoin(right.agg(F.count(F.lit(1)).alias("right_rows"))))
    schema_n = schema_diff(left, right).agg(F.count(F.lit(1)).alias("schema_diffs"))
    dups = (_repeated_key_count(left, keys).withColumnRenamed("_dups", "_dl")
            .crossJoin(_repeated_key_count(right, keys).withColumnRenamed("_dups", "_dr"))
            .select((F.col("_dl") + F.col("_dr")).alias("duplicate_keys")))
    diffs = (data_diff(numbers_by_value(left, keys, shared), numbers_by_value(right, keys, shared),
                       keys, shared)
             .select(*keys).distinct().agg(F.count(F.lit(1)).alias("data_diffs")))
    out = counts.crossJoin(schema_n).crossJoin(dups).crossJoin(diffs)
    passed = ((F.col("left_rows") == F.col("right_rows")) & (F.col("schema_diffs") == 0)
              & (F.col("duplicate_keys") == 0) & (F.col("data_diffs") == 0))
    return out.select(F.lit(name).alias("pair_name"), "left_rows", "right_rows",
                      F.col("schema_diffs").cast("bigint").alias("schema_diffs"),
                      F.col("duplicate_keys").cast("bigint").alias("duplicate_keys"),
                      F.col("data_diffs").cast("bigint").alias("data_diffs"), passed.alias("passed"))


def validation_summary(pairs) -> DataFrame:
    """One summary row per (name, left, right, key) pair."""
    return reduce(lambda a, b: a.unionByName(b), [pair_summary(*p) for p in pairs])
