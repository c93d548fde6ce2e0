"""Ingest cleaning: normalisation, replay removal, blanks, conformance, unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import codes
from fraudlens.functions.dates import date_from_parts, timestamp_from_parts

TIME_PARTS = ("yy", "mm", "dd", "hh", "mi", "ss")

NORMALIZED_AUTH_COLUMNS = (
    "auth_id", "card_token", "card_number", "amount", "payment_amount", "outcome_code",
    "special_condition", "security_level", "ecommerce_indicator", "auth_value",
    "channel_tag", "strategy", "entry_mode", "card_code_result", "address_result",
    "merchant_id", "merchant_name", "merchant_category", "merchant_country",
    "score_1", "score_2", "score_3", "event_ts", "load_date",
)


def normalize_auth_columns(raw: DataFrame, trim_cols=codes.AUTH_CODE_COLUMNS,
                           century: int = 2000, keep_event_date: bool = True) -> DataFrame:
    """Trim codes, pad entry modes and build the event time (no de-duplication).

    ``event_date`` is built from the date parts alone, so a row with an
    impossible time of day still has a date; ``event_ts`` needs all six parts.
    """
    trims = set(trim_cols)
    cols: list[Column] = []
    for name in raw.columns:
        if name in TIME_PARTS:
            continue
        if name == "entry_mode":
            cols.append(codes.pad_entry_mode("entry_mode").alias("entry_mode"))
        elif name in trims:
            cols.append(F.trim(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    cols.append(timestamp_from_parts(*TIME_PARTS, century=century).alias("event_ts"))
    if keep_event_date:
        cols.append(date_from_parts("yy", "mm", "dd", century=century).alias("event_date"))
    return raw.select(*cols)


def row_hashes(df: DataFrame, exclude=()) -> dict[str, Column]:
    """Two 64-bit hashes of each row, which together stand for all its columns but ``exclude``.

    Nulls are told apart from other values and from each other's places.
    """
    names = sorted(c for c in df.columns if c not in exclude)
    parts = [*names, *[F.col(c).isNull() for c in names]]
    return {f"_row_hash_{n}": F.xxhash64(F.lit(n), *parts) for n in (1, 2)}


def drop_replays(df: DataFrame, arrival_col: str = "load_date", columns=None, since=None) -> DataFrame:
    """Rows equal in every column but ``arrival_col`` become one, keeping the earliest arrival.

    A grouping aggregate on all other columns: partial aggregation removes
    replays inside each input partition before the shuffle. With ``columns``
    only these are returned; the others then count by a 128-bit hash of the
    row, so that they need not be shuffled. With ``since`` only rows that first
    arrived on or after that day are returned; of the earlier ones nothing but
    the hashes is shuffled.
    """
    if columns is None and since is None:
        keys = [c for c in df.columns if c != arrival_col]
        return df.groupBy(*keys).agg(F.min(arrival_col).alias(arrival_col)).select(*df.columns)
    out, hashes = list(columns or df.columns), row_hashes(df, (arrival_col,))
    kept = [c for c in out if c != arrival_col]
    late = df if since is None else df.where(F.col(arrival_col) >= F.lit(since))
    rows = (late.select(*kept, arrival_col, *[h.alias(n) for n, h in hashes.items()])
            .groupBy(*hashes, *kept).agg(F.min(arrival_col).alias(arrival_col)))
    if since is not None:
        earlier = df.where(F.col(arrival_col) < F.lit(since)).select(*[h.alias(n) for n, h in hashes.items()])
        rows = rows.join(earlier, list(hashes), "left_anti")
    return rows.select(*out)


def anti_join_all(left: DataFrame, right: DataFrame, exclude=()) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal (null-safely) in every shared column."""
    cols = [c for c in left.columns if c not in exclude and c in right.columns]
    r = right.select(*cols).distinct()
    cond = [left[c].eqNullSafe(r[c]) for c in cols]
    return left.join(r, cond, "left_anti")


def normalize_auths(raw: DataFrame, trim_cols=codes.AUTH_CODE_COLUMNS,
                    century: int = 2000) -> DataFrame:
    """Normalised, replay-free authorizations with ``event_ts`` in place of the time parts."""
    norm = normalize_auth_columns(raw, trim_cols, century, keep_event_date=False)
    return drop_replays(norm).select(*[c for c in NORMALIZED_AUTH_COLUMNS if c in norm.columns])


def blank_to_null_columns(df: DataFrame, cols, required=()) -> DataFrame:
    """Trim ``cols``, turn blanks to null and drop rows lacking any ``required`` column."""
    out = df.select(*[codes.blank_to_null(c).alias(c) if c in cols else F.col(c)
                      for c in df.columns])
    for c in required:
        out = out.where(F.col(c).isNotNull())
    return out


def conform(df: DataFrame, contract) -> DataFrame:
    """Project to an output contract in one ``select``.

    ``contract`` is a sequence of ``(name, type)`` or ``(name, type, expr)``;
    a missing expression means the column of the same name. Decimal and
    double columns given as ``("x", "double", 2)`` are rounded to 2 places.
    """
    cols = []
    for item in contract:
        name, dtype = item[0], item[1]
        expr = item[2] if len(item) > 2 else None
        if isinstance(expr, int):
            cols.append(F.round(F.col(name), expr).cast(dtype).alias(name))
        elif expr is None:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols)


def live_families(accounts: DataFrame, placeholder: str = codes.PLACEHOLDER_FAMILY) -> DataFrame:
    """Every (family_id, trimmed card_id) of a family with at least one open card row.

    A row is open when its trimmed status is A, blank or null; ``is_open`` tells
    whether the card itself has an open row on any system.
    """
    status = F.trim(F.col("status"))
    is_open = F.col("status").isNull() | (status == "") | (status == "A")
    cards = (accounts.where(F.trim("family_id") != placeholder)
             .select("family_id", F.trim("card_id").alias("card_id"), is_open.alias("open_row"))
             .groupBy("family_id", "card_id").agg(F.bool_or("open_row").alias("is_open")))
    live = cards.groupBy("family_id").agg(F.bool_or("is_open").alias("_live")).where("_live")
    return cards.join(live.select("family_id"), "family_id", "left_semi")


def explode_ids(df: DataFrame, col: str, outer: bool = False, alias: str | None = None) -> DataFrame:
    """One row per member of an id array (or of a ``"[a, b]"`` string)."""
    c = F.col(col)
    field = [f for f in df.schema.fields if f.name == col][0]
    if field.dataType.typeName() == "string":
        c = F.split(F.regexp_replace(c, r"[\[\]\s]", ""), ",")
    fn = F.explode_outer if outer else F.explode
    return df.withColumn(alias or col, fn(c))


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """NaN to null on floating columns, then per-column defaults for nulls."""
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    out = df.select(*[F.nanvl(F.col(c), F.lit(None)).alias(c) if c in floats else F.col(c)
                      for c in df.columns])
    return out.fillna(defaults)


def union_shards(dfs, columns, distinct: bool = False) -> DataFrame:
    """Project differently shaped shards to shared columns and append them."""
    parts = [d.select(*columns) for d in dfs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct() if distinct else out


def missing_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that ``right`` lacks."""
    return left.subtract(right)
