"""Trailing-window and lifetime aggregates.

Features are declared as :class:`WindowSpec` values. A list of specs expands
to the expressions of one ``groupBy().agg()``, evaluated in two levels:

1. per fact key (usually ``card_token``): every spec contributes *partial*
   columns -- counts, exact decimal sums and exact decimal sums of squares --
   computed with map-side partial aggregation right after the scan;
2. per entity (family, customer, ...): the small per-key partials are joined
   to the key -> entity map and added up, then finalised into counts, sums,
   means, population deviations, rates and shares.

All partials are additive, so the second level is exact: means are
``sum / n`` and deviations ``sqrt(n*sumsq - sum^2) / n`` over exact decimals,
free of floating-point cancellation. The raw fact rows never go through the
entity join, and a hot key is folded into one partial row per input split
before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.dates import in_window

COUNT, SUM, MEAN, STD, RATE_COUNT, RATE_SUM, COUNT_SHARE, SUM_SHARE = (
    "count", "sum", "mean", "std", "rate_count", "rate_sum", "count_share", "sum_share")


def _true() -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class WindowSpec:
    """One feature family: a measure of rows matching ``predicate`` per window.

    ``name`` is a pattern with ``{n}`` for the window length (for example
    ``"sale_count_{n}d"``). ``value`` is the measured column for sums, means
    and deviations; ``base`` is the denominator predicate of shares.
    ``bands`` optionally replaces windows by explicit (label, lo, hi) age bands.
    """

    name: str
    measure: str
    windows: tuple = ()
    predicate: Column | None = None
    value: Column | None = None
    base: Column | None = None
    bands: tuple = field(default=())
    amount_type: str = "decimal(29,2)"
    scale: int = 0

    def _units(self) -> Column:
        """The measured value in integer units of its last decimal place (cents for scale 2).

        Sums of such longs are exact and much cheaper than wide-decimal sums;
        overflow raises instead of wrapping.
        """
        if self.scale:
            return (self.value * F.lit(10 ** self.scale)).cast("bigint")
        return self.value

    def _from_units(self, col: Column, as_double: bool = False) -> Column:
        if not self.scale:
            return col.cast("double") if as_double else col
        if as_double:
            return col.cast("double") / F.lit(float(10 ** self.scale))
        return (col.cast("decimal(38,0)") / F.lit(10 ** self.scale)).cast(self.amount_type)

    def _ranges(self):
        if self.bands:
            return [(label, lo, hi) for label, lo, hi in self.bands]
        return [(str(n), 1, n) for n in self.windows]

    def _cond(self, age: Column, lo: int, hi: int) -> Column:
        p = self.predicate if self.predicate is not None else _true()
        return p & in_window(age, hi, lo)

    def out_name(self, label: str) -> str:
        return self.name.format(n=label)

    def partials(self, age: Column) -> list[Column]:
        cols = []
        for label, lo, hi in self._ranges():
            stem = "_p_" + self.out_name(label)
            cond = self._cond(age, lo, hi)
            m = self.measure
            if m in (COUNT, RATE_COUNT):
                cols.append(F.count_if(cond).alias(stem + "_c"))
            elif m in (SUM, RATE_SUM):
                cols.append(F.sum(F.when(cond, F.coalesce(self._units(), F.lit(0)))).alias(stem + "_s"))
            elif m in (MEAN, STD):
                v = F.when(cond, self._units())
                cols.append(F.count(v).alias(stem + "_n"))
                cols.append(F.sum(v).alias(stem + "_s"))
                if m == STD:
                    exact = v.cast("decimal(38,0)") if self.scale else v
                    cols.append(F.sum(exact * exact).alias(stem + "_q"))
            elif m == COUNT_SHARE:
                b = in_window(age, hi, lo) & self.base
                cols.append(F.count_if(b).alias(stem + "_b"))
                cols.append(F.count_if(b & self.predicate).alias(stem + "_c"))
            elif m == SUM_SHARE:
                base_cond = in_window(age, hi, lo) & self.base
                amt = F.coalesce(self._units(), F.lit(0))
                cols.append(F.sum(F.when(base_cond, amt)).alias(stem + "_b"))
                cols.append(F.sum(F.when(base_cond & self.predicate, amt)).alias(stem + "_s"))
            else:
                raise ValueError(f"unknown measure {m}")
        return cols

    def finals(self) -> list[Column]:
        out = []
        for label, lo, hi in self._ranges():
            name = self.out_name(label)
            p = "_p_" + name
            m = self.measure
            if m == COUNT:
                out.append(F.coalesce(F.col(p + "_c"), F.lit(0)).cast("bigint").alias(name))
            elif m == SUM:
                out.append(F.coalesce(self._from_units(F.col(p + "_s")), F.lit(0)).cast(self.amount_type)
                           .alias(name))
            elif m == RATE_COUNT:
                out.append((F.coalesce(F.col(p + "_c"), F.lit(0)).cast("double") / F.lit(float(hi))).alias(name))
            elif m == RATE_SUM:
                out.append((F.coalesce(self._from_units(F.col(p + "_s"), True), F.lit(0.0))
                            / F.lit(float(hi))).alias(name))
            elif m == MEAN:
                n = F.col(p + "_n")
                out.append(F.when(n > 0, self._from_units(F.col(p + "_s"), True) / n).alias(name))
            elif m == STD:
                n, s, q = F.col(p + "_n"), F.col(p + "_s"), F.col(p + "_q")
                if self.scale:
                    s = s.cast("decimal(38,0)")
                var_units = F.greatest((n * q - s * s).cast("double"), F.lit(0.0))
                out.append(F.when(n > 0, self._from_units(F.sqrt(var_units), True) / n).alias(name))
            elif m == COUNT_SHARE:
                out.append(F.try_divide(F.col(p + "_c").cast("double"),
                                        F.col(p + "_b").cast("double")).alias(name))
            elif m == SUM_SHARE:
                out.append(F.try_divide(F.coalesce(F.col(p + "_s"), F.lit(0)).cast("double"),
                                        F.col(p + "_b").cast("double")).alias(name))
        return out


def _partial_columns(specs, age: Column) -> list[Column]:
    cols = []
    for s in specs:
        cols.extend(s.partials(age))
    return cols


def aggregate_windows(events: DataFrame, specs, key, age_col: str = "age",
                      entity_map: DataFrame | None = None, entity_key=None) -> DataFrame:
    """Evaluate ``specs`` per ``key`` -- or, with ``entity_map``, per entity.

    ``entity_map`` maps ``key`` to ``entity_key`` (for example card_token to
    family_id). A fact reaching two entities counts in both.
    """
    keys = [key] if isinstance(key, str) else list(key)
    age = F.col(age_col)
    partial = events.groupBy(*keys).agg(*_partial_columns(specs, age))
    pcols = [c for c in partial.columns if c not in keys]
    if entity_map is not None:
        ekeys = [entity_key] if isinstance(entity_key, str) else list(entity_key)
        partial = (partial.join(entity_map, keys)
                   .groupBy(*ekeys).agg(*[F.sum(c).alias(c) for c in pcols]))
        keys = ekeys
    finals = []
    for s in specs:
        finals.extend(s.finals())
    return partial.select(*keys, *finals)


def distinct_in_windows(events: DataFrame, value: Column, windows, name: str, key,
                        age_col: str = "age", predicate: Column | None = None,
                        entity_map: DataFrame | None = None, entity_key=None) -> DataFrame:
    """Distinct non-blank values per key (or entity) in each window.

    Reduced first to the youngest age of each (key, value) pair, so a value is
    counted in window n exactly when its youngest age is at most n; no
    multi-distinct ``Expand`` and no per-key value sets.
    """
    keys = [key] if isinstance(key, str) else list(key)
    p = predicate if predicate is not None else _true()
    age = F.col(age_col)
    top = max(windows)
    v = (events.where(p & in_window(age, top) & value.isNotNull() & (F.trim(value) != ""))
         .groupBy(*keys, value.alias("_v")).agg(F.min(age).alias("_age")))
    if entity_map is not None:
        ekeys = [entity_key] if isinstance(entity_key, str) else list(entity_key)
        v = v.join(entity_map, keys).groupBy(*ekeys, "_v").agg(F.min("_age").alias("_age"))
        keys = ekeys
    return v.groupBy(*keys).agg(*[F.count_if(F.col("_age") <= n).alias(name.format(n=n))
                                  for n in windows])


def top_values(events: DataFrame, category: Column, amount: Column, windows, key,
               list_name: str, amount_name: str, per_day: bool = True, age_col: str = "age",
               predicate: Column | None = None, entity_map: DataFrame | None = None,
               entity_key=None, amount_type: str = "decimal(29,2)") -> DataFrame:
    """Every category tied for the largest total amount in each window, and that amount.

    Totals are exact decimals per (key, category); ties are all kept and
    listed sorted. Per key the work is bounded by its number of categories.
    """
    keys = [key] if isinstance(key, str) else list(key)
    p = predicate if predicate is not None else _true()
    age = F.col(age_col)
    top = max(windows)
    amt = F.coalesce(amount, F.lit(0))
    base = events.where(p & in_window(age, top) & category.isNotNull())
    per = base.groupBy(*keys, category.alias("_cat")).agg(
        *[F.sum(F.when(in_window(age, n), amt)).alias(f"_t{n}") for n in windows])
    if entity_map is not None:
        ekeys = [entity_key] if isinstance(entity_key, str) else list(entity_key)
        per = (per.join(entity_map, keys).groupBy(*ekeys, "_cat")
               .agg(*[F.sum(f"_t{n}").alias(f"_t{n}") for n in windows]))
        keys = ekeys
    w = Window.partitionBy(*keys)
    per = per.select(*keys, "_cat", *[F.col(f"_t{n}") for n in windows],
                     *[F.max(f"_t{n}").over(w).alias(f"_m{n}") for n in windows])
    aggs = []
    for n in windows:
        lst = F.sort_array(F.collect_list(F.when(F.col(f"_t{n}") == F.col(f"_m{n}"), F.col("_cat"))))
        aggs.append(lst.alias(f"_l{n}"))
        aggs.append(F.max(f"_m{n}").alias(f"_a{n}"))
    grouped = per.groupBy(*keys).agg(*aggs)
    outs = []
    for n in windows:
        outs.append(F.when(F.size(f"_l{n}") > 0, F.col(f"_l{n}")).alias(list_name.format(n=n)))
        a = F.col(f"_a{n}")
        outs.append(((a.cast("double") / F.lit(float(n))) if per_day else a.cast(amount_type))
                    .alias(amount_name.format(n=n)))
    return grouped.select(*keys, *outs)


def daily_volatility(events: DataFrame, amount: Column, windows, key, age_col: str = "age",
                     predicate: Column | None = None, entity_map: DataFrame | None = None,
                     entity_key=None, count_name: str = "daily_count_std_{n}d",
                     amount_name: str = "daily_amount_std_{n}d") -> DataFrame:
    """Population deviation of daily count and amount over n days, idle days as 0.

    With daily totals x over active days, the padded deviation over n days is
    ``sqrt(n*sum(x^2) - sum(x)^2) / n``, evaluated over exact integers and
    decimals. Null when the window has no matching row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    p = predicate if predicate is not None else _true()
    age = F.col(age_col)
    top = max(windows)
    daily = (events.where(p & in_window(age, top))
             .groupBy(*keys, age.alias("_age"))
             .agg(F.count(F.lit(1)).alias("_c"), F.sum(F.coalesce(amount, F.lit(0))).alias("_a")))
    if entity_map is not None:
        ekeys = [entity_key] if isinstance(entity_key, str) else list(entity_key)
        daily = (daily.join(entity_map, keys).groupBy(*ekeys, "_age")
                 .agg(F.sum("_c").alias("_c"), F.sum("_a").alias("_a")))
        keys = ekeys
    aggs = []
    for n in windows:
        w = F.col("_age") <= n
        aggs += [F.sum(F.when(w, F.col("_c"))).alias(f"_c1_{n}"),
                 F.sum(F.when(w, F.col("_c") * F.col("_c"))).alias(f"_c2_{n}"),
                 F.sum(F.when(w, F.col("_a"))).alias(f"_a1_{n}"),
                 F.sum(F.when(w, F.col("_a") * F.col("_a"))).alias(f"_a2_{n}")]
    g = daily.groupBy(*keys).agg(*aggs)

    def dev(s1, s2, n):
        return F.when(F.col(s1).isNotNull(), F.sqrt(F.greatest(
            (F.lit(n) * F.col(s2) - F.col(s1) * F.col(s1)).cast("double"), F.lit(0.0))) / F.lit(float(n)))

    return g.select(*keys, *[dev(f"_c1_{n}", f"_c2_{n}", n).alias(count_name.format(n=n)) for n in windows],
                    *[dev(f"_a1_{n}", f"_a2_{n}", n).alias(amount_name.format(n=n)) for n in windows])


def active_day_stats(events: DataFrame, key, lo: int = 2, hi: int = 31, age_col: str = "age",
                     predicate: Column | None = None, entity_map: DataFrame | None = None,
                     entity_key=None, mean_name: str = "active_day_count_mean",
                     std_name: str = "active_day_count_std") -> DataFrame:
    """Mean and population deviation of the daily count over active days with lo <= age <= hi."""
    keys = [key] if isinstance(key, str) else list(key)
    p = predicate if predicate is not None else _true()
    age = F.col(age_col)
    daily = events.where(p & in_window(age, hi, lo)).groupBy(*keys, age.alias("_age")).agg(
        F.count(F.lit(1)).alias("_c"))
    if entity_map is not None:
        ekeys = [entity_key] if isinstance(entity_key, str) else list(entity_key)
        daily = daily.join(entity_map, keys).groupBy(*ekeys, "_age").agg(F.sum("_c").alias("_c"))
        keys = ekeys
    g = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum("_c").alias("_s"),
                                 F.sum(F.col("_c") * F.col("_c")).alias("_q"))
    return g.select(*keys, (F.col("_s").cast("double") / F.col("_n")).alias(mean_name),
                    (F.sqrt(F.greatest((F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")).cast("double"),
                                       F.lit(0.0))) / F.col("_n")).alias(std_name))


def new_counterparty_amount(events: DataFrame, party: Column, amount: Column, key,
                            lookback: int = 90, age_col: str = "age",
                            entity_map: DataFrame | None = None, entity_key=None,
                            name: str = "new_merchant_amount_1d") -> DataFrame:
    """Yesterday's amount at counterparties unseen at ages 2 .. lookback + 1; null if none."""
    keys = [key] if isinstance(key, str) else list(key)
    age = F.col(age_col)
    rows = events.where(in_window(age, lookback + 1) & party.isNotNull() & (F.trim(party) != ""))
    per = rows.groupBy(*keys, F.trim(party).alias("_party")).agg(
        F.count_if(age == 1).alias("_y"), F.sum(F.when(age == 1, F.coalesce(amount, F.lit(0)))).alias("_amt"),
        F.count_if(age >= 2).alias("_prior"))
    if entity_map is not None:
        ekeys = [entity_key] if isinstance(entity_key, str) else list(entity_key)
        per = (per.join(entity_map, keys).groupBy(*ekeys, "_party")
               .agg(F.sum("_y").alias("_y"), F.sum("_amt").alias("_amt"), F.sum("_prior").alias("_prior")))
        keys = ekeys
    return (per.where((F.col("_y") > 0) & (F.col("_prior") == 0))
            .groupBy(*keys).agg(F.sum("_amt").cast("decimal(29,2)").alias(name)))


def last_n(events: DataFrame, key, order_cols, fields, n: int = 10,
           entity_map: DataFrame | None = None, entity_key=None,
           name: str = "last_auths") -> DataFrame:
    """The ``n`` newest rows per key (or entity) as an array of structs, newest first.

    ``order_cols`` are sorted descending; the first ``n`` per group are kept
    with a rank filter that Spark turns into a map-side group limit, so a hot
    key ships at most ``n`` rows per input split. With ``entity_map``, each
    fact key is limited first, and the entity's top ``n`` is taken from the
    union of its keys' lists.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def limited(df, ks):
        w = Window.partitionBy(*ks).orderBy(*[F.col(c).desc() for c in order_cols])
        return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")

    cols = list(dict.fromkeys(list(order_cols) + list(fields)))
    top = limited(events.select(*keys, *cols), keys)
    if entity_map is not None:
        ekeys = [entity_key] if isinstance(entity_key, str) else list(entity_key)
        top = limited(top.join(entity_map, keys).select(*ekeys, *cols), ekeys)
        keys = ekeys
    sort_key = F.struct(*[F.col(c) for c in order_cols])
    entry = F.struct(sort_key.alias("_k"), F.struct(*[F.col(f) for f in fields]).alias("_e"))
    packed = top.groupBy(*keys).agg(F.sort_array(F.collect_list(entry), asc=False).alias("_l"))
    return packed.select(*keys, F.transform("_l", lambda x: x["_e"]).alias(name))


def category_partials(events: DataFrame, kinds: dict, amount: Column, windows, key, age_col: str = "age",
                      distinct_predicate: Column | None = None, entity_map: DataFrame | None = None,
                      entity_key=None) -> DataFrame:
    """One pass for several categorical features: per (key, kind, value), the youngest age of a row
    matching ``distinct_predicate`` and the amount total of each window.

    ``kinds`` maps a kind name to its value expression (null values are
    skipped). Each fact row is expanded to one row per kind, so a single
    shuffle serves every kind; :func:`distinct_from_partials` and
    :func:`top_from_partials` then read the result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    age = F.col(age_col)
    top = max(windows)
    dp = distinct_predicate if distinct_predicate is not None else _true()
    kv = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.cast("string").alias("value"))
                             for k, v in kinds.items()]))
    rows = (events.where(in_window(age, top))
            .select(*keys, age.alias("_age"), F.coalesce(amount, F.lit(0)).alias("_amt"), dp.alias("_dp"),
                    kv.alias("_kv"))
            .select(*keys, "_age", "_amt", "_dp", F.col("_kv.kind").alias("kind"), F.col("_kv.value").alias("value"))
            .where(F.col("value").isNotNull()))
    per = rows.groupBy(*keys, "kind", "value").agg(
        F.min(F.when(F.col("_dp"), F.col("_age"))).alias("_match_age"),
        *[F.sum(F.when(F.col("_age") <= n, F.col("_amt"))).alias(f"_t{n}") for n in windows])
    if entity_map is not None:
        ekeys = [entity_key] if isinstance(entity_key, str) else list(entity_key)
        per = (per.join(entity_map, keys).groupBy(*ekeys, "kind", "value")
               .agg(F.min("_match_age").alias("_match_age"), *[F.sum(f"_t{n}").alias(f"_t{n}") for n in windows]))
    return per


def distinct_from_partials(per: DataFrame, key, kind: str, windows, name: str) -> DataFrame:
    """Distinct non-blank values of one kind whose youngest matching age falls in each window."""
    keys = [key] if isinstance(key, str) else list(key)
    rows = per.where((F.col("kind") == kind) & (F.trim("value") != ""))
    return rows.groupBy(*keys).agg(*[F.count_if(F.col("_match_age") <= n).alias(name.format(n=n))
                                     for n in windows])


def top_from_partials(per: DataFrame, key, kind: str, windows, list_name: str, amount_name: str,
                      per_day: bool = True, allowed=None, amount_type: str = "decimal(29,2)") -> DataFrame:
    """Values of one kind tied for the largest window total (sorted), and that total (or per day)."""
    keys = [key] if isinstance(key, str) else list(key)
    rows = per.where(F.col("kind") == kind)
    if allowed is not None:
        rows = rows.where(F.col("value").isin(list(allowed)))
    w = Window.partitionBy(*keys)
    rows = rows.select(*keys, "value", *[F.col(f"_t{n}") for n in windows],
                       *[F.max(f"_t{n}").over(w).alias(f"_m{n}") for n in windows])
    aggs = []
    for n in windows:
        aggs.append(F.sort_array(F.collect_list(F.when(F.col(f"_t{n}") == F.col(f"_m{n}"), F.col("value"))))
                    .alias(f"_l{n}"))
        aggs.append(F.max(f"_m{n}").alias(f"_a{n}"))
    g = rows.groupBy(*keys).agg(*aggs)
    outs = []
    for n in windows:
        outs.append(F.when(F.size(f"_l{n}") > 0, F.col(f"_l{n}")).alias(list_name.format(n=n)))
        a = F.col(f"_a{n}")
        outs.append(((a.cast("double") / F.lit(float(n))) if per_day else a.cast(amount_type))
                    .alias(amount_name.format(n=n)))
    return g.select(*keys, *outs)


def daily_stats(events: DataFrame, amount: Column, vol_windows, key, active_range=(2, 31), age_col: str = "age",
                predicate: Column | None = None, entity_map: DataFrame | None = None, entity_key=None) -> DataFrame:
    """Daily volatility (idle days as 0) and active-day count statistics from one daily aggregate."""
    keys = [key] if isinstance(key, str) else list(key)
    p = predicate if predicate is not None else _true()
    age = F.col(age_col)
    lo, hi = active_range
    top = max(max(vol_windows), hi)
    daily = (events.where(p & in_window(age, top)).groupBy(*keys, age.alias("_age"))
             .agg(F.count(F.lit(1)).alias("_c"), F.sum(F.coalesce(amount, F.lit(0))).alias("_a")))
    if entity_map is not None:
        ekeys = [entity_key] if isinstance(entity_key, str) else list(entity_key)
        daily = (daily.join(entity_map, keys).groupBy(*ekeys, "_age")
                 .agg(F.sum("_c").alias("_c"), F.sum("_a").alias("_a")))
        keys = ekeys
    c, a, d = F.col("_c"), F.col("_a"), F.col("_age")
    act = (d >= lo) & (d <= hi)
    aggs = []
    for n in vol_windows:
        w = d <= n
        aggs += [F.sum(F.when(w, c)).alias(f"_c1_{n}"), F.sum(F.when(w, c * c)).alias(f"_c2_{n}"),
                 F.sum(F.when(w, a)).alias(f"_a1_{n}"), F.sum(F.when(w, a * a)).alias(f"_a2_{n}")]
    aggs += [F.count_if(act).alias("_an"), F.sum(F.when(act, c)).alias("_as"),
             F.sum(F.when(act, c * c)).alias("_aq")]
    g = daily.groupBy(*keys).agg(*aggs)

    def dev(s1, s2, n):
        return F.when(F.col(s1).isNotNull(), F.sqrt(F.greatest(
            (F.lit(n) * F.col(s2) - F.col(s1) * F.col(s1)).cast("double"), F.lit(0.0))) / F.lit(float(n)))

    an = F.col("_an")
    return g.select(*keys,
                    *[dev(f"_c1_{n}", f"_c2_{n}", n).alias(f"daily_count_std_{n}d") for n in vol_windows],
                    *[dev(f"_a1_{n}", f"_a2_{n}", n).alias(f"daily_amount_std_{n}d") for n in vol_windows],
                    F.when(an > 0, F.col("_as").cast("double") / an).alias("active_day_count_mean"),
                    F.when(an > 0, F.sqrt(F.greatest((an * F.col("_aq") - F.col("_as") * F.col("_as")).cast("double"),
                                                     F.lit(0.0))) / an).alias("active_day_count_std"))
