"""Per-account (family) authorization features as of a run day.

Each job reads the authorization feed, removes replays, keys card tokens to
account families and evaluates its features with the two-level window
aggregate of :mod:`fraudlens.operators.windows`. Every job returns one row
per family with any authorization dated before the run day; families quiet
in a window get 0 for counts and sums and null for means, shares and lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import codes
from fraudlens.functions.derived import acceleration, change_ratio, set_shift
from fraudlens.operators import windows as W
from fraudlens.operators.windows import WindowSpec
from fraudlens.plans.common import (amount_col, is_auth, is_decline, DEFAULT_RUN_DAY, H5, H6, is_sale,
                                    auth_accounts, family_map, on_accounts, windowed_auths)

FAMILY = "family_id"
TOKEN = "card_token"


def _zero_cols(df: DataFrame, exclude=(FAMILY,)) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def _run_specs(spark, root, run_day, specs, max_age=90, zero=True) -> DataFrame:
    fmap = family_map(spark, root)
    events = windowed_auths(spark, root, run_day, max_age)
    block = W.aggregate_windows(events, specs, TOKEN, entity_map=fmap, entity_key=FAMILY)
    accounts = auth_accounts(spark, root, run_day, fmap)
    zero_cols = [c for s in specs if s.measure in (W.COUNT, W.SUM, W.RATE_COUNT, W.RATE_SUM)
                 for c in [s.out_name(lbl) for lbl, _, _ in s._ranges()]] if zero else []
    return on_accounts(accounts, block, zero_cols)


# --- spec catalogue -------------------------------------------------------

def window_total_specs():
    return [WindowSpec("sale_count_{n}d", W.COUNT, H6, is_sale()),
            WindowSpec("sale_amount_{n}d", W.SUM, H6, is_sale(), amount_col(), scale=2),
            WindowSpec("decline_count_{n}d", W.COUNT, H6, is_decline()),
            WindowSpec("special_count_{n}d", W.COUNT, H6, F.col("outcome_code") == codes.SPECIAL_OUTCOME)]


def sales_per_day_specs():
    return [WindowSpec("sales_per_day_{n}d", W.RATE_COUNT, H5, is_sale()),
            WindowSpec("sale_amount_per_day_{n}d", W.RATE_SUM, H5, is_sale(), amount_col(), scale=2)]


def share_specs():
    online = F.coalesce(F.trim("channel_tag") == "ON", F.lit(False))
    mode81 = F.coalesce(F.col("entry_mode") == "81", F.lit(False))
    foreign = F.coalesce(F.col("merchant_country").isNotNull()
                         & (F.col("merchant_country") != codes.HOME_COUNTRY), F.lit(False))
    out = []
    for name, pred in (("online", online), ("mode81", mode81), ("foreign", foreign)):
        out.append(WindowSpec(name + "_count_share_{n}d", W.COUNT_SHARE, H5, pred, base=is_auth()))
        out.append(WindowSpec(name + "_amount_share_{n}d", W.SUM_SHARE, H5, pred, amount_col(), scale=2, base=is_auth()))
    return out


def ticket_specs():
    return [WindowSpec("sale_mean_{n}d", W.MEAN, H5, is_sale(), amount_col(), scale=2),
            WindowSpec("sale_std_{n}d", W.STD, H5, is_sale(), amount_col(), scale=2)]


def band_specs():
    return [WindowSpec("sale_mean_{n}", W.MEAN, predicate=is_sale(), value=amount_col(), scale=2,
                       bands=(("8_14", 8, 14), ("31_60", 31, 60)))]


def special_condition_specs():
    crypto = F.coalesce(F.trim("special_condition") == "7", F.lit(False))
    highrisk = codes.non_blank("special_condition")
    return [WindowSpec("crypto_count_{n}d", W.COUNT, (1, 7), crypto),
            WindowSpec("crypto_amount_{n}d", W.SUM, (1, 7), crypto, amount_col(), scale=2),
            WindowSpec("highrisk_count_{n}d", W.COUNT, (1, 7), highrisk)]


def secure_ecommerce_specs():
    av = F.upper(F.col("auth_value"))
    eci = F.col("ecommerce_indicator")
    attempt = F.coalesce(av.startswith("H") | av.startswith("KC") | av.startswith("KE"), F.lit(False)) \
        | F.coalesce(eci == "06", F.lit(False))
    secure = (F.coalesce(F.col("security_level").isin("211", "212"), F.lit(False))
              | F.coalesce(eci.isin("05", "06"), F.lit(False)))
    domestic = secure & F.coalesce(F.col("merchant_country") == codes.HOME_COUNTRY, F.lit(False))
    return [WindowSpec("attempt_count_{n}d", W.COUNT, (1,), attempt),
            WindowSpec("attempt_amount_{n}d", W.SUM, (1,), attempt, amount_col(), scale=2),
            WindowSpec("domestic_secure_count_{n}d", W.COUNT, (1,), domestic),
            WindowSpec("domestic_secure_amount_{n}d", W.SUM, (1,), domestic, amount_col(), scale=2)]


def verification_specs():
    cc = F.coalesce(F.col("card_code_result") == "1", F.lit(False))
    ad = F.coalesce(F.col("address_result") == "1", F.lit(False))
    return [WindowSpec("card_code_fail_count_{n}d", W.COUNT, H6, cc),
            WindowSpec("card_code_fail_amount_{n}d", W.SUM, H6, cc, amount_col(), scale=2),
            WindowSpec("address_fail_count_{n}d", W.COUNT, H6, ad),
            WindowSpec("address_fail_amount_{n}d", W.SUM, H6, ad, amount_col(), scale=2)]


def watched_specs(watched_name: str = "streamly plus"):
    watched = F.coalesce(F.lower(F.trim("merchant_name")) == watched_name, F.lit(False)) & is_auth()
    return [WindowSpec("watched_count_{n}d", W.COUNT, H5, watched),
            WindowSpec("watched_amount_{n}d", W.SUM, H5, watched, amount_col(), scale=2)]


def gibberish_specs(flag_col: str = "is_gibberish"):
    flagged = F.coalesce(F.col(flag_col), F.lit(False))
    return [WindowSpec("gibberish_count_{n}d", W.COUNT, H6, flagged),
            WindowSpec("gibberish_amount_{n}d", W.SUM, H6, flagged, amount_col(), scale=2)]


# --- jobs -----------------------------------------------------------------

def account_window_totals(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Sale count and amount, decline and special-outcome counts over six windows."""
    return _run_specs(spark, root, run_day, window_total_specs())


def account_sales_per_day(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Sales and sale amount per calendar day over five windows."""
    return _run_specs(spark, root, run_day, sales_per_day_specs())


def account_auth_shares(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Online, entry-mode-81 and foreign shares of authorizations by count and amount."""
    return _run_specs(spark, root, run_day, share_specs())


def account_ticket_moments(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Mean and population deviation of sale amounts over five windows."""
    return _run_specs(spark, root, run_day, ticket_specs())


def account_band_means(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Mean sale amount for ages 8-14 and 31-60."""
    return _run_specs(spark, root, run_day, band_specs(), max_age=60)


def account_special_condition_auths(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Crypto purchases by count and amount and all special-condition purchases, 1 and 7 days."""
    return _run_specs(spark, root, run_day, special_condition_specs(), max_age=7)


def account_secure_ecommerce_auths(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Yesterday's authenticated e-commerce attempts and domestic secure ones."""
    return _run_specs(spark, root, run_day, secure_ecommerce_specs(), max_age=1)


def account_verification_failures(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Card security code and address check failures over six windows."""
    return _run_specs(spark, root, run_day, verification_specs())


def account_watched_merchant_auths(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY,
                                   watched_name: str = "streamly plus") -> DataFrame:
    """Authorizations at one watched merchant name over five windows."""
    return _run_specs(spark, root, run_day, watched_specs(watched_name))


def account_sale_variety(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Distinct entry modes and merchant categories among sales over five windows."""
    fmap = family_map(spark, root)
    events = windowed_auths(spark, root, run_day, 90)
    modes = W.distinct_in_windows(events, F.col("entry_mode"), H5, "distinct_entry_modes_{n}d", TOKEN,
                                  predicate=is_sale(), entity_map=fmap, entity_key=FAMILY)
    cats = W.distinct_in_windows(events, F.trim("merchant_category"), H5, "distinct_categories_{n}d",
                                 TOKEN, predicate=is_sale(), entity_map=fmap, entity_key=FAMILY)
    accounts = auth_accounts(spark, root, run_day, fmap)
    out = on_accounts(on_accounts(accounts, modes, _zero_cols(modes)), cats, _zero_cols(cats))
    return out


def account_daily_volatility(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Deviation of daily sale count and amount over 30, 60 and 90 days, idle days as 0."""
    fmap = family_map(spark, root)
    events = windowed_auths(spark, root, run_day, 90)
    block = W.daily_volatility(events, amount_col(), (30, 60, 90), TOKEN, predicate=is_sale(),
                               entity_map=fmap, entity_key=FAMILY)
    return on_accounts(auth_accounts(spark, root, run_day, fmap), block)


def account_active_day_stats(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Mean and deviation of the daily sale count over active days with ages 2-31."""
    fmap = family_map(spark, root)
    events = windowed_auths(spark, root, run_day, 31)
    block = W.active_day_stats(events, TOKEN, 2, 31, predicate=is_sale(), entity_map=fmap, entity_key=FAMILY)
    return on_accounts(auth_accounts(spark, root, run_day, fmap), block)


def account_new_merchant_amount(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Yesterday's amount at merchants the account had not used in the previous 90 days."""
    fmap = family_map(spark, root)
    events = windowed_auths(spark, root, run_day, 91)
    block = W.new_counterparty_amount(events, F.col("merchant_id"), amount_col(), TOKEN, 90,
                                      entity_map=fmap, entity_key=FAMILY)
    return on_accounts(auth_accounts(spark, root, run_day, fmap), block)


def account_top_country(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Merchant countries with the largest amount yesterday (ties kept) and that amount."""
    fmap = family_map(spark, root)
    events = windowed_auths(spark, root, run_day, 1)
    block = W.top_values(events, F.col("merchant_country"), amount_col(), (1,), TOKEN,
                         "top_countries_{n}d", "top_country_amount_{n}d", per_day=False,
                         entity_map=fmap, entity_key=FAMILY)
    return on_accounts(auth_accounts(spark, root, run_day, fmap), block)


def account_top_merchant_category(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Merchant categories with the largest spend per window (ties kept), spend per day."""
    fmap = family_map(spark, root)
    events = windowed_auths(spark, root, run_day, 90)
    cat = F.when(codes.non_blank("merchant_category"), F.trim("merchant_category"))
    block = W.top_values(events, cat, amount_col(), H5, TOKEN, "top_mcc_{n}d", "top_mcc_amount_per_day_{n}d",
                         entity_map=fmap, entity_key=FAMILY)
    return on_accounts(auth_accounts(spark, root, run_day, fmap), block)


def account_top_entry_mode(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY,
                           allowed=codes.TOP_ENTRY_MODES) -> DataFrame:
    """Entry modes (among the allowed ones) with the largest spend per window, spend per day."""
    fmap = family_map(spark, root)
    events = windowed_auths(spark, root, run_day, 90)
    mode = F.when(F.col("entry_mode").isin(list(allowed)), F.col("entry_mode"))
    block = W.top_values(events, mode, amount_col(), H5, TOKEN, "top_entry_modes_{n}d",
                         "top_entry_mode_amount_per_day_{n}d", entity_map=fmap, entity_key=FAMILY)
    return on_accounts(auth_accounts(spark, root, run_day, fmap), block)


def account_spend_change_ratio(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Recent mean sale over the 90-day mean sale for 1, 7 and 30 days."""
    m = account_ticket_moments(spark, root, run_day)
    return m.select(FAMILY, *[change_ratio(f"sale_mean_{n}d", "sale_mean_90d").alias(f"ratio_{n}d")
                              for n in (1, 7, 30)])


def account_spend_acceleration(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """7-day and 30-day mean sale minus the mean of the earlier age bands."""
    specs = [WindowSpec("sale_mean_{n}d", W.MEAN, (7, 30), is_sale(), amount_col(), scale=2)] + band_specs()
    m = _run_specs(spark, root, run_day, specs, zero=False)
    return m.select(FAMILY, acceleration("sale_mean_7d", "sale_mean_8_14").alias("accel_7d"),
                    acceleration("sale_mean_30d", "sale_mean_31_60").alias("accel_30d"))


def account_entry_mode_shift(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY) -> DataFrame:
    """Whether the top entry-mode set changed: 1 vs 7 days and 7 vs 30, 60 and 90 days."""
    t = account_top_entry_mode(spark, root, run_day)
    pairs = ((1, 7), (7, 30), (7, 60), (7, 90))
    return t.select(FAMILY, *[set_shift(f"top_entry_modes_{a}d", f"top_entry_modes_{b}d")
                              .alias(f"shift_{a}_{b}") for a, b in pairs])
