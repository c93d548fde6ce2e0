"""Reference SQL (DuckDB dialect) for the account feature jobs at the default run day.

Each constant states, in plain SQL over the raw feed tables registered as
views under their names, what the job of the same name returns. The tests
run both and compare them row by row.
"""

from __future__ import annotations

from fraudlens.plans.common import DEFAULT_RUN_DAY

R = f"DATE '{DEFAULT_RUN_DAY.isoformat()}'"

# Normalised, replay-free authorizations keyed to their families, dated before R.
AUTH_EVENTS_CTE = f"""
fam AS (
  SELECT DISTINCT t.card_token, a.family_id
  FROM card_tokens t JOIN card_accounts a ON trim(t.card_id) = trim(a.card_id)
  WHERE trim(a.family_id) <> '0000000000000000'
),
auths AS (
  SELECT DISTINCT auth_id, card_token, card_number, amount, payment_amount,
    trim(outcome_code) AS outcome_code, trim(special_condition) AS special_condition,
    trim(security_level) AS security_level, trim(ecommerce_indicator) AS ecommerce_indicator,
    auth_value, trim(channel_tag) AS channel_tag, trim(strategy) AS strategy,
    CASE WHEN length(trim(entry_mode)) = 1 THEN '0' || trim(entry_mode) ELSE trim(entry_mode) END AS entry_mode,
    trim(card_code_result) AS card_code_result, trim(address_result) AS address_result,
    trim(merchant_id) AS merchant_id, merchant_name, merchant_category, merchant_country,
    score_1, score_2, score_3, yy, mm, dd, hh, mi, ss,
    CAST(try_strptime('20' || yy || '-' || mm || '-' || dd, '%Y-%m-%d') AS DATE) AS event_date
  FROM card_auths
),
ev AS (
  SELECT a.*, f.family_id, date_diff('day', a.event_date, {R}) AS age,
    a.outcome_code IN ('SA','SB','SC') AS sale,
    a.outcome_code IN ('DA','DB','DC') AS decline,
    a.outcome_code IN ('SA','SB','SC','DA','DB','DC') AS auth
  FROM auths a JOIN fam f USING (card_token)
  WHERE a.event_date < {R}
),
accts AS (SELECT DISTINCT family_id FROM ev)
"""


def _w(n: int) -> str:
    return f"age BETWEEN 1 AND {n}"


def _counts(name: str, pred: str, windows) -> list[str]:
    return [f"count(*) FILTER (WHERE {pred} AND {_w(n)}) AS {name.format(n=n)}" for n in windows]


def _sums(name: str, pred: str, windows) -> list[str]:
    return [f"coalesce(sum(coalesce(amount, 0)) FILTER (WHERE {pred} AND {_w(n)}), 0) AS {name.format(n=n)}"
            for n in windows]


def _select(cols: list[str]) -> str:
    return f"WITH {AUTH_EVENTS_CTE} SELECT family_id, {', '.join(cols)} FROM ev GROUP BY family_id"


H5 = (1, 7, 30, 60, 90)
H6 = (1, 2, 7, 30, 60, 90)

ACCOUNT_WINDOW_TOTALS_SQL = _select(
    _counts("sale_count_{n}d", "sale", H6) + _sums("sale_amount_{n}d", "sale", H6)
    + _counts("decline_count_{n}d", "decline", H6) + _counts("special_count_{n}d", "outcome_code = 'XS'", H6))

ACCOUNT_SALES_PER_DAY_SQL = _select(
    [f"(count(*) FILTER (WHERE sale AND {_w(n)}))::DOUBLE / {n} AS sales_per_day_{n}d" for n in H5]
    + [f"coalesce(sum(coalesce(amount, 0)) FILTER (WHERE sale AND {_w(n)}), 0)::DOUBLE / {n} "
       f"AS sale_amount_per_day_{n}d" for n in H5])


def _shares() -> list[str]:
    subsets = (("online", "coalesce(channel_tag = 'ON', false)"),
               ("mode81", "coalesce(entry_mode = '81', false)"),
               ("foreign", "coalesce(merchant_country IS NOT NULL AND merchant_country <> '840', false)"))
    cols = []
    for name, pred in subsets:
        for n in H5:
            cols.append(f"(count(*) FILTER (WHERE auth AND {pred} AND {_w(n)}))::DOUBLE / "
                        f"nullif(count(*) FILTER (WHERE auth AND {_w(n)}), 0) AS {name}_count_share_{n}d")
        for n in H5:
            cols.append(f"coalesce(sum(coalesce(amount, 0)) FILTER (WHERE auth AND {pred} AND {_w(n)}), 0)::DOUBLE / "
                        f"nullif(sum(coalesce(amount, 0)) FILTER (WHERE auth AND {_w(n)}), 0)::DOUBLE "
                        f"AS {name}_amount_share_{n}d")
    return cols


ACCOUNT_AUTH_SHARES_SQL = _select(_shares())

ACCOUNT_TICKET_MOMENTS_SQL = _select(
    [f"avg(amount::DOUBLE) FILTER (WHERE sale AND {_w(n)}) AS sale_mean_{n}d" for n in H5]
    + [f"stddev_pop(amount::DOUBLE) FILTER (WHERE sale AND {_w(n)}) AS sale_std_{n}d" for n in H5])

ACCOUNT_BAND_MEANS_SQL = _select(
    ["avg(amount::DOUBLE) FILTER (WHERE sale AND age BETWEEN 8 AND 14) AS sale_mean_8_14",
     "avg(amount::DOUBLE) FILTER (WHERE sale AND age BETWEEN 31 AND 60) AS sale_mean_31_60"])

_CRYPTO = "coalesce(special_condition = '7', false)"
_HIGHRISK = "coalesce(special_condition <> '', false)"
ACCOUNT_SPECIAL_CONDITION_AUTHS_SQL = _select(
    _counts("crypto_count_{n}d", _CRYPTO, (1, 7)) + _sums("crypto_amount_{n}d", _CRYPTO, (1, 7))
    + _counts("highrisk_count_{n}d", _HIGHRISK, (1, 7)))

_ATTEMPT = ("(coalesce(upper(auth_value) LIKE 'H%' OR upper(auth_value) LIKE 'KC%' "
            "OR upper(auth_value) LIKE 'KE%', false) OR coalesce(ecommerce_indicator = '06', false))")
_DOMESTIC = ("((coalesce(security_level IN ('211','212'), false) OR coalesce(ecommerce_indicator IN ('05','06'), false))"
             " AND coalesce(merchant_country = '840', false))")
ACCOUNT_SECURE_ECOMMERCE_AUTHS_SQL = _select(
    _counts("attempt_count_{n}d", _ATTEMPT, (1,)) + _sums("attempt_amount_{n}d", _ATTEMPT, (1,))
    + _counts("domestic_secure_count_{n}d", _DOMESTIC, (1,))
    + _sums("domestic_secure_amount_{n}d", _DOMESTIC, (1,)))

_CC = "coalesce(card_code_result = '1', false)"
_AD = "coalesce(address_result = '1', false)"
ACCOUNT_VERIFICATION_FAILURES_SQL = _select(
    _counts("card_code_fail_count_{n}d", _CC, H6) + _sums("card_code_fail_amount_{n}d", _CC, H6)
    + _counts("address_fail_count_{n}d", _AD, H6) + _sums("address_fail_amount_{n}d", _AD, H6))

_WATCHED = "auth AND coalesce(lower(trim(merchant_name)) = 'streamly plus', false)"
ACCOUNT_WATCHED_MERCHANT_AUTHS_SQL = _select(
    _counts("watched_count_{n}d", _WATCHED, H5) + _sums("watched_amount_{n}d", _WATCHED, H5))

ACCOUNT_SALE_VARIETY_SQL = _select(
    [f"count(DISTINCT entry_mode) FILTER (WHERE sale AND {_w(n)} AND trim(entry_mode) <> '') "
     f"AS distinct_entry_modes_{n}d" for n in H5]
    + [f"count(DISTINCT trim(merchant_category)) FILTER (WHERE sale AND {_w(n)} AND trim(merchant_category) <> '') "
       f"AS distinct_categories_{n}d" for n in H5])


def _volatility() -> str:
    parts = []
    for n in (30, 60, 90):
        parts.append(f"""
  v{n} AS (
    SELECT family_id,
      sqrt((sum((c - mc) * (c - mc)) + ({n} - count(*)) * max(mc) * max(mc)) / {n}) AS daily_count_std_{n}d,
      sqrt((sum((a - ma) * (a - ma)) + ({n} - count(*)) * max(ma) * max(ma)) / {n}) AS daily_amount_std_{n}d
    FROM (SELECT family_id, c, a, sum(c) OVER (PARTITION BY family_id) / {n} AS mc,
                 sum(a) OVER (PARTITION BY family_id) / {n} AS ma
          FROM daily WHERE age <= {n}) GROUP BY family_id)""")
    return f"""WITH {AUTH_EVENTS_CTE},
  daily AS (SELECT family_id, age, count(*)::DOUBLE AS c, sum(coalesce(amount, 0))::DOUBLE AS a
            FROM ev WHERE sale AND age BETWEEN 1 AND 90 GROUP BY family_id, age),
  {','.join(parts)}
SELECT accts.family_id, daily_count_std_30d, daily_count_std_60d, daily_count_std_90d,
       daily_amount_std_30d, daily_amount_std_60d, daily_amount_std_90d
FROM accts LEFT JOIN v30 USING (family_id) LEFT JOIN v60 USING (family_id) LEFT JOIN v90 USING (family_id)"""


ACCOUNT_DAILY_VOLATILITY_SQL = _volatility()

ACCOUNT_ACTIVE_DAY_STATS_SQL = f"""WITH {AUTH_EVENTS_CTE},
  daily AS (SELECT family_id, age, count(*)::DOUBLE AS c FROM ev
            WHERE sale AND age BETWEEN 2 AND 31 GROUP BY family_id, age),
  s AS (SELECT family_id, avg(c) AS active_day_count_mean, stddev_pop(c) AS active_day_count_std
        FROM daily GROUP BY family_id)
SELECT accts.family_id, active_day_count_mean, active_day_count_std FROM accts LEFT JOIN s USING (family_id)"""

ACCOUNT_NEW_MERCHANT_AMOUNT_SQL = f"""WITH {AUTH_EVENTS_CTE},
  m AS (SELECT family_id, merchant_id,
          sum(coalesce(amount, 0)) FILTER (WHERE age = 1) AS y_amt,
          count(*) FILTER (WHERE age = 1) AS y_n,
          count(*) FILTER (WHERE age BETWEEN 2 AND 91) AS prior_n
        FROM ev WHERE merchant_id <> '' AND age BETWEEN 1 AND 91 GROUP BY family_id, merchant_id),
  s AS (SELECT family_id, sum(y_amt) AS new_merchant_amount_1d FROM m WHERE y_n > 0 AND prior_n = 0
        GROUP BY family_id)
SELECT accts.family_id, new_merchant_amount_1d FROM accts LEFT JOIN s USING (family_id)"""

ACCOUNT_TOP_COUNTRY_SQL = f"""WITH {AUTH_EVENTS_CTE},
  t AS (SELECT family_id, merchant_country AS k, sum(coalesce(amount, 0)) AS total
        FROM ev WHERE age = 1 AND merchant_country IS NOT NULL GROUP BY family_id, merchant_country),
  m AS (SELECT family_id, max(total) AS mx FROM t GROUP BY family_id),
  s AS (SELECT t.family_id, list_sort(list(k)) AS top_countries_1d, max(mx) AS top_country_amount_1d
        FROM t JOIN m ON t.family_id = m.family_id AND t.total = m.mx GROUP BY t.family_id)
SELECT accts.family_id, top_countries_1d, top_country_amount_1d FROM accts LEFT JOIN s USING (family_id)"""


def _top(expr: str, where: str, list_name: str, amount_name: str) -> str:
    ctes, sel, joins = [], [], []
    for n in H5:
        ctes.append(f"""
  t{n} AS (SELECT family_id, {expr} AS k, sum(coalesce(amount, 0)) AS total FROM ev
           WHERE {where} AND {_w(n)} GROUP BY family_id, {expr}),
  m{n} AS (SELECT family_id, max(total) AS mx FROM t{n} GROUP BY family_id),
  s{n} AS (SELECT t.family_id, list_sort(list(k)) AS l, max(mx)::DOUBLE / {n} AS a
           FROM t{n} t JOIN m{n} m ON t.family_id = m.family_id AND t.total = m.mx GROUP BY t.family_id)""")
        sel.append(f"s{n}.l AS {list_name.format(n=n)}, s{n}.a AS {amount_name.format(n=n)}")
        joins.append(f"LEFT JOIN s{n} ON s{n}.family_id = accts.family_id")
    return (f"WITH {AUTH_EVENTS_CTE}, {','.join(ctes)}\nSELECT accts.family_id, {', '.join(sel)} "
            f"FROM accts {' '.join(joins)}")


ACCOUNT_TOP_MERCHANT_CATEGORY_SQL = _top("trim(merchant_category)", "trim(merchant_category) <> ''",
                                         "top_mcc_{n}d", "top_mcc_amount_per_day_{n}d")
ACCOUNT_TOP_ENTRY_MODE_SQL = _top("entry_mode", "entry_mode IN ('01','05','07','81')",
                                  "top_entry_modes_{n}d", "top_entry_mode_amount_per_day_{n}d")

ACCOUNT_SPEND_CHANGE_RATIO_SQL = f"""WITH m AS ({ACCOUNT_TICKET_MOMENTS_SQL})
SELECT family_id,
  {', '.join(f"CASE WHEN sale_mean_90d IS NULL OR sale_mean_90d = 0 THEN NULL "
             f"WHEN sale_mean_{n}d IS NULL THEN 0.0 ELSE sale_mean_{n}d / sale_mean_90d END AS ratio_{n}d"
             for n in (1, 7, 30))}
FROM m"""

ACCOUNT_SPEND_ACCELERATION_SQL = f"""WITH m AS ({ACCOUNT_TICKET_MOMENTS_SQL}), b AS ({ACCOUNT_BAND_MEANS_SQL})
SELECT family_id,
  coalesce(sale_mean_7d - sale_mean_8_14, sale_mean_7d, sale_mean_8_14) AS accel_7d,
  coalesce(sale_mean_30d - sale_mean_31_60, sale_mean_30d, sale_mean_31_60) AS accel_30d
FROM m JOIN b USING (family_id)"""

ACCOUNT_ENTRY_MODE_SHIFT_SQL = f"""WITH t AS ({ACCOUNT_TOP_ENTRY_MODE_SQL})
SELECT family_id,
  {', '.join(f"CASE WHEN top_entry_modes_{a}d IS NULL OR top_entry_modes_{b}d IS NULL "
             f"OR len(top_entry_modes_{a}d) = 0 OR len(top_entry_modes_{b}d) = 0 THEN NULL "
             f"ELSE list_sort(list_distinct(top_entry_modes_{a}d)) <> list_sort(list_distinct(top_entry_modes_{b}d)) "
             f"END AS shift_{a}_{b}" for a, b in ((1, 7), (7, 30), (7, 60), (7, 90)))}
FROM t"""

# Lifetime scope: each distinct authorization counted once, by its earliest load date.
def _lifetime_cte(loaded_before: str) -> str:
    cols = ("auth_id, card_token, card_number, amount, payment_amount, trim(outcome_code) AS outcome_code, "
            "trim(special_condition) AS sc, trim(security_level) AS sl, trim(ecommerce_indicator) AS eci, "
            "auth_value, trim(channel_tag) AS ct, trim(strategy) AS st, "
            "CASE WHEN length(trim(entry_mode)) = 1 THEN '0' || trim(entry_mode) ELSE trim(entry_mode) END AS em, "
            "trim(card_code_result) AS ccr, trim(address_result) AS ar, trim(merchant_id) AS merchant_id, "
            "merchant_name, merchant_category, merchant_country, score_1, score_2, score_3, "
            "yy, mm, dd, hh, mi, ss")
    return f"""
fam AS (
  SELECT DISTINCT t.card_token, a.family_id
  FROM card_tokens t JOIN card_accounts a ON trim(t.card_id) = trim(a.card_id)
  WHERE trim(a.family_id) <> '0000000000000000'
),
auths AS (
  SELECT * EXCLUDE (load_date), min(load_date) AS load_date
  FROM (SELECT {cols}, load_date FROM card_auths)
  GROUP BY ALL
),
ev AS (SELECT a.*, f.family_id FROM auths a JOIN fam f USING (card_token) WHERE a.load_date < {loaded_before})
"""


ACCOUNT_LIFETIME_STATS_SQL = f"""WITH {_lifetime_cte(R)}
SELECT family_id,
  count(*) FILTER (WHERE outcome_code IN ('SA','SB','SC')) AS sale_count,
  coalesce(sum(coalesce(amount, 0)) FILTER (WHERE outcome_code IN ('SA','SB','SC')), 0) AS sale_amount,
  avg(amount::DOUBLE) FILTER (WHERE outcome_code IN ('SA','SB','SC')) AS sale_mean,
  stddev_pop(amount::DOUBLE) FILTER (WHERE outcome_code IN ('SA','SB','SC')) AS sale_std,
  count(*) FILTER (WHERE outcome_code IN ('DA','DB','DC')) AS decline_count,
  coalesce(sum(coalesce(amount, 0)) FILTER (WHERE outcome_code IN ('DA','DB','DC')), 0) AS decline_amount,
  avg(amount::DOUBLE) FILTER (WHERE outcome_code IN ('DA','DB','DC')) AS decline_mean,
  stddev_pop(amount::DOUBLE) FILTER (WHERE outcome_code IN ('DA','DB','DC')) AS decline_std,
  coalesce(sum(payment_amount) FILTER (WHERE outcome_code = 'PY'), 0) AS payment_total
FROM ev GROUP BY family_id"""

ACCOUNT_LIFETIME_RATES_SQL = f"""WITH l AS ({ACCOUNT_LIFETIME_STATS_SQL}),
  o AS (SELECT family_id, min(open_date) AS first_open FROM card_accounts GROUP BY family_id),
  d AS (SELECT l.family_id, l.sale_count, l.sale_amount,
               date_diff('day', greatest(DATE '2024-01-01', o.first_open), {R}) AS days_observed
        FROM l LEFT JOIN o USING (family_id))
SELECT family_id, days_observed,
  CASE WHEN days_observed > 0 THEN sale_count::DOUBLE / days_observed END AS sales_per_day,
  CASE WHEN days_observed > 0 THEN sale_amount::DOUBLE / days_observed END AS sale_amount_per_day
FROM d"""

