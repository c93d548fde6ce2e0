"""Reference SQL (DuckDB dialect) for caller checks, customer profiles, recent-authorization
lists, normalisation, audits, retention, the name model and the delta classes."""

from __future__ import annotations

import datetime as dt

from fraudlens.plans.account_features_sql import AUTH_EVENTS_CTE, R, _lifetime_cte

FAM_CTE = """fam AS (
  SELECT DISTINCT t.card_token, a.family_id
  FROM card_tokens t JOIN card_accounts a ON trim(t.card_id) = trim(a.card_id)
  WHERE trim(a.family_id) <> '0000000000000000')"""

_CHECK_DATE = "DATE '1970-01-01' + CAST(floor(epoch_ms / 86400000) AS INTEGER)"

ACCOUNT_AUTHENTICATION_OUTCOMES_SQL = f"""WITH {FAM_CTE},
  chk AS (SELECT DISTINCT * FROM auth_checks),
  s AS (SELECT DISTINCT session_id, card_token FROM call_sessions WHERE card_token IS NOT NULL),
  k AS (SELECT c.*, f.family_id, {_CHECK_DATE} AS d FROM chk c JOIN s USING (session_id) JOIN fam f USING (card_token)
        WHERE {_CHECK_DATE} < {R}),
  ev AS (
    SELECT family_id, d, 'otp' AS kind, upper(trim(result)) AS r FROM k WHERE feed = 'otp'
    UNION ALL SELECT family_id, d, 'kba', upper(trim(result)) FROM k WHERE feed = 'kba'
    UNION ALL SELECT family_id, d, 'kba2', upper(trim(result_2)) FROM k WHERE feed = 'kba'
    UNION ALL SELECT family_id, d, 'voice', upper(trim(result)) FROM k WHERE feed = 'voice'),
  a AS (SELECT DISTINCT family_id FROM k)
SELECT a.family_id,
  {', '.join(f"count(ev.kind) FILTER (WHERE ev.kind = '{kd}' AND ev.r = '{o}' AND date_diff('day', ev.d, {R}) BETWEEN 1 AND {n}) AS {kd}_{name}_{n}d"
             for kd in ('otp', 'kba', 'kba2', 'voice') for o, name in (('P', 'pass'), ('F', 'fail')) for n in (1, 7, 30))}
FROM a LEFT JOIN ev USING (family_id) GROUP BY a.family_id"""

CUSTOMER_PROFILE_30D_LOAD_SQL = f"""WITH {AUTH_EVENTS_CTE},
  tc AS (SELECT DISTINCT t.card_token, m.customer_id FROM card_tokens t
         JOIN customer_matches m ON trim(t.card_id) = trim(m.card_id) WHERE m.match_score >= 80),
  sales AS (SELECT DISTINCT a.*, tc.customer_id,
                   date_diff('day', a.event_date, {R}) AS age
            FROM auths a JOIN tc USING (card_token)
            WHERE a.event_date < {R} AND a.outcome_code IN ('SA','SB','SC')),
  v AS (SELECT customer_id,
          avg(amount::DOUBLE) FILTER (WHERE age BETWEEN 1 AND 30) AS m30,
          stddev_pop(amount::DOUBLE) FILTER (WHERE age BETWEEN 1 AND 30) AS s30,
          count(*) FILTER (WHERE age BETWEEN 1 AND 30) AS c30, count(*) FILTER (WHERE age = 1) AS c1,
          bool_or(age = 1 AND coalesce(merchant_country <> '840', false) AND coalesce(strategy <> 'EXM', false)) AS fx
        FROM sales GROUP BY customer_id),
  dd AS (SELECT customer_id, age, count(*)::DOUBLE AS n FROM sales WHERE age BETWEEN 2 AND 31 GROUP BY 1, 2),
  ad AS (SELECT customer_id, avg(n) AS dm, stddev_pop(n) AS ds FROM dd GROUP BY 1),
  open_cards AS (SELECT DISTINCT trim(card_id) AS card_id FROM card_accounts
                 WHERE status IS NULL OR trim(status) IN ('', 'A')),
  links AS (SELECT DISTINCT m.customer_id, trim(m.card_id) AS card_id FROM customer_matches m
            WHERE m.match_score >= 80 AND trim(m.card_id) IN (SELECT card_id FROM open_cards))
SELECT l.customer_id, l.card_id, coalesce(m30, 0.0) AS amount_mean_30d, coalesce(s30, 0.0) AS amount_std_30d,
  coalesce(dm, 0.0) AS daily_count_mean_30d, coalesce(ds, 0.0) AS daily_count_std_30d,
  coalesce(c30, 0) AS count_30d, coalesce(c1, 0) AS count_1d,
  CASE WHEN coalesce(fx, false) THEN 'Y' ELSE 'N' END AS foreign_1d
FROM links l LEFT JOIN v USING (customer_id) LEFT JOIN ad USING (customer_id)"""

CUSTOMER_FEATURE_INHERITANCE_SQL = f"""WITH p AS ({CUSTOMER_PROFILE_30D_LOAD_SQL}),
  pc AS (SELECT DISTINCT customer_id, amount_mean_30d, amount_std_30d, daily_count_mean_30d, daily_count_std_30d,
                count_30d, count_1d, foreign_1d FROM p),
  fams AS (SELECT DISTINCT family_id FROM card_accounts WHERE trim(family_id) <> '0000000000000000'),
  fc AS (SELECT DISTINCT a.family_id, m.customer_id FROM card_accounts a
         JOIN customer_matches m ON trim(a.card_id) = trim(m.card_id)
         WHERE m.match_score >= 80 AND trim(a.family_id) <> '0000000000000000'),
  agg AS (SELECT fc.family_id, max(amount_mean_30d) AS amount_mean_30d, max(amount_std_30d) AS amount_std_30d,
            max(daily_count_mean_30d) AS daily_count_mean_30d, max(daily_count_std_30d) AS daily_count_std_30d,
            max(count_30d) AS count_30d, max(count_1d) AS count_1d, max(foreign_1d) AS foreign_1d
          FROM fc JOIN pc USING (customer_id) GROUP BY fc.family_id)
SELECT fams.family_id, amount_mean_30d, amount_std_30d, daily_count_mean_30d, daily_count_std_30d,
       count_30d, count_1d, foreign_1d
FROM fams LEFT JOIN agg USING (family_id)"""

_TS = "try_strptime('20' || yy || '-' || mm || '-' || dd || ' ' || hh || ':' || mi || ':' || ss, '%Y-%m-%d %H:%M:%S')"

ACCOUNT_LAST_TEN_AUTHS_SQL = f"""WITH {FAM_CTE},
  a AS (SELECT DISTINCT auth_id, card_token, card_number, amount, payment_amount, trim(outcome_code) AS oc,
          trim(special_condition) AS sc, trim(security_level) AS sl, trim(ecommerce_indicator) AS eci, auth_value,
          trim(channel_tag) AS ct, trim(strategy) AS st,
          CASE WHEN length(trim(entry_mode)) = 1 THEN '0' || trim(entry_mode) ELSE trim(entry_mode) END AS em,
          trim(card_code_result) AS ccr, trim(address_result) AS ar, trim(merchant_id) AS mid, merchant_name,
          merchant_category, merchant_country, score_1, score_2, score_3, CAST({_TS} AS TIMESTAMP) AS event_ts
        FROM card_auths),
  k AS (SELECT f.family_id, a.*, row_number() OVER (PARTITION BY f.family_id ORDER BY a.event_ts DESC, a.auth_id DESC) AS rn
        FROM a JOIN fam f USING (card_token)
        WHERE a.event_ts IS NOT NULL AND a.event_ts < CAST({R} AS TIMESTAMP)
          AND a.oc IN ('SA', 'SB', 'SC', 'DA', 'DB', 'DC'))
SELECT family_id, list({{'event_ts': event_ts, 'amount': amount, 'score_1': score_1, 'score_2': score_2,
                        'score_3': score_3}} ORDER BY rn) AS last_auths
FROM k WHERE rn <= 10 GROUP BY family_id"""

AUTH_NORMALIZE_SQL = f"""SELECT auth_id, card_token, card_number, amount, payment_amount, trim(outcome_code) AS outcome_code,
  trim(special_condition) AS special_condition, trim(security_level) AS security_level,
  trim(ecommerce_indicator) AS ecommerce_indicator, auth_value, trim(channel_tag) AS channel_tag, trim(strategy) AS strategy,
  CASE WHEN length(trim(entry_mode)) = 1 THEN '0' || trim(entry_mode) ELSE trim(entry_mode) END AS entry_mode,
  trim(card_code_result) AS card_code_result, trim(address_result) AS address_result, trim(merchant_id) AS merchant_id,
  merchant_name, merchant_category, merchant_country, score_1, score_2, score_3,
  CAST({_TS} AS TIMESTAMP) AS event_ts, min(load_date) AS load_date
FROM card_auths GROUP BY ALL"""

_ACCOUNT_COLUMNS = ("family_id", "prefix6", "open_date", "last_card_date", "cards_issued", "system_code", "status",
                    "status_reason", "activation_flag", "application_key", "principal", "agent", "dealer", "branch",
                    "warehouse_client_id")

DUPLICATE_KEY_REPORT_SQL = f"""SELECT card_id, count(*) AS dup_count,
  list_sort(list_filter([{', '.join(
      f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
      for c in _ACCOUNT_COLUMNS)}], lambda x: x IS NOT NULL)) AS conflicting_columns
FROM card_accounts GROUP BY card_id HAVING count(*) > 1"""

KEY_AUDIT_SQL = "SELECT DISTINCT * FROM decision_stream WHERE key IS NOT NULL"

_CUTOFF = (dt.date.fromisoformat(R.split("'")[1]) - dt.timedelta(days=90)).isoformat()
SNAPSHOT_RETENTION_PURGE_SQL = f"""SELECT DISTINCT load_date AS snapshot_date FROM card_auths
WHERE load_date < DATE '{_CUTOFF}' AND day(load_date) <> 1"""

_MODEL_CTE = """d AS (SELECT regexp_replace(lower(text), '[^a-z ]', '', 'g') AS t FROM documents WHERE lang = 'en'),
  p AS (SELECT substr(t, i, 1) AS a, substr(t, i + 1, 1) AS b FROM d, range(1, length(t)) r(i)),
  alpha AS (SELECT unnest(string_split('abcdefghijklmnopqrstuvwxyz', '')) AS c UNION ALL SELECT ' '),
  cnt AS (SELECT a, b, count(*) AS n FROM p GROUP BY 1, 2),
  cells AS (SELECT x.c AS prev_char, y.c AS next_char, coalesce(cnt.n, 0) + 10 AS c
            FROM alpha x CROSS JOIN alpha y LEFT JOIN cnt ON cnt.a = x.c AND cnt.b = y.c),
  model AS (SELECT prev_char, next_char, ln(c / sum(c) OVER (PARTITION BY prev_char)) AS log_prob FROM cells)"""

CHAR_BIGRAM_MODEL_SQL = f"WITH {_MODEL_CTE} SELECT prev_char, next_char, log_prob FROM model"

GIBBERISH_MERCHANT_FLAGGING_SQL = f"""WITH {_MODEL_CTE},
  names AS (SELECT DISTINCT merchant_name FROM card_auths),
  cl AS (SELECT merchant_name, regexp_replace(lower(merchant_name), '[^a-z ]', '', 'g') AS t FROM names),
  pr AS (SELECT merchant_name, substr(t, i, 1) AS a, substr(t, i + 1, 1) AS b FROM cl, range(1, length(t)) r(i)
         WHERE length(t) >= 2),
  sc AS (SELECT merchant_name, avg(log_prob) AS lp FROM pr JOIN model ON prev_char = a AND next_char = b
         GROUP BY merchant_name)
SELECT n.merchant_name, 1.0 / (0.001 + coalesce(exp(sc.lp), 1.0)) AS gibberish_score,
       1.0 / (0.001 + coalesce(exp(sc.lp), 1.0)) > 100.0 AS is_gibberish
FROM names n LEFT JOIN sc ON n.merchant_name IS NOT DISTINCT FROM sc.merchant_name"""

_DELTA_DAY = (dt.date.fromisoformat(R.split("'")[1]) - dt.timedelta(days=7)).isoformat()

CLASSIFY_DELTA_KEYS_SQL = f"""WITH {_lifetime_cte(R)},
  p AS (SELECT DISTINCT family_id FROM ev WHERE load_date < DATE '{_DELTA_DAY}'),
  d AS (SELECT DISTINCT family_id FROM ev WHERE load_date >= DATE '{_DELTA_DAY}')
SELECT coalesce(p.family_id, d.family_id) AS family_id,
  CASE WHEN p.family_id IS NOT NULL AND d.family_id IS NOT NULL THEN 'updated'
       WHEN p.family_id IS NOT NULL THEN 'unchanged' ELSE 'new' END AS key_class
FROM p FULL JOIN d ON p.family_id = d.family_id"""

MERGE_DAILY_TOTALS_SQL = f"""WITH {_lifetime_cte(R)}
SELECT family_id,
  count(*) FILTER (WHERE outcome_code IN ('SA','SB','SC')) AS sale_count,
  coalesce(sum(coalesce(amount, 0)) FILTER (WHERE outcome_code IN ('SA','SB','SC')), 0) AS sale_amount,
  count(*) FILTER (WHERE outcome_code IN ('DA','DB','DC')) AS decline_count,
  coalesce(sum(coalesce(amount, 0)) FILTER (WHERE outcome_code IN ('DA','DB','DC')), 0) AS decline_amount
FROM ev GROUP BY family_id"""
