"""Reference SQL (DuckDB dialect) for the investigation and risk tier jobs at the default run day."""

from __future__ import annotations

from fraudlens.plans import account_features_sql as A
from fraudlens.plans.account_features_sql import R
from fraudlens.plans.claims_sql import ACCOUNT_CLAIM_TOTALS_SQL, CLAIMS_CTE
from fraudlens.plans.identity_sql import ACCOUNT_CREDIT_POSITION_SQL
from fraudlens.plans.more_sql import AUTH_NORMALIZE_SQL

_OPEN_CARDS = """SELECT DISTINCT family_id, trim(card_id) AS card_id FROM card_accounts
  WHERE trim(family_id) <> '0000000000000000' AND (status IS NULL OR trim(status) IN ('', 'A'))"""

AUTH_VELOCITY_SQL = f"""WITH n AS ({AUTH_NORMALIZE_SQL}),
  a AS (SELECT row_number() OVER () AS id, * FROM n
        WHERE outcome_code IN ('SA','SB','SC','DA','DB','DC') AND event_ts IS NOT NULL)
SELECT a.auth_id, a.card_token, a.event_ts,
  {', '.join(f"count(*) FILTER (WHERE b.event_ts >= a.event_ts - INTERVAL {s}) AS count_{n}"
             for n, s in (('10m', '10 MINUTE'), ('1h', '1 HOUR'), ('24h', '24 HOUR')))},
  {', '.join(f"coalesce(sum(b.amount) FILTER (WHERE b.event_ts >= a.event_ts - INTERVAL {s}), 0) AS amount_{n}"
             for n, s in (('10m', '10 MINUTE'), ('1h', '1 HOUR'), ('24h', '24 HOUR')))},
  count(*) FILTER (WHERE b.outcome_code IN ('DA','DB','DC') AND b.event_ts >= a.event_ts - INTERVAL 24 HOUR)
    AS decline_count_24h,
  count(DISTINCT b.merchant_id) FILTER (WHERE b.merchant_id <> '' AND b.event_ts >= a.event_ts - INTERVAL 24 HOUR)
    AS merchant_count_24h,
  date_diff('second', max(b.event_ts), a.event_ts) AS seconds_since_previous
FROM a LEFT JOIN a b ON b.card_token = a.card_token AND b.event_ts < a.event_ts
GROUP BY a.id, a.auth_id, a.card_token, a.event_ts"""

COMMON_PURCHASE_MERCHANTS_SQL = f"""WITH {CLAIMS_CTE},
  s AS (SELECT auth_id, card_token, trim(merchant_id) AS merchant_id,
               CAST(try_strptime('20' || yy || '-' || mm || '-' || dd, '%Y-%m-%d') AS DATE) AS d
        FROM card_auths WHERE trim(outcome_code) IN ('SA','SB','SC') AND trim(merchant_id) <> ''),
  sales AS (SELECT * FROM s WHERE d < {R}),
  rep AS (SELECT card_token, min(reported_date) AS rd FROM claims
          WHERE trim(loss_type) <> '09' AND reported_date < {R} GROUP BY card_token),
  x AS (SELECT sales.* FROM sales JOIN rep USING (card_token) WHERE date_diff('day', d, rd) BETWEEN 1 AND 90
        AND auth_id NOT IN (SELECT trace_id FROM case_transactions WHERE trace_id IS NOT NULL)),
  base AS (SELECT (SELECT count(DISTINCT card_token) FROM x) / (SELECT count(DISTINCT card_token) FROM sales) AS b),
  m AS (SELECT merchant_id, count(DISTINCT card_token) AS cards FROM sales GROUP BY merchant_id),
  e AS (SELECT merchant_id, count(DISTINCT card_token) AS n, min(d) AS f, max(d) AS l FROM x GROUP BY merchant_id)
SELECT merchant_id, cards, coalesce(n, 0) AS exposed_cards, coalesce(n, 0) / cards AS exposed_share,
  CASE WHEN b > 0 THEN coalesce(n, 0) / cards / b END AS lift, f AS first_exposure, l AS last_exposure
FROM m LEFT JOIN e USING (merchant_id) CROSS JOIN base"""

DECISION_FRAUD_OUTCOMES_SQL = f"""WITH {CLAIMS_CTE},
  j AS (SELECT CASE WHEN json_valid(value) THEN value END AS v, * FROM decision_stream),
  m AS (SELECT v->>'transaction_id' AS id, v->>'transaction_date' AS transaction_date, v->>'decision' AS decision,
               row_number() OVER (PARTITION BY v->>'transaction_id'
                                  ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS place
        FROM j WHERE trim(v->>'transaction_id') <> ''),
  a AS (SELECT auth_id AS id, coalesce(max(amount), 0) AS amount FROM card_auths GROUP BY auth_id),
  fraud AS (SELECT DISTINCT t.trace_id FROM case_transactions t JOIN claims c ON trim(t.case_id) = trim(c.case_id)
            JOIN fam USING (card_token) WHERE trim(t.fraud_type) <> '' AND t.trace_id IS NOT NULL)
SELECT transaction_date, decision, count(*) AS transactions,
  count(*) FILTER (WHERE a.id IS NULL) AS unknown_transactions, coalesce(sum(amount), 0) AS amount,
  count(*) FILTER (WHERE trace_id IS NOT NULL) AS fraud_transactions,
  coalesce(sum(amount) FILTER (WHERE trace_id IS NOT NULL), 0) AS fraud_amount,
  count(*) FILTER (WHERE trace_id IS NOT NULL) / count(*) AS fraud_rate
FROM m LEFT JOIN a ON a.id = m.id LEFT JOIN fraud ON trace_id = m.id WHERE place = 1
GROUP BY transaction_date, decision"""

LINKED_ACCOUNT_GROUPS_SQL = f"""WITH RECURSIVE {CLAIMS_CTE},
  o AS ({_OPEN_CARDS}),
  held AS (SELECT DISTINCT o.family_id, m.customer_id FROM o JOIN customer_matches m ON o.card_id = trim(m.card_id)
           WHERE m.match_score >= 80),
  e AS (SELECT DISTINCT a.family_id AS a, b.family_id AS b FROM held a JOIN held b USING (customer_id)),
  reach(f, g) AS (SELECT family_id, family_id FROM o UNION SELECT e.b, reach.g FROM reach JOIN e ON e.a = reach.f),
  g AS (SELECT f AS family_id, min(g) AS group_id FROM reach GROUP BY f),
  k AS (SELECT DISTINCT fam.family_id, c.case_id FROM claims c JOIN fam USING (card_token)),
  t AS (SELECT group_id, count(*) AS n, coalesce(sum(p.balance), 0) AS balance
        FROM g LEFT JOIN ({ACCOUNT_CREDIT_POSITION_SQL}) p USING (family_id) GROUP BY group_id),
  c AS (SELECT group_id, count(DISTINCT customer_id) AS n FROM g JOIN held USING (family_id) GROUP BY group_id),
  q AS (SELECT group_id, count(DISTINCT case_id) AS n FROM g JOIN k USING (family_id) GROUP BY group_id)
SELECT g.family_id, g.group_id, t.n AS group_accounts, coalesce(c.n, 0) AS group_customers,
  CAST(t.balance AS DOUBLE) AS group_balance, coalesce(q.n, 0) AS group_cases
FROM g JOIN t USING (group_id) LEFT JOIN c USING (group_id) LEFT JOIN q USING (group_id)"""

ACCOUNT_RISK_TIER_THRESHOLDS_SQL = f"""WITH
  o AS ({_OPEN_CARDS}),
  f AS (SELECT o.family_id, max(trim(n.network)) FILTER (WHERE trim(n.network) <> '') AS network
        FROM o LEFT JOIN card_networks n ON o.card_id = trim(n.card_id) GROUP BY o.family_id),
  v AS (SELECT f.family_id, f.network, s.online_count_share_90d, p.balance, d.daily_amount_std_30d,
          m.top_mcc_amount_per_day_90d, w.special_count_90d, k.cases_nfp,
          CAST(coalesce(w.special_count_60d >= 1, false) AS INTEGER) + CAST(coalesce(s.mode81_count_share_30d >= 0.1, false) AS INTEGER)
            + CAST(coalesce(r.sales_per_day_7d >= 1, false) AS INTEGER)
            + CAST(coalesce(w.decline_count_30d >= 1, false) AS INTEGER) AS indicator_count
        FROM f LEFT JOIN ({A.ACCOUNT_WINDOW_TOTALS_SQL}) w USING (family_id)
          LEFT JOIN ({A.ACCOUNT_AUTH_SHARES_SQL}) s USING (family_id)
          LEFT JOIN ({A.ACCOUNT_SALES_PER_DAY_SQL}) r USING (family_id)
          LEFT JOIN ({A.ACCOUNT_DAILY_VOLATILITY_SQL}) d USING (family_id)
          LEFT JOIN ({A.ACCOUNT_TOP_MERCHANT_CATEGORY_SQL}) m USING (family_id)
          LEFT JOIN ({ACCOUNT_CREDIT_POSITION_SQL}) p USING (family_id)
          LEFT JOIN ({ACCOUNT_CLAIM_TOTALS_SQL}) k USING (family_id))
SELECT *, CASE
  WHEN coalesce(online_count_share_90d, 0) < 0.005 THEN CASE WHEN network IS NOT NULL THEN 1 ELSE 0 END
  WHEN balance > 100 AND balance < 2000 AND daily_amount_std_30d > 20 AND daily_amount_std_30d < 100
    AND coalesce(top_mcc_amount_per_day_90d, 0) < 10 AND special_count_90d >= 1 THEN 5
  WHEN cases_nfp >= 3 OR (cases_nfp >= 2 AND indicator_count >= 2) THEN 4
  WHEN cases_nfp >= 1 AND indicator_count >= 3 THEN 3 ELSE 2 END AS tier
FROM v"""
