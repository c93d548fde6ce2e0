"""Reference SQL (DuckDB dialect) for the identity and reference jobs at the default run day."""

from __future__ import annotations

from fraudlens.plans.account_features_sql import R

IDENTITY_XREF_LOAD_SQL = """WITH
  cards AS (
    SELECT card_id, family_id, prefix6, open_date, system_code, status FROM (
      SELECT trim(card_id) AS card_id, family_id, prefix6, open_date, system_code, trim(status) AS status,
             row_number() OVER (PARTITION BY trim(card_id) ORDER BY system_code NULLS LAST, family_id, open_date) AS rn
      FROM card_accounts) WHERE rn = 1),
  vault AS (SELECT DISTINCT trim(card_id) AS card_id, card_token FROM card_tokens),
  scored AS (SELECT trim(card_id) AS card_id, customer_id, max(match_score) AS match_score
             FROM customer_matches WHERE match_score >= 80 GROUP BY 1, 2)
SELECT c.card_id, v.card_token, s.customer_id, s.match_score, c.family_id, c.prefix6, c.open_date,
       c.system_code, c.status
FROM cards c LEFT JOIN vault v USING (card_id) LEFT JOIN scored s USING (card_id)"""

LIVE_FAMILY_CARDS_SQL = """WITH
  c AS (SELECT family_id, trim(card_id) AS card_id,
               bool_or(status IS NULL OR trim(status) IN ('', 'A')) AS is_open
        FROM card_accounts WHERE trim(family_id) <> '0000000000000000' GROUP BY 1, 2)
SELECT family_id, card_id, is_open FROM c
WHERE family_id IN (SELECT family_id FROM c GROUP BY family_id HAVING bool_or(is_open))"""

LATEST_CARD_STATEMENT_SQL = """WITH s AS (SELECT trim(card_id) AS card_id, cycle_date, status, credit_limit, balance, writeoff
                                     FROM card_statements)
SELECT DISTINCT * FROM s WHERE cycle_date = (SELECT max(cycle_date) FROM s s2 WHERE s2.card_id = s.card_id)"""

LATEST_APPROVED_APPLICATION_SQL = """WITH a AS (
  SELECT trim(application_key) AS application_key, decision, entered_date, credit_limit, client_id, dealer_name,
         product, country, load_ts
  FROM credit_applications WHERE upper(trim(decision)) = 'APPROVED')
SELECT DISTINCT * FROM a WHERE load_ts = (SELECT max(load_ts) FROM a a2 WHERE a2.application_key = a.application_key)"""

RECENT_STATEMENT_CYCLES_SQL = f"""SELECT trim(card_id) AS card_id, cycle_date, status, credit_limit, balance, writeoff
FROM card_statements
WHERE cycle_date >= date_trunc('month', {R}) - INTERVAL 2 MONTH
  AND cycle_date < date_trunc('month', {R}) + INTERVAL 1 MONTH"""

ACCOUNT_PROFILE_SQL = f"""WITH
  o AS (SELECT family_id, trim(card_id) AS card_id, prefix6, open_date, last_card_date, cards_issued
        FROM card_accounts
        WHERE trim(family_id) <> '0000000000000000' AND (status IS NULL OR trim(status) IN ('', 'A'))),
  b AS (SELECT family_id, list_sort(list(DISTINCT card_id)) AS card_ids, list_sort(list(DISTINCT prefix6)) AS prefixes,
               min(open_date) AS first_open_date, max(last_card_date) AS last_card_date,
               max(cards_issued) AS max_cards_issued FROM o GROUP BY family_id),
  t AS (SELECT o.family_id, list_sort(list(DISTINCT v.card_token)) AS card_tokens
        FROM (SELECT DISTINCT family_id, card_id FROM o) o
        JOIN (SELECT DISTINCT trim(card_id) AS card_id, card_token FROM card_tokens) v USING (card_id)
        GROUP BY o.family_id),
  c AS (SELECT o.family_id, list_sort(list(DISTINCT m.customer_id)) AS customer_ids
        FROM (SELECT DISTINCT family_id, card_id FROM o) o
        JOIN (SELECT trim(card_id) AS card_id, customer_id FROM customer_matches WHERE match_score >= 80) m USING (card_id)
        GROUP BY o.family_id)
SELECT b.family_id, b.card_ids, coalesce(t.card_tokens, []::VARCHAR[]) AS card_tokens,
       coalesce(c.customer_ids, []::BIGINT[]) AS customer_ids, b.prefixes, b.first_open_date, b.last_card_date,
       b.max_cards_issued, CAST(date_diff('day', b.first_open_date, {R}) AS INTEGER) AS days_on_book,
       CAST(date_diff('day', b.last_card_date, {R}) AS INTEGER) AS days_since_last_card
FROM b LEFT JOIN t USING (family_id) LEFT JOIN c USING (family_id)"""

ACCOUNT_CREDIT_POSITION_SQL = f"""WITH
  o AS (SELECT DISTINCT family_id, trim(card_id) AS card_id FROM card_accounts
        WHERE trim(family_id) <> '0000000000000000' AND (status IS NULL OR trim(status) IN ('', 'A'))),
  ls AS ({LATEST_CARD_STATEMENT_SQL}),
  pos AS (SELECT o.family_id, max(credit_limit) AS credit_limit, max(balance) AS balance
          FROM o JOIN ls USING (card_id) GROUP BY o.family_id),
  la AS ({LATEST_APPROVED_APPLICATION_SQL}),
  fa AS (SELECT DISTINCT family_id, trim(application_key) AS application_key FROM card_accounts
         WHERE trim(family_id) <> '0000000000000000' AND trim(application_key) <> ''),
  orig AS (SELECT fa.family_id, max(la.credit_limit) AS original_limit FROM fa JOIN la USING (application_key)
           GROUP BY fa.family_id)
SELECT f.family_id, p.credit_limit, p.balance, p.credit_limit - p.balance AS open_to_buy,
       CASE WHEN p.credit_limit <> 0 THEN p.balance / p.credit_limit END AS utilisation, g.original_limit
FROM (SELECT DISTINCT family_id FROM o) f LEFT JOIN pos p USING (family_id) LEFT JOIN orig g USING (family_id)"""

ORG_ACCOUNT_KEYS_SQL = """WITH r AS (
  SELECT nullif(trim(system_code), '') AS system_code, nullif(trim(principal), '') AS principal,
         nullif(trim(agent), '') AS agent, nullif(trim(prefix6), '') AS prefix6, nullif(trim(dealer), '') AS dealer,
         nullif(trim(branch), '') AS branch, nullif(trim(application_key), '') AS application_key,
         nullif(trim(warehouse_client_id), '') AS warehouse_client_id
  FROM card_accounts WHERE trim(system_code) IN ('7002', '7003'))
SELECT system_code, principal, agent, prefix6, dealer, branch, application_key, max(warehouse_client_id) AS warehouse_client_id
FROM r WHERE principal IS NOT NULL AND agent IS NOT NULL AND application_key IS NOT NULL
GROUP BY ALL"""
