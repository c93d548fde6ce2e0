"""Reference SQL (DuckDB dialect) for the claim and risk-table jobs at the default run day."""

from __future__ import annotations

from fraudlens.plans.account_features_sql import R

H5 = (1, 7, 30, 60, 90)

# Kept fraud case versions: fraud flag first, newest per (token, case) with ties, then queues.
CLAIMS_CTE = """
flagged AS (SELECT * FROM fraud_cases WHERE trim(possible_fraud) = 'Y'),
newest AS (SELECT card_token, case_id, max(modified_ts) AS mts FROM flagged GROUP BY card_token, case_id),
claims AS (
  SELECT f.* FROM flagged f JOIN newest n
    ON f.card_token = n.card_token AND f.case_id = n.case_id AND f.modified_ts = n.mts
  WHERE f.queue_group IS NOT NULL AND trim(f.queue_group) NOT IN ('ADM', 'TST')
),
case_amt AS (SELECT case_id, max(gross) AS g, max(net) AS nt FROM claims GROUP BY case_id),
fam AS (
  SELECT DISTINCT t.card_token, a.family_id
  FROM card_tokens t JOIN card_accounts a ON trim(t.card_id) = trim(a.card_id)
  WHERE trim(a.family_id) <> '0000000000000000'
),
tok_cards AS (SELECT DISTINCT card_token, trim(card_id) AS card_id FROM card_tokens)
"""

FRAUD_CASE_LOAD_SQL = f"""WITH {CLAIMS_CTE}
SELECT DISTINCT c.case_id, c.card_token, f.family_id, c.modified_ts, c.queue_group, c.loss_type,
  c.reported_date, c.open_ts, c.close_ts, c.reopen_ts, c.gross, c.net
FROM claims c JOIN fam f USING (card_token)"""

ACCOUNT_CLAIM_TOTALS_SQL = f"""WITH {CLAIMS_CTE},
  k AS (SELECT DISTINCT f.family_id, c.case_id, trim(c.loss_type) AS lt FROM claims c JOIN fam f USING (card_token)),
  pc AS (SELECT family_id, case_id,
           bool_or(lt IN ('01','02')) AS ls, bool_or(lt = '05') AS cnp, bool_or(lt IN ('03','04','06','07')) AS oth,
           bool_or(lt = '09') AS fp, bool_or(lt <> '09') AS nfp
         FROM k GROUP BY family_id, case_id)
SELECT family_id,
  count(*) FILTER (WHERE ls) AS cases_lost_stolen, count(*) FILTER (WHERE cnp) AS cases_cnp,
  count(*) FILTER (WHERE oth) AS cases_other, count(*) FILTER (WHERE fp) AS cases_fp,
  count(*) FILTER (WHERE nfp) AS cases_nfp,
  coalesce(sum(g) FILTER (WHERE fp), 0) AS gross_fp, coalesce(sum(coalesce(nt, 0)) FILTER (WHERE fp), 0) AS net_fp,
  coalesce(sum(g) FILTER (WHERE nfp), 0) AS gross_nfp, coalesce(sum(coalesce(nt, 0)) FILTER (WHERE nfp), 0) AS net_nfp
FROM pc JOIN case_amt USING (case_id) GROUP BY family_id"""


def _claim_windows() -> str:
    cols = []
    for cls in ("fp", "nfp"):
        cols += [f"count(*) FILTER (WHERE a_{cls} <= {n}) AS cases_{cls}_{n}d" for n in H5]
        cols += [f"coalesce(sum(g) FILTER (WHERE a_{cls} <= {n}), 0) AS gross_{cls}_{n}d" for n in H5]
    return f"""WITH {CLAIMS_CTE},
  k AS (SELECT substr(tc.card_id, 1, 6) AS prefix6, c.case_id, trim(c.loss_type) AS lt,
               date_diff('day', c.reported_date, {R}) AS age
        FROM claims c JOIN tok_cards tc USING (card_token)),
  pc AS (SELECT prefix6, case_id,
           min(age) FILTER (WHERE lt = '09') AS a_fp, min(age) FILTER (WHERE lt <> '09') AS a_nfp
         FROM k WHERE age BETWEEN 1 AND 90 GROUP BY prefix6, case_id)
SELECT prefix6, {', '.join(cols)} FROM pc JOIN case_amt USING (case_id) GROUP BY prefix6"""


PREFIX6_CLAIM_WINDOWS_SQL = _claim_windows()

# Replay-free authorizations with ages, for the grain tables.
AUTHS_CTE = f"""
auths AS (
  SELECT DISTINCT auth_id, card_token, card_number, amount, payment_amount,
    trim(outcome_code) AS outcome_code, trim(special_condition) AS sc, trim(security_level) AS sl,
    trim(ecommerce_indicator) AS eci, auth_value, trim(channel_tag) AS ct, trim(strategy) AS st,
    trim(entry_mode) AS em, trim(card_code_result) AS ccr, trim(address_result) AS ar,
    trim(merchant_id) AS merchant_id, merchant_name, merchant_category, merchant_country,
    score_1, score_2, score_3, yy, mm, dd, hh, mi, ss,
    CAST(try_strptime('20' || yy || '-' || mm || '-' || dd, '%Y-%m-%d') AS DATE) AS event_date
  FROM card_auths
),
a AS (SELECT *, date_diff('day', event_date, {R}) AS age FROM auths
      WHERE outcome_code IN ('SA','SB','SC','DA','DB','DC') AND event_date < {R}
        AND date_diff('day', event_date, {R}) BETWEEN 1 AND 90)
"""

PREFIX6_ACTIVITY_LOAD_SQL = f"""WITH {AUTHS_CTE}
SELECT substr(trim(card_number), 1, 6) AS prefix6,
  {', '.join(f"count(*) FILTER (WHERE age <= {n}) AS auth_count_{n}d" for n in H5)},
  {', '.join(f"coalesce(sum(coalesce(amount, 0)) FILTER (WHERE age <= {n}), 0) AS auth_amount_{n}d" for n in H5)}
FROM a GROUP BY 1"""


def _risk(grain_auth: str, grain_fraud: str, name: str, with_cards: bool = False) -> str:
    cards_join = "JOIN tok_cards tc ON tc.card_token = ids.card_token" if with_cards else ""
    return f"""WITH {CLAIMS_CTE}, {AUTHS_CTE},
  auth_side AS (
    SELECT {grain_auth} AS {name},
      {', '.join(f"count(*) FILTER (WHERE age <= {n}) AS auth_count_{n}d" for n in H5)},
      {', '.join(f"coalesce(sum(coalesce(amount, 0)) FILTER (WHERE age <= {n}), 0) AS auth_amount_{n}d" for n in H5)}
    FROM a WHERE merchant_id <> '' AND trim({grain_auth}) <> '' GROUP BY 1),
  ids AS (SELECT DISTINCT trim(case_id) AS case_id, card_token FROM claims),
  lines AS (SELECT DISTINCT l.*, ids.card_token {', tc.card_id' if with_cards else ''}
            FROM (SELECT DISTINCT * FROM case_transactions) l
            JOIN ids ON trim(l.case_id) = ids.case_id {cards_join}
            WHERE trim(l.fraud_type) <> ''),
  per_case AS (
    SELECT {grain_fraud} AS {name}, trim(case_id) AS case_id, min(date_diff('day', CAST(ts AS DATE), {R})) AS age
    FROM lines WHERE date_diff('day', CAST(ts AS DATE), {R}) BETWEEN 1 AND 90 AND trim({grain_fraud}) <> ''
    GROUP BY 1, 2),
  fraud_side AS (
    SELECT {name},
      {', '.join(f"count(*) FILTER (WHERE age <= {n}) AS fraud_count_{n}d" for n in H5)},
      {', '.join(f"coalesce(sum(coalesce(nt, 0)) FILTER (WHERE age <= {n}), 0) AS fraud_net_{n}d" for n in H5)}
    FROM per_case LEFT JOIN case_amt USING (case_id) GROUP BY {name})
SELECT coalesce(a.{name}, f.{name}) AS {name},
  {', '.join(f"a.auth_count_{n}d" for n in H5)}, {', '.join(f"a.auth_amount_{n}d" for n in H5)},
  {', '.join(f"f.fraud_count_{n}d" for n in H5)}, {', '.join(f"f.fraud_net_{n}d" for n in H5)}
FROM auth_side a FULL JOIN fraud_side f ON a.{name} = f.{name}"""


MERCHANT_RISK_LOAD_SQL = _risk("trim(merchant_id)", "trim(merchant_id)", "merchant_id")
MERCHANT_NAME_RISK_LOAD_SQL = _risk("upper(trim(merchant_name))", "upper(trim(merchant_name))", "merchant_name")
MERCHANT_CATEGORY_RISK_LOAD_SQL = _risk("trim(merchant_category)", "trim(merchant_category)", "merchant_category")
PREFIX12_RISK_LOAD_SQL = _risk("substr(trim(card_number), 1, 12)", "substr(card_id, 1, 12)", "prefix12",
                               with_cards=True)

SAME_DAY_MULTI_CARD_CLAIMS_SQL = f"""WITH {CLAIMS_CTE},
  cust AS (SELECT DISTINCT trim(card_id) AS card_id, customer_id FROM customer_matches WHERE match_score >= 80),
  k AS (SELECT cu.customer_id, c.reported_date, tc.card_id
        FROM claims c JOIN tok_cards tc USING (card_token) JOIN cust cu USING (card_id)),
  d AS (SELECT customer_id, reported_date, count(DISTINCT card_id) AS n FROM k GROUP BY 1, 2)
SELECT customer_id, CAST(max(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS INTEGER) AS multi_card_same_day,
       max(n) AS max_cards_same_day
FROM d GROUP BY customer_id"""

CUSTOMER_LOSS_LOAD_SQL = f"""WITH {CLAIMS_CTE},
  links AS (SELECT DISTINCT trim(card_id) AS card_id, customer_id FROM customer_matches WHERE match_score >= 80),
  wo AS (SELECT DISTINCT trim(card_id) AS card_id, cycle_date, status, credit_limit, balance, writeoff
         FROM card_statements WHERE trim(status) IN ('ZF','ZB','ZA','ZO') AND writeoff IS NOT NULL),
  wa AS (SELECT l.customer_id,
           sum(writeoff) FILTER (WHERE trim(status) = 'ZF') AS writeoff_fraud,
           sum(writeoff) FILTER (WHERE trim(status) = 'ZB') AS writeoff_bankrupt,
           sum(writeoff) FILTER (WHERE trim(status) = 'ZA') AS writeoff_aged,
           sum(writeoff) FILTER (WHERE trim(status) = 'ZO') AS writeoff_other,
           sum(writeoff) AS writeoff_total, count(*) AS writeoff_count
         FROM wo JOIN links l USING (card_id) GROUP BY l.customer_id),
  k AS (SELECT l.customer_id, c.case_id, trim(c.loss_type) AS lt, c.reported_date, tc.card_id
        FROM claims c JOIN tok_cards tc USING (card_token) JOIN links l USING (card_id)),
  pc AS (SELECT customer_id, case_id, bool_or(lt IN ('01','02')) AS ls, bool_or(lt = '05') AS cnp,
           bool_or(lt IN ('03','04','06','07')) AS oth, bool_or(lt = '09') AS fp, bool_or(lt <> '09') AS nfp
         FROM k GROUP BY 1, 2),
  ca AS (SELECT customer_id, count(*) FILTER (WHERE ls) AS claims_lost_stolen, count(*) FILTER (WHERE cnp) AS claims_cnp,
           count(*) FILTER (WHERE oth) AS claims_other, count(*) FILTER (WHERE fp) AS claims_first_party,
           count(*) FILTER (WHERE nfp) AS claims_non_first_party FROM pc GROUP BY 1),
  sd AS (SELECT customer_id, max(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS multi_card_same_day
         FROM (SELECT customer_id, reported_date, count(DISTINCT card_id) AS n FROM k GROUP BY 1, 2) GROUP BY 1)
SELECT c.customer_id,
  coalesce(writeoff_fraud, 0) AS writeoff_fraud, coalesce(writeoff_bankrupt, 0) AS writeoff_bankrupt,
  coalesce(writeoff_aged, 0) AS writeoff_aged, coalesce(writeoff_other, 0) AS writeoff_other,
  coalesce(writeoff_total, 0) AS writeoff_total, coalesce(writeoff_count, 0) AS writeoff_count,
  coalesce(claims_lost_stolen, 0) AS claims_lost_stolen, coalesce(claims_cnp, 0) AS claims_cnp,
  coalesce(claims_other, 0) AS claims_other, coalesce(claims_first_party, 0) AS claims_first_party,
  coalesce(claims_non_first_party, 0) AS claims_non_first_party,
  CAST(coalesce(multi_card_same_day, 0) AS INTEGER) AS multi_card_same_day
FROM (SELECT DISTINCT customer_id FROM links) c
  LEFT JOIN wa USING (customer_id) LEFT JOIN ca USING (customer_id) LEFT JOIN sd USING (customer_id)"""
