"""Card, token, account-family and customer identity.

The hierarchy has a fixed depth (token -> card -> family, card <-> customer),
so every link is an equi-join on a trimmed key over de-duplicated edge
tables; no graph library is needed. Edge tables are reduced to their grain
before any join, so a repeated input row never multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import codes


def open_row(status_col: str = "status"):
    status = F.trim(F.col(status_col))
    return F.col(status_col).isNull() | (status == "") | (status == "A")


def token_families(tokens: DataFrame, accounts: DataFrame,
                   placeholder: str = codes.PLACEHOLDER_FAMILY) -> DataFrame:
    """Distinct (card_token, family_id) reached via trimmed card ids, placeholder excluded."""
    cards = (accounts.where(F.trim("family_id") != placeholder)
             .select(F.trim("card_id").alias("card_id"), "family_id").distinct())
    vault = tokens.select(F.trim("card_id").alias("card_id"), "card_token").distinct()
    return vault.join(cards, "card_id").select("card_token", "family_id").distinct()


def token_cards(tokens: DataFrame) -> DataFrame:
    """Distinct (card_token, trimmed card_id)."""
    return tokens.select("card_token", F.trim("card_id").alias("card_id")).distinct()


def card_customers(matches: DataFrame, min_score: int = codes.MIN_MATCH_SCORE) -> DataFrame:
    """Distinct (trimmed card_id, customer_id) with a qualifying match score."""
    return (matches.where(F.col("match_score") >= min_score)
            .select(F.trim("card_id").alias("card_id"), "customer_id").distinct())


def token_customers(tokens: DataFrame, matches: DataFrame,
                    min_score: int = codes.MIN_MATCH_SCORE) -> DataFrame:
    """Distinct (card_token, customer_id) through card ids."""
    return (token_cards(tokens).join(card_customers(matches, min_score), "card_id")
            .select("card_token", "customer_id").distinct())


def attach_entity(events: DataFrame, entity_map: DataFrame, on: str = "card_token",
                  how: str = "inner") -> DataFrame:
    """Re-key events to the entities their key reaches (one row per event and entity)."""
    return events.join(entity_map, on, how)


def identity_xref(accounts: DataFrame, tokens: DataFrame, matches: DataFrame,
                  min_score: int = codes.MIN_MATCH_SCORE) -> DataFrame:
    """Card -> token -> customer cross-reference; every card of the master appears.

    Card attributes come from the card's row with the smallest system code;
    ``match_score`` is the best qualifying score of the (card, customer) pair.
    """
    first_sys = Window.partitionBy("card_id").orderBy(F.col("system_code").asc_nulls_last(),
                                                      F.col("family_id"), F.col("open_date"))
    cards = (accounts.select(F.trim("card_id").alias("card_id"), "family_id", "prefix6",
                             "open_date", "system_code", F.trim("status").alias("status"))
             .withColumn("_rn", F.row_number().over(first_sys)).where("_rn = 1").drop("_rn"))
    vault = tokens.select(F.trim("card_id").alias("card_id"), "card_token").distinct()
    scored = (matches.where(F.col("match_score") >= min_score)
              .groupBy(F.trim("card_id").alias("card_id"), "customer_id")
              .agg(F.max("match_score").alias("match_score")))
    return (cards.join(vault, "card_id", "left").join(scored, "card_id", "left")
            .select("card_id", "card_token", "customer_id", "match_score", "family_id",
                    "prefix6", "open_date", "system_code", "status"))


def bridge_events(events: DataFrame, sessions: DataFrame, session_key: str = "session_id") -> DataFrame:
    """Attach the card token of each event's call session (events without one are dropped)."""
    s = sessions.where(F.col("card_token").isNotNull()).select(session_key, "card_token").distinct()
    return events.join(s, session_key)


def account_profile(accounts: DataFrame, tokens: DataFrame, matches: DataFrame, run_day,
                    min_score: int = codes.MIN_MATCH_SCORE,
                    placeholder: str = codes.PLACEHOLDER_FAMILY) -> DataFrame:
    """Per family with an open card: sorted id sets, opening dates and days on book."""
    from fraudlens.functions.dates import as_date
    r = F.lit(as_date(run_day))
    open_cards = (accounts.where((F.trim("family_id") != placeholder) & open_row())
                  .select("family_id", F.trim("card_id").alias("card_id"), "prefix6",
                          "open_date", "last_card_date", "cards_issued"))
    base = open_cards.groupBy("family_id").agg(
        F.sort_array(F.collect_set("card_id")).alias("card_ids"),
        F.sort_array(F.collect_set("prefix6")).alias("prefixes"),
        F.min("open_date").alias("first_open_date"),
        F.max("last_card_date").alias("last_card_date"),
        F.max("cards_issued").alias("max_cards_issued"))
    fam_cards = open_cards.select("family_id", "card_id").distinct()
    toks = (fam_cards.join(token_cards(tokens), "card_id")
            .groupBy("family_id").agg(F.sort_array(F.collect_set("card_token")).alias("card_tokens")))
    custs = (fam_cards.join(card_customers(matches, min_score), "card_id")
             .groupBy("family_id").agg(F.sort_array(F.collect_set("customer_id")).alias("customer_ids")))
    empty_str = F.array().cast("array<string>")
    return (base.join(toks, "family_id", "left").join(custs, "family_id", "left")
            .select("family_id", "card_ids",
                    F.coalesce("card_tokens", empty_str).alias("card_tokens"),
                    F.coalesce("customer_ids", F.array().cast("array<bigint>")).alias("customer_ids"),
                    "prefixes", "first_open_date", "last_card_date", "max_cards_issued",
                    F.datediff(r, "first_open_date").alias("days_on_book"),
                    F.datediff(r, "last_card_date").alias("days_since_last_card")))


def latest_per_key(df: DataFrame, key, order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the newest value of their key; ties are all kept.

    Computed as a grouped max joined back on (key, max), which needs no
    per-key sort and spreads a hot key's rows over ordinary aggregation tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    newest = df.groupBy(*keys).agg(F.max(order_col).alias("_newest"))
    cond = [df[k].eqNullSafe(newest[k]) for k in keys] + [df[order_col] == newest["_newest"]]
    return df.join(newest, cond, "left_semi")


def latest_card_statement(statements: DataFrame) -> DataFrame:
    """Each card's rows of its newest cycle date (trimmed card id), identical rows once."""
    s = statements.withColumn("card_id", F.trim("card_id"))
    return latest_per_key(s, "card_id", "cycle_date").distinct()


def latest_approved_application(applications: DataFrame) -> DataFrame:
    """Each application key's newest approved versions (ties kept), identical rows once."""
    a = (applications.where(F.upper(F.trim("decision")) == "APPROVED")
         .withColumn("application_key", F.trim("application_key")))
    return latest_per_key(a, "application_key", "load_ts").distinct()


def statement_position(accounts: DataFrame, statements: DataFrame,
                       placeholder: str = codes.PLACEHOLDER_FAMILY) -> DataFrame:
    """Per family: the largest limit and balance on its open cards' latest statements."""
    open_rows = accounts.where((F.trim("family_id") != placeholder) & open_row())
    fam_cards = open_rows.select("family_id", F.trim("card_id").alias("card_id")).distinct()
    return (fam_cards.join(latest_card_statement(statements), "card_id")
            .groupBy("family_id").agg(F.max("credit_limit").alias("credit_limit"),
                                      F.max("balance").alias("balance")))


def credit_position(accounts: DataFrame, statements: DataFrame, applications: DataFrame,
                    placeholder: str = codes.PLACEHOLDER_FAMILY) -> DataFrame:
    """Per family with an open card: limit, balance, open-to-buy, utilisation, original limit."""
    open_rows = accounts.where((F.trim("family_id") != placeholder) & open_row())
    pos = statement_position(accounts, statements, placeholder)
    fam_apps = (accounts.where(F.trim("family_id") != placeholder)
                .select("family_id", F.trim("application_key").alias("application_key"))
                .where(F.col("application_key").isNotNull() & (F.col("application_key") != ""))
                .distinct())
    orig = (fam_apps.join(latest_approved_application(applications)
                          .select("application_key", "credit_limit"), "application_key")
            .groupBy("family_id").agg(F.max("credit_limit").alias("original_limit")))
    fams = open_rows.select("family_id").distinct()
    return (fams.join(pos, "family_id", "left").join(orig, "family_id", "left")
            .select("family_id", "credit_limit", "balance",
                    (F.col("credit_limit") - F.col("balance")).alias("open_to_buy"),
                    F.when(F.col("credit_limit") != 0,
                           F.col("balance") / F.col("credit_limit")).alias("utilisation"),
                    "original_limit"))


def inherit_features(accounts: DataFrame, matches: DataFrame, customer_features: DataFrame,
                     value_cols, min_score: int = codes.MIN_MATCH_SCORE,
                     placeholder: str = codes.PLACEHOLDER_FAMILY) -> DataFrame:
    """Copy customer features onto each family, reducing several customers by maximum."""
    fams = accounts.where(F.trim("family_id") != placeholder)
    fam_cards = fams.select("family_id", F.trim("card_id").alias("card_id")).distinct()
    fam_custs = (fam_cards.join(card_customers(matches, min_score), "card_id")
                 .select("family_id", "customer_id").distinct())
    vals = (fam_custs.join(customer_features, "customer_id")
            .groupBy("family_id").agg(*[F.max(c).alias(c) for c in value_cols]))
    return (fams.select("family_id").distinct().join(vals, "family_id", "left")
            .select("family_id", *value_cols))


def org_account_keys(accounts: DataFrame, systems=("7002", "7003")) -> DataFrame:
    """Distinct six-part organisation keys of the organisation systems, blanks as null."""
    cols = ["system_code", "principal", "agent", "prefix6", "dealer", "branch",
            "application_key", "warehouse_client_id"]
    rows = accounts.where(F.trim("system_code").isin(list(systems))).select(
        *[codes.blank_to_null(c).alias(c) for c in cols])
    rows = rows.where(F.col("principal").isNotNull() & F.col("agent").isNotNull()
                      & F.col("application_key").isNotNull())
    return (rows.groupBy(*cols[:-1]).agg(F.max("warehouse_client_id").alias("warehouse_client_id"))
            .select(*cols))


def prefer_complete(df: DataFrame, stages) -> DataFrame:
    """Drop rows lacking a value where another row of their group has it, stage by stage.

    ``stages`` is a sequence of (group columns, required column). A group whose
    rows all lack the value keeps them.
    """
    out = df
    for group_cols, required in stages:
        w = Window.partitionBy(*group_cols)
        out = (out.withColumn("_n", F.count(required).over(w))
               .where((F.col("_n") == 0) | F.col(required).isNotNull()).drop("_n"))
    return out


def reference_mapping(accounts: DataFrame, applications: DataFrame) -> DataFrame:
    """Organisation key -> client, dealer, country and product from the newest approved application.

    Keys are those of :func:`org_account_keys`; the newest approved version of
    each application key supplies the values. Several application keys may
    share an organisation key: the newest approved version across them wins
    (ties kept), then rows without a product, and then without a country, are
    dropped in groups that have a complete alternative.
    """
    keys = org_account_keys(accounts)
    org = ["system_code", "principal", "agent", "prefix6", "dealer", "branch"]
    apps = latest_approved_application(applications).select(
        "application_key", "client_id", "dealer_name", "load_ts",
        codes.blank_to_null("product").alias("product"),
        codes.blank_to_null("country").alias("country"))
    joined = keys.join(apps, "application_key", "left")
    newest = latest_per_key(joined.withColumn("_ts", F.coalesce("load_ts", F.lit("1900-01-01").cast("timestamp_ntz"))),
                            org, "_ts").drop("_ts")
    mapped = (newest.select(*org, "warehouse_client_id", "client_id",
                            codes.blank_to_null("dealer_name").alias("dealer_name"),
                            "country", "product").distinct())
    return prefer_complete(mapped, [(org, "product"), (org + ["product"], "country")])


def peer_features(accounts: DataFrame, prefix_tables, placeholder: str = codes.PLACEHOLDER_FAMILY) -> DataFrame:
    """Attach prefix-level tables to each family by the first 6 characters of its family id.

    ``prefix_tables`` is a sequence of DataFrames keyed by ``prefix6``; columns
    of a table whose prefix is absent stay null.
    """
    fams = (accounts.where(F.trim("family_id") != placeholder).select("family_id").distinct()
            .withColumn("prefix6", F.substring(F.trim("family_id"), 1, 6)))
    out = fams
    for t in prefix_tables:
        out = out.join(t, "prefix6", "left")
    return out
