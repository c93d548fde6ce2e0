"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Only texts that still share a group after the cheap keys have their whole
content hashed. All steps are built-in functions. Groups are counted with
map-side aggregation, so a text with very many copies is folded before it is
shuffled, and the joins back to the rows can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.staging import staged
from fraudlens.sources.tables import read_table


def without_white_space(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                prefix_chars: int = 64) -> DataFrame:
    """Rows whose text occurs more than once: id, keep_id, group_size, text_sha256.

    Texts are equal when they match after white space is deleted; null and
    empty texts are equal. Of equal texts the row with the most characters in
    its original text stays, then the smallest id. Ids are integers. Rows that
    repeat an id and its text are kept or dropped together; rows that repeat an
    id with another text are judged apart. A row without an id counts as larger than any other and keeps
    its place: it is listed, but never dropped.
    """
    bare = without_white_space(F.col(text_col))
    keyed = docs.select(F.col(id_col).alias("id"), F.length(text_col).alias("n_chars"), bare.alias("bare")).select(
        "id", F.coalesce("n_chars", F.lit(0)).alias("n_chars"), "bare", F.length("bare").alias("length"),
        F.xxhash64(F.substring("bare", 1, prefix_chars)).alias("prefix"))
    counted = staged(keyed.groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("n")), "text-prefixes")
    # A length that occurs once needs no look at content, nor does a prefix that occurs once in its length.
    lengths = counted.groupBy("length").agg(F.sum("n").alias("rows")).where("rows > 1").select("length")
    shared = counted.where("n > 1").join(lengths, "length", "left_semi").select("length", "prefix")
    hashed = staged(keyed.join(shared, ["length", "prefix"], "left_semi")
                    .select("id", "n_chars", F.sha2("bare", 256).alias("text_sha256")), "text-hashes")
    groups = (hashed.groupBy("text_sha256")
              .agg(F.count(F.lit(1)).alias("group_size"),
                   F.max(F.struct("n_chars", (-F.col("id")).alias("low"))).alias("best"))
              .where("group_size > 1")
              .select("text_sha256", "group_size", (-F.col("best.low")).alias("keep_id")))
    return hashed.join(groups, "text_sha256").select("id", "keep_id", "group_size", "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the rows that copy another one's text; columns unchanged."""
    dropped = equal_texts(docs, id_col, text_col).where("id != keep_id").select("id", "text_sha256").alias("dropped")
    # The digest tells apart the texts of an id that occurs with several.
    same_text = F.sha2(without_white_space(F.col(f"docs.{text_col}")), 256) == F.col("dropped.text_sha256")
    return docs.alias("docs").join(dropped, (F.col(f"docs.{id_col}") == F.col("dropped.id")) & same_text, "left_anti")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the row that stays for its text, the number of equal texts and the text's digest."""
    docs = read_table(spark, root, "documents")
    copies = equal_texts(docs).select("text_sha256", "keep_id", "group_size").distinct()
    every = docs.select("doc_id", F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return every.join(copies, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == keep)).alias("kept"), "text_sha256")
