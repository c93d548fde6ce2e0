"""Prepares a text corpus: each stage reads what the one before it kept, as a table on shared storage.

Every stage takes (spark, docs, root), where ``root`` is the folder of tables,
and returns the documents it keeps with their columns; the last one adds tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import byte_bpe, decontamination, exact_dedup, language_id, near_dedup
from fraudlens.llm.staging import staged
from fraudlens.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those that no learned language fits; without any label, all stay."""
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs
    found = language_id.identify_languages(docs, model, lang_col="_lang", score_col="_score")
    return (found.where((F.col("_lang") != language_id.UNDETERMINED) & (F.col("_score") >= MIN_LANGUAGE_SCORE))
            .select(docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of similar texts."""
    dropped = near_dedup.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    aside = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    marked = decontamination.mark_benchmark_passages(docs.withColumnsRenamed(aside), read_table(spark, root, "benchmark"))
    return marked.where(F.col("n_hit") == 0).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every text."""
    return byte_bpe.encode_texts(docs, byte_bpe.multilingual_ranks())


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), "corpus-" + name.replace(" ", "-"))
    return docs
