"""Toxicity of held-out and of disguised texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fraudlens.llm import toxicity

INSULTS = ["blorfnik", "gruntwad", "snozzler"]


@pytest.fixture(scope="module")
def model():
    """Learned from made-up sentences, in which three invented words are insults; some labels are wrong."""
    rng = np.random.default_rng(2)
    common = ["".join(rng.choice(["ba", "lor", "nik", "gru", "wa", "dle", "sno", "er", "t"], rng.integers(1, 5))) for _ in range(600)]
    texts, toxic = [], []
    for i in range(500):
        words = list(rng.choice(common, 60))
        if i % 5 == 0:
            words[rng.integers(60)] = INSULTS[i % 3]
        words[19] += "."
        texts.append(" ".join(words))
        toxic.append(i % 5 == 0 or i % 50 == 1)
    return toxicity.train(texts, toxic)


@pytest.mark.parametrize("disguise", [str, str.upper, " ".join, "-".join, lambda w: w[:3] + "7" + w[3:], lambda w: w[:4] + "x" + w[4:]])
def test_disguised_insults(model, disguise):
    texts = [f"balor wadle {disguise(w)} snoer nikt" for w in INSULTS]
    assert (model.chances(pa.array(texts)) >= 0.5).all()


def test_clean_and_empty_texts(spark, model):
    rows = [(1, "balor wadle snoer nikt"), (2, None), (3, ""), (4, "12 -- !"), (5, f"{'wadle ' * 50_000}{INSULTS[0]}")]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "score int, text string"), model)
    assert scored.columns == ["text", "score"] and scored.where("score >= 0.5").count() == 1
    assert scored.where("text is null or text = ''").select("score").distinct().collect() == [(0.0,)]
    assert toxicity.score_toxicity(spark.createDataFrame(rows[:0], "id int, text string"), model).count() == 0


def test_nothing_to_learn_from():
    for labels in ([], [False, False], [True, True]):
        assert (toxicity.train(["a b"] * len(labels), labels).chances(pa.array(["a b", None])) < 0.01).all()


def test_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = toxicity.document_toxicity(spark, sf01).join(labels, "doc_id").where("held_out")
    clean, toxic = (found.where(F.col("toxic") == k).agg(F.avg("predicted")).first()[0] for k in (0, 1))
    assert clean <= 0.05 and toxic >= 0.6
