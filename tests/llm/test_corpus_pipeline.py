"""The whole corpus pipeline on small invented tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from fraudlens.session import scratch_path


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of two invented languages, with a copy, a near copy, a benchmark passage and odd rows."""
    rnd = random.Random(4)
    text = lambda parts, n=120: " ".join("".join(rnd.choices(parts, k=rnd.randint(1, 3))) for _ in range(n))
    texts = [(text(["lo", "ra", "mi"]), "aa") if i % 2 else (text(["sk", "urt", "on"]), "bb") for i in range(40)]
    texts += [texts[0], (texts[1][0] + " end", "aa"), (texts[2][0] + " " + "word of a benchmark item that must not be learned from", "bb")]
    texts += [(None, "aa"), ("", None), ("12 34", "bb")]
    return [(i, t, lang, "s", len(t or ""), f"own {i}") for i, (t, lang) in enumerate(texts)]


def run(spark, rows):
    root = scratch_path(spark, "tables")
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("b1", "word of a benchmark item that must not be learned from")],
                          "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return corpus_pipeline.run(spark, root)


def test_every_stage_takes_effect(spark, rows):
    found = {r["doc_id"]: r for r in run(spark, rows).collect()}
    assert set(found) == set(range(42)) - {40, 41}
    assert all(r["n_words"] == f"own {i}" and len(r["token_ids"]) > 0 for i, r in found.items())


def test_without_labels_or_rows(spark, rows):
    assert run(spark, [(i, t, None, *rest) for i, t, _, *rest in rows if i < 5]).count() == 5
    assert run(spark, []).count() == 0
