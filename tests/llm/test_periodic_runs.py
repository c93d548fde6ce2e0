"""Periodic runs against a search over all places and periods."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fraudlens.llm.periodic_runs import add_periodic_runs, find_runs, summarize_runs
from fraudlens.llm.words import mix


def plain_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """(start, period, end) of every run, by comparing all words with all those a period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(min_length, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, period, end) for (start, end), period in found.items())


def invented_words(rnd: random.Random, size: int) -> list[int]:
    """Stretches of few different words, repeated, nested and broken by chance."""
    kinds, words = rnd.choice([1, 2, 2, 3, 5]), []
    while len(words) < size:
        part = words[-rnd.randint(1, 50):] if words and rnd.random() < 0.5 else [rnd.randrange(kinds) for _ in range(rnd.randint(1, 40))]
        words += part * rnd.randint(1, 4)
        if rnd.random() < 0.3:
            words[rnd.randrange(len(words))] = rnd.randrange(kinds)
    return words[:size]


@pytest.mark.parametrize("max_lag", [1, 3, 15])
def test_runs_of_invented_sequences(max_lag):
    rnd = random.Random(max_lag)
    for _ in range(60):
        rows = [invented_words(rnd, rnd.randint(0, 140)) for _ in range(10)]
        first = np.cumsum([0, *map(len, rows)])
        starts, ends, periods = find_runs(mix(np.array(sum(rows, []), np.uint64)), first, 12, max_lag)
        owner = np.searchsorted(first, starts, "right") - 1
        for i, row in enumerate(rows):
            found = np.stack([starts - first[i], periods, ends - first[i]], axis=1)[owner == i]
            assert list(map(tuple, found.tolist())) == plain_runs(row, 12)


def test_collapsed_texts(spark):
    verse = " ".join(f"w{i}" for i in range(30))
    texts = ["a " * 40 + "b", f"{verse}\n{verse} {verse}  end", verse, None, "", "x y", "very long " * 60_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    found = {r["doc_id"]: r for r in add_periodic_runs(docs).collect()}
    assert [found[i]["collapsed_text"] for i in range(7)] == ["a b", f"{verse} end", verse, "", "", "x y", "very long"]
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 90, 30)]
    assert found[3]["runs"] == found[4]["runs"] == []
    row = summarize_runs(docs).where("doc_id = 6").first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 0, 120_000, 2, 60_000_000)
    assert summarize_runs(docs.limit(0)).count() == 0


def test_real_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("n_chars < 4000")
    for row in add_periodic_runs(docs).select("text", "runs").collect():
        words = re.findall("[^\x20\x09-\x0D]+", row["text"] or "")
        assert [(r["start"], r["period"], r["start"] + r["length"]) for r in row["runs"]] == plain_runs(words, 12)
