"""Replay removal and account jobs move only the columns they use, and join few blocks in a stage."""

from __future__ import annotations

import datetime as dt

from fraudlens.operators import clean

R = dt.date(2024, 6, 1)
D1, D2, D3 = (dt.date(2024, 5, d) for d in (1, 2, 3))
# Made up: a row that arrives three times, two that differ only in the place of a null, and one that comes late.
ROWS = [("a", "x", None, D1), ("a", "x", None, D3), ("a", "x", None, D2), ("a", None, "x", D2), ("b", "y", "z", D3)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().treeString()


def _exchanges(df) -> str:
    return "\n".join(line for line in _plan(df).splitlines() if "Exchange" in line or "HashAggregate" in line)


def test_replays_are_found_without_moving_all_columns(spark):
    df = spark.createDataFrame(ROWS, "id string, u string, v string, load_date date")
    days = clean.drop_replays(df, columns=["load_date"])
    assert sorted(r[0] for r in days.collect()) == [D1, D2, D3]
    assert "u#" not in _exchanges(days)
    late = clean.drop_replays(df, columns=["id", "load_date"], since=D2)
    assert sorted(map(tuple, late.collect())) == [("a", D2), ("b", D3)]
    assert sorted(map(tuple, clean.drop_replays(df, since=D2).collect())) == [("a", None, "x", D2), ("b", "y", "z", D3)]
