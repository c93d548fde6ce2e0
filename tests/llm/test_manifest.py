"""Merkle proofs against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fraudlens.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, per leaf, what stands before and after it on every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, j in enumerate(at):
            begin = j - j % 3
            ways[i].append(("".join(nodes[begin:j]), "".join(nodes[j + 1:begin + 3])))
            at[i] = j // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


@pytest.mark.parametrize("height", [1, 2, 8])
def test_proofs_of_groups_of_many_sizes(spark, height):
    sizes = {None: 2, "": 1, "a": 1, "b": 3, "c": 10, "hot": 200, "é": 28, "z": 82}
    rows = [(i, name, digest(f"{name}{i}"), i % 5) for name, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id int, name string, leaf string, root int").repartition(5)
    found = {(r["name"], r["id"]): r for r in manifest.add_proofs(df, "leaf", "name", ["id"], height).collect()}
    assert len(found) == len(rows)
    trees = {name: plain_tree([r[2] for r in rows if r[1] == name]) for name in sizes}
    order = [None, "", "a", "b", "c", "hot", "z", "é"]
    root, above = plain_tree([trees[name][0] for name in order])
    for name, upper in zip(order, above):
        subroot, ways = trees[name]
        for i, way in enumerate(ways):
            row = found[name, i]
            assert (row["subroot"], row["root"]) == (subroot, root)
            assert [tuple(s) for s in row["proof"]] == way + upper


def test_changed_rows_do_not_lead_to_the_root(spark):
    rows = [(i, "s" if i % 3 else None, None if i == 4 else f"text {i}", i) for i in range(40)] + [(7, "s", "text 7", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root int")
    received = F.when(F.col("doc_id") == 9, "other").otherwise(F.col("text"))
    found = manifest.check_rows(docs, ["doc_id", "source", "text"], [F.col("doc_id"), F.col("source"), received])
    assert {(r["doc_id"], r["verified"]) for r in found.collect()} == {(i, i != 9) for i in range(40)}
    assert found.count() == 41 and found.select("root").distinct().count() == 1
    assert manifest.check_rows(docs.limit(0), ["doc_id"], [F.col("doc_id")]).count() == 0


def test_row_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([(None, "é"), ("-", "é")], "a string, b string")
    assert [r[0] for r in df.select(manifest.row_digest([F.col("a"), F.col("b")])).collect()] == [digest("-2:é"), digest("1:-2:é")]
