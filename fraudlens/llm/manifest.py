"""Merkle trees over the rows of a dataset, so that any row can be checked against one published root.

The rows of each group form a tree, and the groups' roots form a tree above
them. Rows are cut into aligned blocks, and one task hashes a block by itself.
Above the blocks, the tree is built by a butterfly exchange: in every round,
``FANOUT`` blocks whose numbers differ in one digit swap the roots of their
subtrees, and all of them hash the common parent. So each block ends up with the
siblings on its own way to the root, and nothing is passed back down the tree.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.llm.staging import staged

FANOUT = 3
PROOF_TYPE = "array<struct<before:string,after:string>>"
# Names for the time of the work, which no column of a dataset is likely to have.
KEY, AT, SIZE, BUCKET = "_merkle_key", "_merkle_at", "_merkle_size", "_merkle_bucket"


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each field as its number of bytes, a colon and its text, or as ``-`` when it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each key from 0 in the given order, and add the key's number of rows."""
    # Written before it is counted: both must see the same split into partitions.
    ordered = staged(rows.repartitionByRange(KEY, *order).sortWithinPartitions(KEY, *order)
                     .withColumn(AT, F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright(AT, 33).alias("_part")
    parts = ordered.groupBy(KEY, part).agg(F.count(F.lit(1)).alias("_rows"), F.min(AT).alias("_low"))
    key = Window.partitionBy(KEY)
    before = F.sum("_rows").over(key.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows")
    parts = parts.select(KEY, "_part", (F.col("_low") - before).alias("_shift"), F.sum("_rows").over(key).alias(SIZE))
    return (ordered.withColumn("_part", part).join(parts, [KEY, "_part"])
            .withColumn(AT, F.col(AT) - F.col("_shift")).drop("_part", "_shift"))


def _exchange(blocks: DataFrame) -> DataFrame:
    """Swap subtree roots among the blocks of every key until each block has its key's root and its proof.

    Blocks have ``AT`` (from 0), ``SIZE`` (blocks of the key) and ``node``, their own root.
    """
    widest = blocks.agg(F.max(SIZE)).first()[0] or 0
    blocks = blocks.withColumn("proof", F.array().cast(PROOF_TYPE))
    step = 1
    while step < widest:
        # Partners differ in one digit of their number; the key's last block answers for those that do not exist.
        digit, low, high = (F.floor(F.col(AT) / step) % FANOUT).cast("int"), F.col(AT) % step, F.floor(F.col(AT) / (step * FANOUT))
        lows = F.when(F.col(AT) == F.col(SIZE) - 1, F.sequence(low, F.lit(step - 1).cast("long"))).otherwise(F.array(low))
        swapped = (blocks.where(F.col(SIZE) > step)
                   .select(KEY, high.alias("_high"), F.explode(lows).alias("_low"), F.struct(digit.alias("digit"), "node").alias("member"))
                   .groupBy(KEY, "_high", "_low").agg(F.sort_array(F.collect_set("member")).alias("members")))
        join = lambda keep: F.array_join(F.transform(F.filter("members", keep), lambda m: m["node"]), "")
        sibling = F.struct(join(lambda m: m["digit"] < F.col("_digit")).alias("before"),
                           join(lambda m: m["digit"] > F.col("_digit")).alias("after"))
        joined = (blocks.withColumns({"_high": high, "_low": low, "_digit": digit})
                  .join(swapped, [KEY, "_high", "_low"], "left"))
        apart = F.col("members").isNotNull()
        blocks = staged(joined.select(
            KEY, AT, SIZE, F.when(apart, F.sha2(join(lambda m: F.lit(True)), 256)).otherwise(F.col("node")).alias("node"),
            F.when(apart, F.concat("proof", F.array(sibling))).otherwise(F.col("proof")).alias("proof")), "manifest-round")
        step *= FANOUT
    return blocks


def _tree(leaves: list[str], rows: int, height: int) -> list[list[str]]:
    """All levels of a block's tree, from its leaves up, for a key with the given number of rows."""
    levels = [leaves]
    while rows > 1 and len(levels) <= height:
        last = levels[-1]
        levels.append([sha256("".join(last[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(last), FANOUT)])
        rows = -(-rows // FANOUT)
    return levels


def _blocks_of(table: pa.Table, block: int):
    """Rows, key, number, key size and leaves of every block of a table."""
    table = table.combine_chunks().sort_by([(KEY, "ascending"), (AT, "ascending")])
    at, keys = table.column(AT).to_numpy(), table.column(KEY).to_pylist()
    sizes, leaves = table.column(SIZE).to_pylist(), table.column("_leaf").to_pylist()
    row = 0
    while row < len(keys):
        number = int(at[row]) // block
        end = row + min(block * (number + 1), sizes[row]) - int(at[row])
        yield table, slice(row, end), keys[row], number, sizes[row], leaves[row:end]
        row = end


def add_proofs(rows: DataFrame, leaf_col: str, group_col: str, order: list[str], height: int = 8) -> DataFrame:
    """Add the root of each row's group (``subroot``), of the dataset (``root``), and the row's ``proof``.

    The rows of a group stand in the given order, ties by leaf; groups are
    compared as text and stand in the order of their bytes, null first. While
    a level has several nodes, every three of them, or what is left at its end,
    become one: the SHA-256 of their hex digests. A proof lists what stands
    before and after the row's own node in each such run, from the leaf up;
    see :func:`folded_root`. Repeated rows are rows of their own. Input
    columns that have one of the three names are replaced. A task hashes blocks
    of 3 ** ``height`` rows.
    """
    block = FANOUT**height
    rows = rows.drop("subroot", "root", "proof").withColumns({
        KEY: F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")), "_leaf": F.col(leaf_col)})
    leaves = _numbered(rows, [*order, "_leaf"])
    # A bucket holds whole blocks, about eight on average, so that small groups share a task.
    buckets = F.lit(leaves.count() // (8 * block) + 1)
    bucket = F.pmod(F.xxhash64(KEY, F.floor(F.col(AT) / block)), buckets).alias(BUCKET)
    leaves = leaves.select("*", bucket)

    def block_roots(table: pa.Table) -> pa.Table:
        found = [(key, number, -(-size // block), _tree(leaves, size, height)[-1][0])
                 for _, _, key, number, size, leaves in _blocks_of(table, block)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                        names=[KEY, AT, SIZE, "node"])

    roots = leaves.select(KEY, AT, SIZE, BUCKET, "_leaf").groupBy(BUCKET).applyInArrow(
        block_roots, f"{KEY} string, {AT} long, {SIZE} long, node string")
    blocks = _exchange(staged(roots, "manifest-blocks"))
    groups = blocks.where(F.col(AT) == 0).select(F.lit("").alias(KEY), F.col(KEY).alias("_group"), "node")
    tops = _numbered(groups, ["_group"])
    above = _exchange(tops.select(KEY, AT, SIZE, "node")).select(AT, F.col("node").alias("root"), F.col("proof").alias("_above"))
    tops = tops.select(AT, F.col("_group").alias(KEY), F.col("node").alias("subroot")).join(above, AT).drop(AT)
    ways = (blocks.join(tops, KEY).select(KEY, AT, "subroot", "root", F.concat("proof", "_above").alias("proof"),
                                          F.pmod(F.xxhash64(KEY, AT), buckets).alias(BUCKET)))

    kept = [f for f in rows.schema if f.name not in (KEY, "_leaf")]
    names = [f.name for f in kept]
    proof_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def prove(table: pa.Table, ways: pa.Table) -> pa.Table:
        upper = {(w[KEY], w[AT]): w for w in ways.to_pylist()}
        out = []
        for table, part, key, number, size, leaves in _blocks_of(table, block):
            way, before, after, at = upper[key, number], [], [], []
            place, base = np.arange(len(leaves)), 0
            for nodes in _tree(leaves, size, height)[:-1]:
                before += ["".join(nodes[i - i % FANOUT:i]) for i in range(len(nodes))]
                after += ["".join(nodes[i + 1:i - i % FANOUT + FANOUT]) for i in range(len(nodes))]
                at.append(base + place)
                place, base = place // FANOUT, base + len(nodes)
            for sibling in way["proof"]:
                before.append(sibling["before"]), after.append(sibling["after"])
                at.append(np.full(len(leaves), base))
                base += 1
            steps = pa.array(np.stack(at, axis=1).ravel() if at else np.zeros(0, np.int64))
            siblings = pa.StructArray.from_arrays([pa.array(v, pa.string()).take(steps) for v in (before, after)], ["before", "after"])
            proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(leaves) + 1) * len(at), pa.int32()), siblings)
            own = table.slice(part.start, len(leaves))
            out.append(pa.table([*[own.column(c) for c in names], *[pa.array([way[c]] * len(leaves), pa.string()) for c in ("subroot", "root")],
                                 proofs.cast(proof_type)], names=[*names, "subroot", "root", "proof"]))
        return pa.concat_tables(out)

    added = T._parse_datatype_string(f"subroot string, root string, proof {PROOF_TYPE}")
    return leaves.groupBy(BUCKET).cogroup(ways.groupBy(BUCKET)).applyInArrow(prove, T.StructType(kept + list(added)))


def check_rows(rows: DataFrame, fields: list[str], received: list[Column], id_col: str = "doc_id",
               group_col: str = "source") -> DataFrame:
    """Per row: its leaf, subroot, root and the digest of its proof, and whether the received fields lead to that root.

    The tree is built from ``fields``; ``received`` holds the same fields as
    they arrived. ``folded_root`` is what these and the siblings lead to, and
    ``verified`` tells whether it is the root. An empty table gives no rows.
    """
    leaves = staged(rows.select(F.col(id_col), F.col(group_col).alias("_group"), row_digest([F.col(f) for f in fields]).alias("leaf"),
                                row_digest(received).alias("_received")), "manifest-leaves")
    proved = add_proofs(leaves, "leaf", "_group", [id_col])
    return proved.select(id_col, "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded_root(F.col("_received"), F.col("proof")).alias("folded_root")).withColumn(
                             "verified", F.col("folded_root") == F.col("root"))
