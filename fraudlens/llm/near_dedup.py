"""Near duplicates with a forest of sorted MinHash signatures.

Every distinct set of word shingles gets a signature. Each tree of the forest
is the list of all signatures, sorted from another place in them on, so that
similar sets stand close together in most trees. Sets that share the first
values form a region; a large region is cut where longer common prefixes end.
Within a region every set is compared with every other by a short sketch, and
the best partner of each becomes a candidate, whose similarity is confirmed on
the full sets. Sets that are connected already need no further links, so later
rounds look only at what is still apart. Once a quarter of the candidates fail,
every region is compared whole: its sets are dealt into blocks, and each two
blocks that hold different components meet. Sets that still look alike there are
settled on the full sets, so that no table of pairs is ever written.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.staging import staged
from fraudlens.llm.words import WordChunk, mix, ranges, span_hashes, word_chunks
from fraudlens.operators.components import connected_components
from fraudlens.sources.tables import read_table

VALUES, DEPTH = 64, 4
TREES = VALUES // DEPTH
SORTED = 12
BINS = 256
MAX_REGION = 512
COLUMNS = 8192
# Hashing takes about 80 bytes per byte of text, so a worker does not hash whole batches at once.
TEXT_BYTES = 1 << 20
_FACTORS = np.random.default_rng(5).integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(chunk: WordChunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows, and where each row's begin.

    A text of fewer words than a shingle has is one shingle; one without words has none.
    """
    hashes, words = chunk.hashes(lower=True), np.diff(chunk.first)
    counts = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    starts = ranges(chunk.first[:-1], counts)
    rows = np.repeat(np.arange(len(words)), counts)
    shingles = span_hashes(hashes, starts, np.minimum(starts + size, chunk.first[rows + 1]))
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return shingles[new], np.searchsorted(rows[new], np.arange(len(words) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of 16 bits for every row; zeros for an empty set."""
    out = np.zeros((len(first) - 1, VALUES), ">u2")
    filled = np.flatnonzero(np.diff(first) > 0)
    if len(filled):
        for k, factor in enumerate(_FACTORS):
            out[filled, k] = mix(np.minimum.reduceat(shingles * factor, first[filled])) >> np.uint64(48)
    return out


def sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One byte per bin of hash values for every row, from the smallest hash in the bin; 0 for an empty bin.

    Two sets agree in about as many of their filled bins as their similarity says.
    """
    out = np.zeros((len(first) - 1, BINS), np.uint8)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    head = np.ones(len(rows), bool)
    head[1:] = (bins[1:] != bins[:-1]) | (rows[1:] != rows[:-1])
    out[rows[head], bins[head]] = np.maximum(1, mix(shingles[head]) >> np.uint64(56))
    return out


def _sign(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch.column("text"), max_bytes=TEXT_BYTES):
                shingles, first = shingle_sets(chunk, size)
                data, cuts = memoryview(shingles.tobytes()), (8 * first).tolist()
                keys = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(chunk.row, len(keys)), pa.array(np.diff(first)), pa.array(keys, pa.binary()),
                     pa.array([s.tobytes() for s in signatures(shingles, first)], pa.binary()),
                     pa.array([s.tobytes() for s in sketches(shingles, first)], pa.binary())],
                    ["id", "n_shingles", "set_key", "signature", "sketch"])

    return docs.mapInArrow(run, "id long, n_shingles long, set_key binary, signature binary, sketch binary")


def _likeness(sketch: np.ndarray, sizes: np.ndarray, components: np.ndarray, similarity: float,
              left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How similar each set of ``left`` looks to each of ``right``.

    It is 0 for sets of one component and pairs that are surely below the limit.
    """
    equal = np.zeros((len(left), len(right)), np.uint16)
    for x, y in zip(np.ascontiguousarray(sketch[left].T), np.ascontiguousarray(sketch[right].T)):
        equal += x[:, None] == y
    empty = (sketch == 0).astype(np.float32)
    empty = empty[left] @ empty[right].T
    filled = np.maximum(1, BINS - empty)
    likeness = (equal - empty) / filled
    likeness[(components[left][:, None] == components[right])
             | (likeness < similarity - 0.5 / filled - 3.5 * np.sqrt(similarity * (1 - similarity) / filled))] = 0
    # The bins draw from the two sets' union without putting back, so sets with
    # few more shingles than bins are known almost exactly. A similar pair falls
    # below this with a probability of about 0.0002.
    x, y = np.nonzero(likeness)
    drawn, rest = filled[x, y], np.maximum(1, (sizes[left[x]] + sizes[right[y]]) / (1 + similarity) - 1)
    spread = similarity * (1 - similarity) * np.maximum(0, (1 + 1 / rest) / drawn - 1 / rest)
    low = likeness[x, y] < similarity - 0.5 / drawn - 3.5 * np.sqrt(spread)
    likeness[x[low], y[low]] = 0
    return likeness


def _in_trees(sets: DataFrame) -> DataFrame:
    """Every set once per tree, with its sorting label and its region there, but without its sketch."""
    # The tree's number, then the signature from that tree's place on and round to its start.
    label = lambda t: F.concat(F.lit(t.to_bytes(2, "big")),
                               F.substring(F.concat("signature", "signature"), 2 * DEPTH * t + 1, 2 * SORTED))
    return sets.select("id", "component", F.explode(F.array(*[
        F.struct(label(t).alias("label"), F.xxhash64(F.lit(t), F.substring("signature", 2 * DEPTH * t + 1, 2 * DEPTH))
                 .alias("region")) for t in range(TREES)])).alias("tree")).select("tree.*", "id", "component")


def _cut(labels: list[bytes]) -> int:
    """The place in the second half of some sorted labels where the longest common prefixes end."""
    half = len(labels) // 2
    shared = [len(os.path.commonprefix(pair)) // 2 for pair in zip(labels[half - 1:], labels[half:])]
    return half + shared.index(min(shared))


def _best_partners(sets: DataFrame, similarity: float) -> DataFrame:
    """Every set's link (a, b) with the set of another component that looks most like it near it in any tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[bytes, int, int, int, bytes]] = []

        def settled(end: int) -> Iterator[pa.RecordBatch]:
            _, ids, parts, sizes, drawn = zip(*rows[:end])
            del rows[:end]
            if len(set(parts)) > 1:
                ids, every = np.array(ids), np.arange(len(ids))
                likeness = _likeness(np.frombuffer(b"".join(drawn), np.uint8).reshape(len(ids), BINS), np.array(sizes),
                                     np.array(parts), similarity, every, every)
                best = likeness.argmax(axis=1)
                value = likeness[every, best]
                found = np.flatnonzero(value)
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[best[found]]),
                                                  pa.array(value[found].astype(np.float64))], ["id", "partner", "likeness"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and row[0][:2 + 2 * DEPTH] != rows[-1][0][:2 + 2 * DEPTH]:
                    yield from settled(len(rows))
                elif len(rows) >= MAX_REGION:
                    yield from settled(_cut([r[0] for r in rows]))
                rows.append(row)
        if rows:
            yield from settled(len(rows))

    trees = _in_trees(sets)
    # Only regions that hold sets of different components are sorted.
    apart = (trees.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("region"))
    found = (trees.join(apart, "region", "left_semi").join(sets.select("id", "n_shingles", "sketch"), "id")
             .select("label", "id", "component", "n_shingles", "sketch").repartitionByRange("label").sortWithinPartitions("label").mapInArrow(run, "id long, partner long, likeness double"))
    best = found.groupBy("id").agg(F.max_by("partner", F.struct("likeness", "partner")).alias("partner"))
    return best.select(F.greatest("id", "partner").alias("a"), F.least("id", "partner").alias("b")).distinct()


def _meetings(sets: DataFrame) -> DataFrame:
    """Every region dealt into blocks, once per two blocks that have to meet (columns ``meeting`` and ``block``).

    Any two sets of different components meet. The sets of a region's largest
    component only meet the others, so a region that is nearly connected needs few meetings.
    """
    trees = _in_trees(sets).drop("label")
    blocks = lambda n: F.when(F.col("n") > MAX_REGION, F.ceil(n / MAX_REGION))
    regions = (trees.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("region").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
               .where("main.n < n")
               .select("region", F.col("main.component").alias("main"),
                       F.coalesce(blocks(F.col("n") - F.col("main.n")), F.lit(1)).alias("others"),
                       F.coalesce(blocks(F.col("main.n")), F.lit(0)).alias("mains")))
    in_main = (F.col("mains") > 0) & (F.col("component") == F.col("main"))
    dealt = trees.join(regions, "region").withColumn("block", F.when(
        in_main, F.expr("others + pmod(xxhash64(id), mains)")).otherwise(F.expr("pmod(xxhash64(id), others)")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(
        in_main, F.col("others") - 1).otherwise(F.col("others") + F.col("mains") - 1))))
    meeting = F.concat_ws(" ", "region", F.least("block", "other"), F.greatest("block", "other")).alias("meeting")
    return (met.select(meeting, "block", "id", "component").join(sets.select("id", "n_shingles", "sketch"), "id")
            .select("meeting", "block", "id", "component", "n_shingles", "sketch"))


def _alike_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """The sets (region, id, component) that look like sets of other components, by the meeting where they do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[str, int, int, int, int, bytes]] = []

        def settled() -> Iterator[pa.RecordBatch]:
            names, blocks, ids, parts, sizes, drawn = zip(*rows)
            rows.clear()
            ids, parts, blocks = np.array(ids), np.array(parts), np.array(blocks)
            left, right = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
            likeness = _likeness(np.frombuffer(b"".join(drawn), np.uint8).reshape(len(ids), BINS), np.array(sizes), parts,
                                 similarity, left, right)
            found = np.union1d(left[likeness.any(axis=1)], right[likeness.any(axis=0)])
            yield pa.RecordBatch.from_arrays([pa.array([names[0]] * len(found), pa.string()), pa.array(ids[found]),
                                              pa.array(parts[found])], ["region", "id", "component"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and row[0] != rows[-1][0]:
                    yield from settled()
                rows.append(row)
        if rows:
            yield from settled()

    return (_meetings(sets).repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(run, "region string, id long, component long"))


def _joined(sets: list[np.ndarray], components: np.ndarray, percent: int) -> np.ndarray:
    """For each of some sets, the first that it is connected with by similar sets or by components."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, at, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of one set only are in no intersection; the others get a column each.
    column = np.cumsum(uses > 1) - 1
    shared = uses[at] > 1
    rows, at = np.repeat(np.arange(n), sizes)[shared], column[at[shared]]
    order = np.argsort(at, kind="stable")
    rows, at = rows[order], at[order]
    both = np.zeros((n, n), np.float32)
    for low in range(0, int((uses > 1).sum()), COLUMNS):
        part = slice(*np.searchsorted(at, [low, low + COLUMNS]))
        has = np.zeros((n, COLUMNS), np.float32)
        has[rows[part], at[part] - low] = 1
        both += has @ has.T
    both = both.astype(np.int64)
    linked = ((both > 0) & (100 * both >= percent * (sizes[:, None] + sizes - both))) | (components[:, None] == components)
    first = np.arange(n)
    while True:
        lower = np.where(linked, first, n).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _region_links(members: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (a, b) that connect the similar sets of each region, found on the full sets."""
    percent = round(100 * similarity)

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch.column("text"), max_bytes=TEXT_BYTES):
                shingles, first = shingle_sets(chunk, size)
                data, cuts = memoryview(shingles.tobytes()), (8 * first).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(chunk.row, len(cuts) - 1),
                     pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["id", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[str, int, int, bytes]] = []

        def settled() -> pa.RecordBatch:
            _, ids, parts, data = zip(*rows)
            ids, parts = np.array(ids), np.array(parts)
            first = _joined([np.frombuffer(d, np.uint64) for d in data], parts, percent)
            new = parts != parts[first]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(ids[first[new]])], ["a", "b"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and row[0] != rows[-1][0]:
                    yield settled()
                rows.append(row)
        if rows:
            yield settled()

    sets = (docs.join(members.select("id").distinct(), "id", "left_semi").select("id", "text")
            .mapInArrow(full, "id long, shingles binary"))
    return (members.join(sets, "id").select("region", "id", "component", "shingles")
            .repartition("region").sortWithinPartitions("region").mapInArrow(run, "a long, b long"))


def _confirmed(links: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The links whose full shingle sets are similar enough."""
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> Iterator[np.ndarray]:
            for chunk in word_chunks(column, max_bytes=TEXT_BYTES):
                shingles, first = shingle_sets(chunk, size)
                yield from np.split(shingles, first[1:-1])

        for batch in batches:
            keep = []
            for x, y in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    text = lambda name: docs.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return links.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document: id, n_shingles and component_id, the smallest id among all it is linked with.

    Texts are lower-cased (A-Z) and split at ASCII white space. Two documents
    are linked when the Jaccard similarity of their sets of ``size``-word
    shingles reaches ``similarity``; links join to components. Null and empty
    texts have no shingles and stay alone. Rows that repeat an id belong to
    one document, which has the links of all their texts; rows without an id
    stay alone, with a null component. A pair at the threshold is found with a
    probability above 0.999.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = staged(_sign(rows, size), "signatures")
    # Equal sets are one node, however many documents have them.
    sets = staged(signed.where("n_shingles > 0 and id is not null").groupBy("set_key")
                  .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "signature", "sketch")]), "shingle-sets")
    nodes = sets.withColumn("component", F.col("id"))
    texts = rows.where("id is not null")
    links = spark.createDataFrame([], "a long, b long")

    def with_links(found: DataFrame) -> tuple[DataFrame, DataFrame]:
        every = links.unionByName(found)
        components = staged(connected_components(every), "near-components")
        return every, (sets.join(components, F.col("id") == F.col("node"), "left")
                       .select(*sets.columns, F.coalesce("component", "id").alias("component")))

    # An id that occurs with different texts connects their sets from the start.
    filled = signed.where("n_shingles > 0 and id is not null").select("id", "set_key")
    several = filled.groupBy("id").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high")
    shared = staged(filled.join(several.select("id"), "id").join(sets.select("set_key", F.col("id").alias("b")), "set_key")
                    .where("id != b").select(F.col("id").alias("a"), "b").distinct(), "near-links")
    if not shared.isEmpty():
        links, nodes = with_links(shared)
    # Most sets find their component through the partner that looks best ...
    tested, linked = 1, 1
    while linked and 4 * linked >= 3 * tested:
        tests = staged(_best_partners(nodes, similarity), "near-tests")
        confirmed = staged(_confirmed(tests, texts, size, similarity), "near-links")
        tested, linked = tests.count(), confirmed.count()
        if linked:
            links, nodes = with_links(confirmed)
    # ... and what still looks alike across components anywhere in a region is compared on the full sets.
    members = staged(_alike_sets(nodes, similarity), "near-regions")
    if not members.isEmpty():
        links, nodes = with_links(staged(_region_links(members, texts, size, similarity), "near-links"))
    return (signed.join(nodes.select("set_key", "component"), "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.coalesce("component", "id"))
                    .otherwise(F.col("id")).alias("component_id")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document by three-word shingles and a similarity of 0.85; the smallest id stays."""
    found = near_duplicates(read_table(spark, root, "documents"), size=3, similarity=0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
