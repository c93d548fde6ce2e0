"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import scratch_path


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "component-links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _least(links: DataFrame) -> DataFrame:
    """Each node's links with the smallest of the node and its neighbours."""
    low = links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return links.join(low, "u")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable node per linked node: columns ``node`` and ``component``.

    Alternates two steps that hang neighbours below the smallest node known
    around them, until every node hangs directly below its component's. The
    number of steps grows with the logarithm of the longest path, and the
    number of links never grows. Links with a null end or to the node itself
    link nothing. Links are written to shared storage after each step, so a
    lost executor costs one step at most.
    """
    links = _stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # Larger neighbours move below the smallest node around each node ...
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        # ... then each node and its smaller neighbours below the smallest of them.
        small = _least(large)
        links = _stored(small.select(F.col("v").alias("u"), F.col("low").alias("v"))
                        .unionByName(small.select("u", F.col("low").alias("v"))).where("u != v").distinct())
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
