"""Connected components of a large edge table."""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, as (node, root).

    ``edges`` has columns a and b; the root is the component's smallest node.
    Alternating star steps hang every neighbour under the smallest node seen, which
    takes few rounds even on long chains. Each round is written to the shared checkpoint
    folder, so lineage stays short and a lost executor costs one round. An edge from a node to itself
    counts for nothing; no edges give an empty result.
    """
    folder = f"{checkpoint_root(edges.sparkSession)}/components-{uuid.uuid4().hex}"
    number = count()

    def saved(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(number)}"
        df.where("a > b").distinct().write.parquet(path)
        return df.sparkSession.read.parquet(path)

    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = saved(small.select("e.a", "e.b"))
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())


def _state(edges: DataFrame) -> tuple:
    """Changes whenever the edges do."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
