"""Connected components of a graph held in a DataFrame.

The graph is never collected.  Each round hangs the neighbours of every node
under the smallest of them, in two steps that together shorten all paths, so
the number of rounds grows with the logarithm of the longest path.  Each
round is written to the shared checkpoint folder, which keeps plans short and
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import new_run_folder


def written(frame: DataFrame, path: str) -> DataFrame:
    """The frame, computed once, stored as Parquet and read back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node."""
    folder = new_run_folder(links.sparkSession, "components")
    pair = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    edges = written(links.where(F.col("a") != F.col("b"))
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), f"{folder}/0")
    before, turn = None, 0
    while True:
        turn += 1
        # Hang larger neighbours under the smallest neighbour.
        both = edges.select(F.explode(F.array(pair("a", "b"), pair("b", "a"))).alias("e")).select("e.*")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")) \
            .select(F.col("b").alias("a"), F.col("least").alias("b")).where(F.col("a") != F.col("b"))
        # Hang a node and its smaller neighbours under the smallest of these.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(pair("a", "least"), pair("b", "least"))).alias("e")) \
            .select("e.*").where(F.col("a") != F.col("b")).distinct()
        edges = written(small, f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
