"""Connected components of a graph given as an edge table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    around = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = around.groupBy("a").agg(F.min("b").alias("low"))
    return (
        around.filter(F.col("b") > F.col("a"))
        .join(lowest, "a")
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them; edges run from larger to smaller."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return (
        edges.join(lowest, "a")
        .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, stats: dict | None = None) -> DataFrame:
    """The component of every node that has an edge, as (node, component).

    ``edges`` has two columns of one orderable type, in any direction, with
    repeats, self-links and NULLs allowed (the last two are ignored).  The
    component is its smallest node.

    Large-star and small-star steps alternate until every component is a star
    around its smallest node.  The number of rounds grows with the logarithm
    of the longest path, and the number of edges never grows.  Each round is
    checkpointed, so lost executors cost at most one round.  ``stats``
    receives the number of rounds.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.toDF("a", "b").dropna()
    links = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    seen, now, rounds = None, _fingerprint(links), 0
    while now != seen:
        links = _small_star(_large_star(links)).checkpoint()
        seen, now = now, _fingerprint(links)
        rounds += 1
    if stats is not None:
        stats["rounds"] = rounds
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
