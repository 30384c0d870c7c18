"""Shards of nearly equal bytes whose documents are alike in their metadata.

A k-d tree: all documents are split at a weighted median along the dimension
in which they differ most, then each half again, until every leaf has the bytes
of one shard.  Medians come from histograms that Spark sums over all rows.  The
nodes of one level are a small table, at most one row for each shard, that is
joined with the documents; so the plan is the same for any number of shards.

Copies of a text share one place on every axis.  Where many of them lie across
a median, another axis is tried, and only if they do so on all are they parted.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.sources.tables import stage

BINS = 4096

#: A cut is close enough when the bytes in doubt are below this share of a shard.
TOLERANCE = 0.001


#: The cuts of one level.  Rows at a cut itself are in the lower half, of ``half`` shards, if their salt is below the node's.
CUTS = "node long, axis int, cut long, node_salt long, half long"

#: Where cuts are looked for: keys from ``low`` to ``high``, or the salts of the rows at ``copies``, in bins of ``width``.
SEARCHES = "node long, axis int, copies long, low long, high long, width long, goal double"


@dataclass
class _Search:
    """Where a node's cut is looked for: from ``least`` to ``most``, with ``left`` bytes of that range below it."""

    axes: list[tuple[int, int, int]]  # not tried yet: axis, its least and its greatest key
    goal: float
    axis: int = 0
    cut: int = 0
    least: int = 0
    most: int = 0
    left: float = 0
    copies: tuple[int, int, float] | None = None  # on the first axis where copies lie across the median: axis, key, left
    in_copies: bool = False  # the search goes by salt among these copies

    def next_axis(self) -> None:
        """Go on along the next axis or, after the last, among the copies themselves."""
        if self.axes:
            self.axis, self.least, self.most = self.axes.pop(0)
            self.left = self.goal
        else:
            self.axis, self.cut, self.left = self.copies
            self.least, self.most, self.in_copies = 0, 2**32 - 1, True


def _coordinates(rows: DataFrame, dimensions: list[str], bounds: dict[str, float]) -> DataFrame:
    """Scale each dimension to 30 bits and append 32 bits of ``tie``, so that every text has its own place."""
    keys = []
    for n, name in enumerate(dimensions):
        low, high = bounds[f"min_{name}"], bounds[f"max_{name}"]
        scaled = F.lit(0) if low is None or high <= low else (F.coalesce(name, F.lit(low)) - low) / (high - low) * (2**30 - 1)
        keys.append((F.shiftleft(scaled.cast("long"), 32) + F.col("tie")).alias(f"k{n}"))
    return rows.select("*", *keys)


def _table(spark: SparkSession, rows: list[dict], columns: str) -> DataFrame:
    """Rows for the nodes of one level, as a single literal whatever their number."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{columns}>>")))


def _key(axes: int) -> Column:
    """A row's key along the ``axis`` of its node."""
    return F.array(*(f"k{a}" for a in range(axes)))[F.col("axis")]


def _cuts(rows: DataFrame, axes: int, shard_bytes: float) -> DataFrame:
    """The cut of every node that has several shards, all found in the same passes over the data."""
    spark, open_rows = rows.sparkSession, rows.filter("shards > 1")
    ends = (f(f"k{a}").alias(f"{f.__name__}{a}") for a in range(axes) for f in (F.min, F.max))
    search, cuts, slack = {}, [], TOLERANCE * shard_bytes
    for span in open_rows.groupBy("node", "shards").agg(F.sum("size").alias("size"), *ends).collect():
        widest = sorted(range(axes), key=lambda a: span[f"min{a}"] - span[f"max{a}"])
        half = span["shards"] // 2
        at = _Search([(a, span[f"min{a}"], span[f"max{a}"]) for a in widest], span["size"] * half / span["shards"])
        at.next_axis()
        search[span["node"]] = at, half
    while search:
        searches = [
            dict(
                node=node, axis=at.axis, copies=at.cut if at.in_copies else None, low=at.least, high=at.most,
                width=(at.most - at.least) // BINS + 1, goal=at.left,
            )
            for node, (at, _) in search.items()
        ]
        key = F.when(F.col("copies").isNull(), _key(axes)).when(_key(axes) == F.col("copies"), F.col("salt"))
        histogram = (
            open_rows.join(F.broadcast(_table(spark, searches, SEARCHES)), "node")
            .withColumn("key", key)
            .filter("key between low and high")
            .groupBy("node", "goal", F.expr("(key - low) div width").alias("bin"))
            .agg(F.sum("size").alias("size"), F.min("key").alias("least"), F.max("key").alias("most"), F.count("key").alias("rows"))
        )
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        found = (
            histogram.withColumn("upto", upto)
            .filter("upto >= goal")
            .groupBy("node")
            .agg(F.min(F.struct("bin", "upto", "size", "least", "most", "rows")).alias("at"))
            .collect()
        )
        for row in found:
            at, half = search[row["node"]]
            _, upto, inside, least, most, rows_inside = row["at"]
            left = at.left - (upto - inside)
            if least < most and inside > slack:
                at.least, at.most, at.left = least, most, left
                continue
            cut = most + 1 if left > inside / 2 else least
            if not at.in_copies and rows_inside > 1 and min(left, inside - left) > slack:
                at.copies = at.copies or (at.axis, least, left)
                at.next_axis()
                continue
            place = dict(cut=at.cut, node_salt=cut) if at.in_copies else dict(cut=cut, node_salt=0)
            cuts.append(dict(node=row["node"], axis=at.axis, half=half, **place))
            del search[row["node"]]
    return _table(spark, cuts, CUTS)


def _halved(rows: DataFrame, cuts: DataFrame, axes: int) -> DataFrame:
    """Move each row of a cut node to the half that it falls into; nodes are numbered by their first shard."""
    key = _key(axes)
    below = (key < F.col("cut")) | ((key == F.col("cut")) & (F.col("salt") < F.col("node_salt")))
    node = F.when(below | F.col("half").isNull(), F.col("node")).otherwise(F.col("node") + F.col("half"))
    shards = F.when(F.col("half").isNull(), F.col("shards")).when(below, F.col("half")).otherwise(F.col("shards") - F.col("half"))
    return rows.join(F.broadcast(cuts), "node", "left").select(
        *(c for c in rows.columns if c not in ("node", "shards")), node.alias("node"), shards.alias("shards")
    )


def shard(documents: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... without gaps in each shard).

    ``documents`` has ``size`` in bytes, ``tie`` (0 to 2**32 - 1, equal for rows
    that must stay together) and numeric ``dimensions``.  Shards get nearly
    equal bytes.  Rows that agree in all dimensions and ``tie`` stay together,
    unless no cut beside them gives shards of equal bytes; then they are parted.
    NULL in a dimension counts as its smallest value.  Columns named k0, k1,
    ... , node, part, salt, shard, shards and slot must not be present.

    For a target size instead of a number, pass total bytes / target bytes.
    """
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(2**32))
    read = stage(documents.withColumn("part", F.spark_partition_id()).withColumn("salt", salt), "shard-sizes")
    ends = (f(F.col(d).cast("double")).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max))
    bounds = read.agg(F.sum("size").alias("size"), *ends).first().asDict()
    total = bounds["size"] or 0
    start = {"node": F.lit(0).cast("long"), "shards": F.lit(shards).cast("long")}
    rows = stage(_coordinates(read, dimensions, bounds).withColumns(start), "shard-rows")
    axes = len(dimensions)
    for _ in range((shards - 1).bit_length() if total else 0):
        rows = stage(_halved(rows, _cuts(rows, axes, total / shards), axes), "shard-rows")
    placed = rows.withColumnRenamed("node", "shard")
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("tie", "size")) - 1
    keys = [f"k{n}" for n in range(axes)]
    return (
        placed.withColumn("within", within)
        .join(counts.withColumn("before", before), ["shard", "part"])
        .withColumn("slot", F.col("before") + F.col("within"))
        .drop("part", "rows", "before", "within", "salt", "shards", *keys)
    )
