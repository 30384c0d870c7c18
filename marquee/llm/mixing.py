"""Mixing sources so that each gives the words it is meant to.

A document's place in its source is a hash of its id.  Sums of words by source
and hash bucket show in which bucket a source's budget runs out; only that
bucket is looked at more closely.  The result is one threshold by source, so
documents are taken by a comparison and never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.sources.tables import stage

#: Bits of the hash that each look refines, and the number of looks.
BITS = 10
LOOKS = 4


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to one row for each source with its ``source_size`` and ``weight``.

    The targets share ``share`` times all words by weight.  None is above
    ``most`` times its source's size; the rest is shared out again by weight.
    """
    cap = F.col("source_size") * most
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    if not total:
        return sources.withColumn("target", F.lit(0.0))
    budget, level = share * total, None
    rise = budget / weights
    while rise is not None and rise != level:
        level = rise
        full = cap <= F.col("weight") * level
        capped, open_weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))).first()
        rise = max(level, (budget - capped) / open_weight) if open_weight else None
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(float(level))))


def _place(seed: int) -> Column:
    """Where in its source a document stands, from 0 to 2**(BITS * LOOKS) - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - BITS * LOOKS)


def plan_mix(documents: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """One row for each source: source_size, target, and how to reach it.

    ``documents`` has doc_id, source and size (words); ``weights`` a weight
    above 0 for each source, NULL being a source too.  Documents of a source are
    taken ``times`` times, and once more below the ``threshold``.
    """
    rows = stage(documents.select("doc_id", "source", "size", _place(seed).alias("place")), "mix-sizes")
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.withColumnRenamed("source", "name")
    sources = stage(sums.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("source"), "mix-sources")
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    plan = source_targets(sources, share, most).withColumn("times", times)
    plan = stage(plan.withColumn("budget", F.col("target") - F.col("times") * F.col("source_size")), "mix-targets")

    # ``bucket`` holds the place where the budget runs out, ``below`` the words before it.
    nothing = F.lit(0).cast("long")
    cuts = plan.filter("budget > 0").select("name", "budget", nothing.alias("bucket"), nothing.alias("below"))
    by_source = Window.partitionBy("name", "budget").orderBy("next")
    for look in range(1, LOOKS + 1):
        inside = F.col("source").eqNullSafe(F.col("name")) & (F.shiftright("place", BITS * (LOOKS - look + 1)) == F.col("bucket"))
        histogram = (
            rows.join(cuts, inside)
            .groupBy("name", "budget", "below", F.shiftright("place", BITS * (LOOKS - look)).alias("next"))
            .agg(F.sum("size").alias("words"))
        )
        bucket = F.struct("next", "upto", "words")
        cuts = (
            histogram.withColumn("upto", F.col("below") + F.sum("words").over(by_source))
            .groupBy("name", "budget")
            .agg(F.coalesce(F.min(F.when(F.col("upto") >= F.col("budget"), bucket)), F.max(bucket)).alias("at"))
            .select("name", "budget", F.col("at.next").alias("bucket"), (F.col("at.upto") - F.col("at.words")).alias("below"), "at.words")
        )
        cuts = stage(cuts, "mix-cuts")
    nearer = F.col("budget") - F.col("below") >= F.col("words") / 2
    thresholds = cuts.select(F.col("name").alias("cut"), (F.col("bucket") + nearer.cast("long")).alias("threshold"))
    return stage(plan.join(thresholds, F.col("name").eqNullSafe(F.col("cut")), "left").drop("cut", "budget", "weight"), "mix-plan")


def _taken(documents: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Each document as ``row``, with its source's numbers and its own ``times`` in ``mix``."""
    rows = documents.select(F.struct("*").alias("row"), F.col("source").alias("of"), _place(seed).alias("place"))
    joined = rows.join(plan.select("name", F.struct("*").alias("mix")), F.col("of").eqNullSafe(F.col("name")))
    once_more = F.coalesce(F.col("place") < F.col("mix.threshold"), F.lit(False)).cast("long")
    return joined.select("row", F.struct("mix.source_size", "mix.target", (F.col("mix.times") + once_more).alias("times")).alias("mix"))


def times_taken(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` with ``mix``: source_size, target, and ``times``, from 0 on, that the mix takes each one.

    Documents are taken whole.  A source's taken words differ from its target
    by about half a document at most.  The choice depends on ``seed`` and the
    ids alone, so reruns agree, and rows that share a doc_id go together.
    Sources without words have a target of 0.  A column named ``mix`` is
    replaced.
    """
    kept = [F.col("row")[name].alias(name) for name in documents.columns if name != "mix"]
    return _taken(documents, plan, seed).select(*kept, "mix")


def mixed(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` as the mix takes them: some left out, some more than once."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.times").cast("int")))
    return _taken(documents, plan, seed).select("row", copies.alias("copy")).select("row.*")
