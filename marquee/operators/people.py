"""People in the catalogue: distinct-count estimates, most credited cast, and
communities of cast members who share titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import year_of
from marquee.functions.text import is_blank, split_trimmed
from marquee.operators.components import connected_components
from marquee.operators.grids import top_n


def director_credits(raw: DataFrame) -> DataFrame:
    """One row per director name: non-blank director fields split on commas, trimmed."""
    return raw.filter(~is_blank("director")).select(
        "show_id", F.explode(split_trimmed("director", keep_empty=False)).alias("name")
    )


def approx_distinct_people(credits: DataFrame, directors: DataFrame, fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct cast members and directors credited per year added.

    HyperLogLog sketches (Apache DataSketches, ``2**lg_k`` registers; lg_k=14
    gives a relative standard error near 0.8%) are built per partition and
    merged, so no names are shuffled for de-duplication; the sketches stay
    compact while a year has few names and are mergeable across partitions
    and runs.
    """
    years = (
        fact.filter(F.col("date_added").isNotNull())
        .select("show_id", year_of("date_added").alias("year_added"))
        .distinct()
    )
    people = credits.select("show_id", F.lit("cast").alias("kind"), F.col("cast_name").alias("name")).unionByName(
        directors.select("show_id", F.lit("director").alias("kind"), "name")
    )

    def estimate(kind: str) -> Column:
        sketch = F.hll_sketch_agg(F.when(F.col("kind") == kind, F.col("name")), lg_k)
        return F.hll_sketch_estimate(sketch).cast("double")

    return (
        people.join(years, "show_id")
        .groupBy("year_added")
        .agg(estimate("cast").alias("distinct_cast"), estimate("director").alias("distinct_directors"))
    )


def top_cast(credits: DataFrame, k: int = 20, support: float = 0.001) -> DataFrame:
    """The ``k`` most credited cast names with their credit counts, in bounded memory.

    Pass one finds every name credited on more than ``support`` of all credits
    with Spark's frequent-items sketch (at most ``1/support`` counters per
    partition, merged; false positives possible, false negatives not).  Pass
    two counts the candidates exactly, with the candidate list broadcast (its
    size is bounded by ``1/support``).  Any name credited more than the k-th
    count plus ``support`` of all credits is a candidate, so it is found, and
    every reported count is exact.
    """
    spark = credits.sparkSession
    names = credits.select("cast_name").filter(F.col("cast_name").isNotNull())
    found = names.stat.freqItems(["cast_name"], support).first()[0] or []
    candidates = spark.createDataFrame([(n,) for n in found], "cast_name string")
    counts = (
        names.join(F.broadcast(candidates), "cast_name", "left_semi")
        .groupBy("cast_name")
        .agg(F.count(F.lit(1)).cast("double").alias("credits"))
    )
    return top_n(counts, "cast_name", "credits", k)


def cast_components(credits: DataFrame, stats: dict | None = None) -> DataFrame:
    """Connected communities of cast members linked by a shared show_id.

    Every title links its names to the smallest of them, so no pairs of names
    are ever generated, and ``connected_components`` does the rest.  A component
    is named by its smallest name in code-point order.  Names seen only
    without a show_id are components of their own.
    """
    named = credits.filter(F.col("show_id").isNotNull()).select("show_id", "cast_name").distinct()
    first = named.groupBy("show_id").agg(F.min("cast_name").alias("first_name"))
    found = connected_components(named.join(first, "show_id").select("cast_name", "first_name"), stats)
    members = (
        credits.select("cast_name")
        .distinct()
        .join(found.withColumnRenamed("node", "cast_name"), "cast_name", "left")
        .select("cast_name", F.coalesce("component", "cast_name").alias("component"))
    )
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return members.join(sizes, "component").select("cast_name", "component", "component_size")
