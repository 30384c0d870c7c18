"""Titles related by the people who made them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import split_trimmed
from marquee.schema import UNKNOWN
from marquee.sources.tables import stage

#: People who share more sets of credits than this are looked up together with a second person.
BUSY = 16


def people_of_titles(raw: DataFrame) -> DataFrame:
    """Per show_id the numbers of its cast and directors, the least credited person first."""
    pieces = [F.coalesce(split_trimmed(c, keep_empty=False), F.array().cast("array<string>")) for c in ("cast", "director")]
    credits = (
        raw.filter(F.col("show_id").isNotNull())
        .select("show_id", F.explode(F.concat(*pieces)).alias("name"))
        .filter(F.col("name") != UNKNOWN)
        .distinct()
    )
    by_credits = credits.groupBy("name").agg(F.count(F.lit(1)).alias("credits")).orderBy("credits", "name")
    numbers = stage(by_credits.select("name", F.monotonically_increasing_id().alias("person")), "people")
    return credits.join(numbers, "name").groupBy("show_id").agg(F.array_sort(F.collect_list("person")).alias("people"))


def _with_one_more(held: DataFrame) -> DataFrame:
    """Each row once for every person left in it, who then stands in ``next``; ``people`` keeps those after them."""
    rows = held.select("set", "common", "people", F.explode("people").alias("next"))
    return rows.withColumn("people", F.expr("filter(people, p -> p > next)"))


def _lists(held: DataFrame, most: int) -> DataFrame:
    """The first ``most + 1`` sets that share the same people, where there are two at least."""
    first = Window.partitionBy("common", "next").orderBy("set")
    listed = held.select("common", "next", "set").withColumn("place", F.row_number().over(first)).filter(F.col("place") <= most + 1)
    shared = listed.withColumn("following", F.lead("set").over(first)).filter((F.col("place") > 1) | F.col("following").isNotNull())
    near = shared.groupBy("common", "next").agg(F.array_sort(F.collect_list("set")).alias("near"))
    return stage(near.withColumn("list", F.monotonically_increasing_id()), "credit-lists")


def _merged(name: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(name)))


def _compared(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Each set of credits beside its candidates, with the people they share."""
    pairs = candidates.groupBy("set").agg(_merged("near").alias("near")).join(sets.select("set", "people"), "set")
    others = sets.select(F.col("set").alias("other"), F.col("people").alias("theirs"), "ids")
    shared = F.size(F.array_intersect("people", "theirs"))
    return (
        pairs.select("set", "people", F.explode("near").alias("other"))
        .join(others, "other")
        .select("set", "ids", shared.alias("shared"), (F.size("people") + F.size("theirs")).alias("both"))
        .select("set", "ids", "shared", (F.col("shared") / (F.col("both") - F.col("shared"))).alias("similarity"))
    )


def related_titles(raw: DataFrame, n: int = 10, busy: int = BUSY) -> DataFrame:
    """For each title the ``n`` others with the most similar cast and directors.

    Similarity is the number of people in both titles over those in either;
    ties go to the smaller show_id.  The result is exact, yet the titles of a
    much credited person are never all compared:

    * Titles with the same people are looked up once, as one set of credits.
      Sets are numbered by their size, then by their smallest show_id.
    * A person in at most ``busy`` sets (``n`` at least) lists them all.  A
      busier one lists only the first ``n + 1``.  A set left out there shares
      this person alone, and is less similar than those listed, or it shares a
      second person too.  For the same reason a set needs only the first
      ``n + 1`` of all that its busy people list.
    * So a busy person is joined with each less rare person of a set, the pair
      has a list of its own, and so on until no list is cut off.  Each further
      person doubles the length at which lists are cut.

    Titles that share nobody with another have no rows.
    """
    titles, most = stage(people_of_titles(raw), "title-people"), max(busy, n)
    copy = F.row_number().over(Window.partitionBy("people").orderBy("show_id"))
    sets = titles.withColumn("copy", copy).filter(F.col("copy") <= n + 1)
    sets = sets.groupBy("people").agg(F.array_sort(F.collect_list("show_id")).alias("ids"))
    by_size = stage(sets, "credit-sets").orderBy(F.size("people"), F.col("ids")[0])
    sets = stage(by_size.withColumn("set", F.monotonically_increasing_id()), "numbered-sets")

    found = [sets.filter(F.size("ids") > 1).select("set", F.array("set").alias("near"))]
    held = stage(_with_one_more(sets.withColumn("common", F.lit(0).cast("long"))), "credits")
    while True:
        lists = _lists(held, most)
        is_cut = F.size("near") > most
        found.append(lists.filter(~is_cut).select(F.explode("near").alias("set"), "near"))
        cut = lists.filter(is_cut).withColumn("near", F.slice("near", 1, n + 1))
        if cut.isEmpty():
            break
        beside = held.join(cut, ["common", "next"])
        found.append(beside.groupBy("set").agg(F.slice(F.array_sort(_merged("near")), 1, n + 1).alias("near")))
        held = stage(_with_one_more(beside.select("set", F.col("list").alias("common"), "people")), "wider-credits")
        most *= 2

    best_sets = Window.partitionBy("set").orderBy(F.desc("similarity"), F.col("ids")[0])
    best = Window.partitionBy("set").orderBy(F.desc("similarity"), "related_id")
    answers = (
        _compared(reduce(DataFrame.union, found), sets)
        .withColumn("place", F.row_number().over(best_sets))
        .filter(F.col("place") <= n + 1)
        .select("set", F.explode("ids").alias("related_id"), "shared", "similarity")
        .withColumn("place", F.row_number().over(best))
        .filter(F.col("place") <= n + 1)
        .groupBy("set")
        .agg(F.array_sort(F.collect_list(F.struct("place", "related_id", "shared", "similarity"))).alias("related"))
        .join(sets.select("set", "people"), "set")
    )
    others = F.slice(F.filter("related", lambda r: r["related_id"] != F.col("show_id")), 1, n)
    return (
        titles.join(answers, "people")
        .select("show_id", F.posexplode(others))
        .select(
            "show_id", (F.col("pos") + 1).cast("bigint").alias("rank"), "col.related_id",
            F.col("col.shared").cast("bigint").alias("shared"), "col.similarity",
        )
    )
