"""Several versions of one title: keeping one of them, and comparing the titles of two loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import is_blank
from marquee.schema import RAW_COLUMNS, VALUE_COLUMNS
from marquee.sources.tables import stage


def keep_one_version(raw: DataFrame) -> DataFrame:
    """One raw row for each show_id with a title, and ``versions``, the number of different rows it had.

    The row with the most filled-in values stays, ties broken by the values
    themselves, so the order of rows makes no difference.  Rows are reduced
    before they are shuffled, so a show_id may have any number of copies.
    """
    filled = sum((F.col(c).isNotNull().cast("int") for c in VALUE_COLUMNS), F.lit(0))
    return (
        raw.select(*RAW_COLUMNS)
        .filter(F.col("show_id").isNotNull() & ~is_blank("title"))
        .distinct()
        .groupBy("show_id")
        .agg(F.max(F.struct(filled.alias("filled"), *VALUE_COLUMNS)).alias("best"), F.count(F.lit(1)).alias("versions"))
        .select("show_id", *(F.col("best")[c].alias(c) for c in VALUE_COLUMNS), "versions")
    )


def rows_set_aside(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """Raw rows that ``keep_one_version`` left out, with the ``reason``; copies of kept rows are in neither."""
    stays = kept.select("show_id", F.struct(*VALUE_COLUMNS).alias("stays"))
    reason = (
        F.when(F.col("show_id").isNull(), "null_show_id")
        .when(is_blank("title"), "blank_title")
        .when(F.struct(*VALUE_COLUMNS) != F.col("stays"), "other_version")
    )
    found = raw.join(stays, "show_id", "left").select(*RAW_COLUMNS, reason.alias("reason"))
    return found.filter(F.col("reason").isNotNull())


def _comparable(rows: DataFrame, side: str) -> DataFrame:
    """Rows with empty text as NULL, as CSV files cannot tell them apart."""
    texts = [c if c == "release_year" else F.nullif(c, F.lit("")).alias(c) for c in RAW_COLUMNS]
    return rows.select(*texts, *(F.lit(side == s).alias(s) for s in ("old", "new"))).filter(F.col("show_id").isNotNull())


def compare_loads(old: DataFrame, new: DataFrame) -> DataFrame:
    """What replacing ``old`` by ``new`` changes, title by title.

    ``status`` is added, removed, changed or unchanged; ``changed_columns``
    names the columns of a changed title whose sets of values differ.  Copies
    and the order of rows count for nothing.  Only changed titles are taken
    apart into single values.
    """
    both = _comparable(old, "old").unionByName(_comparable(new, "new"))
    rows = stage(both.groupBy(*RAW_COLUMNS).agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new")), "compared-rows")
    titles = rows.groupBy("show_id").agg(
        F.count_if("old").alias("old_rows"), F.count_if("new").alias("new_rows"), F.bool_or(F.col("old") != F.col("new")).alias("differs")
    )
    status = (
        F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").when(F.col("differs"), "changed").otherwise("unchanged")
    )
    titles = titles.withColumn("status", status)
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in VALUE_COLUMNS)))
    columns = (
        rows.join(titles.filter("status = 'changed'").select("show_id"), "show_id", "left_semi")
        .select("show_id", "old", "new", values.alias("held"))
        .groupBy("show_id", "held")
        .agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"))
        .filter("old != new")
        .groupBy("show_id")
        .agg(F.array_sort(F.collect_set("held.name")).alias("changed_columns"))
    )
    changed = F.coalesce("changed_columns", F.array().cast("array<string>"))
    return titles.join(columns, "show_id", "left").select("show_id", "status", "old_rows", "new_rows", changed.alias("changed_columns"))
