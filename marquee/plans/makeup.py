"""Catalogue make-up: what was added when, of which type, and the filter domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import month_of, year_of
from marquee.functions.text import first_number, split_trimmed, strip_digits
from marquee.operators.filters import dated, picked, ranged, rows_of
from marquee.operators.grids import share
from marquee.schema import MOVIE, TV_SHOW


def additions_by_year_type(wide: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Titles added per year and type, over wide rows listed in ``[lo, hi]``."""
    r = ranged(wide, lo, hi).filter(F.col("show_type").isNotNull())
    return r.groupBy("year_added", F.col("show_type").alias("type")).agg(rows_of(r).alias("n"))


def additions_pivot(fact_f: DataFrame) -> DataFrame:
    """Titles added per year on the star schema, one zero-filled column per type."""
    return (
        fact_f.filter(F.col("year_added").isNotNull())
        .groupBy("year_added")
        .agg(
            F.count_if(F.col("type") == MOVIE).alias("movie"),
            F.count_if(F.col("type") == TV_SHOW).alias("tv_show"),
        )
    )


def releases_by_year_type(wide: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Dated titles per original release year and type; ``[lo, hi]`` bounds the release year."""
    d = dated(wide)
    cond = F.col("release_year").isNotNull() & F.col("show_type").isNotNull()
    if lo is not None:
        cond = cond & (F.col("release_year") >= lo)
    if hi is not None:
        cond = cond & (F.col("release_year") <= hi)
    return d.filter(cond).groupBy("release_year", F.col("show_type").alias("type")).agg(rows_of(d).alias("n"))


def releases_over_time(wide: DataFrame, types=None, genres=None) -> DataFrame:
    """Titles per original release year after the type and genre filters, undated included."""
    p = picked(wide, types, genres).filter(F.col("release_year").isNotNull())
    return p.groupBy("release_year").agg(rows_of(p).alias("titles_released"))


def type_share(fact_f: DataFrame) -> DataFrame:
    """Count and percentage of filtered titles per type."""
    counts = fact_f.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    return share(counts, "n")


def cumulative_growth(fact_f: DataFrame) -> DataFrame:
    """Additions per year added and their running total over the years present."""
    yearly = (
        fact_f.filter(F.col("year_added").isNotNull())
        .groupBy("year_added")
        .agg(F.count(F.lit(1)).alias("additions"))
    )
    w = Window.orderBy("year_added").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("cumulative", F.sum("additions").over(w).cast("bigint"))


def catalog_kpis(fact_f: DataFrame, countries_k: DataFrame, genres_k: DataFrame, titles_k: DataFrame) -> DataFrame:
    """Headline counts in one row: titles by type and distinct countries, genres, directors.

    The four inputs are tagged and unioned, then counted per kind and value, so
    that all figures come from one small table and need no join.
    """
    tagged = (
        fact_f.select(F.lit("fact").alias("k"), F.col("type").alias("v"))
        .unionByName(countries_k.select(F.lit("country").alias("k"), F.col("country").alias("v")))
        .unionByName(genres_k.select(F.lit("genre").alias("k"), F.col("genre").alias("v")))
        .unionByName(titles_k.select(F.lit("director").alias("k"), F.col("director").alias("v")))
    )
    values = tagged.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    k, v = F.col("k"), F.col("v")

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")

    return values.agg(
        rows(k == "fact").alias("titles"),
        rows((k == "fact") & (v == MOVIE)).alias("movies"),
        rows((k == "fact") & (v == TV_SHOW)).alias("tv_shows"),
        F.count_if((k == "country") & v.isNotNull()).alias("countries"),
        F.count_if((k == "genre") & v.isNotNull()).alias("genres"),
        F.count_if((k == "director") & v.isNotNull()).alias("directors"),
    )


def facet_values(wide: DataFrame) -> DataFrame:
    """The report filter choices: types, genre pieces, ratings and release years."""

    def choices(facet: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(facet).alias("facet"), v.alias("value")))

    genres = F.coalesce(split_trimmed("genres"), F.array().cast("array<string>"))
    found = F.concat(
        choices("type", F.array("show_type")),
        choices("genre", genres),
        choices("rating", F.array("rating")),
        choices("release_year", F.array(F.col("release_year").cast("string"))),
    )
    return wide.select(F.inline(found)).filter(F.col("value").isNotNull()).distinct()


def year_bounds(wide: DataFrame, fact: DataFrame) -> DataFrame:
    """Default year ranges: year added over dated wide rows, release year over the fact."""
    added = wide.filter(F.col("date_added").isNotNull()).select(year_of("date_added").alias("y"))
    added = added.agg(F.lit("year_added").alias("facet"), F.min("y").alias("min_year"), F.max("y").alias("max_year"))
    released = fact.agg(
        F.lit("release_year").alias("facet"),
        F.min("release_year").cast("bigint").alias("min_year"),
        F.max("release_year").cast("bigint").alias("max_year"),
    )
    return added.unionByName(released)


def catalog_listing(wide: DataFrame, types=None, genres=None) -> DataFrame:
    """Detail rows of the catalogue after the type and genre filters."""
    return picked(wide, types, genres).select(
        "show_id",
        "title",
        F.col("show_type").alias("type"),
        "release_year",
        "rating",
        "duration",
        "countries",
        "genres",
    )


def picked_rating_counts(wide: DataFrame, types=None, genres=None) -> DataFrame:
    """Filtered catalogue rows per age rating."""
    p = picked(wide, types, genres).filter(F.col("rating").isNotNull())
    return p.groupBy("rating").agg(rows_of(p).alias("n"))


def fact_with_dims(
    fact_f: DataFrame, ratings: DataFrame, titles: DataFrame, chosen: Sequence[str] | None = None
) -> DataFrame:
    """The filtered fact left-joined to its rating and title attributes."""
    joined = (
        fact_f.select("show_id", "type", "duration", "release_year", "date_added")
        .join(ratings.select("show_id", "rating"), "show_id", "left")
        .join(titles.select("show_id", "title", "director"), "show_id", "left")
    )
    if chosen is not None:
        joined = joined.filter(F.col("rating").isin(list(chosen)) if chosen else F.lit(False))
    return joined


def enrich_fact(fact: DataFrame) -> DataFrame:
    """Fact rows with numeric duration, duration unit, and year and month added."""
    return fact.select(
        "show_id",
        "type",
        "duration",
        "release_year",
        "date_added",
        first_number("duration", "double").alias("duration_value"),
        strip_digits("duration").alias("duration_unit"),
        year_of("date_added").alias("year_added"),
        month_of("date_added").alias("month_added"),
    )


def added_vs_released(wide: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Titles added per year beside titles released per year, per type, in one timeline.

    Without explicit bounds the range is the span of years added; it is taken
    as scalar subqueries, so the plan stays one lazy query.  Rows are counted
    once per pair of years, and both series are summed from those counts.
    """
    r = ranged(wide, lo, hi).filter(F.col("show_type").isNotNull())
    bounds = dated(wide).agg(F.min("year_added").alias("lo"), F.max("year_added").alias("hi"))
    lo_c = F.lit(lo) if lo is not None else bounds.select("lo").scalar()
    hi_c = F.lit(hi) if hi is not None else bounds.select("hi").scalar()
    added = F.struct(F.col("year_added").cast("bigint").alias("year"), F.lit("s Added (Platform Year)").alias("series"))
    in_range = F.when(F.col("release_year").between(lo_c, hi_c), F.col("release_year")).cast("bigint")
    released = F.struct(in_range.alias("year"), F.lit("s Released (Original Year)").alias("series"))
    return (
        r.groupBy("year_added", "release_year", F.col("show_type").alias("type"))
        .agg(rows_of(r).alias("n"))
        .select("type", "n", F.inline(F.array(added, released)))
        .filter(F.col("year").isNotNull())
        .groupBy("year", "type", F.concat("type", "series").alias("metric"))
        .agg(F.sum("n").alias("n"))
        .select("year", "type", "n", "metric")
    )
