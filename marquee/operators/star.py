"""Star-schema models over the raw title table, and the flattened wide view.

Every model reads the raw table directly and keeps its grain: one fact and
rating row per raw row, one title row per raw row with a non-blank title, and
one bridge row per list token.  All tables join on ``show_id``; there are no
surrogate keys.  The dimensions are about as large as the fact, so none of them
is a broadcast candidate; joins on ``show_id`` reuse one hash partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import parse_listing_date
from marquee.functions.text import fill_blank, is_blank, split_trimmed, strip_ws
from marquee.schema import INTERNATIONAL, UNKNOWN


def fact_titles(raw: DataFrame) -> DataFrame:
    """One row per raw row: key, type, duration, release year and parsed listing date."""
    return raw.select(
        "show_id",
        "type",
        "duration",
        F.col("release_year").cast("bigint").alias("release_year"),
        parse_listing_date("date_added").alias("date_added"),
    )


def dim_title(raw: DataFrame) -> DataFrame:
    """Raw rows with a non-blank title: trimmed title and description, director or Unknown."""
    return raw.filter(~is_blank("title")).select(
        "show_id",
        strip_ws("title").alias("title"),
        fill_blank("director", UNKNOWN).alias("director"),
        strip_ws("description").alias("description"),
    )


def dim_rating(raw: DataFrame) -> DataFrame:
    """One age rating per raw row, trimmed, Unknown when blank."""
    return raw.select("show_id", fill_blank("rating", UNKNOWN).alias("rating"))


def bridge_country(raw: DataFrame) -> DataFrame:
    """One row per country token; a blank field gives the single token International."""
    tokens = F.when(is_blank("country"), F.array(F.lit(INTERNATIONAL))).otherwise(
        split_trimmed("country", keep_empty=False)
    )
    return raw.select("show_id", F.explode(tokens).alias("country"))


def bridge_genre(raw: DataFrame) -> DataFrame:
    """One row per genre token of a non-NULL list; empty tokens are kept."""
    return raw.filter(F.col("listed_in").isNotNull()).select(
        "show_id", F.explode(split_trimmed("listed_in", keep_empty=True)).alias("genre")
    )


def bridge_cast(raw: DataFrame) -> DataFrame:
    """One row per credited cast name of a non-blank list; empty tokens are dropped."""
    return raw.filter(~is_blank("cast")).select(
        "show_id", F.explode(split_trimmed("cast", keep_empty=False)).alias("cast_name")
    )


def collapse_bridge(bridge: DataFrame, value: str, alias: str, sep: str = ", ") -> DataFrame:
    """Per show_id, the distinct tokens sorted by code point and joined by ``sep``.

    The set is built with partial aggregation, so a show_id repeated on many
    rows is reduced on the map side before the shuffle.
    """
    return bridge.groupBy("show_id").agg(
        F.array_join(F.array_sort(F.collect_set(value)), sep).alias(alias)
    )


@dataclass
class StarSchema:
    """The six star tables, as lazy DataFrames or read back from storage."""

    fact: DataFrame
    titles: DataFrame
    ratings: DataFrame
    countries: DataFrame
    genres: DataFrame
    credits: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact": self.fact,
            "titles": self.titles,
            "ratings": self.ratings,
            "countries": self.countries,
            "genres": self.genres,
            "credits": self.credits,
        }


def build_star(raw: DataFrame) -> StarSchema:
    """All six models of the star schema, from the raw table."""
    return StarSchema(
        fact=fact_titles(raw),
        titles=dim_title(raw),
        ratings=dim_rating(raw),
        countries=bridge_country(raw),
        genres=bridge_genre(raw),
        credits=bridge_cast(raw),
    )


WIDE_COLUMNS = [
    "show_id",
    "show_type",
    "title",
    "director",
    "release_year",
    "date_added",
    "rating",
    "duration",
    "countries",
    "genres",
    "cast_members",
]


def wide_view(star: StarSchema) -> DataFrame:
    """The flattened catalogue: the fact left-joined to titles, ratings and collapsed lists.

    Titles and ratings join row to row, so repeated keys multiply as in the
    model; the bridges are collapsed to one row per show_id first so that they
    never change the grain.
    """
    fact = star.fact.select(
        "show_id",
        F.col("type").alias("show_type"),
        "release_year",
        "date_added",
        "duration",
    )
    titles = star.titles.select("show_id", "title", "director")
    ratings = star.ratings.select("show_id", "rating")
    wide = (
        fact.join(titles, "show_id", "left")
        .join(ratings, "show_id", "left")
        .join(collapse_bridge(star.countries, "country", "countries"), "show_id", "left")
        .join(collapse_bridge(star.genres, "genre", "genres"), "show_id", "left")
        .join(collapse_bridge(star.credits, "cast_name", "cast_members"), "show_id", "left")
    )
    return wide.select(*WIDE_COLUMNS)


def weighted_wide(star: StarSchema, with_titles: bool = False, with_rating: bool = False) -> DataFrame:
    """The wide view with a weight ``w``: the number of its rows that a row here stands for.

    A fact row joins every title row and every rating row of its show_id, so
    a show_id repeated on many rows multiplies.  Reports that only count can
    instead carry that product as a weight: title and rating rows are counted
    first, per show_id and the values that a report reads.  A key that is
    repeated very often, mostly with the same values, then costs linear, not
    quadratic, work.  Summing ``w`` gives exactly the counts of the wide view.
    """
    wide = star.fact.select(
        "show_id", F.col("type").alias("show_type"), "release_year", "date_added", "duration"
    )
    title_values = ["title", "director"] if with_titles else []
    rating_values = ["rating"] if with_rating else []
    titles = star.titles.groupBy("show_id", *title_values).agg(F.count(F.lit(1)).alias("_tn"))
    ratings = star.ratings.groupBy("show_id", *rating_values).agg(F.count(F.lit(1)).alias("_rn"))
    wide = wide.join(titles, "show_id", "left").join(ratings, "show_id", "left")
    weight = F.coalesce("_tn", F.lit(1)) * F.coalesce("_rn", F.lit(1))
    wide = (
        wide.join(collapse_bridge(star.countries, "country", "countries"), "show_id", "left")
        .join(collapse_bridge(star.genres, "genre", "genres"), "show_id", "left")
        .withColumn("w", weight.cast("bigint"))
    )
    return wide.drop("_tn", "_rn")
