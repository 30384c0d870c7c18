"""Genres and age ratings: leading genres, rating mix and their cross-grid."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.filters import fact_multiplicity
from marquee.operators.grids import share, top_n, zero_fill
from marquee.operators.star import bridge_genre
from marquee.sources.tables import stage


def top_genres(genres_k: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most frequent genres among kept bridge rows; the empty genre counts."""
    counts = genres_k.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    return top_n(counts, "genre", "n", n)


def rating_distribution(ratings_k: DataFrame, chosen: Sequence[str] | None = None) -> DataFrame:
    """Count and share of kept titles per age rating, optionally narrowed to chosen ratings."""
    r = ratings_k
    if chosen is not None:
        r = r.filter(F.col("rating").isin(list(chosen)) if chosen else F.lit(False))
    counts = r.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return share(counts, "n")


def genre_rating_grid(genres_k: DataFrame, ratings_k: DataFrame, n_genres: int = 12, n_ratings: int = 8) -> DataFrame:
    """Pair counts for the leading genres against the leading ratings.

    Genre and rating rows pair within a show_id; both sides are counted per
    (show_id, value) first, so a repeated key contributes a product of counts
    instead of a product of rows.
    """
    g = genres_k.groupBy("show_id", "genre").agg(F.count(F.lit(1)).alias("gc"))
    r = ratings_k.groupBy("show_id", "rating").agg(F.count(F.lit(1)).alias("rc"))
    cells = (
        g.join(r, "show_id")
        .groupBy("genre", "rating")
        .agg(F.sum(F.col("gc") * F.col("rc")).cast("bigint").alias("n"))
    )
    top_g = top_n(cells.groupBy("genre").agg(F.sum("n").alias("t")), "genre", "t", n_genres).select("genre")
    top_r = top_n(cells.groupBy("rating").agg(F.sum("n").alias("t")), "rating", "t", n_ratings).select("rating")
    kept = cells.join(F.broadcast(top_g), "genre", "left_semi").join(F.broadcast(top_r), "rating", "left_semi")
    return zero_fill(kept, kept, "genre", "rating", top_r)


def genre_trend(genres: DataFrame, fact_f: DataFrame, n: int = 5) -> DataFrame:
    """Titles added per year for the ``n`` leading genres among dated titles, zero-filled."""
    w = fact_multiplicity(fact_f.filter(F.col("year_added").isNotNull()), "year_added")
    cells = (
        genres.join(w, "show_id")
        .groupBy("genre", "year_added")
        .agg(F.sum("w").cast("bigint").alias("n"))
    )
    top = top_n(cells.groupBy("genre").agg(F.sum("n").alias("t")), "genre", "t", n).select("genre")
    top_cells = cells.join(F.broadcast(top), "genre", "left_semi")
    return zero_fill(top_cells, None, "genre", "year_added").select("year_added", "genre", "n")


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Texts with letters and their marks composed (NFC), which Spark has no function for."""
    return texts.str.normalize("NFC")


def genre_theme_words(raw: DataFrame, n: int = 20) -> DataFrame:
    """For each genre the ``n`` words whose share of its titles exceeds their share of the catalogue most.

    A title has a word once, however often its descriptions repeat it.  Words
    are compared by whole counts, so ties are exact, and go by the word.
    """
    raw = raw.filter(F.col("show_id").isNotNull())
    found = F.regexp_extract_all(_composed(F.lower("description")), F.lit(r"[\p{L}\p{M}]+"), 0)
    words = stage(raw.select("show_id", F.explode(found).alias("word")).distinct(), "title-words")
    titles = words.select("show_id").distinct()
    genres = bridge_genre(raw).filter("genre != ''").distinct().join(titles, "show_id", "left_semi")
    sizes = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("of_genre"))
    everywhere = words.groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    total = titles.count()
    lead = F.col("both") * F.lit(total) - F.col("with_word") * F.col("of_genre")
    place = F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("lead"), "word"))
    return (
        genres.join(words, "show_id")
        .groupBy("genre", "word")
        .agg(F.count(F.lit(1)).alias("both"))
        .join(sizes, "genre")
        .join(everywhere, "word")
        .withColumn("lead", lead)
        .filter("lead > 0")
        .withColumn("rank", place.cast("bigint"))
        .filter(F.col("rank") <= n)
        .select(
            "genre", "rank", "word", (F.col("both") * 100.0 / F.col("of_genre")).alias("genre_pct"),
            (F.col("with_word") * 100.0 / F.lit(total)).alias("catalogue_pct"),
        )
    )
