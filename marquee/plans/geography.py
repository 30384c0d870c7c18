"""Where titles come from: leading countries, their type mix and genre mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import split_exact, split_trimmed
from marquee.operators.filters import dated, fact_multiplicity, ranged, rows_of
from marquee.operators.grids import share, top_n, top_n_per_group, zero_fill
from marquee.schema import MOVIE, TV_SHOW


def _country_pairs(countries: DataFrame, weights: DataFrame) -> DataFrame:
    """Bridge rows joined to per-title fact weights (pairs with every fact row)."""
    return countries.join(weights, "show_id", "inner")


def top_countries(countries: DataFrame, fact_f: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` countries credited on most filtered titles, International included."""
    w = fact_multiplicity(fact_f)
    counts = _country_pairs(countries, w).groupBy("country").agg(F.sum("w").cast("bigint").alias("n"))
    return top_n(counts, "country", "n", n)


def country_type_split(countries: DataFrame, fact_f: DataFrame, n: int = 15) -> DataFrame:
    """Movie and TV show counts for the ``n`` countries with the most titles."""
    w = fact_multiplicity(fact_f, mv=F.col("type") == MOVIE, tv=F.col("type") == TV_SHOW)
    counts = _country_pairs(countries, w).groupBy("country").agg(
        F.sum("mv").cast("bigint").alias("movie"),
        F.sum("tv").cast("bigint").alias("tv_show"),
        F.sum("w").cast("bigint").alias("total"),
    )
    return top_n(counts, "country", "total", n)


def country_year_grid(countries: DataFrame, fact_f: DataFrame, n: int = 12) -> DataFrame:
    """Titles added per year for the ``n`` leading countries, as a zero-filled grid."""
    w = fact_multiplicity(fact_f.filter(F.col("year_added").isNotNull()), "year_added")
    cells = (
        _country_pairs(countries, w)
        .groupBy("country", "year_added")
        .agg(F.sum("w").cast("bigint").alias("n"))
    )
    totals = cells.groupBy("country").agg(F.sum("n").alias("total"))
    top = top_n(totals, "country", "total", n).select("country")
    top_cells = cells.join(F.broadcast(top), "country", "left_semi")
    return zero_fill(top_cells, None, "country", "year_added")


def _weight_cols(df: DataFrame) -> list[str]:
    return ["w"] if "w" in df.columns else []


def _country_pieces(r: DataFrame, trimmed: bool) -> DataFrame:
    pieces = split_trimmed("countries") if trimmed else split_exact("countries")
    return r.filter(F.col("countries").isNotNull()).select(
        "show_type", F.explode(pieces).alias("country"), *_weight_cols(r)
    )


def top_countries_per_type(wide: DataFrame, n: int = 10, lo=None, hi=None) -> DataFrame:
    """The ``n`` countries with most movies and the ``n`` with most TV shows, ranked."""
    r = ranged(wide, lo, hi).filter(F.col("show_type").isin(MOVIE, TV_SHOW))
    pieces = _country_pieces(r, trimmed=True)
    counts = pieces.groupBy(F.col("show_type").alias("type"), "country").agg(rows_of(pieces).alias("n"))
    return top_n_per_group(counts, "type", "country", "n", n)


def leading_countries(wide: DataFrame, n: int = 10, lo=None, hi=None) -> DataFrame:
    """Movie and TV counts for the union of the top ``n`` movie and top ``n`` TV countries."""
    r = ranged(wide, lo, hi).filter(F.col("show_type").isNotNull())
    pieces = _country_pieces(r, trimmed=False)
    counts = pieces.groupBy("country", F.col("show_type").alias("type")).agg(rows_of(pieces).alias("titles_count"))
    by_country = counts.groupBy("country").agg(
        F.max(F.when(F.col("type") == MOVIE, F.col("titles_count"))).alias("movies"),
        F.max(F.when(F.col("type") == TV_SHOW, F.col("titles_count"))).alias("shows"),
        F.sum("titles_count").cast("bigint").alias("total"),
        F.collect_list(F.struct("type", "titles_count")).alias("by_type"),
    )
    top_movie = top_n(by_country.filter(F.col("movies").isNotNull()), "country", "movies", n)
    top_tv = top_n(by_country.filter(F.col("shows").isNotNull()), "country", "shows", n)
    leaders = top_movie.union(top_tv).dropDuplicates(["country"])
    return leaders.select("country", "total", F.inline("by_type")).select("country", "type", "titles_count", "total")


def explode_title_lists(wide: DataFrame) -> DataFrame:
    """One row per wide row, country token and genre token (their product within the row)."""
    return (
        wide.filter(F.col("countries").isNotNull() & F.col("genres").isNotNull())
        .select(
            "show_id",
            "show_type",
            "date_added",
            F.explode(split_exact("countries")).alias("country"),
            "genres",
        )
        .select(
            "show_id", "show_type", "date_added", "country", F.explode(split_exact("genres")).alias("genre")
        )
    )


def country_genre_share(wide: DataFrame, n_countries: int = 10, n_genres: int = 10) -> DataFrame:
    """Each leading country's share across the leading genres, zero-filled.

    Country and genre pairs are counted per cell first; the product of the two
    lists is aggregated per title before any ranking.
    """
    d = dated(wide).filter(F.col("countries").isNotNull() & F.col("genres").isNotNull())
    pairs = d.select(
        F.explode(split_exact("countries")).alias("country"), "genres", *_weight_cols(d)
    ).select("country", F.explode(split_exact("genres")).alias("genre"), *_weight_cols(d))
    cells = pairs.groupBy("country", "genre").agg(rows_of(pairs).alias("n"))
    top_c = top_n(cells.groupBy("country").agg(F.sum("n").alias("t")), "country", "t", n_countries)
    top_g = top_n(cells.groupBy("genre").agg(F.sum("n").alias("t")), "genre", "t", n_genres)
    kept = cells.join(F.broadcast(top_c.select("country")), "country", "left_semi").join(
        F.broadcast(top_g.select("genre")), "genre", "left_semi"
    )
    grid = zero_fill(kept, kept, "country", "genre", kept)
    out = share(grid, "n", by=["country"])
    return out.select("country", "genre", "pct")
