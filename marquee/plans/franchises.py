"""Sequels, franchises and TV seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.bins import season_band
from marquee.functions.patterns import franchise_base as franchise_base_expr
from marquee.functions.patterns import is_sequel
from marquee.functions.text import first_number, is_blank, split_trimmed, strip_ws
from marquee.operators.filters import fact_multiplicity, ranged, rows_of
from marquee.operators.grids import share, top_n, zero_fill
from marquee.operators.star import StarSchema
from marquee.schema import TV_SHOW


def tv_seasons(fact_f: DataFrame) -> DataFrame:
    """Filtered TV shows with their season count (1 when unknown) and season group."""
    seasons = F.coalesce(first_number("duration"), F.lit(1).cast("bigint"))
    return (
        fact_f.filter(F.col("type") == TV_SHOW)
        .select("show_id", "year_added", seasons.alias("seasons"))
        .withColumn("season_group", season_band("seasons"))
    )


def season_distribution(tv: DataFrame) -> DataFrame:
    """Number and share of TV shows per season count."""
    counts = tv.groupBy("seasons").agg(F.count(F.lit(1)).alias("n"))
    return share(counts, "n")


def season_group_trend(tv: DataFrame, titles: DataFrame) -> DataFrame:
    """TV shows added per year by season group, zero-filled.

    A show counts once per title row of its show_id, or once when it has none.
    """
    per_title = titles.groupBy("show_id").agg(F.count(F.lit(1)).alias("tc"))
    rows = (
        tv.filter(F.col("year_added").isNotNull() & F.col("season_group").isNotNull())
        .join(per_title, "show_id", "left")
        .withColumn("w", F.coalesce(F.col("tc"), F.lit(1)))
    )
    cells = rows.groupBy("year_added", "season_group").agg(F.sum("w").cast("bigint").alias("n"))
    return zero_fill(cells, cells, "year_added", "season_group", cells)


def season_genre_grid(tv: DataFrame, genres: DataFrame, n: int = 10, cap: int = 8) -> DataFrame:
    """Season counts of TV shows in the ``n`` leading TV genres; seasons above ``cap`` dropped."""
    t = tv.groupBy("show_id", "seasons").agg(F.count(F.lit(1)).alias("tc"))
    g = genres.groupBy("show_id", "genre").agg(F.count(F.lit(1)).alias("gc"))
    cells = (
        t.join(g, "show_id")
        .groupBy("genre", "seasons")
        .agg(F.sum(F.col("tc") * F.col("gc")).cast("bigint").alias("n"))
    )
    top = top_n(cells.groupBy("genre").agg(F.sum("n").alias("t")), "genre", "t", n).select("genre")
    top_cells = cells.join(F.broadcast(top), "genre", "left_semi")
    grid = zero_fill(top_cells, None, "genre", "seasons")
    return grid.filter(F.col("seasons") <= cap)


def season_summary(tv: DataFrame) -> DataFrame:
    """Share of single-season shows, share with three or more, and the most seasons."""
    s = F.col("seasons")
    return tv.agg(
        (F.avg(F.when(s == 1, 1.0).otherwise(0.0)) * 100.0).alias("pct_single"),
        (F.avg(F.when(s >= 3, 1.0).otherwise(0.0)) * 100.0).alias("pct_3plus"),
        F.max(s).cast("bigint").alias("max_seasons"),
    )


def flag_sequels(titles: DataFrame) -> DataFrame:
    """Title rows flagged when the title carries a sequel or series keyword."""
    return titles.select("show_id", "title", is_sequel("title").alias("is_sequel"))


def sequel_split(flags: DataFrame, fact_f: DataFrame) -> DataFrame:
    """Standalone against sequel titles, per type of the paired fact rows."""
    w = fact_multiplicity(fact_f, "type")
    pairs = flags.join(w, "show_id")
    return pairs.groupBy("type").agg(
        F.coalesce(F.sum(F.when(~F.col("is_sequel"), F.col("w"))), F.lit(0)).cast("bigint").alias("standalone"),
        F.coalesce(F.sum(F.when(F.col("is_sequel"), F.col("w"))), F.lit(0)).cast("bigint").alias("sequel"),
    )


def franchise_base(titles: DataFrame) -> DataFrame:
    """Title rows with the franchise base name left after stripping sequel suffixes."""
    return titles.select("show_id", "title", franchise_base_expr("title").alias("franchise_base"))


def franchise_sizes(wide: DataFrame, lo=None, hi=None) -> DataFrame:
    """Listed movies grouped by franchise base: entries and sequels per franchise."""
    movies = ranged(wide, lo, hi).filter(
        (F.lower(F.col("show_type")) == "movie") & F.col("title").isNotNull()
    )
    return (
        movies.groupBy(franchise_base_expr("title").alias("franchise_base"))
        .agg(rows_of(movies).alias("total_movies"))
        .withColumn("sequel_count", F.col("total_movies") - 1)
    )


def sequel_distribution(sizes: DataFrame, n: int = 5) -> DataFrame:
    """How many franchises have each sequel count; the ``n`` commonest buckets."""
    buckets = sizes.groupBy("sequel_count").agg(F.count(F.lit(1)).alias("movie_count"))
    return (
        buckets.orderBy(F.col("movie_count").desc(), F.col("sequel_count").asc())
        .limit(n)
        .orderBy("sequel_count")
    )


def first_season_counts(wide: DataFrame, n: int = 5, lo=None, hi=None) -> DataFrame:
    """Listed TV shows by season count, for the ``n`` smallest season counts."""
    shows = ranged(wide, lo, hi).filter(F.lower(F.col("show_type")) == "tv show")
    seasons = shows.select(first_number("duration").alias("seasons"), *(["w"] if "w" in shows.columns else []))
    counts = (
        seasons.filter(F.col("seasons").isNotNull())
        .groupBy("seasons")
        .agg(rows_of(seasons).alias("tv_show_count"))
    )
    return counts.orderBy("seasons").limit(n)


def second_season_links(tv: DataFrame, star: StarSchema) -> DataFrame:
    """How many TV shows of each genre, director and age rating reached a second season.

    The row ``all`` has the same numbers over every show, to compare with.
    """
    shows = tv.filter(F.col("show_id").isNotNull()).groupBy("show_id").agg(F.bool_or(F.col("seasons") >= 2).alias("renewed"))
    directors = F.explode(split_trimmed("director", keep_empty=False))
    values = (
        star.genres.select("show_id", F.lit("genre").alias("kind"), F.col("genre").alias("value"))
        .unionByName(star.titles.select("show_id", F.lit("director").alias("kind"), directors.alias("value")))
        .unionByName(star.ratings.select("show_id", F.lit("rating").alias("kind"), F.col("rating").alias("value")))
    )
    linked = values.join(shows, "show_id").distinct()
    everything = shows.select("show_id", F.lit("all").alias("kind"), F.lit("all").alias("value"), "renewed")
    return (
        linked.unionByName(everything)
        .groupBy("kind", "value")
        .agg(F.count(F.lit(1)).alias("shows"), F.count_if("renewed").alias("renewed"))
        .withColumn("pct_renewed", 100.0 * F.col("renewed") / F.col("shows"))
    )


def runtime_by_entry(raw: DataFrame) -> DataFrame:
    """Mean running time of the first, second, ... films of franchises, beside that of the same franchises' first films.

    The films of one year are one entry.  A show_id whose rows disagree on
    title, year or running time is left out, as are franchises with one entry.
    """
    minutes = F.nullif(F.regexp_extract(strip_ws("duration"), "^([0-9]+) min$", 1), F.lit("")).cast("double")
    film = F.struct(strip_ws("title").alias("title"), "release_year", minutes.alias("minutes"))
    films = (
        raw.filter(F.col("show_id").isNotNull() & F.col("release_year").isNotNull() & (F.lower("type") == "movie"))
        .filter(~is_blank("title") & minutes.isNotNull())
        .groupBy("show_id")
        .agg(F.min(film).alias("film"), F.max(film).alias("other"))
        .filter(F.col("film") == F.col("other"))
        .select("film.*")
    )
    franchise = Window.partitionBy("franchise")
    oldest_first = franchise.orderBy("release_year")
    entries = (
        films.groupBy(franchise_base_expr("title").alias("franchise"), "release_year")
        .agg(F.count(F.lit(1)).alias("films"), F.sum("minutes").alias("minutes"))
        .withColumn("entry", F.row_number().over(oldest_first).cast("bigint"))
        .withColumn("first", F.first(F.col("minutes") / F.col("films")).over(oldest_first))
        .withColumn("entries", F.count(F.lit(1)).over(franchise))
    )
    return (
        entries.filter("entries > 1")
        .groupBy("entry")
        .agg(
            F.count(F.lit(1)).alias("franchises"),
            F.sum("films").alias("films"),
            (F.sum("minutes") / F.sum("films")).alias("avg_minutes"),
            (F.sum(F.col("first") * F.col("films")) / F.sum("films")).alias("avg_first_minutes"),
        )
    )
