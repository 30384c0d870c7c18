"""Directors: the most credited, their yearly output, debuts and repeat rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import split_exact
from marquee.operators.filters import fact_multiplicity, ranged, rows_of
from marquee.operators.grids import share, top_n, zero_fill
from marquee.operators.people import director_credits
from marquee.operators.star import bridge_country, bridge_genre, fact_titles
from marquee.schema import UNKNOWN


def _director_weights(titles: DataFrame, fact_f: DataFrame, *keys: str, exclude_unknown: bool = False) -> DataFrame:
    """Title rows paired with every filtered fact row of their show_id, as weights.

    The title dimension fills a missing director with ``Unknown``, which then
    ranks like a person; ``exclude_unknown=True`` leaves it out.
    """
    t = titles.select("show_id", "director")
    if exclude_unknown:
        t = t.filter(F.col("director") != UNKNOWN)
    return t.join(fact_multiplicity(fact_f, *keys), "show_id")


def top_directors(titles: DataFrame, fact_f: DataFrame, n: int = 20, exclude_unknown: bool = False) -> DataFrame:
    """The ``n`` director strings on most filtered titles, the top three marked."""
    counts = (
        _director_weights(titles, fact_f, exclude_unknown=exclude_unknown)
        .groupBy("director")
        .agg(F.sum("w").cast("bigint").alias("n"))
    )
    top = top_n(counts, "director", "n", n)
    w = Window.orderBy(F.col("n").desc(), F.col("director").asc())
    return top.withColumn("is_top3", F.row_number().over(w) <= 3)


def director_year_grid(titles: DataFrame, fact_f: DataFrame, n: int = 10, exclude_unknown: bool = False) -> DataFrame:
    """Titles added per year for the ``n`` most credited director strings, zero-filled.

    The leaders are ranked over all pairs, dated or not; only dated pairs fill
    the grid, so a leader without any dated title has no rows.
    """
    pairs = _director_weights(titles, fact_f, "year_added", exclude_unknown=exclude_unknown)
    cells = pairs.groupBy("director", "year_added").agg(F.sum("w").cast("bigint").alias("n"))
    totals = cells.groupBy("director").agg(F.sum("n").alias("total"))
    top = top_n(totals, "director", "total", n).select("director")
    dated_cells = cells.filter(F.col("year_added").isNotNull()).join(F.broadcast(top), "director", "left_semi")
    return zero_fill(dated_cells, dated_cells, "director", "year_added", dated_cells)


def director_repeat_rate(titles: DataFrame, fact_f: DataFrame, exclude_unknown: bool = False) -> DataFrame:
    """Percentage of director strings credited on more than one filtered title."""
    counts = _director_weights(titles, fact_f, exclude_unknown=exclude_unknown).groupBy("director").agg(F.sum("w").alias("n"))
    return counts.agg((F.avg(F.when(F.col("n") > 1, 1.0).otherwise(0.0)) * 100.0).alias("pct"))


def director_debuts(titles: DataFrame, fact_f: DataFrame) -> DataFrame:
    """Director strings counted by the year of their first dated title."""
    dated_ids = fact_f.filter(F.col("year_added").isNotNull()).groupBy("show_id").agg(
        F.min("year_added").alias("first_year")
    )
    debut = (
        titles.select("show_id", "director")
        .join(dated_ids, "show_id")
        .groupBy("director")
        .agg(F.min("first_year").alias("year_added"))
    )
    return debut.groupBy("year_added").agg(F.count(F.lit(1)).alias("new_directors"))


def director_influence(raw: DataFrame) -> DataFrame:
    """Share of titles by directors who already had one listed on an earlier day, per genre, per country and in all.

    Only titles with a listing day and a named director count.  A director is
    reduced to the first day first, so no two titles of one are ever compared.
    """
    raw = raw.filter(F.col("show_id").isNotNull())
    listed = fact_titles(raw).groupBy("show_id").agg(F.min("date_added").alias("listed")).filter(F.col("listed").isNotNull())
    credits = director_credits(raw).filter(F.col("name") != UNKNOWN).distinct().join(listed, "show_id")
    debuts = credits.groupBy("name").agg(F.min("listed").alias("debut"))
    titles = credits.join(debuts, "name").groupBy("show_id").agg(F.bool_or(F.col("debut") < F.col("listed")).alias("returning"))
    values = (
        bridge_genre(raw).select("show_id", F.lit("genre").alias("kind"), F.col("genre").alias("value"))
        .union(bridge_country(raw).select("show_id", F.lit("country"), "country"))
        .distinct()
        .union(titles.select("show_id", F.lit("all"), F.lit("all")))
    )
    counts = values.join(titles, "show_id").groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if("returning").alias("returning_titles")
    )
    return counts.withColumn("pct_returning", F.col("returning_titles") * 100.0 / F.col("titles"))


def director_new_vs_returning(wide: DataFrame, lo=None, hi=None) -> DataFrame:
    """Each year's director credits split into debuting and returning directors.

    Co-directors are split into one credit each.  Credits are counted per
    (name, year) before the debut is found, so a name on thousands of titles
    is one row per year in the window.
    """
    r = ranged(wide, lo, hi).filter(F.col("director").isNotNull())
    credits = r.select("year_added", F.explode(split_exact("director")).alias("name"), *(["w"] if "w" in r.columns else []))
    per_year = credits.groupBy("name", "year_added").agg(rows_of(credits).alias("c"))
    debut = per_year.groupBy("name").agg(F.min("year_added").alias("debut"))
    status = per_year.join(debut, "name").withColumn(
        "talent_status",
        F.when(F.col("year_added") == F.col("debut"), F.lit("New Director")).otherwise(
            F.lit("Returning Director")
        ),
    )
    counts = status.groupBy("year_added", "talent_status").agg(
        F.sum("c").cast("bigint").alias("additions_count")
    )
    return share(counts, "additions_count", by=["year_added"])
