"""Freshness: the lag in years from original release to listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.bins import gap_band
from marquee.operators.grids import zero_fill
from marquee.schema import MOVIE, TV_SHOW


def release_gaps(fact_f: DataFrame) -> DataFrame:
    """Per filtered fact row, the non-negative gap from release to listing and its band."""
    gap = F.col("year_added") - F.col("release_year")
    return (
        fact_f.select("show_id", "type", "year_added", "release_year", gap.cast("bigint").alias("gap_years"))
        .filter(F.col("gap_years").isNotNull() & (F.col("gap_years") >= 0))
        .withColumn("gap_bin", gap_band("gap_years"))
    )


def gap_bins_by_type(gaps: DataFrame) -> DataFrame:
    """Histogram of lag bands, split by movie and TV show."""
    return (
        gaps.filter(F.col("gap_bin").isNotNull())
        .groupBy("gap_bin")
        .agg(
            F.count_if(F.col("type") == MOVIE).alias("movie"),
            F.count_if(F.col("type") == TV_SHOW).alias("tv_show"),
            F.count(F.lit(1)).alias("total"),
        )
    )


def avg_gap_by_year_type(gaps: DataFrame) -> DataFrame:
    """Mean lag per year added and type; missing cells stay absent."""
    return gaps.groupBy("year_added", "type").agg(F.avg("gap_years").alias("avg_gap"))


def gap_year_grid(gaps: DataFrame) -> DataFrame:
    """Lag band against year added, zero-filled over every band and year seen."""
    binned = gaps.filter(F.col("gap_bin").isNotNull())
    cells = binned.groupBy("gap_bin", "year_added").agg(F.count(F.lit(1)).alias("n"))
    return zero_fill(cells, cells, "gap_bin", "year_added", cells)


def gap_summary(gaps: DataFrame) -> DataFrame:
    """Exact median lag and the shares of fresh (< 1 year) and library (>= 5 years) titles."""
    g = F.col("gap_years")
    return gaps.agg(
        F.median(g.cast("double")).alias("median_gap"),
        (F.avg(F.when(g < 1, 1.0).otherwise(0.0)) * 100.0).alias("pct_fresh"),
        (F.avg(F.when(g >= 5, 1.0).otherwise(0.0)) * 100.0).alias("pct_library"),
    )


def approx_gap_quantiles(gaps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of the lag per type.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so it scales to any row count; its rank error is ``1/accuracy``
    of the group's rows and each result is an observed gap.
    """
    q = F.percentile_approx("gap_years", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        gaps.filter(F.col("type").isNotNull())
        .groupBy("type")
        .agg(q.alias("q"))
        .select(
            "type",
            F.col("q")[0].cast("double").alias("p25"),
            F.col("q")[1].cast("double").alias("p50"),
            F.col("q")[2].cast("double").alias("p75"),
            F.col("q")[3].cast("double").alias("p90"),
        )
    )
