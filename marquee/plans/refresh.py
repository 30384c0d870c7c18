"""End-to-end jobs: landing CSV to raw, the star schema with its data tests,
the whole catalogue refresh with a step log, and the portfolio report.

Every table is written as a new version and published only once complete
(see ``marquee.sources.tables``), so a run stopped at any point leaves the
previous tables readable, and a rerun replaces rather than appends.
"""

from __future__ import annotations

import logging
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import clean, quality, versions
from marquee.operators.star import build_star
from marquee.plans import directors, franchises, freshness, geography, genres, makeup
from marquee.plans.catalog import Catalog
from marquee.schema import STAR_TABLES
from marquee.sources import landing as landing_src
from marquee.sources.tables import ensure_checkpoint_dir, read_table, table_exists, table_path, write_table, write_tables

LOG = logging.getLogger(__name__)

STEPS = ["load", "models", "tests"]

STEP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("message", T.StringType()),
    ]
)


class LoadFailure(RuntimeError):
    """The landing load produced no rows."""


def load_raw(landing: DataFrame | str, root: str, fail_when_empty: bool = True) -> tuple[int, DataFrame]:
    """Load every accepted landing file into ``root/raw``; returns (rows, rejected files).

    ``landing`` is a landing table (one row per file with its bytes) or the
    path of a landing folder, which is read with Spark's multi-line CSV reader.
    Headers are checked before any column is bound by position, and the
    rejected files are written to ``root/rejected_files`` with their reason.
    A load without any row fails and leaves the previous raw table in place.
    """
    if isinstance(landing, str):
        spark = SparkSession.active()
        rows, rejected = landing_src.load_landing_folder(spark, landing)
    else:
        spark = landing.sparkSession
        rows, rejected = landing_src.load_landing_csv(landing)
    write_table(rejected, root, "rejected_files")
    if fail_when_empty and rows.isEmpty():
        raise LoadFailure("no row was loaded from the landing files")
    write_table(rows, root, "raw")
    return read_table(spark, root, "raw").count(), read_table(spark, root, "rejected_files")


def write_latest_titles(landing: DataFrame, root: str) -> DataFrame:
    """Write ``root/latest_titles``, the current catalogue by dated deliveries, and return it.

    Rejected files go to ``root/rejected_files`` with their reason.
    """
    spark = landing.sparkSession
    ensure_checkpoint_dir(spark)
    classified = landing_src.classify_files(landing).checkpoint()
    write_table(classified.filter(F.col("reason").isNotNull()).select("path", "reason"), root, "rejected_files")
    write_table(landing_src.latest_titles(classified), root, "latest_titles")
    return read_table(spark, root, "latest_titles")


def write_staging(raw: DataFrame, root: str, quarantine: bool = False) -> DataFrame:
    """Write the cleaned staging table ``root/staging`` and return it.

    A listing date that cannot be read stops the job, and the previous table
    stays; with ``quarantine``, such rows go to ``root/staging_quarantine`` as
    they are, and the others are staged.  Fails when no row is left.  NULLs,
    filled-in defaults and a preview are logged as warnings.
    """
    spark = raw.sparkSession
    if quarantine:
        write_table(raw.filter(clean.has_bad_date()), root, "staging_quarantine")
        raw = raw.filter(~clean.has_bad_date())
    if raw.isEmpty():
        raise LoadFailure("no row is left for the staging table")
    write_table(clean.clean_staging(raw, strict=True), root, "staging")
    staging = read_table(spark, root, "staging")
    LOG.warning("NULLs in staging: %s", quality.null_profile(staging).first().asDict())
    LOG.warning("defaults in staging: %s", quality.fill_profile(staging).first().asDict())
    for row in clean.preview_staging(staging).collect():
        LOG.info("staged: %s", row.asDict())
    return staging


def write_star(raw: DataFrame, root: str) -> dict[str, int]:
    """Write the six star models under ``root``; returns their row counts."""
    spark = raw.sparkSession
    write_tables(build_star(raw).tables(), root)
    return {name: read_table(spark, root, name).count() for name in STAR_TABLES}


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in STAR_TABLES}


WIDE_VIEW_QUERY = """
SELECT show_id, fact.type AS show_type, title, director, release_year, date_added, rating, duration, countries, genres, cast_members
FROM parquet.`{fact}` AS fact
LEFT JOIN (SELECT show_id, title, director FROM parquet.`{titles}`) USING (show_id)
LEFT JOIN (SELECT show_id, rating FROM parquet.`{ratings}`) USING (show_id)
LEFT JOIN (SELECT show_id, array_join(array_sort(collect_set(country)), ', ') AS countries FROM parquet.`{countries}` GROUP BY show_id) USING (show_id)
LEFT JOIN (SELECT show_id, array_join(array_sort(collect_set(genre)), ', ') AS genres FROM parquet.`{genres}` GROUP BY show_id) USING (show_id)
LEFT JOIN (SELECT show_id, array_join(array_sort(collect_set(cast_name)), ', ') AS cast_members FROM parquet.`{credits}` GROUP BY show_id) USING (show_id)
"""


def wide_view_query(spark: SparkSession, root: str) -> str:
    """The flattened catalogue as a query of the star tables that now lie under ``root``."""
    return WIDE_VIEW_QUERY.format(**{table: table_path(spark, root, table) for table in STAR_TABLES})


def publish_wide_view(spark: SparkSession, root: str, name: str = "catalog_wide") -> DataFrame:
    """Create or replace the view ``name`` of the flattened catalogue over the star tables under ``root``.

    The view belongs to the session's catalog: with a shared metastore, every
    other session can query it by name.  It reads the tables as they are now;
    publish it again after a refresh.  Without a shared metastore it ends with
    the session; ``warehouse.build_warehouse`` keeps it beside the tables.
    """
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        LOG.warning("view %s ends with this session: its catalog is kept in memory", name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {wide_view_query(spark, root)}")
    return spark.table(name)


def run_star_tests(spark: SparkSession, root: str, fail_on_error: bool = True) -> DataFrame:
    """Run the nine data tests on the written star tables; write and return the results."""
    results = quality.star_data_tests(read_star(spark, root))
    write_table(results, root, "data_tests")
    written = read_table(spark, root, "data_tests")
    if fail_on_error:
        quality.gate(written, what="star data test")
    return written


def build_star_schema(raw: DataFrame, root: str, fail_on_error: bool = True) -> DataFrame:
    """Write the six models, then run every data test on them; fail when one fails."""
    write_star(raw, root)
    return run_star_tests(raw.sparkSession, root, fail_on_error=fail_on_error)


def build_tested_star(raw: DataFrame, root: str) -> DataFrame:
    """Write a star schema that passes every data test, and return the raw rows that it was built from.

    ``root/kept_titles`` has one row for each show_id, ``root/set_aside`` the
    rows left out, each with a reason.  Fails when a test fails.
    """
    spark = raw.sparkSession
    write_table(versions.keep_one_version(raw), root, "kept_titles")
    kept = read_table(spark, root, "kept_titles")
    write_table(versions.rows_set_aside(raw, kept), root, "set_aside")
    build_star_schema(kept, root)
    return kept


def refresh_dashboard_view(landing: DataFrame | str, root: str, name: str = "catalog_wide") -> DataFrame:
    """Load the landing files, rebuild the star tables and point the view ``name`` at them.

    The view changes only after everything is written, so a failed load leaves
    the previous one as it was.
    """
    load_raw(landing, root)
    spark = SparkSession.active()
    write_star(read_table(spark, root, "raw"), root)
    return publish_wide_view(spark, root, name)


def reload_changes(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """What a full reload from the landing files would change in the raw table, title by title; nothing is replaced."""
    loaded, _ = landing_src.load_landing_csv(landing)
    if loaded.isEmpty():
        raise LoadFailure("no row was loaded from the landing files")
    return versions.compare_loads(raw, loaded)


def _log(spark: SparkSession, root: str, entries: list[dict]) -> None:
    spark.createDataFrame(entries, STEP_LOG_SCHEMA).write.mode("append").parquet(f"{root.rstrip('/')}/step_log")


def catalog_refresh(landing: DataFrame | str, root: str, steps=STEPS, raise_on_failure: bool = False) -> DataFrame:
    """Landing CSV to raw, the six models, then the nine data tests, in order.

    Stops at the first failed step.  Each step is logged to ``root/step_log`` as it ends,
    with start, end, duration and status.  Returns one row per step that ran:
    step, status and rows (rows written; for tests, the number of failures).
    """
    spark = SparkSession.active() if isinstance(landing, str) else landing.sparkSession
    run_id = uuid.uuid4().hex
    entries, summary = [], []
    for step in [s for s in STEPS if s in steps]:
        started, t0 = datetime.now(timezone.utc), time.perf_counter()
        status, rows, message = "success", 0, None
        try:
            if step == "load":
                rows, _ = load_raw(landing, root)
            elif step == "models":
                rows = sum(write_star(read_table(spark, root, "raw"), root).values())
            else:
                results = run_star_tests(spark, root, fail_on_error=False)
                rows = results.filter(~F.col("passed")).count()
                if rows:
                    status, message = "failed", f"{rows} data test(s) failed"
        except Exception as exc:
            status, message = "failed", f"{type(exc).__name__}: {exc}"
        ended = datetime.now(timezone.utc)
        entry = dict(
            run_id=run_id, step=step, status=status, rows=int(rows), started_at=started,
            ended_at=ended, duration_s=time.perf_counter() - t0, message=message,
        )
        entries.append(entry)
        _log(spark, root, [entry])
        summary.append((step, status, int(rows)))
        if status == "failed":
            break
    if raise_on_failure and summary and summary[-1][1] == "failed":
        raise RuntimeError(f"catalog refresh failed at step {summary[-1][0]}: {entries[-1]['message']}")
    return spark.createDataFrame(summary, "step string, status string, rows bigint")


REFRESH_TABLES = ["raw"] + STAR_TABLES


def refreshed_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the tables a refresh writes, for the tables committed so far."""
    rows = [
        (name, read_table(spark, root, name).count())
        for name in REFRESH_TABLES
        if table_exists(spark, root, name)
    ]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def restart_catalog_refresh(landing: DataFrame | str, root: str, stopped_after: str = "models") -> DataFrame:
    """Run the refresh up to ``stopped_after``, run it again in full, and count the tables.

    Because every table is replaced by a complete new version, the second run
    reaches the same tables as one clean run whatever the first one left.
    """
    first = STEPS[: STEPS.index(stopped_after) + 1]
    catalog_refresh(landing, root, steps=first)
    catalog_refresh(landing, root)
    spark = SparkSession.active() if isinstance(landing, str) else landing.sparkSession
    return refreshed_table_counts(spark, root)


def portfolio_tables(cat: Catalog, sizes: DataFrame) -> dict[str, DataFrame]:
    """Every table behind the two catalogue reports but ``sizes``, the franchise sizes, with default parameters."""
    star = cat.star
    wide, wide_t = cat.weighted(), cat.weighted(with_titles=True)
    f = cat.fact_f()
    countries_k, genres_k = cat.kept(star.countries, f), cat.kept(star.genres, f)
    titles_k, ratings_k = cat.kept(star.titles, f), cat.kept(star.ratings, f)
    gaps = freshness.release_gaps(f)
    tv = franchises.tv_seasons(f)
    return {
        "additions_by_year_type": makeup.additions_by_year_type(wide),
        "releases_over_time": makeup.releases_over_time(wide),
        "top_countries_per_type": geography.top_countries_per_type(wide),
        "leading_countries": geography.leading_countries(wide),
        "added_vs_released": makeup.added_vs_released(wide),
        "director_new_vs_returning": directors.director_new_vs_returning(wide_t),
        "country_genre_share": geography.country_genre_share(wide),
        "sequel_distribution": franchises.sequel_distribution(sizes),
        "first_season_counts": franchises.first_season_counts(wide),
        "catalog_kpis": makeup.catalog_kpis(f, countries_k, genres_k, titles_k),
        "additions_pivot": makeup.additions_pivot(f),
        "cumulative_growth": makeup.cumulative_growth(f),
        "type_share": makeup.type_share(f),
        "top_countries": geography.top_countries(star.countries, f),
        "country_year_grid": geography.country_year_grid(star.countries, f),
        "top_directors": directors.top_directors(star.titles, f),
        "director_year_grid": directors.director_year_grid(star.titles, f),
        "top_genres": genres.top_genres(genres_k),
        "rating_distribution": genres.rating_distribution(ratings_k),
        "genre_rating_grid": genres.genre_rating_grid(genres_k, ratings_k),
        "genre_trend": genres.genre_trend(star.genres, f),
        "gap_bins_by_type": freshness.gap_bins_by_type(gaps),
        "gap_summary": freshness.gap_summary(gaps),
        "season_distribution": franchises.season_distribution(tv),
        "sequel_split": franchises.sequel_split(franchises.flag_sequels(star.titles), f),
        "season_summary": franchises.season_summary(tv),
    }


def portfolio_report(raw: DataFrame, root: str) -> DataFrame:
    """Write the star schema and the weighted wide view once, then every report table from them.

    Returns one row per report with the number of rows it holds.
    """
    spark = raw.sparkSession
    cat = Catalog(raw).persist_models(root)
    write_table(franchises.franchise_sizes(cat.weighted(with_titles=True)), root, "franchise_sizes")
    tables = portfolio_tables(cat, read_table(spark, root, "franchise_sizes"))
    write_tables(tables, root)
    counts = [(name, read_table(spark, root, name).count()) for name in ["franchise_sizes", *tables]]
    return spark.createDataFrame(counts, "report string, row_count bigint")
