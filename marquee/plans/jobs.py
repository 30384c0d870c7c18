"""Entry points of the jobs that write tables: landing loads, refreshes,
change-feed merges and the streaming jobs.

Each takes a session and the folder holding the input tables, writes its
tables under a fresh folder in the cluster's shared checkpoint location
(``spark.checkpoint.dir``), and returns its report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import changes, clean, duplicates, people, quality, rating_model, related
from marquee.operators.star import bridge_cast, build_star
from marquee.plans import refresh, star_updates, warehouse
from marquee.sources import landing as landing_src
from marquee.sources.tables import input_path, read_input, read_table, shared_work_root, write_table
from marquee.streaming import facets, feed
from marquee.streaming import landing as landing_stream


def _landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "landing_files")


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "raw_titles")


def _updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed; its times are UTC wall-clock values, so the session works in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_input(spark, base_dir, "title_updates")


# Landing files.

def run_audit_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-file audit report (``gate_landing_files`` stops a run on a bad file; the report does not)."""
    return landing_src.audit_landing_files(_landing(spark, base_dir))


def run_check_landing_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing file and expected column, whether the header names it."""
    return landing_src.check_landing_headers(_landing(spark, base_dir))


def run_load_landing_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every accepted landing file into the raw table and return it."""
    root = shared_work_root(spark, "load")
    refresh.load_raw(_landing(spark, base_dir), root)
    return read_table(spark, root, "raw")


def run_latest_landed_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current catalogue by dated deliveries: each title as its latest file has it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return refresh.write_latest_titles(_landing(spark, base_dir), shared_work_root(spark, "latest"))


def run_catalog_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole refresh (load, models, tests) and return one row per step."""
    return refresh.catalog_refresh(_landing(spark, base_dir), shared_work_root(spark, "refresh"))


def run_restart_catalog_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop a refresh after the models, rerun it, and return the table counts."""
    return refresh.restart_catalog_refresh(_landing(spark, base_dir), shared_work_root(spark, "restart"))


def run_build_named_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the warehouse from the landing files and list its tables and view as a later session finds them."""
    root = shared_work_root(spark, "warehouse")
    warehouse.build_warehouse(_landing(spark, base_dir), root)
    return warehouse.describe_warehouse(spark, root)


def run_refresh_dashboard_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the dashboards' view up to date from the landing files and return its rows."""
    view = refresh.refresh_dashboard_view(_landing(spark, base_dir), shared_work_root(spark, "dashboard"))
    return view.withColumnRenamed("show_type", "type").select(
        "show_id", "type", "title", "director", "release_year", "date_added", "rating", "duration", "countries", "genres", "cast_members"
    )


def run_reload_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a full reload from the landing files would change, title by title."""
    return refresh.reload_changes(_raw(spark, base_dir), _landing(spark, base_dir))


# Star build and checks on the raw table.

def run_build_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine data test results; the build's gate is reported, not raised, here."""
    return refresh.build_star_schema(_raw(spark, base_dir), shared_work_root(spark, "star"), fail_on_error=False)


def run_build_tested_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build a star schema that passes its tests, from one version of each title; returns those versions."""
    return refresh.build_tested_star(_raw(spark, base_dir), shared_work_root(spark, "tested-star"))


def run_portfolio_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every report table from one star build and return their row counts."""
    return refresh.portfolio_report(_raw(spark, base_dir), shared_work_root(spark, "portfolio"))


def run_quarantine_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split raw rows by the row rules and return the quarantined rows with reasons."""
    root = shared_work_root(spark, "quarantine")
    passing, failing = clean.quarantine_raw_rows(_raw(spark, base_dir))
    write_table(passing, root, "clean")
    write_table(failing, root, "quarantine")
    return read_table(spark, root, "quarantine")


# Change feed.

def run_merge_updates_into_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the change feed into the raw table and return the merged table."""
    root = shared_work_root(spark, "merge")
    write_table(changes.merge_updates_into_raw(_raw(spark, base_dir), _updates(spark, base_dir)), root, "raw")
    return read_table(spark, root, "raw")


def run_refresh_star_from_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring a star schema up to date with the change feed, test it and return its row counts."""
    root = shared_work_root(spark, "star-updates")
    star_updates.update_star(_raw(spark, base_dir), _updates(spark, base_dir), root)
    tables = star_updates.read_updated_star(spark, root)
    write_table(quality.star_data_tests(tables), root, "data_tests")
    return spark.createDataFrame([(name, rows.count()) for name, rows in tables.items()], "table_name string, row_count bigint")


def run_title_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return every version of each title with its validity interval."""
    root = shared_work_root(spark, "history")
    write_table(changes.title_history(_updates(spark, base_dir)), root, "title_history")
    return read_table(spark, root, "title_history")


def run_title_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the log of every edited value: which column of which title changed, from what to what."""
    root = shared_work_root(spark, "field-changes")
    write_table(changes.field_changes(_raw(spark, base_dir), _updates(spark, base_dir)), root, "field_changes")
    return read_table(spark, root, "field_changes")


def run_update_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late changes reach the feed, per day of arrival."""
    return changes.update_lateness(_updates(spark, base_dir))


def run_monthly_catalog_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles at the start and end of each month, and how many came, went or were edited."""
    return changes.monthly_balance(_raw(spark, base_dir), _updates(spark, base_dir))


# Streaming.

def run_snapshot_from_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the snapshot stream over the change feed and return the current catalogue."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = shared_work_root(spark, "snapshot")
    stream = feed.read_change_stream(spark, input_path(base_dir, "title_updates"))
    feed.run_until_done(feed.start_snapshot_stream(stream, root, f"{root}/_checkpoint"))
    return feed.read_snapshot(spark, root)


def run_hourly_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the hourly counting stream over the change feed and return its counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = shared_work_root(spark, "hourly")
    stream = feed.read_change_stream(spark, input_path(base_dir, "title_updates"))
    feed.run_until_done(feed.start_hourly_counts_stream(stream, root, f"{root}/_checkpoint"))
    return feed.read_hourly_counts(spark, root)


def run_live_facet_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep title counts per facet current while the change feed is read, and return them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = shared_work_root(spark, "facets")
    stream = feed.read_change_stream(spark, input_path(base_dir, "title_updates"))
    feed.run_until_done(facets.start_facet_counts_stream(_raw(spark, base_dir), stream, root, f"{root}/_checkpoint"))
    return facets.read_facet_counts(spark, root)


def run_ingest_landing_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the landing ingest stream and return the appended raw rows."""
    root = shared_work_root(spark, "ingest")
    stream = landing_stream.read_landing_table_stream(spark, input_path(base_dir, "landing_files"), "*")
    feed.run_until_done(landing_stream.start_landing_ingest(stream, root, f"{root}/_checkpoint"))
    return landing_stream.read_ingested(spark, root)


# People, duplicates and the rating model.

def run_approx_distinct_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct cast members and directors per year added."""
    raw = _raw(spark, base_dir)
    star = build_star(raw)
    return people.approx_distinct_people(star.credits, people.director_credits(raw), star.fact)


def run_approx_top_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most credited cast names, found in bounded memory."""
    return people.top_cast(bridge_cast(_raw(spark, base_dir)))


def run_cast_collaboration_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities of cast members linked by shared titles."""
    return people.cast_components(bridge_cast(_raw(spark, base_dir)))


def run_related_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each title the ten others that share the most of its cast and directors."""
    return related.related_titles(_raw(spark, base_dir))


def run_duplicate_title_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different show ids sharing a normalised title, type and release year."""
    return duplicates.duplicate_title_candidates(_raw(spark, base_dir))


def run_rating_imputation_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the rating model on every labelled title and fill blank ratings."""
    return rating_model.rating_imputation(_raw(spark, base_dir))
