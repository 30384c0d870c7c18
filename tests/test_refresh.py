"""Refresh jobs: idempotent reruns, restarts, gates and the step log."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import quality
from marquee.operators.star import build_star, wide_view
from marquee.plans import refresh
from marquee.schema import RAW_COLUMNS
from marquee.sources.tables import read_input, read_table
from tests.helpers import collect, raw_rows


def test_refresh_steps_and_rerun(spark, data_dir, work_root):
    landing = read_input(spark, f"{data_dir}/sf0.001", "landing_files")
    first = {r.step: (r.status, r.rows) for r in refresh.catalog_refresh(landing, work_root).collect()}
    assert first["load"][0] == "success" and first["load"][1] > 0
    assert first["models"][0] == "success"
    raw_once = collect(read_table(spark, work_root, "raw"))
    second = {r.step: (r.status, r.rows) for r in refresh.catalog_refresh(landing, work_root).collect()}
    assert second == first
    assert collect(read_table(spark, work_root, "raw")) == raw_once
    log = spark.read.parquet(f"{work_root}/step_log")
    assert log.select("run_id").distinct().count() == 2
    assert log.filter(F.col("duration_s") < 0).count() == 0


def test_restart_reaches_clean_run(spark, data_dir, work_root):
    landing = read_input(spark, f"{data_dir}/sf0.001", "landing_files")
    restarted = {r.table_name: r.row_count for r in refresh.restart_catalog_refresh(landing, f"{work_root}/a", "load").collect()}
    refresh.catalog_refresh(landing, f"{work_root}/b")
    clean = {r.table_name: r.row_count for r in refresh.refreshed_table_counts(spark, f"{work_root}/b").collect()}
    assert restarted == clean
    assert set(clean) == {"raw", "fact", "titles", "ratings", "countries", "genres", "credits"}


def test_star_build_gate_raises_after_running_every_test(spark, work_root):
    raw = raw_rows(spark, [dict(show_id="x", title="A"), dict(show_id="x", title=" ")])
    with pytest.raises(quality.DataTestFailure) as err:
        refresh.build_star_schema(raw, work_root)
    failed = {(r.test_name, r.column_name) for r in err.value.rows}
    assert failed == {("unique", "show_id"), ("equal_row_count", None)}
    assert read_table(spark, work_root, "data_tests").count() == 9


def test_star_build_passes_on_clean_rows(spark, work_root):
    raw = raw_rows(spark, [dict(show_id="x", title="A", listed_in="Dramas"), dict(show_id="y", title="B")])
    results = refresh.build_star_schema(raw, work_root)
    assert results.filter(~F.col("passed")).count() == 0


def test_not_empty_gate(spark):
    empty = raw_rows(spark, [])
    with pytest.raises(quality.DataTestFailure):
        quality.gate(quality.check_not_empty(empty))
    assert quality.check_not_empty(raw_rows(spark, [dict(show_id="x")])).first().passed


def test_load_fails_when_nothing_loads(spark, work_root):
    from marquee.schema import LANDING_SCHEMA

    landing = spark.createDataFrame([], LANDING_SCHEMA)
    with pytest.raises(refresh.LoadFailure):
        refresh.load_raw(landing, work_root)


def test_portfolio_report_counts(spark, data_dir, work_root):
    base = f"{data_dir}/sf0.001"
    report = {r.report: r.row_count for r in refresh.portfolio_report(read_input(spark, base, "raw_titles"), work_root).collect()}
    assert len(report) == 27
    assert report["catalog_kpis"] == 1 and report["gap_summary"] == 1
    assert report["top_genres"] <= 15
    assert read_table(spark, work_root, "top_countries").count() == report["top_countries"]


def test_refresh_from_a_landing_folder(spark, data_dir, work_root):
    import os

    import duckdb

    folder = f"{work_root}/landing"
    con = duckdb.connect()
    for path, content in con.execute(f"SELECT path, content FROM '{data_dir}/sf0.001/landing_files.parquet'").fetchall():
        os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
        with open(f"{folder}/{path}", "wb") as fh:
            fh.write(content)
    from_folder = {r.step: (r.status, r.rows) for r in refresh.catalog_refresh(folder, f"{work_root}/a").collect()}
    from_table = {r.step: (r.status, r.rows) for r in refresh.catalog_refresh(
        read_input(spark, f"{data_dir}/sf0.001", "landing_files"), f"{work_root}/b").collect()}
    assert from_folder == from_table
    assert collect(read_table(spark, f"{work_root}/a", "raw")) == collect(read_table(spark, f"{work_root}/b", "raw"))


def test_failed_load_keeps_the_previous_raw_table(spark, work_root):
    header = ",".join(RAW_COLUMNS)
    kind = "path string, modified_at timestamp, length long, content binary"
    good = f"{header}\ns1,Movie,T,,,,,2020,,,,\n".encode()
    refresh.load_raw(spark.createDataFrame([("a.csv", None, len(good), good)], kind), work_root)
    with pytest.raises(refresh.LoadFailure):
        refresh.load_raw(spark.createDataFrame([("b.csv", None, 0, b"")], kind), work_root)
    assert read_table(spark, work_root, "raw").count() == 1


def test_staging_sets_unreadable_dates_aside(spark, work_root):
    rows = raw_rows(spark, [
        dict(show_id="a", date_added="2025-01-28"), dict(show_id="b", date_added=" ", release_year=3_000_000_000),
        dict(show_id="c", date_added=None, release_year=2001), dict(show_id="d", date_added="Sep 5, 2020"),
    ])
    staged = {r.show_id: str(r.date_added) for r in refresh.write_staging(rows, work_root, quarantine=True).collect()}
    assert staged == {"b": "None", "c": "2001-01-01", "d": "2020-09-05"}
    assert [r.show_id for r in read_table(spark, work_root, "staging_quarantine").collect()] == ["a"]
    with pytest.raises(Exception, match="unparseable date_added"):
        refresh.write_staging(rows, work_root)
    assert read_table(spark, work_root, "staging").count() == 3


def test_published_view_is_in_the_catalog_and_can_be_replaced(spark, data_dir, work_root):
    for folder, rows in (("a", [dict(show_id="x", title="A")]), ("b", None)):
        raw = raw_rows(spark, rows) if rows else read_input(spark, f"{data_dir}/odd", "raw_titles")
        refresh.write_star(raw, f"{work_root}/{folder}")
        refresh.publish_wide_view(spark, f"{work_root}/{folder}", "wide_for_test")
        assert not next(t for t in spark.catalog.listTables() if t.name == "wide_for_test").isTemporary
        assert spark.newSession().table("wide_for_test").columns == wide_view(build_star(raw)).columns
        assert collect(spark.table("wide_for_test")) == collect(wide_view(build_star(raw)))
