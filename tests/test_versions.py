"""One version for each title, and what a reload would change."""

import pytest

from marquee.operators import versions
from marquee.plans import jobs, refresh
from marquee.schema import LANDING_SCHEMA, RAW_COLUMNS
from marquee.sources.tables import read_input, read_table
from tests.helpers import collect, normalised, raw_rows

# Made-up rows: a repeated title, two versions of another, and rows without a key or a title.
ROWS = [
    dict(show_id="a", title="Harbor", type="Movie"),
    dict(show_id="a", title="Harbor", type="Movie"),
    dict(show_id="b", title="Tides"),
    dict(show_id="b", title="Tides", rating="PG", listed_in=""),
    dict(show_id="b", title=" "),
    dict(show_id=None, title="Lost"),
    dict(show_id=" a", title="Padded", release_year=2000),
]


def test_keeps_the_fullest_version(spark, work_root):
    kept = refresh.build_tested_star(raw_rows(spark, ROWS), work_root)
    assert {(r.show_id, r.title, r.rating, r.versions) for r in kept.collect()} == {
        ("a", "Harbor", None, 1), ("b", "Tides", "PG", 2), (" a", "Padded", None, 1)
    }
    aside = read_table(spark, work_root, "set_aside").select("show_id", "title", "reason").collect()
    assert sorted(map(tuple, aside), key=str) == sorted(
        [("b", "Tides", "other_version"), ("b", " ", "blank_title"), (None, "Lost", "null_show_id")], key=str
    )
    assert read_table(spark, work_root, "data_tests").filter("not passed").count() == 0


def test_order_of_rows_makes_no_difference(spark, data_dir):
    raw = read_input(spark, f"{data_dir}/odd", "raw_titles")
    assert collect(versions.keep_one_version(raw)) == collect(versions.keep_one_version(raw.orderBy("description", "title").repartition(5)))


def test_every_row_is_kept_set_aside_or_a_copy(spark, data_dir, work_root):
    raw = read_input(spark, f"{data_dir}/odd", "raw_titles")
    kept = refresh.build_tested_star(raw, work_root).drop("versions")
    aside = read_table(spark, work_root, "set_aside").drop("reason")
    assert collect(kept.union(aside).distinct()) == collect(raw.select(RAW_COLUMNS).distinct())
    assert aside.join(kept, "show_id", "left_semi").intersect(kept).count() == 0


def test_compares_loads(spark):
    old = [
        dict(show_id="same", title="A", rating=""), dict(show_id="same", title="A"), dict(show_id="gone", title="B"),
        dict(show_id="new value", title="C", rating="PG"), dict(show_id="swapped", title="D", rating="PG"),
        dict(show_id="swapped", title="E", rating="R"), dict(show_id=None, title="F"), dict(show_id="", title="G"),
    ]
    new = [
        dict(show_id="same", title="A"), dict(show_id="come", title="B"), dict(show_id="come", title="B2"),
        dict(show_id="new value", title="C", rating="R", release_year=1999), dict(show_id="swapped", title="D", rating="R"),
        dict(show_id="swapped", title="E", rating="PG"),
    ]
    assert collect(versions.compare_loads(raw_rows(spark, old), raw_rows(spark, new))) == normalised([
        ("same", "unchanged", 1, 1, []),
        ("gone", "removed", 1, 0, []),
        ("come", "added", 0, 2, []),
        ("new value", "changed", 1, 1, ["rating", "release_year"]),
        ("swapped", "changed", 2, 2, []),
    ])


def test_reload_of_the_same_files_changes_nothing(spark, data_dir):
    landing = read_input(spark, f"{data_dir}/odd", "landing_files")
    loaded = jobs.run_load_landing_csv(spark, f"{data_dir}/odd")
    assert refresh.reload_changes(loaded, landing).filter("status != 'unchanged'").count() == 0


def test_dashboard_view_outlives_session_and_failed_load(spark, data_dir, work_root):
    landing = read_input(spark, f"{data_dir}/sf0.001", "landing_files")
    rows = collect(refresh.refresh_dashboard_view(landing, work_root, "dashboard_test"))
    assert rows and collect(spark.newSession().table("dashboard_test")) == rows
    with pytest.raises(refresh.LoadFailure):
        refresh.refresh_dashboard_view(spark.createDataFrame([], LANDING_SCHEMA), work_root, "dashboard_test")
    assert collect(spark.newSession().table("dashboard_test")) == rows
