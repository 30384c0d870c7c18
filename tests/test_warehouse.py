"""The warehouse under lasting names, and the catalogue by latest delivery."""

import datetime

import pytest

from marquee.plans import refresh, warehouse
from marquee.schema import LANDING_SCHEMA
from marquee.sources.tables import read_table
from tests.test_landing import GOOD_ROWS, HEADER, _files, _good_file, _record

NAMES = ["countries", "credits", "fact", "genres", "ratings", "raw", "stg", "titles", "wide"]


def _counts(spark, root):
    return {r.table_name: r.row_count for r in warehouse.describe_warehouse(spark, root).collect()}


def test_later_sessions_find_the_last_good_run(spark, work_root):
    bad_date = _record([*GOOD_ROWS[0][:6], "someday", *GOOD_ROWS[0][7:]]).encode()
    warehouse.build_warehouse(_files(spark, [("a.csv", _good_file() + bad_date)]), work_root)
    first = _counts(spark, work_root)
    assert sorted(first) == NAMES
    assert (first["raw"], first["stg"], first["fact"]) == (5, 4, 5)

    with pytest.raises(refresh.LoadFailure):
        warehouse.build_warehouse(_files(spark, [("a.csv", b"")]), work_root)
    assert _counts(spark, work_root) == first

    for _ in range(2):
        warehouse.build_warehouse(_files(spark, [("a.csv", _good_file())]), work_root)
        assert _counts(spark, work_root)["raw"] == 4


def test_a_run_that_stops_changes_no_name(spark, work_root, monkeypatch):
    warehouse.build_warehouse(_files(spark, [("a.csv", _good_file())]), work_root)
    before = _counts(spark, work_root)
    monkeypatch.setattr(warehouse, "write_star", lambda raw, root: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse.build_warehouse(_files(spark, [("a.csv", _good_file() + _record(GOOD_ROWS[0]).encode())]), work_root)
    assert _counts(spark, work_root) == before


def test_the_latest_delivery_wins_whole(spark, work_root):
    day = lambda d: datetime.datetime(2025, 1, d)
    lines = lambda *titles: (HEADER + "\n" + "".join(_record([key, "Movie", title, *[""] * 9]) for key, title in titles)).encode()
    files = [
        ("b.csv", day(2), lines(("s1", "newer"), ("s2", "first"), ("s2", "last"))),
        ("a.csv", day(2), lines(("s1", "same day, smaller path"), ("", "no key"))),
        ("z.csv", day(1), _good_file()),
        ("c.csv", day(3), b"show_id,title\ns1,rejected\n"),
    ]
    landing = spark.createDataFrame([(p, when, len(data), bytearray(data)) for p, when, data in files], LANDING_SCHEMA)
    got = {r.show_id: r for r in refresh.write_latest_titles(landing, work_root).collect()}
    assert {k: (r.title, r.source_path, r.deliveries) for k, r in got.items()} == {
        "s1": ("newer", "b.csv", 3), "s2": ("last", "b.csv", 2), "s3": ("  padded  ", "z.csv", 1)
    }
    assert got["s1"].release_year is None and got["s3"].release_year == 2019
    assert [tuple(r) for r in read_table(spark, work_root, "rejected_files").collect()] == [("c.csv", "bad_header")]
