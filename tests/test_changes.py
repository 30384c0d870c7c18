"""Change-feed merges, history and lateness against brute-force Python versions."""

import datetime

import pytest

from marquee.operators import changes
from marquee.schema import RAW_COLUMNS, UPDATES_SCHEMA, VALUE_COLUMNS
from tests.helpers import normalised, raw_rows

T0 = datetime.datetime(2025, 7, 1)


def _change(cid, sid, op, minutes, late_minutes=1, title=None):
    values = {c: None for c in VALUE_COLUMNS}
    if op == "upsert":
        values.update(type="Movie", title=title or f"T{cid}", release_year=2020)
    changed = T0 + datetime.timedelta(minutes=minutes)
    return (cid, sid, op, changed, changed + datetime.timedelta(minutes=late_minutes), *[values[c] for c in VALUE_COLUMNS])


# A made-up feed: repeats, late arrivals, equal change times, delete then re-upsert.
FEED = [
    _change(1, "s1", "upsert", 0),
    _change(2, "s1", "upsert", 10),
    _change(2, "s1", "upsert", 10),
    _change(3, "s1", "delete", 5, late_minutes=60 * 24 * 40),
    _change(4, "s2", "upsert", 1),
    _change(5, "s2", "delete", 2),
    _change(6, "s3", "upsert", 3),
    _change(7, "s3", "upsert", 3),
    _change(8, "s4", "delete", 0),
    _change(9, "s4", "upsert", 9),
    _change(10, "s9", "upsert", 4, late_minutes=120),
]


def _feed(spark, rows=FEED):
    return spark.createDataFrame(rows, UPDATES_SCHEMA)


def _winners(rows):
    best = {}
    for r in dict((r[0], r) for r in rows).values():
        key = (r[3], r[0])
        if r[1] not in best or key > (best[r[1]][3], best[r[1]][0]):
            best[r[1]] = r
    return best


def test_snapshot_brute_force(spark):
    got = {r.show_id: (r.last_change_id, r.title) for r in changes.snapshot_from_changes(_feed(spark)).collect()}
    expected = {sid: (r[0], r[6]) for sid, r in _winners(FEED).items() if r[2] == "upsert"}
    assert got == expected
    assert got == {"s1": (2, "T2"), "s3": (7, "T7"), "s4": (9, "T9"), "s9": (10, "T10")}


def test_merge_into_raw(spark):
    raw = raw_rows(spark, [
        dict(show_id="s1", type="Movie", title="old"),
        dict(show_id="s2", type="Movie", title="gone"),
        dict(show_id="s5", type="Movie", title="kept"),
        dict(show_id="s5", type="Movie", title="kept"),
        dict(show_id="s5", type="Movie", title="kept v2"),
        dict(show_id=None, type="Movie", title="no key"),
        dict(show_id="s3 ", type="Movie", title="padded key"),
    ])
    merged = changes.merge_updates_into_raw(raw, _feed(spark))
    got = sorted((r.show_id, r.title, r.last_change_id) for r in merged.collect())
    assert got == [("s1", "T2", 2), ("s3", "T7", 7), ("s3 ", "padded key", None), ("s4", "T9", 9),
                   ("s5", "kept", None), ("s5", "kept v2", None), ("s9", "T10", 10)]
    again = changes.merge_updates_into_raw(merged.select(*RAW_COLUMNS), _feed(spark))
    assert normalised(again.collect()) == normalised(merged.collect())


def test_history_intervals(spark):
    hist = {r.change_id: r for r in changes.title_history(_feed(spark)).collect()}
    assert set(hist) == {1, 2, 4, 6, 7, 9, 10}
    assert hist[1].valid_to == T0 + datetime.timedelta(minutes=5)
    assert hist[2].is_current and hist[2].valid_to is None
    assert hist[4].valid_to == T0 + datetime.timedelta(minutes=2) and not hist[4].is_current
    assert hist[6].valid_to == hist[6].valid_from and hist[7].is_current
    assert hist[9].is_current


def test_history_crosses_time_buckets(spark):
    rows = [_change(i, "hot", "upsert", i * 37) for i in range(1, 60)]
    hist = sorted(changes.title_history(_feed(spark, rows)).collect(), key=lambda r: r.change_id)
    for a, b in zip(hist, hist[1:]):
        assert a.valid_to == b.valid_from
    assert hist[-1].is_current


def test_lateness(spark):
    by_day = {r.day: r for r in changes.update_lateness(_feed(spark)).collect()}
    assert sum(r.changes for r in by_day.values()) == 10
    assert sum(r.late_changes for r in by_day.values()) == 2
    assert max(r.max_lateness_seconds for r in by_day.values()) == pytest.approx(40 * 24 * 3600.0)
