"""A star schema updated batch by batch equals a full rebuild."""

import pytest

from marquee.operators.changes import merge_updates_into_raw
from marquee.operators.star import build_star
from marquee.plans import star_updates
from marquee.schema import UPDATES_SCHEMA
from tests.helpers import collect, raw_rows
from tests.test_changes import FEED

RAW = [dict(show_id=f"s{k}", title=f"Old {k}", type="Movie", country="India", listed_in="Dramas, ") for k in (1, 2, 2, 3, 5, 6, 7)]


def _tables(tables):
    return {name: collect(rows) for name, rows in tables.items()}


@pytest.fixture(scope="module")
def raw(spark):
    return raw_rows(spark, [*RAW, dict(title="No key")])


def test_batches_reach_a_full_rebuild(spark, raw, work_root, monkeypatch):
    feed = lambda rows: spark.createDataFrame(rows, UPDATES_SCHEMA)
    rebuilt = lambda rows: _tables(build_star(merge_updates_into_raw(raw, feed(rows)).drop("last_change_id")).tables())
    now = lambda: _tables(star_updates.read_updated_star(spark, work_root))

    assert star_updates.update_star(raw, feed(FEED[:2]), work_root) == list(range(star_updates.BUCKETS))
    assert now() == rebuilt(FEED[:2])

    with monkeypatch.context() as stopped:
        stopped.setattr(star_updates, "build_star", lambda merged: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            star_updates.update_star(raw, feed(FEED[2:6]), work_root)
    assert now() == rebuilt(FEED[:2])

    assert 0 < len(star_updates.update_star(raw, feed(FEED[2:6]), work_root)) <= 2
    assert now() == rebuilt(FEED[:6])
    star_updates.update_star(raw, feed(FEED[4:]), work_root)
    assert now() == rebuilt(FEED)
    star_updates.update_star(raw, feed(FEED[:5]), work_root)
    assert now() == rebuilt(FEED)
    assert star_updates.update_star(raw, feed([]), work_root) == []


def test_a_large_star_has_more_buckets(spark, raw, work_root):
    feed = spark.createDataFrame(FEED, UPDATES_SCHEMA)
    assert len(star_updates.update_star(raw, feed.limit(0), work_root, rows_per_bucket=0.25)) == 4 * raw.count()
    touched = star_updates.update_star(raw, feed, work_root, rows_per_bucket=1)
    assert len(touched) <= feed.select("show_id").distinct().count()
    rebuilt = build_star(merge_updates_into_raw(raw, feed).drop("last_change_id")).tables()
    assert _tables(star_updates.read_updated_star(spark, work_root)) == _tables(rebuilt)
