"""Streaming jobs: results equal the batch answer, and a restart neither loses nor repeats."""

import datetime
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from marquee.schema import LANDING_SCHEMA, RAW_COLUMNS, UPDATES_SCHEMA
from marquee.operators import changes
from marquee.operators.star import build_star
from marquee.plans import jobs
from marquee.streaming import facets, feed
from marquee.streaming import landing as landing_stream
from tests.helpers import normalised, raw_rows
from tests.test_changes import FEED
from tests.test_landing import GOOD_ROWS, HEADER, _record


def _drop(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{uuid.uuid4().hex}")


def test_snapshot_stream_with_restart(spark, work_root):
    src, root, ck = f"{work_root}/feed", f"{work_root}/snap", f"{work_root}/ck"
    _drop(spark, src, FEED[:4], UPDATES_SCHEMA)
    feed.run_until_done(feed.start_snapshot_stream(feed.read_change_stream(spark, src), root, ck))
    _drop(spark, src, FEED[4:8], UPDATES_SCHEMA)
    _drop(spark, src, FEED[8:] + FEED[:2], UPDATES_SCHEMA)
    feed.run_until_done(feed.start_snapshot_stream(feed.read_change_stream(spark, src, max_files_per_trigger=1), root, ck))
    got = normalised(feed.read_snapshot(spark, root).collect())
    expected = normalised(changes.snapshot_from_changes(spark.createDataFrame(FEED, UPDATES_SCHEMA)).collect())
    assert got == expected


def test_hourly_counts_stream(spark, work_root):
    src, root, ck = f"{work_root}/feed", f"{work_root}/hourly", f"{work_root}/ck"
    _drop(spark, src, FEED[:5], UPDATES_SCHEMA)
    feed.run_until_done(feed.start_hourly_counts_stream(feed.read_change_stream(spark, src), root, ck))
    _drop(spark, src, FEED[3:], UPDATES_SCHEMA)
    feed.run_until_done(feed.start_hourly_counts_stream(feed.read_change_stream(spark, src), root, ck))
    got = normalised(feed.read_hourly_counts(spark, root).collect())
    expected = normalised(changes.hourly_change_counts(spark.createDataFrame(FEED, UPDATES_SCHEMA)).collect())
    assert got == expected
    # A new checkpoint replays the whole feed, as after a lost one.
    feed.run_until_done(feed.start_hourly_counts_stream(feed.read_change_stream(spark, src), root, f"{ck}-new"))
    assert normalised(feed.read_hourly_counts(spark, root).collect()) == expected


def test_facet_counts_with_restart(spark, work_root, monkeypatch):
    raw = raw_rows(spark, [dict(show_id=f"s{k % 5}", type="Movie", country="India", listed_in=f"Dramas, {k}") for k in range(8)])
    src, root, ck = f"{work_root}/feed", f"{work_root}/facets", f"{work_root}/ck"
    run = lambda: feed.run_until_done(facets.start_facet_counts_stream(raw, feed.read_change_stream(spark, src, max_files_per_trigger=1), root, ck))
    _drop(spark, src, FEED[4:], UPDATES_SCHEMA)
    run()
    _drop(spark, src, FEED[:6], UPDATES_SCHEMA)
    with monkeypatch.context() as stopped:
        stopped.setattr(facets, "facet_values", lambda star: 1 / 0)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    merged = changes.merge_updates_into_raw(raw, spark.createDataFrame(FEED, UPDATES_SCHEMA)).drop("last_change_id")
    expected = facets.facet_values(build_star(merged).tables()).groupBy("facet", "value").count()
    assert normalised(facets.read_facet_counts(spark, root).collect()) == normalised(expected.collect())


def test_landing_ingest_exactly_once(spark, work_root):
    src, root, ck = f"{work_root}/landing", f"{work_root}/ingest", f"{work_root}/ck"
    when = datetime.datetime(2025, 1, 1)
    good = (HEADER + "\n" + "".join(_record(r) for r in GOOD_ROWS)).encode()
    bad = (HEADER + "\n" + _record(GOOD_ROWS[0][:7] + ["abc"] + GOOD_ROWS[0][8:])).encode()

    def file_row(path, data, minutes=0):
        return (path, when + datetime.timedelta(minutes=minutes), len(data), bytearray(data))

    _drop(spark, src, [file_row("landing/a.csv", good)], LANDING_SCHEMA)
    stream = landing_stream.read_landing_table_stream(spark, src, "*.parquet")
    feed.run_until_done(landing_stream.start_landing_ingest(stream, root, ck))
    _drop(spark, src, [file_row("landing/a.csv", good, 5), file_row("landing/b.csv", good, 6),
                       file_row("landing/bad.csv", bad, 7)], LANDING_SCHEMA)
    stream = landing_stream.read_landing_table_stream(spark, src, "*.parquet")
    feed.run_until_done(landing_stream.start_landing_ingest(stream, root, ck))
    rows = landing_stream.read_ingested(spark, root)
    assert rows.columns == RAW_COLUMNS + ["source_path"]
    per_file = {r.source_path: r["count"] for r in rows.groupBy("source_path").count().collect()}
    assert per_file == {"landing/a.csv": len(GOOD_ROWS), "landing/b.csv": len(GOOD_ROWS)}
    log = {r.path: (r.status, r.reason) for r in landing_stream.read_ingest_log(spark, root).collect()}
    assert log["landing/bad.csv"] == ("rejected", "bad_release_year")


def _split(spark, base, name, rows, schema):
    """A table that lies in a folder of several files."""
    frame = spark.createDataFrame(rows, schema)
    frame.repartition(3).write.parquet(f"{base}/{name}.parquet")
    return frame


def test_hourly_counts_of_a_feed_in_several_files(spark, work_root):
    changed = _split(spark, work_root, "title_updates", FEED, UPDATES_SCHEMA)
    expected = changes.hourly_change_counts(changed).collect()
    assert normalised(jobs.run_hourly_change_counts(spark, work_root).collect()) == normalised(expected)


def test_snapshot_of_a_feed_in_several_files(spark, work_root):
    changed = _split(spark, work_root, "title_updates", FEED, UPDATES_SCHEMA)
    expected = changes.snapshot_from_changes(changed).collect()
    assert normalised(jobs.run_snapshot_from_updates(spark, work_root).collect()) == normalised(expected)


def test_ingest_of_a_landing_table_in_several_files(spark, work_root):
    good = (HEADER + "\n" + "".join(_record(r) for r in GOOD_ROWS)).encode()
    files = [(f"landing/{k}.csv", datetime.datetime(2025, 1, 1 + k), len(good), bytearray(good)) for k in range(4)]
    _split(spark, work_root, "landing_files", files, LANDING_SCHEMA)
    loaded = jobs.run_ingest_landing_stream(spark, work_root).groupBy("source_path").count().collect()
    assert normalised(loaded) == [(f"landing/{k}.csv", len(GOOD_ROWS)) for k in range(4)]


def test_facet_counts_of_a_feed_in_several_files(spark, work_root):
    raw = raw_rows(spark, [dict(show_id=f"s{k}", type="TV Show", country="India") for k in range(12)])
    raw.write.parquet(f"{work_root}/raw_titles.parquet")
    changed = _split(spark, work_root, "title_updates", FEED, UPDATES_SCHEMA)
    merged = changes.merge_updates_into_raw(raw, changed).drop("last_change_id")
    expected = facets.facet_values(build_star(merged).tables()).groupBy("facet", "value").count().collect()
    assert normalised(jobs.run_live_facet_counts(spark, work_root).collect()) == normalised(expected)
