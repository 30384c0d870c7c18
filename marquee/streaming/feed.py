"""Structured Streaming jobs over the catalogue change feed.

* ``start_snapshot_stream`` keeps a keyed snapshot table of the current
  catalogue.  Each micro-batch's winning changes are merged with the stored
  winners by (changed_at, change_id), deletes kept as tombstones, so late or
  repeated changes apply correctly and a replayed batch changes nothing.  The
  state is hash-bucketed by show_id, so a batch rewrites only the buckets it
  touches.
* ``start_hourly_counts_stream`` counts distinct changes and distinct titles
  per hour of change time and operation.  A late change must still count in its
  own hour, however late, so the keys of all changes are kept in a table by month,
  not in streaming state, and a batch recounts only the hours it touches.

Progress lives in the checkpoint folders, so a restarted query resumes
without losing or repeating a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.changes import UPSERT, count_keys
from marquee.schema import RAW_COLUMNS, UPDATES_SCHEMA, VALUE_COLUMNS
from marquee.sources.tables import new_version_name, read_table, table_exists, write_table


def read_change_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The change feed as a stream of Parquet files arriving in ``folder`` (or below it).

    ``folder`` may also be a single file.
    """
    reader = spark.readStream.schema(UPDATES_SCHEMA).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


_STATE_SCHEMA = T.StructType(
    [
        T.StructField("show_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("last_change_id", T.LongType()),
        T.StructField("op", T.StringType()),
    ]
    + [f for f in UPDATES_SCHEMA.fields if f.name in VALUE_COLUMNS]
)


def _winners(changes: DataFrame) -> DataFrame:
    """Per show_id the winning change, deletes included, as snapshot-state rows."""
    best = F.max(
        F.struct(
            F.col("changed_at").cast("timestamp").alias("updated_at"),
            F.col("change_id").alias("last_change_id"),
            F.col("op"),
            *[F.col(c) for c in VALUE_COLUMNS],
        )
    ).alias("w")
    return changes.groupBy("show_id").agg(best).select("show_id", "w.*")


def _as_changes(state: DataFrame) -> DataFrame:
    return state.select(
        "show_id",
        F.col("updated_at").alias("changed_at"),
        F.col("last_change_id").alias("change_id"),
        "op",
        *VALUE_COLUMNS,
    )


def _merge_state(state: DataFrame, batch_winners: DataFrame) -> DataFrame:
    return _winners(_as_changes(state).unionByName(_as_changes(batch_winners)))


STATE_MANIFEST = "snapshot_manifest"
STATE_BUCKETS = 64


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, root: str) -> dict[int, str]:
    if not table_exists(spark, root, STATE_MANIFEST):
        return {}
    return {r.bucket: r.path for r in read_table(spark, root, STATE_MANIFEST).collect()}


def start_snapshot_stream(
    changes: DataFrame, root: str, checkpoint: str, available_now: bool = True, buckets: int = STATE_BUCKETS
) -> StreamingQuery:
    """Upsert the stream of changes into the keyed snapshot table under ``root``.

    The snapshot state (winning change per title, deletes kept as tombstones)
    is stored in ``buckets`` hash buckets of show_id.  A micro-batch reads and
    rewrites only the buckets its changes touch, each with as many tasks as its
    size needs, into a fresh folder, then
    publishes a new manifest (bucket -> folder) in one small write; a batch
    replayed after a failure merges the same changes again, which changes
    nothing.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        winners = _winners(batch).withColumn("bucket", _bucket("show_id", buckets)).persist()
        try:
            touched = [r.bucket for r in winners.select("bucket").distinct().collect()]
            if not touched:
                return
            manifest = _manifest(spark, root)
            old_paths = [manifest[b] for b in touched if b in manifest]
            merged = winners.drop("bucket")
            if old_paths:
                merged = _merge_state(spark.read.parquet(*old_paths), merged)
            out = f"{root.rstrip('/')}/snapshot_data/batch-{batch_id}-{new_version_name()}"
            merged = merged.withColumn("bucket", _bucket("show_id", buckets))
            merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(out)
            manifest.update({b: f"{out}/bucket={b}" for b in touched})
            entries = spark.createDataFrame(sorted(manifest.items()), "bucket int, path string")
            write_table(entries.coalesce(1), root, STATE_MANIFEST)
        finally:
            winners.unpersist()

    writer = changes.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_snapshot_state(spark: SparkSession, root: str) -> DataFrame:
    """Winning change per title, deletes included, from the buckets the manifest names."""
    paths = list(_manifest(spark, root).values())
    if not paths:
        empty = spark.createDataFrame([], _STATE_SCHEMA)
        return empty
    return spark.read.schema(_STATE_SCHEMA).parquet(*paths)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current catalogue: titles whose winning change is an upsert."""
    state = read_snapshot_state(spark, root)
    return state.filter(F.col("op") == UPSERT).select(*RAW_COLUMNS, "last_change_id", "updated_at")


HOURLY_COUNTS = "hourly_counts"


def start_hourly_counts_stream(
    changes: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count distinct changes and distinct titles per (hour, op) in ``root/hourly_counts``.

    A micro-batch adds the keys of its changes to ``root/change_keys``, then
    counts the hours it touches anew from there; the counts of all other hours
    stay.  Keys are counted once however often they are stored, so a batch
    replayed after a failure changes nothing.
    """
    keys_path = f"{root.rstrip('/')}/change_keys"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.date_trunc("hour", F.col("changed_at").cast("timestamp"))
        keys = batch.select(hour.alias("window_start"), "op", "change_id", "show_id").distinct()
        keys = keys.withColumn("month", F.date_format("window_start", "yyyy-MM")).persist()
        try:
            if keys.isEmpty():
                return
            keys.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(keys_path)
            touched = keys.select("month", "window_start").distinct()
            stored = spark.read.schema(keys.schema).parquet(keys_path)
            counts = count_keys(stored.join(touched, ["month", "window_start"], "left_semi"))
            if table_exists(spark, root, HOURLY_COUNTS):
                others = read_table(spark, root, HOURLY_COUNTS).join(touched, "window_start", "left_anti")
                counts = counts.unionByName(others)
            write_table(counts, root, HOURLY_COUNTS)
        finally:
            keys.unpersist()

    writer = changes.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HOURLY_COUNTS)


def run_until_done(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
