"""Continuous ingest of landing CSV files into the raw table.

Each micro-batch takes the newly arrived files, drops paths already seen in
earlier batches (a file re-delivered under the same path is not loaded
again), parses and accepts or rejects each file exactly as the batch load
does, and appends the accepted records with their source path.  Each attempt
at a batch writes into its own folders and its file log last, so a batch
replayed after a failure adds a second attempt and readers take the last
committed one: the raw table never holds a file twice, nothing is overwritten,
and the checkpoint makes a restart resume at the first unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.schema import LANDING_SCHEMA, RAW_COLUMNS
from marquee.sources.landing import classify_files, records_of_accepted
from marquee.sources.tables import new_version_name, path_exists

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under ``folder`` as a stream of landing rows (``binaryFile``)."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("modified_at"), "length", "content"
    )


def read_landing_table_stream(spark: SparkSession, folder: str, file_glob: str) -> DataFrame:
    """A landing table stored as Parquet, read as a stream of its files."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _committed_attempts(spark: SparkSession, root: str) -> DataFrame | None:
    """(batch_id, attempt) of the last fully written attempt of every batch.

    The file log of an attempt is written after its rows, so an attempt with a
    log is complete; when a replayed batch wrote twice, the later attempt wins.
    """
    log = f"{root.rstrip('/')}/ingest_log"
    if not path_exists(spark, log):
        return None
    return (
        spark.read.parquet(log)
        .groupBy("batch_id")
        .agg(F.max(F.struct("committed_at", "attempt")).alias("last"))
        .select("batch_id", F.col("last.attempt").alias("attempt"))
    )


def _read_log(spark: SparkSession, root: str) -> DataFrame | None:
    chosen = _committed_attempts(spark, root)
    if chosen is None:
        return None
    log = spark.read.parquet(f"{root.rstrip('/')}/ingest_log")
    return log.join(chosen, ["batch_id", "attempt"], "left_semi")


def start_landing_ingest(landing: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the records of every newly accepted landing file to ``root/raw_ingest``.

    Every attempt at a batch writes into folders of its own; nothing is
    overwritten or removed, and readers take one committed attempt per batch.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = new_version_name()
        first = Window.partitionBy("path").orderBy(F.col("modified_at").asc_nulls_last())
        files = batch.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1).drop("_rn")
        seen = _read_log(spark, root)
        if seen is not None:
            files = files.join(seen.filter(F.col("batch_id") < batch_id).select("path"), "path", "left_anti")
        classified = classify_files(files).persist()
        try:
            tag = f"batch_id={batch_id}/attempt={attempt}"
            rows = records_of_accepted(classified, with_path=True)
            rows.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/raw_ingest/{tag}")
            log = classified.select(
                "path",
                "modified_at",
                F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
                "reason",
                F.current_timestamp().alias("committed_at"),
            )
            log.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/ingest_log/{tag}")
        finally:
            classified.unpersist()

    writer = landing.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """All appended raw rows, with their source path, from committed attempts only."""
    chosen = _committed_attempts(spark, root)
    rows = spark.read.parquet(f"{root.rstrip('/')}/raw_ingest")
    if chosen is not None:
        rows = rows.join(chosen, ["batch_id", "attempt"], "left_semi")
    return rows.select(*RAW_COLUMNS, "source_path")


def read_ingest_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per file taken: path, status and the reason for a rejection."""
    return _read_log(spark, root).select("batch_id", "path", "modified_at", "status", "reason")
