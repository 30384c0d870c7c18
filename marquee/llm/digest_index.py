"""Exact de-duplication against a lasting index of text digests.

The index is a table bucketed and sorted by digest.  A batch of new documents
is reduced to one row for each text, merged against the index bucket by bucket
without moving the index, and what is new is appended:

    kept = drop_copies(documents, index, "2025-06-01")
    kept.write.parquet(path)
    add_batch(spark.read.parquet(path), index, "2025-06-01")

The index learns of a batch only after its documents are written, and a batch
never counts as known to itself.  A job that stops anywhere and runs again
under the same name therefore keeps the same documents.  Batches that run at
the same time don't see each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import shared_work_root, stage

#: Least buckets of a new index; choose more for a corpus whose digests fill them beyond some 100 MB each.
BUCKETS = 32


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the UTF-8 text as it stands; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def open_index(spark: SparkSession, table: str, path: str, buckets: int = BUCKETS) -> str:
    """Name the index kept at ``path`` as ``table``; it is empty if nothing is there yet."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, doc_id BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return table


def new_index(spark: SparkSession) -> str:
    """An empty index of its own in the shared folder, for a corpus that has none yet.

    It has as many buckets as shuffles have partitions, so that all executors take part.
    """
    path = shared_work_root(spark, "digests")
    buckets = max(BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return open_index(spark, path.rpartition("/")[2].replace("-", "_"), f"{path}/index", buckets)


def _verdicts(found: DataFrame, index: str, batch: str) -> DataFrame:
    """One row for each digest: who stays, how many rows share it, and whether other batches of ``index`` lack it."""
    groups = found.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    others = found.sparkSession.table(index).filter(F.col("batch") != batch)
    indexed = others.select("digest", F.col("doc_id").alias("first_id")).hint("merge")
    fresh = groups.join(indexed, "digest", "left_anti").withColumn("fresh", F.lit(True))
    known = groups.join(indexed, "digest").select("digest", F.col("first_id").alias("keep_id"), "group_size", F.lit(False).alias("fresh"))
    return stage(fresh.unionByName(known), "digest-verdicts")


def find_copies(documents: DataFrame, index: str, batch: str) -> DataFrame:
    """One row for each document: doc_id, digest, keep_id, group_size and kept.

    Documents with the same text form a group of ``group_size`` rows.  Its
    largest doc_id stays, unless the index has the text from another batch,
    whose document then stays.  Rows that share text and doc_id get the same
    verdict.  NULL ids stay only in groups without any other.
    """
    found = stage(documents.select("doc_id", text_digest().alias("digest")), "digests-of-batch")
    return found.join(_verdicts(found, index, batch).drop("fresh"), "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_copies(documents: DataFrame, index: str, batch: str) -> DataFrame:
    """``documents`` with one row for each text, and none for texts that ``index`` has from other batches.

    Rows meet their verdict by digest and id together, so copies spread over all
    tasks, and each text is moved once.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_digest().alias("digest"))
    stays = _verdicts(documents.select("doc_id", text_digest().alias("digest")), index, batch).filter("fresh")
    kept = rows.join(stays, (rows["digest"] == stays["digest"]) & rows["id"].eqNullSafe(stays["keep_id"]), "left_semi")
    return kept.dropDuplicates(["digest", "id"]).select("row.*")


def add_batch(kept: DataFrame, index: str, batch: str, digest: str | None = None) -> None:
    """Make the texts that a batch kept known to later ones; call it when they are safely written.

    ``kept`` has doc_id and text, or a column ``digest`` with its digest.  Adding a batch again, also
    after an attempt that stopped half way, adds only what is missing.
    """
    spark = kept.sparkSession
    added = kept.select((F.col(digest) if digest else text_digest()).alias("digest"), "doc_id").dropDuplicates(["digest"])
    own = spark.table(index).filter(F.col("batch") == batch).select("digest")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").filter("col_name = 'Num Buckets'").first()["data_type"])
    missing = added.join(own, "digest", "left_anti").withColumn("batch", F.lit(batch))
    missing.repartition(buckets, "digest").write.insertInto(index)
