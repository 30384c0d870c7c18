"""A star schema kept up to date from the change feed.

Titles are dealt to buckets by their show_id.  A batch of changes rewrites the
star rows of the buckets it touches and leaves all others as they are, yet the
tables always equal a full rebuild: each bucket keeps the latest change of its
titles, deletes included, so late and repeated changes find their place.

A refresh writes a folder of its own and then names it in a small manifest,
for all tables at once.  One that is stopped before has no effect and can be
run again.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.changes import merge_updates_into_raw, winning_changes
from marquee.operators.star import build_star
from marquee.schema import RAW_COLUMNS, RAW_SCHEMA
from marquee.sources.tables import new_version_name, read_table, table_exists, table_path, write_table

#: Raw rows in a bucket of a new star schema, and the fewest buckets: a small batch rewrites a small share of a large one.
ROWS_PER_BUCKET = 50_000
BUCKETS = 16

MANIFEST = "bucket_manifest"
BASE = "base_titles"


def dealt(rows: DataFrame, buckets: int) -> DataFrame:
    """Rows with the bucket of their show_id."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64("show_id"), F.lit(buckets)).cast("int"))


def _write(rows: DataFrame, buckets: int, path: str) -> None:
    dealt(rows, buckets).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)


def _with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])


def _latest(changes: DataFrame) -> DataFrame:
    return winning_changes(changes).withColumnsRenamed({"last_change_id": "change_id", "updated_at": "changed_at"})


def _folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder that holds the current rows of each bucket."""
    if not table_exists(spark, root, MANIFEST):
        return {}
    return {r.bucket: r.folder for r in read_table(spark, root, MANIFEST).collect()}


def count_buckets(spark: SparkSession, root: str) -> int:
    return len(_folders(spark, root))


def _read(like: DataFrame, folders: dict[int, str], name: str) -> DataFrame:
    """The rows of some buckets of a table with the columns of ``like``."""
    spark, by_folder = like.sparkSession, defaultdict(list)
    for bucket, folder in folders.items():
        by_folder[folder].append(bucket)
    parts = [
        spark.read.schema(_with_bucket(like.schema)).parquet(f"{folder}/{name}").filter(F.col("bucket").isin(buckets))
        for folder, buckets in by_folder.items()
    ]
    return reduce(DataFrame.unionByName, parts).select(like.columns) if parts else like.limit(0)


def read_updated_star(spark: SparkSession, root: str, buckets: list[int] | None = None) -> dict[str, DataFrame]:
    """The six star tables, or some buckets of them, as the last refresh left them."""
    models = build_star(spark.createDataFrame([], RAW_SCHEMA)).tables()
    folders = {b: folder for b, folder in _folders(spark, root).items() if buckets is None or b in buckets}
    return {name: _read(model, folders, name) for name, model in models.items()}


def update_star(raw: DataFrame, updates: DataFrame, root: str, rows_per_bucket: float = ROWS_PER_BUCKET) -> list[int]:
    """Bring the star schema under ``root`` up to date with a batch of changes; returns the buckets rewritten.

    The first call builds it from ``raw`` and the changes, and keeps the titles
    of ``raw`` by bucket; later calls read them from there.  It also settles
    the number of buckets, by the size of ``raw``.
    """
    spark, raw = raw.sparkSession, raw.select(*RAW_COLUMNS)
    folders = _folders(spark, root)
    new = _latest(updates)
    buckets = len(folders) or max(BUCKETS, int(raw.count() / rows_per_bucket))
    if folders:
        touched = [r.bucket for r in dealt(updates.select("show_id"), buckets).select("bucket").distinct().collect()]
    else:
        touched = list(range(buckets))
        base = dealt(raw.filter(F.col("show_id").isNotNull()), buckets)
        write_table(base.hint("rebalance", "bucket"), root, BASE, partition_by=["bucket"])
    if not touched:
        return []
    folder = f"{root.rstrip('/')}/star_buckets/{new_version_name()}"
    known = _read(new, {b: folders[b] for b in touched if b in folders}, "changes")
    _write(_latest(known.unionByName(new)) if folders else new, buckets, f"{folder}/changes")
    written = dict.fromkeys(touched, folder)
    titles = spark.read.schema(_with_bucket(raw.schema)).parquet(table_path(spark, root, BASE)).filter(F.col("bucket").isin(touched))
    _write(merge_updates_into_raw(titles, _read(new, written, "changes")).drop("last_change_id"), buckets, f"{folder}/titles_merged")
    merged = _read(raw, written, "titles_merged")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda table: _write(table[1], buckets, f"{folder}/{table[0]}"), build_star(merged).tables().items()))
    entries = spark.createDataFrame(sorted((folders | written).items()), "bucket int, folder string")
    write_table(entries.coalesce(1), root, MANIFEST)
    return sorted(touched)
