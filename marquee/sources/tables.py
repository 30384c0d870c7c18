"""Reading input tables and writing result tables.

Result tables are written as versions: each write goes to a fresh version
folder whose name starts with its UTC write time, and readers take the newest
version that Spark has committed (its ``_SUCCESS`` marker is written only after
every file of the version).  A job stopped part way leaves the previous version
visible and no partial table, a rerun simply writes a newer version, and no
existing file is ever overwritten or removed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_SUCCESS"


def input_path(base_dir: str, name: str) -> str:
    """Where the Parquet table ``name`` lies under ``base_dir``: one file, or a folder of them."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(input_path(base_dir, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def new_version_name() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, root: str, name: str, partition_by=None) -> str:
    """Write ``df`` as a new version of table ``root/name``; return the version path.

    The previous version stays readable until the new one is fully committed.
    """
    spark = df.sparkSession
    table_dir = f"{root.rstrip('/')}/{name}"
    version = new_version_name()
    target = f"{table_dir}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if not path_exists(spark, f"{target}/{COMMIT_MARKER}"):
        raise RuntimeError(f"version {target} was written without a commit marker")
    return target


def write_tables(tables: dict, root: str, max_parallel: int = 4) -> dict[str, str]:
    """Write several independent tables at once, as concurrent Spark jobs.

    Each table still becomes visible only once its own version is committed.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        futures = {name: pool.submit(write_table, df, root, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Name of the newest committed version of table ``root/name``, if any."""
    fs, hpath = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(hpath):
        return None
    versions = sorted(
        (str(st.getPath().getName()) for st in fs.listStatus(hpath) if st.isDirectory()),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for version in versions:
        if version.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, f"{version}/{COMMIT_MARKER}")):
            return version
    return None


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the committed version of table ``root/name``."""
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return f"{root.rstrip('/')}/{name}/{version}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the committed version of table ``root/name``."""
    return spark.read.parquet(table_path(spark, root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return current_version(spark, root, name) is not None


def shared_work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for tables of one run, under the cluster's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the shared location every
    executor can reach; it must be set on the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for result tables")
    return f"{base.rstrip('/')}/marquee/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back.

    Cuts the lineage like a checkpoint, so that a lost executor repeats
    nothing before it, and later reads still take only the columns they need.
    """
    root = shared_work_root(df.sparkSession, purpose)
    df.write.parquet(f"{root}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/rows")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under ``spark.checkpoint.dir``."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must be set to cut lineage")
    spark.sparkContext.setCheckpointDir(base)
    return base
