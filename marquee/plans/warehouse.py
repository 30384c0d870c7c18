"""The warehouse under lasting names: eight tables and a view that any later session finds.

A run writes all tables to a folder of its own, and then names them in one
small table of contents.  The names change hands together, so nobody reads
rows of two runs, and a run that fails leaves the last good warehouse as it is.
No metastore is needed: who knows the warehouse's folder can open it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.refresh import load_raw, wide_view_query, write_staging, write_star
from marquee.schema import STAR_TABLES
from marquee.sources.tables import new_version_name, read_table, table_path, write_table

CONTENTS = "contents"
WIDE = "wide"
#: Each table's lasting name, and the name it is written under.
TABLES = {"raw": "raw", "stg": "staging", **{name: name for name in STAR_TABLES}}


def build_warehouse(landing: DataFrame | str, root: str) -> None:
    """Load the landing files and replace every table of the warehouse under ``root``, and its view.

    Fails when no row was loaded.  Rows with unreadable listing dates are left
    out of ``stg`` and kept in the run's ``staging_quarantine``, rejected files
    in its ``rejected_files``.
    """
    spark = SparkSession.active() if isinstance(landing, str) else landing.sparkSession
    run = f"{root.rstrip('/')}/runs/{new_version_name()}"
    load_raw(landing, run)
    raw = read_table(spark, run, "raw")
    write_staging(raw, run, quarantine=True)
    write_star(raw, run)
    queries = {name: f"SELECT * FROM parquet.`{table_path(spark, run, table)}`" for name, table in TABLES.items()}
    queries[WIDE] = wide_view_query(spark, run)
    write_table(spark.createDataFrame(list(queries.items()), "name string, query string").coalesce(1), root, CONTENTS)


def open_warehouse(spark: SparkSession, root: str) -> list[str]:
    """Make every table and the view of the warehouse known to the session by name; returns the names."""
    contents = read_table(spark, root, CONTENTS).collect()
    for entry in contents:
        spark.sql(entry["query"]).createOrReplaceTempView(entry["name"])
    return sorted(entry["name"] for entry in contents)


def describe_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of each name, as a session finds them that knows only the warehouse's folder."""
    later = spark.newSession()
    found = [(name, later.table(name).count(), later.table(name).columns) for name in open_warehouse(later, root)]
    return spark.createDataFrame(found, "table_name string, row_count bigint, column_names array<string>")
