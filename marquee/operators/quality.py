"""Data tests and profiles.  Each returns a DataFrame; ``gate`` raises on failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.schema import ACCEPTED_TYPES, INTERNATIONAL, UNKNOWN


class DataTestFailure(RuntimeError):
    """Raised by a gate when a data test fails; carries the failing rows."""

    def __init__(self, message: str, rows=None):
        super().__init__(message)
        self.rows = rows or []


def check_not_empty(df: DataFrame) -> DataFrame:
    """One row: the row count and whether it is above zero."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("passed", F.col("row_count") > 0)


def null_profile(stg: DataFrame) -> DataFrame:
    """NULL counts of the cleaned staging columns and their total (a warning report)."""
    cols = ["director", "cast", "country", "date_added", "rating", "duration", "release_year"]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols]
    prof = stg.agg(*aggs)
    total = None
    for c in cols:
        total = F.col(f"null_{c}") if total is None else total + F.col(f"null_{c}")
    return prof.withColumn("total_nulls", total.cast("bigint"))


def fill_profile(stg: DataFrame) -> DataFrame:
    """Staging values equal to the fill-in defaults, real ones included."""
    return stg.agg(
        F.count_if(F.col("director") == UNKNOWN).alias("filled_director"),
        F.count_if(F.col("cast") == UNKNOWN).alias("filled_cast"),
        F.count_if(F.col("country") == INTERNATIONAL).alias("filled_country"),
        F.count_if(F.col("rating") == UNKNOWN).alias("filled_rating"),
        F.count_if(F.col("duration") == UNKNOWN).alias("filled_duration"),
    )


def fallback_date_rows(stg: DataFrame, n: int = 10) -> DataFrame:
    """Staging rows dated 1 January (imputed or real), first ``n`` by show_id as text."""
    cols = ["show_id", "title", "date_added", "release_year"]
    return (
        stg.filter((F.month("date_added") == 1) & (F.dayofmonth("date_added") == 1))
        .select(*cols)
        .orderBy(*[F.col(c).asc_nulls_first() for c in cols])
        .limit(n)
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` on more than one row, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, accepted=ACCEPTED_TYPES) -> DataFrame:
    """Non-NULL values of ``column`` outside ``accepted``, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


# The not-null tests declared on the star tables: (table, column).
NOT_NULL_TESTS = [
    ("fact", "show_id"),
    ("titles", "title"),
    ("titles", "director"),
    ("genres", "genre"),
    ("countries", "country"),
    ("ratings", "rating"),
    ("credits", "cast_name"),
]


def check_not_null(tables: dict[str, DataFrame], tests=NOT_NULL_TESTS) -> DataFrame:
    """NULL counts of the declared not-null columns; empty strings pass."""
    parts = [
        tables[t].agg(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.count_if(F.col(c).isNull()).alias("failures"),
        )
        for t, c in tests
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def check_equal_row_count(a: DataFrame, b: DataFrame) -> DataFrame:
    """Row counts of two tables and whether they match, from one scan of each."""
    tagged = a.select(F.lit(1).alias("side")).unionByName(b.select(F.lit(2).alias("side")))
    return tagged.agg(
        F.count_if(F.col("side") == 1).alias("n_a"),
        F.count_if(F.col("side") == 2).alias("n_b"),
    ).withColumn("passed", F.col("n_a") == F.col("n_b"))


def star_data_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """The nine declared tests on the star tables, one row each.

    unique on fact.show_id, not_null on seven columns, and equal_row_count
    of fact against titles.  Every test runs even when another fails.
    """
    fact = tables["fact"]
    dup_keys = (
        fact.filter(F.col("show_id").isNotNull())
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("failures"))
    )
    unique = dup_keys.select(
        F.lit("unique").alias("test_name"),
        F.lit("fact").alias("table_name"),
        F.lit("show_id").alias("column_name"),
        "failures",
    )
    not_null = check_not_null(tables).select(
        F.lit("not_null").alias("test_name"), "table_name", "column_name", "failures"
    )
    equal = check_equal_row_count(fact, tables["titles"]).select(
        F.lit("equal_row_count").alias("test_name"),
        F.lit("fact").alias("table_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.when(F.col("passed"), 0).otherwise(1).cast("bigint").alias("failures"),
    )
    return (
        unique.unionByName(not_null)
        .unionByName(equal)
        .withColumn("failures", F.col("failures").cast("bigint"))
        .withColumn("passed", F.col("failures") == 0)
    )


def gate(results: DataFrame, passed_col: str = "passed", what: str = "data test") -> list:
    """Collect a small test result and raise ``DataTestFailure`` if any row failed."""
    rows = results.collect()
    failed = [r for r in rows if not r[passed_col]]
    if failed:
        raise DataTestFailure(f"{len(failed)} {what}(s) failed: {failed}", failed)
    return rows
