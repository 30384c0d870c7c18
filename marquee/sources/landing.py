"""Landing CSV files: audit, header check and load into the raw table.

A landing table has one row per file: ``path``, ``modified_at``, ``length``
and ``content`` (the file's bytes), which is what Spark's ``binaryFile``
source yields for a landing folder (see ``read_landing_folder``).

Records are split and parsed inside the JVM with regular expressions and
higher-order array functions, one file per row, so CSV quoting (commas,
doubled quotes and line breaks inside quotes) is honoured without a Python
UDF.  A CSV file with quoted line breaks cannot be split safely, so the unit
of parallelism is the file; a landing area scales by file count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schema import RAW_COLUMNS
from marquee.sources.tables import ensure_checkpoint_dir

# One CSV field: a quoted field with doubled quotes inside, or an unquoted run
# free of commas, quotes and line breaks.  Possessive quantifiers keep the
# regex engine from backtracking through long descriptions.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"\r\n]*+'
# One record: fields separated by commas, ended by LF, CR LF or the end of the text.
RECORD_PATTERN = r"(?:" + FIELD_PATTERN + r")(?:,(?:" + FIELD_PATTERN + r"))*+(?:\r?\n|$)"
# What is left when a record breaks off inside quotes: one cut record up to the end of the file.
CUT_RECORD_PATTERN = r"[\s\S]++"
# A field at the start of a record or right after a comma.
FIELD_IN_RECORD_PATTERN = r"(?<=^|,)(?:" + FIELD_PATTERN + r")"

BOM = "\ufeff"

# Reasons a file is rejected, in the order they are checked.  ``bad_quotes`` is a
# quote left open, or one inside a field that is not quoted.
REJECT_REASONS = [
    "not_csv_path",
    "empty_file",
    "invalid_utf8",
    "bad_quotes",
    "bad_header",
    "bad_field_count",
    "bad_release_year",
]


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """A landing table from files under ``folder`` (recursively), via ``binaryFile``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            "path",
            F.col("modificationTime").alias("modified_at"),
            "length",
            "content",
        )
    )


def _text(content: Column) -> Column:
    """The file's text; bytes that are no UTF-8 become replacement characters, so one bad file cannot stop a run."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(text, "^" + BOM, "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.nullif(value, F.lit(""))


def _fields(record: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(record, F.lit(FIELD_IN_RECORD_PATTERN), 0), lambda f: _unquote(f)
    )


def spread_files(landing: DataFrame) -> DataFrame:
    """Spread files over the cluster's cores when they arrive in a few partitions.

    Parsing is CPU-bound per file; a landing table stored in a handful of
    Parquet row groups would otherwise be parsed by a handful of tasks.  A
    folder read with ``binaryFile`` already has many partitions and is left
    as it is.
    """
    parallelism = landing.sparkSession.sparkContext.defaultParallelism
    if landing.isStreaming or landing.rdd.getNumPartitions() >= parallelism:
        return landing
    return landing.repartition(parallelism, "path")


def parse_files(landing: DataFrame) -> DataFrame:
    """Per file: text, records (each an array of field values) and parse checks.

    Columns added: ``records`` (array of arrays, header first; a record cut off
    inside quotes counts once), ``parsed_to_end`` (no quote is left open),
    ``valid_utf8`` and ``header`` (field values of the first record).
    """
    landing = spread_files(landing)
    text = _text(F.col("content"))
    matches = F.regexp_extract_all(text, F.lit(f"{RECORD_PATTERN}|{CUT_RECORD_PATTERN}"), 0)
    last = F.try_element_at(F.filter(matches, lambda m: m != ""), F.lit(-1))
    lines = F.filter(
        F.transform(matches, lambda m: F.regexp_replace(m, r"\r?\n\z", "")), lambda r: r != F.lit("")
    )
    parsed = landing.select(
        "path",
        "modified_at",
        "length",
        F.coalesce(F.is_valid_utf8(F.col("content").cast("string")), F.lit(True)).alias("valid_utf8"),
        F.coalesce(last.rlike(rf"\A(?:{RECORD_PATTERN})\z"), F.lit(True)).alias("parsed_to_end"),
        F.transform(lines, lambda r: _fields(r)).alias("records"),
    )
    return parsed.select(
        "path",
        "modified_at",
        "length",
        "records",
        "valid_utf8",
        "parsed_to_end",
        F.try_element_at("records", F.lit(1)).alias("header"),
    )


def audit_landing_files(landing: DataFrame) -> DataFrame:
    """Per file: size, modification time, records after the header, and readability."""
    p = parse_files(landing)
    n_records = F.coalesce(F.size("records"), F.lit(0))
    return p.select(
        F.col("path").alias("file"),
        F.col("length").alias("bytes"),
        F.col("modified_at").alias("modified"),
        F.greatest(n_records - 1, F.lit(0)).cast("bigint").alias("n_rows"),
        ((F.col("length") > 0) & F.col("valid_utf8") & F.col("parsed_to_end")).alias("ok"),
    )


def check_landing_headers(landing: DataFrame, expected=RAW_COLUMNS) -> DataFrame:
    """Per file and expected column name: whether the header names it."""
    p = parse_files(landing)
    names = F.array(*[F.lit(c) for c in expected])
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    return p.select(
        "path",
        "length",
        F.explode(F.transform(names, lambda n: F.struct(n.alias("column_name"), F.array_contains(header, n).alias("present")))).alias("h"),
    ).select(
        "path",
        F.col("h.column_name").alias("column_name"),
        (F.col("h.present") & (F.col("length") > 0)).alias("present"),
    )


class LandingCheckFailure(RuntimeError):
    """A landing .csv file is unreadable or its header lacks an expected column."""


def gate_landing_files(landing: DataFrame, expected=RAW_COLUMNS) -> None:
    """Fail when any ``.csv`` file is not ok or its header lacks an expected name.

    The audit and header reports stay available to the caller; only their
    small failing subsets are collected here.
    """
    audit = audit_landing_files(landing).filter(F.col("file").endswith(".csv") & ~F.col("ok"))
    headers = check_landing_headers(landing, expected).filter(F.col("path").endswith(".csv") & ~F.col("present"))
    bad_files = [r.file for r in audit.select("file").collect()]
    missing = [(r.path, r.column_name) for r in headers.collect()]
    if bad_files or missing:
        raise LandingCheckFailure(f"unreadable .csv files: {bad_files}; missing header names: {missing}")


def _valid_year(v: Column) -> Column:
    return v.isNull() | (v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull())


def classify_files(landing: DataFrame, expected=RAW_COLUMNS) -> DataFrame:
    """Parsed files with ``reason``: NULL when the file is accepted, else why it is not."""
    p = parse_files(landing)
    expected_header = F.array(*[F.lit(c) for c in expected])
    body = F.slice(F.col("records"), 2, F.greatest(F.size("records"), F.lit(1)))
    width = len(expected)
    year_at = expected.index("release_year") + 1
    checks = [
        ("not_csv_path", ~F.col("path").endswith(".csv")),
        ("empty_file", F.coalesce(F.col("length"), F.lit(0)) <= 0),
        ("invalid_utf8", ~F.col("valid_utf8")),
        ("bad_quotes", ~F.col("parsed_to_end")),
        ("bad_header", ~F.coalesce(F.col("header") == expected_header, F.lit(False))),
        ("bad_field_count", ~F.forall(body, lambda r: F.size(r) == width)),
        ("bad_release_year", ~F.forall(body, lambda r: _valid_year(F.try_element_at(r, F.lit(year_at))))),
    ]
    reason = None
    for name, cond in checks:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return p.withColumn("reason", reason).withColumn("body", body)


def records_of_accepted(classified: DataFrame, expected=RAW_COLUMNS, with_path: bool = False) -> DataFrame:
    """One row per record of every accepted file, in the raw columns and types."""
    rows = classified.filter(F.col("reason").isNull()).select(
        "path", F.explode("body").alias("r")
    )
    cols = []
    for i, name in enumerate(expected):
        v = F.col("r")[i]
        cols.append((v.cast("bigint") if name == "release_year" else v).alias(name))
    if with_path:
        cols.append(F.col("path").alias("source_path"))
    return rows.select(*cols)


def latest_titles(classified: DataFrame, expected=RAW_COLUMNS) -> DataFrame:
    """One row per show_id: its record in the latest accepted file that has it, and where that came from.

    The latest file has the greatest ``modified_at``, then the greatest path;
    within a file the last record counts.  A record is taken whole, blank
    values included.  ``deliveries`` is the number of files with the title.
    """
    records = classified.filter(F.col("reason").isNull()).select("path", "modified_at", F.posexplode("body").alias("place", "r"))
    key = F.col("r")[expected.index("show_id")]
    in_file = (
        records.filter(key.isNotNull())
        .groupBy(key.alias("show_id"), "path")
        .agg(F.max(F.struct("modified_at", "path", "place", "r")).alias("latest"))
    )
    titles = in_file.groupBy("show_id").agg(F.max("latest").alias("latest"), F.count(F.lit(1)).alias("deliveries"))
    values = [F.col("latest.r")[i].alias(name) for i, name in enumerate(expected)]
    return titles.select(
        *(v.cast("bigint").alias(name) if name == "release_year" else v for v, name in zip(values, expected, strict=True)),
        F.col("latest.path").alias("source_path"), F.col("latest.modified_at").cast("timestamp").alias("delivered_at"), "deliveries",
    )


def load_landing_csv(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw rows of all accepted files, rejected files with their reason).

    The files are parsed once and checkpointed: both outputs read the parsed
    files, and the cut lineage keeps the acceptance filter from being pushed
    down into the scan, where it would re-parse each file in the reading task.
    """
    ensure_checkpoint_dir(landing.sparkSession)
    classified = classify_files(landing).checkpoint()
    rejected = classified.filter(F.col("reason").isNotNull()).select("path", "reason")
    return records_of_accepted(classified), rejected


def _header_fields(line: Column) -> Column:
    text = F.regexp_replace(F.regexp_replace(line, "^" + BOM, ""), "\r$", "")
    return _fields(text)


def load_landing_folder(spark: SparkSession, folder: str, expected=RAW_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Load a landing folder with Spark's own multi-line CSV reader.

    The same acceptance rules as ``load_landing_csv``, for folders whose files
    are too large to hold as one row each: file sizes come from a
    ``binaryFile`` listing (content not read), each header from the first line
    of the file, open quotes from the number of quote characters, and records stream through the CSV reader, which
    marks records of the wrong width as corrupt.  Records are checkpointed once
    so the acceptance checks and the loaded rows share one parse; the decision
    per file is applied with a semi-join, so no file list passes through the
    driver.  Returns
    (raw rows of accepted files, rejected files with their reason).
    """
    ensure_checkpoint_dir(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.col("_metadata.file_path").alias("path"), "length")
    )
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(folder)
        .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))
        .withColumn("_order", F.monotonically_increasing_id())
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    headers = lines.groupBy("path").agg(
        F.min_by("value", F.struct("block", "_order")).alias("header_line"),
        F.bool_and(F.is_valid_utf8("value")).alias("valid_utf8"),
        (F.sum(quotes) % 2 == 0).alias("quotes_closed"),
    )
    files = listing.join(headers, "path", "left").withColumn("header", _header_fields(F.col("header_line")))
    expected_header = F.array(*[F.lit(c) for c in expected])
    pre_checks = [
        ("not_csv_path", ~F.col("path").endswith(".csv")),
        ("empty_file", F.coalesce(F.col("length"), F.lit(0)) <= 0),
        ("invalid_utf8", ~F.col("valid_utf8")),
        ("bad_quotes", ~F.col("quotes_closed")),
        ("bad_header", ~F.coalesce(F.col("header") == expected_header, F.lit(False))),
    ]
    reason = None
    for name, cond in pre_checks:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    files = files.withColumn("reason", reason).select("path", "reason")
    record_schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in expected] + [T.StructField("_corrupt", T.StringType())]
    )
    records = (
        spark.read.schema(record_schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
        .withColumn("path", F.col("_metadata.file_path"))
        .checkpoint()
    )
    year = F.nullif(F.col("release_year"), F.lit(""))
    per_file = records.groupBy("path").agg(
        F.count_if(F.col("_corrupt").isNotNull()).alias("bad_width"),
        F.count_if(~_valid_year(year)).alias("bad_year"),
    )
    late = (
        per_file.select(
            "path",
            F.when(F.col("bad_width") > 0, F.lit("bad_field_count"))
            .when(F.col("bad_year") > 0, F.lit("bad_release_year"))
            .alias("late_reason"),
        )
    )
    decision = files.join(late, "path", "left").select("path", F.coalesce("reason", "late_reason").alias("reason"))
    accepted = decision.filter(F.col("reason").isNull()).select("path")
    cols = []
    for name in expected:
        v = F.nullif(F.col(name), F.lit(""))
        cols.append((v.cast("bigint") if name == "release_year" else v).alias(name))
    rows = records.join(accepted, "path", "left_semi").select(*cols)
    return rows, decision.filter(F.col("reason").isNotNull())
