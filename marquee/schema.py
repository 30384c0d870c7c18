"""Column names and schemas of the catalogue tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve raw columns, in the order the landing CSV files carry them.
RAW_COLUMNS = [
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name == "release_year" else T.StringType(), True)
        for name in RAW_COLUMNS
    ]
)

# Change-feed columns ahead of the title values.
UPDATE_KEY_COLUMNS = ["change_id", "show_id", "op", "changed_at", "received_at"]
VALUE_COLUMNS = [c for c in RAW_COLUMNS if c != "show_id"]

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("show_id", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + [f for f in RAW_SCHEMA.fields if f.name != "show_id"]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Title types the catalogue accepts.
MOVIE = "Movie"
TV_SHOW = "TV Show"
ACCEPTED_TYPES = [MOVIE, TV_SHOW]

# Fill-in values for blank fields.
UNKNOWN = "Unknown"
INTERNATIONAL = "International"

# Names of the star-schema tables, in build order.
STAR_TABLES = ["fact", "titles", "ratings", "countries", "genres", "credits"]
