"""Words of a text column, as Spark expressions.  Words end at ASCII white space; NULL has none."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text: str | Column) -> Column:
    text = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[\x20\x09-\x0D]+"))


def word_count(text: str | Column) -> Column:
    return F.size(words(text)).cast("long")
