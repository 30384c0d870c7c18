"""Likely duplicate catalogue entries: different show ids with the same
normalised title, type and release year."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import collapse_ws, is_blank


@F.pandas_udf(T.StringType())
def _nfc_casefold(s: pd.Series) -> pd.Series:
    """Unicode NFC, then full case folding (which Spark has no built-in for)."""
    return s.str.normalize("NFC").str.casefold()


def normalise(c) -> Column:
    """NFC, case-folded, trimmed, inner white-space runs made one space."""
    return collapse_ws(_nfc_casefold(c))


def duplicate_title_candidates(raw: DataFrame) -> DataFrame:
    """One row per show_id in each group of two or more ids sharing a normalised key."""
    keyed = (
        raw.filter(
            F.col("show_id").isNotNull()
            & ~is_blank("title")
            & ~is_blank("type")
            & F.col("release_year").isNotNull()
        )
        .select(
            normalise(F.col("title")).alias("norm_title"),
            normalise(F.col("type")).alias("norm_type"),
            F.col("release_year").cast("bigint").alias("release_year"),
            "show_id",
        )
        .distinct()
    )
    key = ["norm_title", "norm_type", "release_year"]
    sizes = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return keyed.join(sizes, key).select(*key, "show_id", "group_size")
