"""Shared test helpers: building raw rows and comparing results as multisets."""

from __future__ import annotations

import datetime
import decimal
import math

from marquee.schema import RAW_COLUMNS, RAW_SCHEMA


def raw_rows(spark, rows):
    """A raw-table DataFrame from dicts; missing columns are NULL."""
    tuples = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(tuples, RAW_SCHEMA)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def collect(df):
    return normalised(df.collect())


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
