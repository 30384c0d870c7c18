"""Report filters: the star report's type and release-year filter and the wide
report's type, genre and year-added filters.

Filters are plain predicates, so Catalyst pushes them below the joins and,
where they touch raw columns, into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import year_of
from marquee.functions.text import split_trimmed


def rows_of(df: DataFrame) -> Column:
    """Row count as an aggregate: the sum of weights ``w`` when the frame carries them."""
    return F.sum("w").cast("bigint") if "w" in df.columns else F.count(F.lit(1))


def _member(c: Column, values: Sequence[str] | None) -> Column:
    """Membership test; ``None`` means every non-NULL value, an empty list nothing."""
    if values is None:
        return c.isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return c.isin(list(values))


def _in_range(c: Column, lo: int | None, hi: int | None) -> Column:
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def filter_fact(
    fact: DataFrame,
    types: Sequence[str] | None = None,
    lo: int | None = None,
    hi: int | None = None,
) -> DataFrame:
    """Fact rows whose type is chosen and whose release year lies in ``[lo, hi]``.

    With the defaults every non-NULL type and every non-NULL year is kept, so
    rows with a NULL type or year always drop.  An empty type list keeps nothing.
    """
    return fact.filter(_member(F.col("type"), types) & _in_range(F.col("release_year"), lo, hi))


def with_year_added(df: DataFrame) -> DataFrame:
    return df.withColumn("year_added", year_of("date_added"))


def keep_titles_in(dim: DataFrame, fact_f: DataFrame) -> DataFrame:
    """Dimension rows whose show_id survived the fact filter, each kept once."""
    return dim.join(fact_f.select("show_id"), "show_id", "left_semi")


def fact_multiplicity(fact_f: DataFrame, *keys: str, **counts: Column) -> DataFrame:
    """Per show_id (and ``keys``), how many fact rows it has, plus named count_if columns.

    Bridges pair with every fact row of their show_id; aggregating the fact
    per key first turns that many-to-many pairing into a sum of weights and
    keeps a repeated key from multiplying rows through the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("w")]
    aggs += [F.count_if(cond).alias(name) for name, cond in counts.items()]
    return fact_f.groupBy("show_id", *keys).agg(*aggs)


def dated(wide: DataFrame) -> DataFrame:
    """Wide rows with a listing date, with its year."""
    return with_year_added(wide.filter(F.col("date_added").isNotNull()))


def ranged(wide: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Dated wide rows whose year added lies in ``[lo, hi]``; all dated rows by default."""
    d = dated(wide)
    return d.filter(_in_range(F.col("year_added"), lo, hi))


def genre_match(genres: Column, choices: Sequence[str] | None, exact: bool = False) -> Column:
    """True when some chosen genre occurs in the list.

    Matching is by case-sensitive substring, so ``Dramas`` matches ``TV Dramas``;
    ``exact=True`` compares whole tokens instead.  ``None`` stands for every
    genre, which keeps every non-NULL list.
    """
    if choices is None:
        return genres.isNotNull()
    if len(choices) == 0:
        return F.lit(True)
    if exact:
        tokens = split_trimmed(genres)
        return F.coalesce(
            F.exists(tokens, lambda t: t.isin(list(choices))), F.lit(False)
        )
    cond = None
    for g in choices:
        term = genres.contains(g)
        cond = term if cond is None else (cond | term)
    return genres.isNotNull() & F.coalesce(cond, F.lit(False))


def picked(
    wide: DataFrame,
    types: Sequence[str] | None = None,
    genres: Sequence[str] | None = None,
    exact: bool = False,
) -> DataFrame:
    """Wide rows after the type and genre filters (no year filter)."""
    return wide.filter(
        _member(F.col("show_type"), types) & genre_match(F.col("genres"), genres, exact)
    )
