"""Top-N, share-of-total and zero-filled count grids.

All three work on aggregated counts, never on unaggregated rows: a hot key
such as ``Unknown`` or ``International`` is reduced to one row per key by
partial aggregation before anything is ranked or windowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(counts: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``value``; ties break by ``key`` ascending."""
    return counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)


def top_n_per_group(
    counts: DataFrame, group: str, key: str, value: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Ranks 1 to ``n`` within each group by ``value`` descending, then ``key``."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(key).asc())
    return counts.withColumn(rank_col, F.row_number().over(w).cast("bigint")).filter(
        F.col(rank_col) <= n
    )


def share(counts: DataFrame, value: str, by: Sequence[str] = (), alias: str = "pct") -> DataFrame:
    """Add ``100 * value / total`` where the total is over ``by`` groups (or all rows)."""
    total = F.sum(value).over(Window.partitionBy(*by)) if by else counts.agg(F.sum(value)).scalar()
    return counts.withColumn(alias, F.try_divide(F.col(value) * F.lit(100.0), total))


def zero_fill(
    cells: DataFrame,
    row_keys: DataFrame | None,
    row: str,
    col: str,
    col_keys: DataFrame | None = None,
    value: str = "n",
) -> DataFrame:
    """Every row key paired with every column key; cells without counts are 0.

    The column axis (a top-N set, years, bands or counts) is
    gathered into one sorted array by a scalar subquery.  The cells of each
    row key are folded into one map, and every axis value is looked up in it,
    so the grid needs one aggregation by row key and neither a join back to
    the cells, a cross join nor a driver round trip.  Row keys are the rows of
    ``cells``, narrowed to ``row_keys`` when given.
    """
    source = cells if col_keys is None else col_keys
    axis = source.agg(F.array_sort(F.collect_set(col)).alias("axis")).scalar()
    rows = cells
    if row_keys is not None and row_keys is not cells:
        rows = rows.join(row_keys.select(row), row, "left_semi")
    by_row = rows.groupBy(row).agg(F.map_from_entries(F.collect_list(F.struct(col, value))).alias("_cells"))
    return by_row.select(row, F.explode(axis).alias(col), "_cells").select(
        row, col, F.coalesce(F.try_element_at("_cells", F.col(col)), F.lit(0)).cast("bigint").alias(value)
    )
