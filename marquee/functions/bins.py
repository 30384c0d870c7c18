"""Banding of numeric columns into labelled, uneven intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import _col

# Release-to-listing lag bands in years, left-closed: [0,1) .. [20,100).
GAP_EDGES = [0, 1, 2, 3, 5, 8, 12, 20, 100]
GAP_LABELS = ["<1yr", "1yr", "2yr", "3-4yr", "5-7yr", "8-11yr", "12-19yr", "20yr+"]

# Season-count bands, right-closed: (0,1] .. (3,100].
SEASON_EDGES = [0, 1, 2, 3, 100]
SEASON_LABELS = ["1 Season", "2 Seasons", "3 Seasons", "4+ Seasons"]


def band(c, edges, labels, closed: str = "left") -> Column:
    """Label of the band holding the value; NULL outside every band.

    ``closed='left'`` uses ``[lo, hi)`` bands, ``closed='right'`` uses ``(lo, hi]``.
    The band index is the number of edges at or below (left) or below (right)
    the value, so the value is referenced once; that keeps a costly input
    expression from being copied into every comparison.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("one label per band is required")
    value = _col(c)
    passed = F.filter(
        F.array(*[F.lit(e) for e in edges]),
        (lambda e: e <= value) if closed == "left" else (lambda e: e < value),
    )
    slots = F.array(F.lit(None).cast("string"), *[F.lit(x) for x in labels], F.lit(None).cast("string"))
    return F.element_at(slots, F.size(passed) + 1)


def gap_band(c) -> Column:
    return band(c, GAP_EDGES, GAP_LABELS, closed="left")


def season_band(c) -> Column:
    return band(c, SEASON_EDGES, SEASON_LABELS, closed="right")
