"""Parsing of the catalogue's listing dates.

Listing dates are written as ``September 25, 2021``.  The parse accepts the
full English month name or its three-letter form in any case, a one- or
two-digit day, a comma and a four-digit year, single spaces between.  An
impossible calendar date or any other form is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import _col, strip_ws

_LISTING_DATE = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"


def parse_listing_date(c) -> Column:
    """Safe parse of a listing date: the trimmed text as a DATE, or NULL.

    The shape is checked with one regular expression; Spark's strict date
    parser (case-insensitive month names) then rejects impossible dates.
    """
    text = strip_ws(c)
    parsed = F.coalesce(F.try_to_date(text, "MMMM d, yyyy"), F.try_to_date(text, "MMM d, yyyy"))
    return F.when(text.rlike(_LISTING_DATE), parsed)


def year_of(c) -> Column:
    return F.year(_col(c)).cast("bigint")


def month_of(c) -> Column:
    return F.month(_col(c)).cast("bigint")
