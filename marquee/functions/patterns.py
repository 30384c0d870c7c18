"""Title patterns for sequel detection and franchise grouping.

These patterns define report behaviour and must stay exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import _col, strip_ws

# Words that mark a title as a sequel or series entry, matched as whole words
# ignoring case.
SEQUEL_WORDS = [
    "2",
    "3",
    "4",
    "5",
    "II",
    "III",
    "IV",
    "V",
    "Part 2",
    "Part 3",
    "Chapter 2",
    "Season",
    "Returns",
    "Again",
    "Reloaded",
    "Rises",
    "Forever",
]

# A whole word is not preceded or followed by a letter (any script), digit or underscore.
SEQUEL_PATTERN = (
    r"(?iu)(?<![\p{L}\p{Nd}_])(?:" + "|".join(SEQUEL_WORDS) + r")(?![\p{L}\p{Nd}_])"
)

# Franchise suffixes removed from a title, ignoring case: a volume number, a
# trailing number, a colon subtitle, a part or a chapter, reaching the end.
FRANCHISE_SUFFIX_PATTERN = (
    r"(?iU)(\s+v(ol|olume)?\.?\s*\d+|\s+\d+|:\s+.*|\s+part\s+.*|\s+chapter\s+.*)$"
)


def is_sequel(title) -> Column:
    """True when the title carries a sequel word; NULL titles are false."""
    return F.coalesce(_col(title).rlike(SEQUEL_PATTERN), F.lit(False))


def franchise_base(title) -> Column:
    """Trimmed title with its leftmost franchise suffix removed, trimmed again."""
    return strip_ws(F.regexp_replace(strip_ws(title), FRANCHISE_SUFFIX_PATTERN, ""))
