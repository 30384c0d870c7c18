"""String column expressions shared by the models and reports.

Spark's ``trim`` removes only the space character, while catalogue values are
padded with tabs and no-break spaces too, so trimming here strips every Unicode
white-space character from both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# First run of ASCII digits.
_FIRST_DIGITS = r"([0-9]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space; NULL stays NULL.

    A set-based trim, evaluated without a regular expression.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c) -> Column:
    """Trimmed value, or NULL when the value is NULL or only white space."""
    return F.nullif(strip_ws(c), F.lit(""))


def is_blank(c) -> Column:
    """True when the value is NULL or empty after trimming."""
    return blank_to_null(c).isNull()


def fill_blank(c, default: str) -> Column:
    """Trimmed value, or ``default`` when it is blank."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def split_trimmed(c, sep: str = ",", keep_empty: bool = True) -> Column:
    """Split on every ``sep`` and trim each piece; optionally drop empty pieces."""
    pieces = F.transform(F.split(_col(c), sep), lambda x: strip_ws(x))
    if keep_empty:
        return pieces
    return F.filter(pieces, lambda x: x != F.lit(""))


def split_exact(c, sep: str = ", ") -> Column:
    """Split on the exact separator, with no trimming of the pieces."""
    return F.split(_col(c), sep)


def first_number(c, cast: str = "bigint") -> Column:
    """First run of ASCII digits as a number; NULL when there is none."""
    digits = F.nullif(F.regexp_extract(_col(c), _FIRST_DIGITS, 1), F.lit(""))
    return digits.try_cast(cast)


def strip_digits(c) -> Column:
    """The value with every ASCII digit removed, then trimmed."""
    return strip_ws(F.regexp_replace(_col(c), "[0-9]", ""))


def collapse_ws(c) -> Column:
    """Trim, and turn each inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), r"(?U)\s+", " ")
