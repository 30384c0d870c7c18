import datetime

import pytest
from pyspark.sql import functions as F

from marquee.functions.bins import gap_band, season_band
from marquee.functions.dates import parse_listing_date
from marquee.functions.patterns import franchise_base, is_sequel
from marquee.functions.text import first_number, split_trimmed, strip_ws


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,expected",
    [
        ("September 25, 2021", datetime.date(2021, 9, 25)),
        (" August 4, 2020", datetime.date(2020, 8, 4)),
        ("SEPTEMBER 5, 2020", datetime.date(2020, 9, 5)),
        ("Sep 5, 2020", datetime.date(2020, 9, 5)),
        ("may 09, 2019", datetime.date(2019, 5, 9)),
        (" June 1, 2021\t", datetime.date(2021, 6, 1)),
        ("Sept 5, 2020", None),
        ("February 30, 2024", None),
        ("February 29, 2024", datetime.date(2024, 2, 29)),
        ("2025-01-28", None),
        ("September  5, 2020", None),
        ("September 5,2020", None),
        ("September 005, 2020", None),
        ("September 5, 20201", None),
        ("", None),
        (None, None),
    ],
)
def test_listing_date(spark, text, expected):
    assert _one(spark, parse_listing_date, text) == expected


def test_trim_removes_tabs_and_no_break_spaces(spark):
    assert _one(spark, strip_ws, "\t  Vía 　 ") == "Vía"
    assert _one(spark, strip_ws, None) is None


def test_split_trimmed_keeps_or_drops_empty_pieces(spark):
    assert _one(spark, lambda c: split_trimmed(c), "Dramas, ,Comedies,") == ["Dramas", "", "Comedies", ""]
    assert _one(spark, lambda c: split_trimmed(c, keep_empty=False), ", India, ") == ["India"]


@pytest.mark.parametrize(
    "title,expected",
    [
        ("Harbor 2", True),
        ("Harbor II", True),
        ("Tides Forever", True),
        ("The Return", False),
        ("Part 3 of Us", True),
        ("Vía", False),
        ("V for Vendetta", True),
        ("Season of Mists", True),
        ("Seasons", False),
        ("X_2", False),
        ("Agent 22", False),
        (None, False),
    ],
)
def test_sequel_words(spark, title, expected):
    assert _one(spark, is_sequel, title) is expected


@pytest.mark.parametrize(
    "title,expected",
    [
        ("Blade Runner 2049", "Blade Runner"),
        ("A Part of Me", "A"),
        ("Harbor: Dawn", "Harbor"),
        ("Harbor II", "Harbor II"),
        ("Saga Vol. 2", "Saga"),
        ("Saga volume 3", "Saga"),
        ("Saga Chapter Two", "Saga"),
        ("  Harbor 2 ", "Harbor"),
        (None, None),
    ],
)
def test_franchise_base(spark, title, expected):
    assert _one(spark, franchise_base, title) == expected


@pytest.mark.parametrize(
    "gap,label",
    [(-1, None), (0, "<1yr"), (1, "1yr"), (2, "2yr"), (3, "3-4yr"), (4, "3-4yr"), (5, "5-7yr"), (8, "8-11yr"),
     (12, "12-19yr"), (19, "12-19yr"), (20, "20yr+"), (99, "20yr+"), (100, None), (None, None)],
)
def test_gap_bands(spark, gap, label):
    assert _one(spark, gap_band, gap, "bigint") == label


@pytest.mark.parametrize(
    "seasons,label",
    [(0, None), (1, "1 Season"), (2, "2 Seasons"), (3, "3 Seasons"), (4, "4+ Seasons"), (100, "4+ Seasons"), (101, None)],
)
def test_season_bands(spark, seasons, label):
    assert _one(spark, season_band, seasons, "bigint") == label


def test_first_number(spark):
    assert _one(spark, first_number, "3 Seasons") == 3
    assert _one(spark, first_number, "min") is None
    assert _one(spark, lambda c: first_number(c, "double"), "94 min") == 94.0
