"""A seven-title catalogue whose expected results were worked out by hand.

It pins the quirks of the models and reports: padded dates, repeated and
empty list tokens, blank titles and directors, co-directors, sequels.
"""

import datetime

import pytest
from pyspark.sql import functions as F
from marquee.operators.filters import genre_match, picked
from marquee.plans import directors, franchises, freshness, makeup
from marquee.plans.catalog import Catalog
from tests.helpers import as_dict, raw_rows

EDGE = [
    dict(show_id="e1", type="Movie", title="Harbor", director="Ann Lee", cast="A, B", country="India, Japan",
         date_added="September 25, 2019", release_year=2019, rating="PG", duration="90 min", listed_in="Dramas, Comedies"),
    dict(show_id="e2", type="Movie", title="Harbor 2", director="Ann Lee, Bo Kim", cast="A, ,A", country=", India",
         date_added=" August 4, 2020", release_year=2015, rating="R", duration="100 min", listed_in="Dramas"),
    dict(show_id="e3", type="Movie", title="Harbor: Dawn", director="Ann Lee", cast=None, country=None,
         date_added="January 1, 2021", release_year=2022, rating=None, duration=None, listed_in="Dramas,"),
    dict(show_id="e4", type="Movie", title="Harbor II", director=None, cast="", country="",
         date_added=None, release_year=2013, rating=" ", duration="80 min", listed_in=None),
    dict(show_id="e5", type="TV Show", title="Tides", director="  ", cast="C", country="Japan, Japan",
         date_added="March 3, 2020", release_year=2020, rating="TV-MA", duration="1 Season", listed_in="TV Dramas"),
    dict(show_id="e6", type="TV Show", title="Tides Forever", director="Bo Kim", cast="C", country="Japan",
         date_added="May 9, 2021", release_year=1921, rating="TV-14", duration="9 Seasons", listed_in="TV Dramas, Docuseries"),
    dict(show_id="e7", type="TV Show", title="  ", director=None, cast=None, country=",",
         date_added="June 1, 2021", release_year=2018, rating="TV-MA", duration=None, listed_in="Docuseries"),
]


@pytest.fixture(scope="module")
def cat(spark):
    return Catalog(raw_rows(spark, EDGE))


def test_model_row_counts(cat):
    counts = {name: df.count() for name, df in cat.star.tables().items()}
    assert counts == dict(fact=7, titles=6, ratings=7, countries=8, genres=9, credits=6)
    assert cat.star.genres.filter(F.col("genre") == "").count() == 1


def test_wide_view(cat):
    wide = {r.show_id: r for r in cat.wide.collect()}
    assert len(wide) == 7
    assert wide["e5"].countries == "Japan"
    assert wide["e2"].cast_members == "A"
    assert wide["e4"].genres is None
    assert wide["e7"].title is None and wide["e7"].director is None and wide["e7"].countries is None
    assert wide["e3"].genres == ", Dramas"


def test_genre_filter_is_substring(cat):
    ids = sorted(r.show_id for r in picked(cat.wide, genres=["Dramas"]).collect())
    assert ids == ["e1", "e2", "e3", "e5", "e6"]
    exact = cat.wide.filter(genre_match(F.col("genres"), ["Dramas"], exact=True))
    assert sorted(r.show_id for r in exact.collect()) == ["e1", "e2", "e3"]
    assert picked(cat.wide, types=[]).count() == 0
    assert picked(cat.wide, genres=[]).count() == 7


def test_cumulative_growth(cat):
    assert as_dict(makeup.cumulative_growth(cat.fact_f()), "year_added", "cumulative") == {2019: 1, 2020: 3, 2021: 6}


def test_new_vs_returning(cat):
    rows = {(r.year_added, r.talent_status): r.additions_count for r in directors.director_new_vs_returning(cat.wide).collect()}
    assert rows == {(2019, "New Director"): 1, (2020, "New Director"): 2, (2020, "Returning Director"): 1,
                    (2021, "Returning Director"): 2}


def test_director_repeat_rate(cat):
    assert directors.director_repeat_rate(cat.star.titles, cat.fact_f()).first().pct == pytest.approx(50.0)


def test_gaps_and_summary(cat):
    gaps = freshness.release_gaps(cat.fact_f())
    assert sorted(r.gap_years for r in gaps.collect()) == [0, 0, 3, 5, 100]
    assert as_dict(gaps, "show_id", "gap_bin")["e6"] is None
    s = freshness.gap_summary(gaps).first()
    assert (s.median_gap, s.pct_fresh, s.pct_library) == (3.0, 40.0, 40.0)


def test_sequel_flags(cat):
    flags = as_dict(franchises.flag_sequels(cat.kept(cat.star.titles)), "show_id", "is_sequel")
    assert sorted(k for k, v in flags.items() if v) == ["e2", "e4", "e6"]


def test_sequel_distribution(cat):
    rows = franchises.sequel_distribution(franchises.franchise_sizes(cat.wide)).collect()
    assert [(r.sequel_count, r.movie_count) for r in rows] == [(2, 1)]


def test_seasons(cat):
    assert as_dict(franchises.season_distribution(franchises.tv_seasons(cat.fact_f())), "seasons", "n") == {1: 2, 9: 1}
    assert as_dict(franchises.first_season_counts(cat.wide), "seasons", "tv_show_count") == {1: 1, 9: 1}


def test_unknown_director_can_be_left_out(cat):
    with_unknown = {r.director for r in directors.top_directors(cat.star.titles, cat.fact_f()).collect()}
    without = {r.director for r in directors.top_directors(cat.star.titles, cat.fact_f(), exclude_unknown=True).collect()}
    assert "Unknown" in with_unknown and "Unknown" not in without
    assert directors.director_repeat_rate(cat.star.titles, cat.fact_f(), exclude_unknown=True).first().pct == pytest.approx(100 / 3)


def test_sequel_split(cat):
    f = cat.fact_f()
    rows = {r.type: (r.standalone, r.sequel) for r in franchises.sequel_split(franchises.flag_sequels(cat.kept(cat.star.titles, f)), f).collect()}
    assert rows == {"Movie": (2, 2), "TV Show": (1, 1)}


def test_franchise_sizes(cat):
    sizes = {r.franchise_base: (r.total_movies, r.sequel_count) for r in franchises.franchise_sizes(cat.wide).collect()}
    assert sizes == {"Harbor": (3, 2)}
