"""Report results worked out by hand on five made-up rows, two of them equal.

The repeated title has two fact, two title and two rating rows, so it stands
for eight rows of the wide view, and each of its list entries for four pairs.
"""

import datetime

import pytest
from marquee.plans import directors, franchises, freshness, genres, geography, makeup
from marquee.plans.catalog import Catalog
from tests.helpers import collect, normalised, raw_rows

OAK = dict(show_id="a", type="Movie", title="Oak", director="Ann", cast="Cy", country="India, Japan", date_added="May 1, 2020",
           release_year=2019, rating="PG", duration="90 min", listed_in="Dramas, Comedies", description="x")
ROWS = [
    OAK,
    OAK,
    dict(show_id="b", type="Movie", title="Elm", director="Bo", country="India", date_added="June 2, 2021",
         release_year=2020, rating="R", duration="100 min", listed_in="Dramas"),
    dict(show_id="c", type="TV Show", title="Fir", director="Ann", country="Japan", date_added="July 3, 2021",
         release_year=2021, rating="PG", duration="2 Seasons", listed_in="TV Dramas"),
    dict(show_id="d", type="TV Show", title="Yew", release_year=2018),
]


@pytest.fixture(scope="module", params=["as declared", "stored"])
def cat(request, spark):
    from marquee.sources.tables import shared_work_root

    declared = Catalog(raw_rows(spark, ROWS))
    return declared if request.param == "as declared" else declared.persist_models(shared_work_root(spark, "worked"))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_years(cat):
    wide = cat.weighted()
    assert rows(makeup.additions_by_year_type(wide)) == {(2020, "Movie", 8), (2021, "Movie", 1), (2021, "TV Show", 1)}
    assert rows(makeup.releases_by_year_type(wide)) == {(2019, "Movie", 8), (2020, "Movie", 1), (2021, "TV Show", 1)}
    assert rows(makeup.releases_over_time(wide)) == {(2019, 8), (2020, 1), (2021, 1)}
    assert rows(makeup.additions_pivot(cat.fact_f())) == {(2020, 2, 0), (2021, 1, 1)}
    assert rows(makeup.year_bounds(wide, cat.star.fact)) == {("year_added", 2020, 2021), ("release_year", 2018, 2021)}
    added = {(2020, "Movie", 8, "Movies Added (Platform Year)"), (2021, "Movie", 1, "Movies Added (Platform Year)"),
             (2021, "TV Show", 1, "TV Shows Added (Platform Year)")}
    released = {(2020, "Movie", 1, "Movies Released (Original Year)"), (2021, "TV Show", 1, "TV Shows Released (Original Year)")}
    assert rows(makeup.added_vs_released(wide)) == added | released
    earlier = {(2019, "Movie", 8, "Movies Released (Original Year)")}
    assert rows(makeup.added_vs_released(wide, lo=2019, hi=2020)) == {(2020, "Movie", 8, "Movies Added (Platform Year)")} | earlier


def test_headline_counts_and_filter_choices(cat):
    star, f = cat.star, cat.fact_f()
    kpis = makeup.catalog_kpis(f, cat.kept(star.countries), cat.kept(star.genres), cat.kept(star.titles))
    assert rows(kpis) == {(5, 3, 2, 3, 3, 3)}
    nothing = cat.fact_f(types=[])
    assert rows(makeup.catalog_kpis(nothing, *(cat.kept(d, nothing) for d in (star.countries, star.genres, star.titles)))) == {(0,) * 6}
    assert rows(makeup.facet_values(cat.weighted(with_rating=True))) == {
        ("type", "Movie"), ("type", "TV Show"), ("genre", "Comedies"), ("genre", "Dramas"), ("genre", "TV Dramas"),
        ("rating", "PG"), ("rating", "R"), ("rating", "Unknown"),
        ("release_year", "2018"), ("release_year", "2019"), ("release_year", "2020"), ("release_year", "2021"),
    }


def test_fact_details(cat):
    enriched = {r.show_id: tuple(r)[5:] for r in makeup.enrich_fact(cat.star.fact).collect()}
    assert enriched == {"a": (90.0, "min", 2020, 5), "b": (100.0, "min", 2021, 6), "c": (2.0, "Seasons", 2021, 7), "d": (None,) * 4}
    joined = makeup.fact_with_dims(cat.fact_f(), cat.star.ratings, cat.star.titles).collect()
    assert len(joined) == 8 + 3
    assert tuple(next(r for r in joined if r.show_id == "b")) == (
        "b", "Movie", "100 min", 2020, datetime.date(2021, 6, 2), "R", "Elm", "Bo")


def test_countries(cat):
    countries, f, wide = cat.star.countries, cat.fact_f(), cat.weighted()
    assert rows(geography.top_countries(countries, f).select("country", "n")) == {("India", 5), ("Japan", 5), ("International", 1)}
    split = geography.country_type_split(countries, f).select("country", "movie", "tv_show", "total")
    assert rows(split) == {("India", 5, 0, 5), ("Japan", 4, 1, 5), ("International", 0, 1, 1)}
    assert rows(geography.country_year_grid(countries, f)) == {("India", 2020, 4), ("India", 2021, 1), ("Japan", 2020, 4), ("Japan", 2021, 1)}
    ranked = geography.top_countries_per_type(wide).select("type", "country", "n", "rank")
    assert rows(ranked) == {("Movie", "India", 9, 1), ("Movie", "Japan", 8, 2), ("TV Show", "Japan", 1, 1)}
    assert rows(geography.leading_countries(wide)) == {("India", "Movie", 9, 9), ("Japan", "Movie", 8, 9), ("Japan", "TV Show", 1, 9)}
    assert rows(geography.leading_countries(wide, n=1)) == rows(geography.leading_countries(wide))
    shares = {(r.country, r.genre): round(r.pct * 17 / 100, 6) for r in geography.country_genre_share(wide).collect()}
    assert shares == {("India", "Comedies"): 8, ("India", "Dramas"): 9, ("India", "TV Dramas"): 0,
                      ("Japan", "Comedies"): 8, ("Japan", "Dramas"): 8, ("Japan", "TV Dramas"): 1}


def test_genres_and_ratings(cat):
    star, f = cat.star, cat.fact_f()
    genres_k, ratings_k = cat.kept(star.genres), cat.kept(star.ratings)
    assert rows(genres.top_genres(genres_k).select("genre", "n")) == {("Dramas", 3), ("Comedies", 2), ("TV Dramas", 1)}
    assert rows(genres.rating_distribution(ratings_k).select("rating", "n", "pct")) == {("PG", 3, 60.0), ("R", 1, 20.0), ("Unknown", 1, 20.0)}
    assert rows(genres.genre_rating_grid(genres_k, ratings_k)) == {
        ("Dramas", "PG", 4), ("Dramas", "R", 1), ("Comedies", "PG", 4), ("Comedies", "R", 0), ("TV Dramas", "PG", 1), ("TV Dramas", "R", 0)}
    assert rows(genres.genre_trend(star.genres, f)) == {
        (2020, "Dramas", 4), (2021, "Dramas", 1), (2020, "Comedies", 4), (2021, "Comedies", 0), (2020, "TV Dramas", 0), (2021, "TV Dramas", 1)}


def test_other_grids(cat):
    f = cat.fact_f()
    assert rows(directors.director_year_grid(cat.star.titles, f)) == {("Ann", 2020, 4), ("Ann", 2021, 1), ("Bo", 2020, 0), ("Bo", 2021, 1)}
    cells = {(r.year_added, r.n) for r in freshness.gap_year_grid(freshness.release_gaps(f)).collect()}
    assert cells == {(2020, 2), (2021, 1), (2020, 0)}
    shows = franchises.tv_seasons(f)
    assert {(r.genre, r.seasons, r.n) for r in franchises.season_genre_grid(shows, cat.star.genres).collect()} == {("TV Dramas", 2, 1)}
    assert [(r.year_added, r.n) for r in franchises.season_group_trend(shows, cat.star.titles).collect()] == [(2021, 1)]


def test_portfolio_reads_the_stored_view(spark, work_root):
    stored = Catalog(raw_rows(spark, ROWS)).persist_models(work_root)
    for report in (makeup.additions_by_year_type, geography.leading_countries, franchises.franchise_sizes):
        files = report(stored.weighted(with_titles=True)).inputFiles()
        assert files and all("/weighted_view/" in f for f in files)


def test_running_time_along_franchises(spark):
    film = lambda key, title, year, minutes, kind="Movie": dict(show_id=key, title=title, release_year=year, duration=minutes, type=kind)
    raw = raw_rows(spark, [
        film("a", "Harbor", 2000, "90 min"), film("a", " Harbor", 2000, " 90 min"), film("b", "Harbor 2", 2005, "100 min", "movie"),
        film("c", "Harbor: Dawn", 2005, "120 min"), film("d", "Tides", 1990, "60 min"), film("e", "Tides 2", 1991, "50 min"),
        film("f", "Tides 3", 1999, "70 min"), film("g", "Alone", 2001, "80 min"), film("h", "Harbor 3", 2010, "80 min"),
        film("h", "Harbor 3", 2010, "81 min"), film("i", "Tides 4", 2003, "1 Season"), film("j", "Tides 5", None, "90 min"),
    ])
    assert collect(franchises.runtime_by_entry(raw)) == normalised([
        (1, 2, 2, 75.0, 75.0), (2, 2, 3, 90.0, 80.0), (3, 1, 1, 70.0, 60.0),
    ])
