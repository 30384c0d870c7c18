"""Invariants that hold on any catalogue, checked on the odd table set."""

import pytest
from pyspark.sql import functions as F

from marquee.plans import directors, franchises, genres, geography, makeup
from marquee.plans.catalog import Catalog
from marquee.sources.tables import read_input
from tests.helpers import collect


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_input(spark, f"{data_dir}/odd", "raw_titles")


REPORTS = {
    "additions_by_year_type": lambda c: makeup.additions_by_year_type(c.wide),
    "country_year_grid": lambda c: geography.country_year_grid(c.star.countries, c.fact_f()),
    "genre_rating_grid": lambda c: genres.genre_rating_grid(c.kept(c.star.genres), c.kept(c.star.ratings)),
    "director_new_vs_returning": lambda c: directors.director_new_vs_returning(c.wide),
    "leading_countries": lambda c: geography.leading_countries(c.wide),
    "sequel_distribution": lambda c: franchises.sequel_distribution(franchises.franchise_sizes(c.wide)),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_results_do_not_depend_on_partitioning(raw, name):
    one = collect(REPORTS[name](Catalog(raw.coalesce(1))))
    many = collect(REPORTS[name](Catalog(raw.repartition(7))))
    assert one == many


def test_shares_sum_to_100(raw):
    cat = Catalog(raw)
    for df in (makeup.type_share(cat.fact_f()), genres.rating_distribution(cat.kept(cat.star.ratings)),
               franchises.season_distribution(franchises.tv_seasons(cat.fact_f()))):
        assert df.agg(F.sum("pct")).first()[0] == pytest.approx(100.0)
    per_country = geography.country_genre_share(cat.wide).groupBy("country").agg(F.sum("pct").alias("s"))
    assert all(r.s == pytest.approx(100.0) for r in per_country.collect())


def test_growth_ends_at_dated_count(raw):
    cat = Catalog(raw)
    growth = makeup.cumulative_growth(cat.fact_f()).orderBy(F.desc("year_added")).first()
    assert growth.cumulative == cat.fact_f().filter(F.col("year_added").isNotNull()).count()


def test_debuts_sum_to_dated_director_strings(raw):
    cat = Catalog(raw)
    f = cat.fact_f()
    total = directors.director_debuts(cat.star.titles, f).agg(F.sum("new_directors")).first()[0]
    dated_ids = f.filter(F.col("year_added").isNotNull()).select("show_id")
    assert total == cat.star.titles.join(dated_ids, "show_id", "left_semi").select("director").distinct().count()


def test_wide_view_keeps_every_fact_row(raw):
    cat = Catalog(raw)
    assert cat.wide.select("show_id").distinct().count() == cat.star.fact.select("show_id").distinct().count()
    assert cat.wide.count() >= cat.star.fact.count()


WIDE_REPORTS = {
    "additions_by_year_type": (makeup.additions_by_year_type, {}),
    "releases_by_year_type": (makeup.releases_by_year_type, {}),
    "releases_over_time": (makeup.releases_over_time, {}),
    "picked_rating_counts": (makeup.picked_rating_counts, {"with_rating": True}),
    "added_vs_released": (makeup.added_vs_released, {}),
    "top_countries_per_type": (geography.top_countries_per_type, {}),
    "leading_countries": (geography.leading_countries, {}),
    "country_genre_share": (geography.country_genre_share, {}),
    "director_new_vs_returning": (directors.director_new_vs_returning, {"with_titles": True}),
    "franchise_sizes": (franchises.franchise_sizes, {"with_titles": True}),
    "first_season_counts": (franchises.first_season_counts, {}),
}


@pytest.mark.parametrize("name", sorted(WIDE_REPORTS))
def test_weighted_view_counts_like_the_wide_view(raw, name):
    fn, options = WIDE_REPORTS[name]
    cat = Catalog(raw)
    assert collect(fn(cat.weighted(**options))) == collect(fn(cat.wide))


def test_weights_sum_to_wide_rows(raw):
    cat = Catalog(raw)
    assert cat.weighted().agg(F.sum("w")).first()[0] == cat.wide.count()
