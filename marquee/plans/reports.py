"""Report entry points: each takes a session and the folder holding the input
tables and returns the report as a lazy DataFrame.

The defaults follow the reports: the star report filters the fact by every
non-NULL type and the full release-year range; the wide report starts from
every dated title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import clean, quality
from marquee.operators.filters import filter_fact
from marquee.plans import directors, franchises, freshness, geography, genres, makeup
from marquee.plans.catalog import Catalog
from marquee.plans.refresh import publish_wide_view, write_staging, write_star
from marquee.sources.tables import read_table, shared_work_root, write_table


def _cat(spark: SparkSession, base_dir: str) -> Catalog:
    return Catalog.from_dir(spark, base_dir)


def _written(spark: SparkSession, model: DataFrame, name: str) -> DataFrame:
    """Write a model as a table of its own and return it as read back."""
    root = shared_work_root(spark, "models")
    write_table(model, root, name)
    return read_table(spark, root, name)


# Star models and the wide view.

def run_fact_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The title fact: key, type, duration, release year and parsed listing date, one row per raw row."""
    return _written(spark, _cat(spark, base_dir).star.fact, "fact_titles")


def run_dim_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """The title dimension: trimmed title and description, director or Unknown, blank titles dropped."""
    return _written(spark, _cat(spark, base_dir).star.titles, "dim_title")


def run_dim_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """The age-rating dimension: one trimmed rating per raw row, Unknown when blank."""
    return _written(spark, _cat(spark, base_dir).star.ratings, "dim_rating")


def run_bridge_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The title-country bridge: one row per country token, International for a blank field."""
    return _written(spark, _cat(spark, base_dir).star.countries, "bridge_country")


def run_bridge_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The title-genre bridge: one row per genre token, empty tokens kept."""
    return _written(spark, _cat(spark, base_dir).star.genres, "bridge_genre")


def run_bridge_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The title-cast bridge: one row per credited cast name."""
    return _written(spark, _cat(spark, base_dir).star.credits, "bridge_cast")


def run_publish_wide_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the star schema, publish the flattened catalogue view over it and return the view."""
    root = shared_work_root(spark, "wide-view")
    write_star(_cat(spark, base_dir).raw, root)
    return publish_wide_view(spark, root)


def run_explode_title_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per wide row, country token and genre token."""
    return geography.explode_title_lists(_cat(spark, base_dir).wide)


def run_preview_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten raw rows to look at after a load."""
    return clean.preview_raw(_cat(spark, base_dir).raw)


# Staging and profiles.

def run_clean_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned staging copy of raw; stops on a non-blank listing date that does not parse."""
    return write_staging(_cat(spark, base_dir).raw, shared_work_root(spark, "staging"))


def run_stage_with_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned staging table without rows whose listing date cannot be read; those go to a quarantine table."""
    return write_staging(_cat(spark, base_dir).raw, shared_work_root(spark, "staging"), quarantine=True)


def run_preview_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten staging rows by show_id as text, dates as MM-DD-YYYY."""
    return clean.preview_staging(clean.clean_staging(_cat(spark, base_dir).raw, strict=True))


def run_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the cleaned staging columns (a warning report)."""
    return quality.null_profile(clean.staging_for_profiles(_cat(spark, base_dir).raw))


def run_fill_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging values equal to the fill-in defaults."""
    return quality.fill_profile(clean.staging_for_profiles(_cat(spark, base_dir).raw))


def run_fallback_date_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging rows dated 1 January, where the missing-date fallback may have applied."""
    return quality.fallback_date_rows(clean.staging_for_profiles(_cat(spark, base_dir).raw))


def run_dedupe_raw_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw rows with copy counts and a conflict flag per show_id."""
    return clean.dedupe_raw_titles(_cat(spark, base_dir).raw)


# Data tests on the models.

def run_check_not_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of the raw table; raises when it is empty."""
    result = quality.check_not_empty(_cat(spark, base_dir).raw)
    rows = quality.gate(result, what="not-empty check")
    return spark.createDataFrame(rows, result.schema)


def run_check_unique_show_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact keys that occur more than once."""
    return quality.check_unique(_cat(spark, base_dir).star.fact, "show_id")


def run_check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the seven columns declared not null in the star tables."""
    return quality.check_not_null(_cat(spark, base_dir).star.tables())


def run_check_equal_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the title dimension has as many rows as the fact."""
    star = _cat(spark, base_dir).star
    return quality.check_equal_row_count(star.fact, star.titles)


def run_check_accepted_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact type values other than Movie and TV Show."""
    return quality.check_accepted_values(_cat(spark, base_dir).star.fact, "type")


# Star report.

def run_filter_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact after the star report's default type and release-year filter."""
    return filter_fact(_cat(spark, base_dir).star.fact)


def run_enrich_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with numeric duration, duration unit, and year and month added."""
    return makeup.enrich_fact(_cat(spark, base_dir).star.fact)


def run_fact_with_dims(spark: SparkSession, base_dir: str) -> DataFrame:
    """The filtered fact left-joined to its rating and title attributes."""
    c = _cat(spark, base_dir)
    return makeup.fact_with_dims(c.fact_f(), c.star.ratings, c.star.titles)


def run_catalog_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline counts in one row: titles by type and distinct countries, genres, directors."""
    c = _cat(spark, base_dir)
    f = c.fact_f()
    return makeup.catalog_kpis(f, c.kept(c.star.countries, f), c.kept(c.star.genres, f), c.kept(c.star.titles, f))


def run_additions_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles added per year on the star schema, one zero-filled column per type."""
    return makeup.additions_pivot(_cat(spark, base_dir).fact_f())


def run_cumulative_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additions per year added and their running total over the years present."""
    return makeup.cumulative_growth(_cat(spark, base_dir).fact_f())


def run_type_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percentage of filtered titles per type."""
    return makeup.type_share(_cat(spark, base_dir).fact_f())


def run_top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``n`` countries credited on most filtered titles, International included."""
    c = _cat(spark, base_dir)
    return geography.top_countries(c.star.countries, c.fact_f())


def run_country_type_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie and TV show counts for the ``n`` countries with the most titles."""
    c = _cat(spark, base_dir)
    return geography.country_type_split(c.star.countries, c.fact_f())


def run_country_year_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles added per year for the ``n`` leading countries, as a zero-filled grid."""
    c = _cat(spark, base_dir)
    return geography.country_year_grid(c.star.countries, c.fact_f())


def run_top_directors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``n`` director strings on most filtered titles, the top three marked."""
    c = _cat(spark, base_dir)
    return directors.top_directors(c.star.titles, c.fact_f())


def run_director_year_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles added per year for the ``n`` most credited director strings, zero-filled."""
    c = _cat(spark, base_dir)
    return directors.director_year_grid(c.star.titles, c.fact_f())


def run_director_repeat_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage of director strings credited on more than one filtered title."""
    c = _cat(spark, base_dir)
    return directors.director_repeat_rate(c.star.titles, c.fact_f())


def run_director_debuts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Director strings counted by the year of their first dated title."""
    c = _cat(spark, base_dir)
    return directors.director_debuts(c.star.titles, c.fact_f())


def run_top_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``n`` most frequent genres among kept bridge rows; the empty genre counts."""
    c = _cat(spark, base_dir)
    return genres.top_genres(c.kept(c.star.genres))


def run_rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of kept titles per age rating, optionally narrowed to chosen ratings."""
    c = _cat(spark, base_dir)
    return genres.rating_distribution(c.kept(c.star.ratings))


def run_genre_rating_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair counts for the leading genres against the leading ratings."""
    c = _cat(spark, base_dir)
    f = c.fact_f()
    return genres.genre_rating_grid(c.kept(c.star.genres, f), c.kept(c.star.ratings, f))


def run_genre_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles added per year for the ``n`` leading genres among dated titles, zero-filled."""
    c = _cat(spark, base_dir)
    return genres.genre_trend(c.star.genres, c.fact_f())


def run_release_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filtered title, the lag from release to listing and its band."""
    return freshness.release_gaps(_cat(spark, base_dir).fact_f())


def _gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return freshness.release_gaps(_cat(spark, base_dir).fact_f())


def run_gap_bins_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of lag bands, split by movie and TV show."""
    return freshness.gap_bins_by_type(_gaps(spark, base_dir))


def run_avg_gap_by_year_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean lag per year added and type; missing cells stay absent."""
    return freshness.avg_gap_by_year_type(_gaps(spark, base_dir))


def run_gap_year_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag band against year added, zero-filled over every band and year seen."""
    return freshness.gap_year_grid(_gaps(spark, base_dir))


def run_gap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median lag and the shares of fresh (< 1 year) and library (>= 5 years) titles."""
    return freshness.gap_summary(_gaps(spark, base_dir))


def run_approx_gap_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of the lag per type."""
    return freshness.approx_gap_quantiles(_gaps(spark, base_dir))


def run_tv_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filtered TV shows with their season count and season group."""
    return franchises.tv_seasons(_cat(spark, base_dir).fact_f())


def run_season_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and share of TV shows per season count."""
    return franchises.season_distribution(franchises.tv_seasons(_cat(spark, base_dir).fact_f()))


def run_season_group_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """TV shows added per year by season group, zero-filled."""
    c = _cat(spark, base_dir)
    return franchises.season_group_trend(franchises.tv_seasons(c.fact_f()), c.star.titles)


def run_season_genre_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season counts of TV shows in the ``n`` leading TV genres; seasons above ``cap`` dropped."""
    c = _cat(spark, base_dir)
    return franchises.season_genre_grid(franchises.tv_seasons(c.fact_f()), c.star.genres)


def run_season_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of single-season shows, share with three or more, and the most seasons."""
    return franchises.season_summary(franchises.tv_seasons(_cat(spark, base_dir).fact_f()))


def run_flag_sequels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept title rows flagged when the title carries a sequel or series keyword."""
    c = _cat(spark, base_dir)
    return franchises.flag_sequels(c.kept(c.star.titles))


def run_sequel_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standalone against sequel titles, per type of the paired fact rows."""
    c = _cat(spark, base_dir)
    return franchises.sequel_split(franchises.flag_sequels(c.star.titles), c.fact_f())


def run_franchise_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title rows with the franchise base name left after stripping sequel suffixes."""
    return franchises.franchise_base(_cat(spark, base_dir).star.titles)


# Wide report.

def run_additions_by_year_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles added per year and type, over wide rows listed in ``[lo, hi]``."""
    return makeup.additions_by_year_type(_cat(spark, base_dir).weighted())


def run_releases_by_year_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated titles per original release year and type; ``[lo, hi]`` bounds the release year."""
    return makeup.releases_by_year_type(_cat(spark, base_dir).weighted())


def run_releases_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per original release year after the type and genre filters, undated included."""
    return makeup.releases_over_time(_cat(spark, base_dir).weighted())


def run_catalog_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail rows of the catalogue after the type and genre filters."""
    return makeup.catalog_listing(_cat(spark, base_dir).wide)


def run_picked_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filtered catalogue rows per age rating."""
    return makeup.picked_rating_counts(_cat(spark, base_dir).weighted(with_rating=True))


def run_facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report filter choices: types, genre pieces, ratings and release years."""
    return makeup.facet_values(_cat(spark, base_dir).weighted(with_rating=True))


def run_year_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default year ranges: year added over dated wide rows, release year over the fact."""
    c = _cat(spark, base_dir)
    return makeup.year_bounds(c.weighted(), c.star.fact)


def run_added_vs_released(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles added per year beside titles released per year, per type, in one timeline."""
    return makeup.added_vs_released(_cat(spark, base_dir).weighted())


def run_top_countries_per_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``n`` countries with most movies and the ``n`` with most TV shows, ranked."""
    return geography.top_countries_per_type(_cat(spark, base_dir).weighted())


def run_leading_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie and TV counts for the union of the top ``n`` movie and top ``n`` TV countries."""
    return geography.leading_countries(_cat(spark, base_dir).weighted())


def run_country_genre_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each leading country's share across the leading genres, zero-filled."""
    return geography.country_genre_share(_cat(spark, base_dir).weighted())


def run_director_new_vs_returning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year's director credits split into debuting and returning directors."""
    return directors.director_new_vs_returning(_cat(spark, base_dir).weighted(with_titles=True))


def run_franchise_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed movies grouped by franchise base: entries and sequels per franchise."""
    return franchises.franchise_sizes(_cat(spark, base_dir).weighted(with_titles=True))


def run_sequel_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many franchises have each sequel count; the ``n`` commonest buckets."""
    return franchises.sequel_distribution(franchises.franchise_sizes(_cat(spark, base_dir).weighted(with_titles=True)))


def run_first_season_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed TV shows by season count, for the ``n`` smallest season counts."""
    return franchises.first_season_counts(_cat(spark, base_dir).weighted())


def run_second_season_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which genres, directors and age ratings go with TV shows that reach a second season."""
    c = _cat(spark, base_dir)
    return franchises.second_season_links(franchises.tv_seasons(c.fact_f()), c.star)


def run_sequel_runtime_creep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether films get longer along a franchise."""
    return franchises.runtime_by_entry(_cat(spark, base_dir).raw)


def run_director_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether directors bring new titles: the share by directors already listed, per genre, per country and in all."""
    return directors.director_influence(_cat(spark, base_dir).raw)


def run_genre_theme_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that set each genre's descriptions apart from the rest of the catalogue."""
    return genres.genre_theme_words(_cat(spark, base_dir).raw)
