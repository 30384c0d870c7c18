"""The rating model's held-out accuracy, and plan shape checks on the reports."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import rating_model
from marquee.plans import reports
from marquee.sources.tables import read_input
from tests.helpers import raw_rows


def test_rating_model_learns_what_decides_the_rating(spark):
    # Made-up titles: an accented genre and a one-letter word decide the rating.
    rows = []
    for k in range(400):
        child = k % 3 == 0
        mark = "x" if k % 2 else "y"
        rating = "TV-Y" if child else "R" if mark == "x" else "PG"
        rows.append(dict(show_id=f"s{k}", type="Movie", listed_in="Él" if child else "Drama", description=f"{mark} {mark} story", rating=rating))
    features = rating_model.rating_features(raw_rows(spark, rows))
    number = F.substring("show_id", 2, 9).cast("int")
    scored = rating_model.fit_rating_model(features.filter(number < 300)).predict(features.filter(number >= 300))
    assert scored.filter(F.col("predicted_rating") == F.col("rating")).count() >= 95


def test_rating_imputation_fills_every_blank(spark, data_dir):
    out = rating_model.rating_imputation(read_input(spark, f"{data_dir}/sf0.001", "raw_titles"))
    assert out.filter(F.col("filled_rating").isNull()).count() == 0
    assert out.count() == read_input(spark, f"{data_dir}/sf0.001", "raw_titles").count()


REPORTS = [
    "additions_by_year_type", "top_countries", "country_year_grid", "genre_rating_grid", "country_genre_share",
    "director_new_vs_returning", "leading_countries", "season_genre_grid", "publish_wide_view", "catalog_kpis",
]


@pytest.mark.parametrize("name", REPORTS)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, data_dir, name):
    df = getattr(reports, "run_" + name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = reports.run_additions_pivot(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<type:string,date_added:string,release_year:bigint>" in plan
    assert "IsNotNull(type)" in plan
