"""People analytics against brute-force versions and stated error bounds."""

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from marquee.operators import duplicates, people
from marquee.operators.star import bridge_cast, build_star
from marquee.plans import freshness
from marquee.plans.catalog import Catalog
from marquee.sources.tables import read_input
from tests.helpers import raw_rows


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_show = {}
    for show, name in edges:
        find(name)
        if show is not None:
            by_show.setdefault(show, []).append(name)
    for names in by_show.values():
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for name in parent:
        groups.setdefault(find(name), []).append(name)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_small_graph(spark):
    raw = raw_rows(spark, [
        dict(show_id="t1", cast="Zed, Amy"),
        dict(show_id="t2", cast="Amy, Bob"),
        dict(show_id="t3", cast="Cy"),
        dict(show_id="t4", cast="Dee, Eve"),
        dict(show_id="t4", cast="Fay"),
        dict(show_id=None, cast="Gus, Hal"),
        dict(show_id="t5", cast="Bob"),
    ])
    got = {r.cast_name: (r.component, r.component_size) for r in people.cast_components(bridge_cast(raw)).collect()}
    assert got["Zed"] == ("Amy", 3) and got["Bob"] == ("Amy", 3)
    assert got["Cy"] == ("Cy", 1)
    assert got["Fay"] == ("Dee", 3)
    assert got["Gus"] == ("Gus", 1) and got["Hal"] == ("Hal", 1)


def test_components_match_union_find(spark, data_dir):
    credits = bridge_cast(read_input(spark, f"{data_dir}/sf0.001", "raw_titles"))
    edges = [(r.show_id, r.cast_name) for r in credits.collect()]
    expected = _union_find(edges)
    got = {r.cast_name: (r.component, r.component_size) for r in people.cast_components(credits).collect()}
    assert got == expected


def test_duplicate_candidates_brute_force(spark):
    rows = [
        dict(show_id="a", type="Movie", title="Café  Noir", release_year=2020),
        dict(show_id="b", type="movie ", title="CAFÉ noir", release_year=2020),
        dict(show_id="c", type="Movie", title="Straße", release_year=2020),
        dict(show_id="d", type="Movie", title="STRASSE", release_year=2020),
        dict(show_id="e", type="Movie", title="Café Noir", release_year=2021),
        dict(show_id="a", type="Movie", title="Café Noir", release_year=2020),
        dict(show_id=None, type="Movie", title="Café Noir", release_year=2020),
        dict(show_id="f", type="Movie", title="  ", release_year=2020),
    ]
    got = sorted((r.norm_title, r.show_id, r.group_size) for r in duplicates.duplicate_title_candidates(raw_rows(spark, rows)).collect())

    def norm(s):
        return " ".join(unicodedata.normalize("NFC", s).casefold().split())

    groups = {}
    for r in rows:
        if r["show_id"] and r["title"].strip() and r["type"].strip():
            groups.setdefault((norm(r["title"]), norm(r["type"]), r["release_year"]), set()).add(r["show_id"])
    expected = sorted((k[0], sid, len(ids)) for k, ids in groups.items() if len(ids) > 1 for sid in ids)
    assert got == expected
    assert ("café noir", "b", 2) in got and ("strasse", "d", 2) in got


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_dir, sf):
    raw = read_input(spark, f"{data_dir}/{sf}", "raw_titles")
    star = build_star(raw)
    est = {r.year_added: r for r in people.approx_distinct_people(star.credits, people.director_credits(raw), star.fact).collect()}
    years = star.fact.filter(F.col("date_added").isNotNull()).select("show_id", F.year("date_added").alias("y")).distinct()
    exact_cast = {r.y: r.n for r in star.credits.join(years, "show_id").groupBy("y").agg(F.count_distinct("cast_name").alias("n")).collect()}
    exact_dir = {r.y: r.n for r in people.director_credits(raw).join(years, "show_id").groupBy("y").agg(F.count_distinct("name").alias("n")).collect()}
    for y, row in est.items():
        for estimate, exact in ((row.distinct_cast, exact_cast.get(y, 0)), (row.distinct_directors, exact_dir.get(y, 0))):
            assert (estimate == 0) == (exact == 0)
            assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_top_cast_within_bounds(spark, data_dir, sf):
    credits = bridge_cast(read_input(spark, f"{data_dir}/{sf}", "raw_titles"))
    exact = {r.cast_name: r["count"] for r in credits.groupBy("cast_name").count().collect()}
    n = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = {r.cast_name: r.credits for r in people.top_cast(credits).collect()}
    assert len(got) <= 20
    for name, c in exact.items():
        if c > c20 + 0.001 * n:
            assert name in got
        if c < c20 - 0.001 * n:
            assert name not in got
    for name, estimate in got.items():
        assert abs(estimate - exact[name]) <= 0.001 * n


def test_approx_quantiles_rank_error(spark, data_dir):
    gaps = freshness.release_gaps(Catalog.from_dir(spark, f"{data_dir}/sf0.01").fact_f())
    values = {}
    for r in gaps.select("type", "gap_years").collect():
        values.setdefault(r.type, []).append(r.gap_years)
    for r in freshness.approx_gap_quantiles(gaps).collect():
        xs = sorted(values[r.type])
        n = len(xs)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, "estimate must be an observed gap"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("k", [5, 20])
def test_top_cast_k(spark, data_dir, k):
    credits = bridge_cast(read_input(spark, f"{data_dir}/sf0.001", "raw_titles"))
    assert people.top_cast(credits, k).count() == k
