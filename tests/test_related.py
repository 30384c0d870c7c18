"""Related titles against a comparison of all pairs, with lists cut off early."""

import random

import pytest

from marquee.operators import related
from marquee.operators.related import related_titles
from tests.helpers import collect, normalised, raw_rows


def _all_pairs(rows, n):
    people = {}
    for r in rows:
        names = {p.strip() for c in ("cast", "director") for p in (r.get(c) or "").split(",")} - {"", "Unknown"}
        if r["show_id"] is not None and names:
            people.setdefault(r["show_id"], set()).update(names)
    found = []
    for a, mine in people.items():
        others = [(-len(mine & theirs) / len(mine | theirs), b, len(mine & theirs)) for b, theirs in people.items() if b != a and mine & theirs]
        found += [(a, place, b, shared, -s) for place, (s, b, shared) in enumerate(sorted(others)[:n], start=1)]
    return normalised(found)


@pytest.mark.parametrize(("n", "busy"), [(1, 2), (3, 4), (10, 100)])
def test_equals_a_comparison_of_all_pairs(spark, n, busy):
    """Made-up credits: one actor in most titles, often with the same partners, and many copies of one cast."""
    rng = random.Random(n)
    rows = [dict(show_id=f"s{k}", cast=", ".join({"Star", *rng.choices("ABCDEFGH", k=rng.randint(0, 5))}), director=rng.choice("AXY")) for k in range(70)]
    rows += [dict(show_id=f"c{k}", cast="Star,A , B") for k in range(15)]
    rows += [
        dict(show_id="s1", director="Z"), dict(show_id="alone", cast="Nobody Else"), dict(show_id="blank", cast=" , ", director="Unknown"),
        dict(show_id=None, cast="Star"), dict(show_id="s2"), rows[3],
    ]
    assert collect(related_titles(raw_rows(spark, rows), n=n, busy=busy)) == _all_pairs(rows, n)


def test_without_titles(spark):
    assert collect(related_titles(raw_rows(spark, []))) == []


def test_compares_few_titles_of_a_busy_person(spark, monkeypatch):
    """Made-up credits: 60 titles share one actor, each with a partner of its own."""
    compared, compare = [], related._compared
    monkeypatch.setattr(related, "_compared", lambda *given: compared.append(compare(*given)) or compared[-1])
    rows = [dict(show_id=f"s{k}", cast=f"Star, P{k}") for k in range(60)]
    assert collect(related_titles(raw_rows(spark, rows))) == _all_pairs(rows, 10)
    assert sum(found.count() for found in compared) <= 60 * 11
