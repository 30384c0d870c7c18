"""Periodic runs against a search of every stretch, on texts made up for the tests."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries, repeats


def brute_runs(words):
    """Every stretch that no neighbour extends, by trying all periods from the smallest on."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(12, 2 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


blocks = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 7)), max_size=5)


@settings(max_examples=300, deadline=None)
@given(blocks, st.integers(1, 3))
def test_runs_match_a_search_of_all_stretches(parts, times):
    words = [w for part, n in parts for w in part * n] * times
    assert repeats.find_runs(np.array(words, np.int32)) == brute_runs(words)


@pytest.mark.parametrize("seed", range(4))
def test_runs_of_long_periods(seed):
    draw = random.Random(seed)
    words = []
    while len(words) < 700:
        part = [draw.randrange(1 + seed) for _ in range(draw.randint(1, 90))]
        words += (part * 4)[: draw.randint(1, 4 * len(part))]
    assert repeats.find_runs(np.array(words, np.int32)) == brute_runs(words)


def test_one_word_a_million_times():
    words = np.zeros(1_000_000, np.int32)
    words[500_000] = 1
    assert repeats.find_runs(words) == [(0, 500_000, 1), (500_001, 499_999, 1)]


def test_texts_are_collapsed(spark, monkeypatch):
    rows = [(1, " a  b c\n" * 5 + "d"), (2, None), (3, " \t"), (4, "a b a b"), (None, "x " * 30), (1, "é " * 12)]
    table = spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id long, text string, runs string")
    found = {(r["doc_id"], r["n_words"]): (list(map(tuple, r["runs"])), r["collapsed"]) for r in repeats.repeated_runs(table).collect()}
    assert found == {
        (1, 16): ([(0, 15, 3)], "a b c d"), (2, 0): ([], ""), (3, 0): ([], ""), (4, 4): ([], "a b a b"),
        (None, 30): ([(0, 30, 1)], "x"), (1, 12): ([(0, 12, 1)], "é"),
    }
    assert repeats.repeated_runs(table.limit(0)).count() == 0
    monkeypatch.setattr(repeats, "_BLOCK", 3)
    words, names = repeats.numbered(b"one two  three\none")
    assert [names[k] for k in words] == [b"one", b"two", b"three", b"one"]
    assert repeats._collapsed(words, names, []) == b"one two three one"


def test_run_report_names_the_longest(spark):
    text = "a b " * 7 + "- " + "c " * 14
    row = queries.report_runs(spark.createDataFrame([(1, text), (2, "a")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0].asDict() | {"runs_sha256": 0, "collapsed_sha256": 0} == {
        "doc_id": 1, "n_runs": 2, "start": 0, "length": 14, "period": 2, "exponent_milli": 7000, "runs_sha256": 0, "collapsed_sha256": 0,
    }
    assert (row[1]["n_runs"], row[1]["start"], row[1]["exponent_milli"]) == (0, None, None)
