"""Corpus operators against short plain versions, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import mixing, quality_rules, text_arrays, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_of_odd_texts(spark):
    rng = random.Random(3)
    parts = ["a", "b", "é#", "$", " ", " ", "\n", "\t", "\x0b", "\u00a0", "a b a b a b", "\n\n", "𝄞"]
    texts = [None, "", " \n", "word " * 30_000, *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(1500))]
    judged = quality_rules.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r["quality"][n] for n in names) for r in judged} == dict(enumerate(map(measures, texts)))


def plain_verdict(url, sites, words):
    host, path = "", ""
    if url and "://" in url:
        rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fits = []
    for site, verdict in sites.items():
        name, slash, begun = site.partition("/")
        if ("." + host).endswith("." + name) and path.startswith(slash + begun):
            fits.append((1, len(site), site, verdict))
    tokens = re.split("[^a-z0-9]+", (host + path).lower())
    fits += [(0, 0, word, verdict) for word, verdict in words.items() if word in tokens]
    return max(fits)[2:] if fits else (None, "allow")


def test_url_rules_from_a_table(spark):
    rng = random.Random(4)
    host = lambda: ".".join(rng.choices(["a", "b", "shop", "x1", "org", "com", "a\tb"], k=rng.randint(1, 3)))
    path = lambda: "".join(rng.choices(["/", "/a", "/Shop", "/b-1", "x", "."], k=rng.randint(0, 3)))
    sites = {}
    while len(sites) < 150:
        begun = path()
        sites[host().replace("\t", "") + (begun and "/" + begun.lstrip("/"))] = rng.choice(["allow", "block"])
    words = {"shop": "block", "1": "allow"}
    table = [(s, None, v) for s, v in sites.items()] + [(None, w, v) for w, v in words.items()]
    rules = url_filter.read_rules(spark.createDataFrame(table * 2, "site string, word string, verdict string"))
    assert len(rules) == len(table)
    urls = [None, "", "://", "a.com/shop", *(f"http://{host().title()}/{path()[1:]}{rng.choice(['', '?/shop', '#a'])}" for _ in range(3000)), "http://org", "x://com?shop"]
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert [(r["site"]["rule"], r["site"]["verdict"]) for r in found] == [plain_verdict(u, sites, words) for u in urls]


@pytest.mark.parametrize("row", [("a.org/", None, None), ("a.org/", "shop", "block"), (None, None, "block")])
def test_unclear_url_rules_are_an_error(spark, row):
    with pytest.raises(ValueError):
        url_filter.read_rules(spark.createDataFrame([row], "site string, word string, verdict string"))


def test_mix_targets(spark):
    rng = random.Random(6)
    for _ in range(4):
        sources = [(f"s{k}", rng.choice([0, 5, 100, 4000]), float(rng.randint(1, 9))) for k in range(12)] + [("big", 9000, 1.0)]
        table = spark.createDataFrame(sources, "name string, source_size long, weight double")
        found = {r["name"]: r["target"] for r in mixing.source_targets(table, 1.5, 2).collect()}
        full, left = {}, 1.5 * sum(size for _, size, _ in sources)
        while True:
            rest = [(name, size, weight) for name, size, weight in sources if name not in full]
            level = (left - sum(full.values())) / sum(weight for *_, weight in rest)
            over = {name: 2 * size for name, size, weight in rest if weight * level > 2 * size}
            if not over:
                break
            full |= over
        assert found == pytest.approx(full | {name: weight * level for name, _, weight in rest})


def test_toxicity_joins_sentences_by_noisy_or(spark):
    # Made-up sentences; "grumph" and "blarg" stand for insults.
    rng = random.Random(9)
    line = lambda: " ".join(f"w{rng.randint(0, 80)}" for _ in range(6))
    rows = [(k, f"{line()}. {line()} {rng.choice(['grumph', 'blarg']) if k % 4 == 0 else ''}. {line()}") for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(table, spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int"))
    parts = ["you grumph", "w1 w2 w3", "a blarg and a grumph", "", "blarg"]
    texts = [*parts, ". ".join(parts), "! ".join(parts * 2)]
    scores = [r["toxicity"]["score"] for r in toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), model).orderBy("doc_id").collect()]
    clean = math.prod(1 - s for s in scores[: len(parts)])
    assert scores[0] > 0 and scores[1] == 0
    assert scores[-2:] == pytest.approx([1 - clean, 1 - clean**2], abs=1e-5)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["a", "Ab", "é", " ", ".", "\n", "word" * 40]), max_size=120).map("".join), st.integers(1, 5))
def test_long_texts_in_pieces(text, width):
    """A text longer than a slice has the shingles and sentences that it has as a whole."""
    found = []
    with pytest.MonkeyPatch.context() as patch:
        for size in (1 << 20, 32):
            patch.setattr(text_arrays, "SLICE_BYTES", size)
            patch.setattr(toxicity, "SLICE_BYTES", size)
            text_arrays._powers.cache_clear()
            texts = next(text_arrays.slices(pa.array([text]), lower=True, limit=1 << 20))
            parts = toxicity.sentences(texts)
            found.append([*text_arrays.shingle_sets(texts, width), parts.features, parts.first_word, parts.text, parts.start, parts.end])
    text_arrays._powers.cache_clear()
    assert all(np.array_equal(a, b) for a, b in zip(*found))
