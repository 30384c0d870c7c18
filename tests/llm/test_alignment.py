"""Token alignment against whole texts encoded at once, on texts made up for the tests."""

import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from marquee.llm import alignment


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files here")
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def pair(files):
    return alignment.TokenizerPair(*files)


def ends(ids, contents):
    at, out = 0, {}
    for n in ids:
        at += len(contents[n])
        out[at] = n
    return out


def brute(pair, text):
    """Groups and links of a text whose tokens both tokenizers make in one go."""
    a, b = pair.a.encode(f" {text}", add_special_tokens=False).ids, pair.b.encode(text)
    if not text or b"".join(pair.bytes_a[n] for n in a) != f" {text}".encode() or b"".join(pair.bytes_b[n] for n in b) != f" {text}".encode():
        return 0, 0, "", []
    groups, links, last = [], [], 0
    sides = ends(a, pair.bytes_a), ends(b, pair.bytes_b)
    for at in sorted(sides[0].keys() & sides[1].keys()):
        groups.append("|".join(",".join(str(n) for end, n in side.items() if last < end <= at) for side in sides))
        links.append((sides[0][at], sides[1][at]))
        last = at
    return len(a), len(b), ";".join(groups), links


def texts():
    draw = random.Random(3)
    parts = ["word", "Wörter", "naïve", " ", "  ", "\n", " \n", "\t", "日本語の文章", "🙂", "x1.2.3.4", "it's", "'s", "0123456789" * 9, "<|endoftext|>", "<s>", "\x1c", " ", "　", "é", "--", "a" * 300]
    made = ["".join(draw.choice(parts) + draw.choice(["", " ", " "]) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    return [None, "", " ", "\n", "a▁b c", *made, *made[:3], " ".join(made)]


def test_ranges_of_a_text_join_to_the_whole(pair):
    for text in filter(None, texts()):
        n_a, n_b, groups, links = brute(pair, text)
        for size in (7, 64, 1 << 16):
            parts = [pair.part(*r) for r in alignment.ranges(text, size)]
            left = right = alignment.Fragment()
            for f, g in zip(parts, reversed(parts)):
                left, right = alignment.join(left, f), alignment.join(g, right)
            for found in (left, right):
                if not found.valid:
                    assert n_a == 0
                    continue
                assert (found.n_a, found.n_b, found.tail_a, found.tail_b) == (n_a, n_b, "", "")
                assert f"{found.head_a}|{found.head_b}" + (f";{found.closed}" if found.closed else "") == groups
                assert dict(zip(found.pairs.tolist(), found.times.tolist())) == Counter(a << 32 | b for a, b in links)


@pytest.mark.parametrize("heavy", [1e-5, 0.01, 2])
def test_links_are_counted_over_the_corpus(spark, files, pair, monkeypatch, heavy):
    monkeypatch.setattr(alignment, "RANGE", 200)
    monkeypatch.setattr(alignment, "JOINED", 3)
    monkeypatch.setattr(alignment, "HEAVY_SHARE", heavy)
    rows = [(k if k % 9 else None, t, "x") for k, t in enumerate(texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    aligned = alignment.align(table, *files)
    found = aligned.join(alignment.count_links(aligned), "row").collect()
    made = [(r[0], *brute(pair, r[1] or "")) for r in rows]
    counts = Counter(link for *_, links in made for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = Counter(
        (doc_id, n_a, n_b, groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for doc_id, n_a, n_b, groups, links in made
    )
    assert Counter((r["doc_id"], r["n_a"], r["n_b"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in found) == expected


def test_no_documents(spark, files):
    aligned = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert aligned.join(alignment.count_links(aligned), "row").count() == 0


def test_results_are_passed_on_before_many_gather(monkeypatch):
    """Made-up groups of 400,000 characters a text."""
    class Pair:
        def part(self, *given):
            return alignment.Fragment(closed="1|1;" * 100_000)

    class Files:
        value = ()

    monkeypatch.setattr(alignment, "_pair", lambda: Pair())
    columns = {c: pa.array([0] * 30) for c in ("row", "doc_id", "part", "least", "most")} | {"text": pa.array(["a"] * 30)}
    found = list(alignment._fragments(iter([pa.record_batch(columns)]), Files))
    assert sum(batch.num_rows for batch in found) == 30
    assert max(batch.nbytes for batch in found) < 3 << 20
