"""Corpus operators against brute-force versions and round trips, on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import digest_index, mixing, near_duplicates, packing, quality_rules, queries, sharding, toxicity, url_filter, warc, word_pieces

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up prose, with odd rows: NULLs, empty and very long texts, repeated rows and a clashing column name.
rng = random.Random(5)
VOCABULARY = [f"w{k}" for k in range(400)]


def prose(n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def edited(text, n):
    words = text.split(" ")
    for k in rng.sample(range(len(words)), n):
        words[k] = f"new{rng.random()}"
    return " ".join(words)


def corpus():
    base, long = prose(150), prose(20_000)
    texts = [base, base, base.upper(), *(edited(base, k % 5) for k in range(40)), long, edited(long, 9), "", None, " \n ", "one two", "One  two", "one"]
    texts += [prose(rng.randint(5, 80)) for _ in range(60)]
    rows = [(k, t, "en", f"s{k % 4}" if k % 9 else None, 0, "x") for k, t in enumerate(texts)]
    return rows + [rows[3], (None, base, None, None, None, None), (7, prose(30), "en", "s1", 0, "x")]


ROWS = corpus()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abc", min_size=1, max_size=5), max_size=12), st.text("abc", max_size=12))
def test_pieces_match_greedy_longest_match(pieces, word):
    pieces, left, n = {p.encode() for p in pieces}, word.encode(), 0
    while left:
        cut = max((k for k in range(1, len(left) + 1) if left[:k] in pieces), default=None)
        if cut is None:
            n = -1
            break
        left, n = left[cut:], n + 1
    assert word_pieces.PieceAutomaton.build(pieces).count(word.encode()) == n


def test_count_pieces(documents, nothing):
    pieces = [b" w", b" ", b"w", *(str(k).encode() for k in range(10)), b"12"]
    got = {r["doc_id"]: r["pieces"] for r in word_pieces.count_pieces(documents, pieces).collect()}
    assert tuple(got[46]) == (0, 0, 0) and tuple(got[45]) == (0, 0, 0)
    assert got[48]["n_unknown"] == 2
    assert word_pieces.count_pieces(nothing, pieces).count() == 0


def brute_components(rows, width, percent):
    sets = []
    for row in rows:
        words = WORD.findall((row[1] or "").lower())
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    members = defaultdict(list)
    for k, r in enumerate(root):
        members[r].append(rows[k][0])
    smallest = {r: min((i for i in ids if i is not None), default=None) for r, ids in members.items()}
    return Counter((row[0], len(sets[k]), smallest[root[k]]) for k, row in enumerate(rows))


@pytest.mark.parametrize("width, percent, block", [(3, 85, None), (5, 80, None), (3, 85, 8)])
def test_near_duplicates_match_all_pairs(documents, monkeypatch, width, percent, block):
    if block:
        monkeypatch.setattr(near_duplicates, "LIST_BLOCK", block)
        monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK", block)
    found = near_duplicates.near_duplicates(documents, width, percent).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == brute_components(ROWS, width, percent)


def test_near_copies_go_without_other_texts_of_their_id(spark):
    text, other = " ".join(VOCABULARY[:150]), " ".join(VOCABULARY[200:300])
    rows = [(1, text), (2, f"{text} more"), (2, other), (None, f"{text} again")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, text), (2, other)]


def test_empty_tables(nothing, spark):
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert digest_index.drop_copies(nothing, digest_index.new_index(spark), "one").count() == 0
    assert packing.pack(queries.sized_documents(nothing)).count() == 0
    assert mixing.mixed(nothing, queries.plan_mix(nothing)).count() == 0
    assert quality_rules.judge_quality(nothing).count() == 0


def test_exact_copies_over_two_batches(documents, spark):
    index = digest_index.new_index(spark)
    kept = digest_index.drop_copies(documents, index, "one").collect()
    groups = defaultdict(list)
    for row in ROWS:
        groups[row[1] or ""].append(-1 if row[0] is None else row[0])
    best = sorted((text, max(ids)) for text, ids in groups.items())
    assert sorted((r["text"] or "", r["doc_id"]) for r in kept) == best
    # The job stops before, while or after it adds the batch, and runs again.
    digest_index.add_batch(spark.createDataFrame(kept[:20], documents.schema), index, "one")
    for _ in range(2):
        again = digest_index.drop_copies(documents, index, "one")
        assert again.columns == documents.columns
        assert sorted((r["text"] or "", r["doc_id"]) for r in again.collect()) == best
        digest_index.add_batch(spark.createDataFrame(kept, documents.schema), index, "one")
        assert spark.table(index).count() == len(best)
    more = documents.limit(30).unionByName(spark.createDataFrame([(5000, "new", None, None, None, None)], DOCUMENT))
    assert [r["doc_id"] for r in digest_index.drop_copies(more, index, "two").collect()] == [5000]
    sha = lambda text: hashlib.sha256(text.encode()).digest()
    expected = Counter((row[0], sha(row[1] or ""), max(ids), len(ids)) for row in ROWS for ids in [groups[row[1] or ""]])
    found = digest_index.find_copies(documents, index, "two").collect()
    assert Counter((r["doc_id"], bytes(r["digest"]), r["keep_id"], r["group_size"]) for r in found) == expected


def test_quality_measures(documents):
    text = "a b c d e x a b c d e\n###\na b\n\na b\n"
    row = documents.sparkSession.createDataFrame([(1, text, None, None, None, None)], DOCUMENT)
    found = quality_rules.judge_quality(row).first()["quality"]
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"], found["n_repeat_words"]) == (16, 18, 3, 1, 10)
    judged = quality_rules.judge_quality(documents)
    assert judged.columns == [*documents.columns, "quality"] and judged.count() == len(ROWS)


def test_toxic_words_are_learned_from_document_labels(spark):
    # Made-up sentences; "grumph" stands for an insult.
    def text(toxic):
        lines = [prose(6) for _ in range(rng.randint(1, 9))]
        if toxic:
            lines.insert(rng.randrange(len(lines) + 1), f"{prose(2)} grumph {prose(2)}")
        return ". ".join(lines)

    rows = [(k, text(k % 5 == 0)) for k in range(600)]
    table = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score(table, toxicity.train(table, labels)).collect()}
    assert sum((scored[k]["score"] >= 0.3) == (k % 5 == 0) for k in range(400, 600)) >= 198
    assert sum("grumph" in scored[k]["sentence"] for k in range(400, 600, 5)) >= 39
    assert scored[900]["score"] == scored[901]["score"] == 0
    assert toxicity.score(table, toxicity.train(table, labels.limit(0))).count() == 602


def test_long_clean_texts_are_not_toxic(spark):
    # Made-up sentences; "grumph" stands for an insult.
    words = random.Random(8)
    line = lambda: " ".join(words.choice(VOCABULARY) for _ in range(6))
    texts = [". ".join([line() for _ in range(words.randint(1, 9))] + ["you grumph"] * (k % 5 == 0)) for k in range(1200)]
    clean = ". ".join(t for k, t in enumerate(texts) if k >= 800 and k % 5)
    rows = [*enumerate(texts), (2000, ". ".join([clean] * 20)), (2001, ". ".join([clean] * 20 + ["you grumph"]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(800)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score(table, toxicity.train(table, labels)).filter("doc_id >= 2000").collect()}
    assert scored[2000]["score"] < 0.3 <= scored[2001]["score"]
    assert "grumph" in scored[2001]["sentence"]


def test_packing_keeps_every_word_and_parts_copies(documents):
    sized = queries.sized_documents(documents).coalesce(1)
    cluster = defaultdict(set)
    for r in sized.collect():
        cluster[r["doc_id"]].add(r["cluster"])
    rows = packing.pack(sized, capacity=256).collect()
    assert sum(r["n_words"] for r in rows) == sum(len(WORD.findall(r[1] or "")) for r in ROWS)
    sequences = defaultdict(list)
    for r in rows:
        if r["n_words"]:
            sequences[r["sequence"]].append(r)
    for held in sequences.values():
        held.sort(key=lambda r: r["position"])
        assert all(a["position"] + a["n_words"] == b["position"] for a, b in zip(held, held[1:]))
        assert held[0]["position"] == 0 and held[-1]["position"] + held[-1]["n_words"] <= 256
        once = [c for r in held if len(cluster[r["doc_id"]]) == 1 for c in cluster[r["doc_id"]]]
        assert len(once) == len(set(once))


def fullest_that_fits(sizes, sources, clusters, capacity):
    """Best fit by looking at every sequence for every document."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    source = dict(zip(order, packing._source_bits([sources[i] for i in order], sizes, capacity)))
    room, held, placed = [], [], {}
    for i in order:
        own = {("source", source[i]), ("cluster", clusters[i])}
        fits = [(room[s], s) for s in range(len(room)) if room[s] >= sizes[i] and not held[s] & own]
        if not fits:
            room.append(capacity)
            held.append(set())
        s = min(fits)[1] if fits else len(room) - 1
        placed[i] = s, capacity - room[s]
        room[s] -= sizes[i]
        held[s] |= own
    return [placed[i] for i in range(len(sizes))]


@given(st.lists(st.tuples(st.integers(1, 40), st.sampled_from("aaab"), st.integers(0, 12)), min_size=1, max_size=60))
def test_packing_matches_a_search_of_all_sequences(documents):
    assert packing.best_fit(*map(list, zip(*documents)), 40) == fullest_that_fits(*map(list, zip(*documents)), 40)


def test_packing_does_not_depend_on_batches(spark, documents, monkeypatch):
    sized, setting = queries.sized_documents(documents).coalesce(1), "spark.sql.execution.arrow.maxRecordsPerBatch"
    found = []
    for n in (7, 10_000):
        spark.conf.set(setting, n)
        found.append(sorted(map(str, packing.pack(sized, capacity=256).collect())))
    spark.conf.unset(setting)
    assert found[0] == found[1]


def test_mix_reaches_targets(spark):
    rows = [(k, "big" if k % 3 else None if k % 2 else f"s{k % 7}", k % 50) for k in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("big", 1.0), (None, 5.0), *((f"s{k}", 2.0) for k in range(7))], "source string, weight double")
    taken = mixing.times_taken(table, mixing.plan_mix(table, weights)).collect()
    sizes, words, targets = Counter(), Counter(), {}
    for r in taken:
        sizes[r["source"]] += r["size"]
        words[r["source"]] += r["size"] * r["mix"]["times"]
        targets[r["source"]] = r["mix"]["target"]
        assert 0 <= r["mix"]["times"] <= 2
    assert len(taken) == len(rows)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(words[s] - targets[s]) <= 50 and targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)


def test_shards_are_even_and_keep_ties_together(spark):
    rows = [(k, 50 + k % 97, k * 7919 % 2**32 if k % 10 else 5, float(k % 13) if k % 10 else 1.0, None if k % 10 else 2.0) for k in range(5000)]
    table = spark.createDataFrame(rows, "doc_id long, size long, tie long, a double, b double").repartition(5)
    placed = sharding.shard(table, ["a", "b"], 7).collect()
    size, slots = Counter(), defaultdict(list)
    for r in placed:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len({r["shard"] for r in placed if r["tie"] == 5}) == 1
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.25 * sum(size.values()) / 7


def test_thousands_of_shards(spark):
    rows = spark.range(40_000).selectExpr("id", "10 + id % 7 AS size", "crc32(cast(id AS string)) AS tie", "cast(id % 100 AS double) AS a", "cast(id AS double) AS b")
    sizes = sharding.shard(rows, ["a", "b"], 1_500).groupBy("shard").agg({"size": "sum", "slot": "max", "*": "count"}).collect()
    assert sorted(r["shard"] for r in sizes) == list(range(1_500))
    assert all(r["max(slot)"] == r["count(1)"] - 1 for r in sizes)
    mean = sum(r["sum(size)"] for r in sizes) / 1_500
    assert all(abs(r["sum(size)"] - mean) <= 16 * 11 / 2 for r in sizes)


def test_shards_split_copies_that_fill_more_than_one(spark):
    rows = [(k, 100, 5 if k % 3 else k, 1.0 if k % 3 else float(k % 11)) for k in range(3000)]
    placed = sharding.shard(spark.createDataFrame(rows, "doc_id long, size long, tie long, a double").repartition(4), ["a"], 6).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(3000))
    assert all(abs(n - 500) <= 5 for n in Counter(r["shard"] for r in placed).values())
    assert len({(r["shard"], r["slot"]) for r in placed}) == 3000


@pytest.mark.parametrize("dimensions, together", [(["a", "b"], True), (["a"], False)])
def test_shards_stay_even_around_copies_that_nearly_fill_one(spark, dimensions, together):
    # The copies are in the middle by ``a`` and at the end by ``b``.
    rows = [(k, 100, 5, 50.0, 100.0) if k < 450 else (k, 100, k, float(k * 37 % 101), float(k * 53 % 97)) for k in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, size long, tie long, a double, b double").repartition(4)
    placed = sharding.shard(table, dimensions, 4).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(2000))
    assert all(abs(n - 500) <= 5 for n in Counter(r["shard"] for r in placed).values())
    assert (len({r["shard"] for r in placed if r["tie"] == 5}) == 1) == together


def test_url_rules(spark):
    urls = {
        "http://a.org/x": ("org/", "allow"), "https://example.org/es/1": ("example.org/es/", "block"), "http://M.Example.ORG/en/12": ("example.org/en/1", "block"),
        "http://org": (None, "allow"), "http://notexample.org/en/1": ("org/", "allow"), "x://b.com/casino?q": ("casino", "block"),
        "x://b.com/casinos": (None, "allow"), "x://b.com/de/casino": ("com/de/", "block"), "nothing": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    rules = [url_filter.site_rule(s, v) for s, v in queries.SITES.items()] + url_filter.unwanted_pages()
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r["url"]: (r["site"]["rule"], r["site"]["verdict"]) for r in found} == urls


def test_archives_come_back_whole(spark, work_root):
    pages = [(k, f"http://x/{k}", f"page é {k % 6}" if k % 4 else None) for k in range(40)] + [(None, None, "page é 1")]
    folder = f"file://{work_root}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    first = {}
    for k, _, html in pages[:40]:
        first.setdefault(html or "", k)
    got = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(pages)
    for k, url, html in pages:
        payload, refers = (html or "").encode(), None if first[html or ""] == k else first[html or ""]
        assert (got[k]["url"], got[k]["payload_bytes"], got[k]["payload_digest"]) == (url or "", len(payload), warc.payload_digest(payload))
        assert (got[k]["refers_to"], got[k]["payload"]) == (refers, None if refers is not None else payload)


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_reads_on_after_damage(packed):
    records = [warc.format_record(k, f"http://x/{k}", bytes([65 + k]) * 3000, None) for k in range(6)]
    if packed:
        pack = lambda r: (c := zlib.compressobj(6, zlib.DEFLATED, 31)).compress(r) + c.flush()
        records = [pack(r) for r in records]
    # Deliberately corrupted: the second record is overwritten in the middle, the last one cut off.
    middle = len(records[1]) // 2
    records[1] = records[1][:middle] + b"\x00" * 9 + records[1][middle + 9 :]
    records[5] = records[5][:-20]
    found = list(warc.read_records(pa.BufferReader(b"".join(records))))
    assert [r["page_id"] for r in found if "page_id" in r] == [0, 2, 3, 4]
    gaps = [(r["offset"], r["length"]) for r in found if r.get("problem")]
    assert gaps == [(len(records[0]), len(records[1])), (sum(map(len, records[:5])), len(records[5]))]


def test_salvage_within_one_member():
    records = [warc.format_record(k, f"http://x/{k}", bytes([65 + k]) * 3000, None) for k in range(6)]
    # Deliberately corrupted: the third record has another length than it says.
    records[2] = records[2].replace(b"C" * 3000, b"C" * 2990)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    packed = pack.compress(b"".join(records)) + pack.flush()
    found = list(warc.read_records(pa.BufferReader(packed)))
    assert [r["page_id"] for r in found if "page_id" in r] == [0, 1, 3, 4, 5]
    assert [(r["offset"], r["length"]) for r in found if r.get("problem")] == [(0, len(packed))]
    whole = warc.format_record(9, "http://x/9", rng.randbytes(400_000), None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    cut = (pack.compress(records[0] + whole) + pack.flush())[:-1000]
    found = list(warc.read_records(pa.BufferReader(cut + packed)))
    assert [r["page_id"] for r in found if "page_id" in r] == [0, 0, 1, 3, 4, 5]


def test_long_gaps_and_wrong_lengths_in_plain_archives():
    record = warc.format_record(1, "http://x/1", b"a" * 300_000, None)
    # Deliberately corrupted: zeros for a record, and a length that leads far beyond it or past the end.
    wrong = [record.replace(b"Content-Length: 3000", b"Content-Length: %d" % n, 1) for n in (30, 90000000)]
    archive = record + bytes(80 << 20) + wrong[0] + record + wrong[1] + record
    found = list(warc.read_records(pa.BufferReader(archive)))
    assert [r.get("page_id") for r in found] == [1, None, 1, None, 1]
    assert sum(r["length"] for r in found) == len(archive)


def test_payload_digests_of_other_kinds():
    payload = b"a page"
    own = f"sha1:{warc.payload_digest(payload)}".encode()
    record = warc.format_record(1, "http://x/1", payload, None)
    hexed = {name: hashlib.new(name, payload).hexdigest() for name in ("sha1", "sha256", "md5")}
    for digest in [*(f"{name}:{value}" for name, value in hexed.items()), "crc9:12", hexed["md5"]]:
        assert warc.parse_record(record.replace(own, digest.encode()))[0]["payload"] == payload
    for name, value in hexed.items():
        with pytest.raises(warc.Damaged):
            warc.parse_record(record.replace(own, f"{name}:{value[::-1]}".encode()))


def test_vocabulary_file_counts(spark, data_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files here")
    counted = queries.run_token_counts(spark, f"{data_dir}/sf0.001")
    assert counted.filter("n_unknown > 0 or n_pieces < n_words").count() == 0


def test_url_query_tells_site_rules_from_words(spark, work_root):
    urls = ["https://example.org/es/pills", "http://shop.net/pills", "http://shop.net/", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{work_root}/pages.parquet")
    found = {r.page_id: (r.rule, r.verdict, r.word) for r in queries.run_url_filter(spark, work_root).collect()}
    assert found == {0: ("example.org/es/", "block", None), 1: (None, "block", "pills"), 2: (None, "allow", None), 3: (None, "allow", None)}
