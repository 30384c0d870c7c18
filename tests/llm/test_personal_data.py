"""Personal data against plain regular expressions.  All addresses, numbers and names are made up for the tests."""

import random
import re

import pytest

from marquee.llm import personal_data, queries


def luhn(digits):
    worth = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(w - 9 * (w > 9) for w in worth) % 10 == 0


def brute(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return {name: [(m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m)] for name, pattern, valid in kinds}


def texts():
    draw = random.Random(4)
    parts = [
        "a@b.c", "x.y%z@mail-1.example.org", "_d@e.f", "@", ".", "1.2.3.4", "255.0.00255.9", "256.1.1.1", "1.2.3", "4539578763621486", "4539 5787-6362 1486",
        "+1 (555) 010-9999", "+49.30-1", "+1", "é", "🙂", " ", "  ", "-", "7", "12", "word", "\n", "(", "4111111111111111", "+4111111111111111",
    ]
    made = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 40))) for _ in range(300)]
    return [None, "", " ", *made, "x " * 50 + "1.1.1.1 é " * 1500]


def test_items_match_plain_patterns(spark):
    rows = list(enumerate(texts()))
    table = spark.createDataFrame([*rows, (None, "a@b.c")], "doc_id long, text string").repartition(3)
    terms = spark.createDataFrame([], "term string, disclosure double, removed boolean")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table, terms).collect()}
    assert len(found) == len(rows) + 1
    for doc_id, text in rows:
        assert {k.name: [(s["start"], s["end"]) for s in found[doc_id][k.name]] for k in personal_data.KINDS} == brute(text), text


@pytest.fixture(scope="module")
def letters(spark):
    """Invented letters: "Zorblatt" and "quimby" only stand beside one number each, in different sentences."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(3))
    rows = [f"{word()} {word()} {word()} {word()}" for _ in range(3000)]
    for k in range(40):
        rows.append(f"{word()} {word()} Zorblatt {word()} +1 (555) 010-0001 {word()} {word()}")
        rows.append(f"{word()} quimby {word()} {'+1 (555) 010-0002' if k % 4 else word()} {word()}")
        rows.append("one passage of copied words with 10.0.0.7 in it")
    rows.append("Zorblatt wrote to quimby and a.b@example.org")
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(rows)] + [(None, None, "x"), (1, "", "x")], "doc_id long, text string, term string")


def test_words_that_reveal_a_number(spark, letters):
    terms = personal_data.revealing_terms(letters)
    assert {r["term"]: r["removed"] for r in terms.collect()} == {"zorblatt": True, "quimby": False}
    last = letters.filter("text like 'Zorblatt wrote%'")
    spans = personal_data.find_personal_data(last, terms).first()
    assert [s["value"] for s in spans["term"]] == ["Zorblatt", "quimby"] and spans["term"][1]["start"] == 18
    clean = personal_data.sanitized(letters, terms)
    assert clean.columns == letters.columns and clean.count() == letters.count()
    assert clean.filter("text like '%wrote%'").first()["text"] == " wrote to [word] and [email]"
    assert clean.filter("text like 'one passage%'").first()["text"] == "one passage of copied words with [ip] in it"
    assert clean.filter("text is null").count() == 1


def test_report_and_empty_tables(spark, letters):
    row = queries.report_personal_data(letters).filter("spans like '%term%'").orderBy("doc_id").collect()[-1]
    assert (row["n_email"], row["n_phone"], row["spans"]) == (1, 0, "email:29:44,term:0:8,term:18:24")
    assert queries.report_personal_data(letters.limit(0)).count() == 0
