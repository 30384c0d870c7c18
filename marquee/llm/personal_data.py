"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form.  A word can reveal one of them
without containing it, such as a nickname that only ever stands beside one
phone number.  How much a word reveals is measured over the whole corpus: the
information that the word gives about the item, as a share of all the
information that the item has.  Words above a threshold are generalised, and
those above a second one are removed.

    terms = revealing_terms(documents)
    spans = find_personal_data(documents, terms)
    texts = sanitized(documents, terms)

Everything is made of Spark expressions, joins and aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import stage

#: Share of an item's information from which a word is generalised, and from which it is removed.
GENERALISED_FROM = 0.9
REMOVED_FROM = 0.98

#: Mentions that a word must share with an item, and bits by which the words before it must differ among them.
#: Copies of one passage are no evidence: there, a word always follows the same one.
LEAST_MENTIONS = 3
LEAST_VARIETY = 1.0

#: Characters on each side of an item in which words are taken to belong to it.
CONTEXT = 80

#: Values summed at a time in running sums.
_BLOCK = 512

_NO_LETTERS = r"[^\p{L}]+"


@dataclass(frozen=True)
class Kind:
    """Items of one form: a pattern, and a test of what it matches.

    Patterns don't look for a match inside of what they have tried before, so
    that long texts take no longer by the character than short ones.
    """

    name: str
    pattern: str

    def valid(self, value: Column) -> Column:
        digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        if self.name == "ip":
            return value.rlike(r"\A(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|\z)){4}\z")
        if self.name == "card":
            return digits.between(16, 19) & (_luhn_sum(F.reverse(F.regexp_replace(value, "[^0-9]", ""))) % 10 == 0)
        return digits.between(8, 15) if self.name == "phone" else F.lit(True)

    def holds(self, span: Column) -> Column:
        return self.valid(span["value"])

    def label(self, value: Column) -> Column:
        return F.when(self.valid(value), F.lit(f"[{self.name}]")).otherwise(value)


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)


def _luhn_sum(reversed_digits: Column) -> Column:
    """The check sum of a card number: every second digit from the right counts twice, less 9 if above 9."""

    def worth(i: Column) -> Column:
        digit = F.substr(reversed_digits, i + 1, F.lit(1)).cast("int") * (i % 2 + 1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(reversed_digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i))


def _running_sums(values: Column) -> Column:
    """The sum of each value and all before it; blocks are summed first, so that long arrays take little time."""
    last = lambda sums: F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))
    added = lambda sums, value: F.concat(sums, F.array(last(sums) + value))
    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda at: F.aggregate(F.slice(values, at + 1, F.lit(_BLOCK)), F.array().cast("array<int>"), added))
    before = F.aggregate(blocks, F.array(F.lit(0)), lambda sums, block: added(sums, last(block)))
    return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda block, base: F.transform(block, lambda n: n + base)))


def _located(rows: DataFrame, text: str, name: str, pattern: str) -> DataFrame:
    """Add ``name``: start, end, value and what stands ``before`` and ``after`` it, for all matches of ``pattern``.

    Offsets count characters.  The text between matches gives the offsets.
    """
    found, between = f"{name}_values", f"{name}_between"
    rows = rows.withColumn(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    rows = rows.withColumn(between, F.when(F.size(found) > 0, F.split(text, pattern, -1)))
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, value: F.length(gap) + F.length(value))
    rows = rows.withColumn(f"{name}_ends", F.when(F.size(found) > 0, _running_sums(steps)))
    parts = F.arrays_zip(
        F.col(f"{name}_ends").alias("end"), F.col(found).alias("value"), F.col(between).alias("before"),
        F.slice(between, F.lit(2), F.size(found)).alias("after"),
    )
    spans = F.transform(
        F.slice(parts, F.lit(1), F.size(found)),
        lambda p: F.struct(
            (p["end"] - F.length(p["value"])).alias("start"), p["end"].alias("end"), p["value"].alias("value"),
            F.substring(p["before"], -CONTEXT - 1, CONTEXT + 1).alias("before"), F.substring(p["after"], 1, CONTEXT + 1).alias("after"),
        ),
    )
    return rows.withColumn(name, F.coalesce(spans, F.array())).drop(found, between, f"{name}_ends")


def _items(documents: DataFrame) -> DataFrame:
    """doc_id, a hash of the text, and the valid items of each kind."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    for kind in KINDS:
        rows = _located(rows, "text", kind.name, kind.pattern)
    return rows.select("doc_id", "text_key", *(F.filter(k.name, k.holds).alias(k.name) for k in KINDS))


def _words_beside(items: DataFrame) -> DataFrame:
    """Each word that stands beside an item, with the word before it: item, term, follows."""
    of_kind = lambda kind: F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["value"].alias("value"), s["before"].alias("before"), s["after"].alias("after")))
    every = items.select(F.explode(F.concat(*(of_kind(k.name) for k in KINDS))).alias("span")).select("span.*")
    plain = F.when(F.col("kind") == "email", F.lower("value")).otherwise(F.regexp_replace("value", "[^0-9.]", ""))
    # Words cut off at the outer end are left out.
    before = F.regexp_extract("before", rf"(?s)(?<!\S).{{0,{CONTEXT}}}\z", 0)
    after = F.regexp_extract("after", rf"(?s)\A.{{0,{CONTEXT}}}(?!\S)", 0)
    sides = every.select(F.xxhash64("kind", plain).alias("item"), F.explode(F.array(before, after)).alias("side"))
    words = sides.select("item", F.split(F.lower("side"), _NO_LETTERS).alias("words"))
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("term"), F.coalesce(F.get("words", i - 1), F.lit("")).alias("follows")))
    return words.select("item", F.explode(pairs).alias("pair")).select("item", "pair.*").filter("term != ''")


def _all_words(documents: DataFrame, *keys: Column) -> DataFrame:
    words = documents.select(*keys, F.explode(F.split("text", _NO_LETTERS)).alias("word")).filter("word != ''")
    return words.withColumn("word", F.lower("word"))


def revealing_terms(documents: DataFrame) -> DataFrame:
    """Words that reveal an item: term, disclosure (0 to 1) and removed.

    With p the share of all words that stand beside an item, and q the share of
    a word's mentions that do, the word gives log2(q / p) bits of the item's
    log2(1 / p).  Copies and frequent words need no special care: both counts
    run over all documents.
    """
    beside = stage(_words_beside(_items(documents)).groupBy("item", "term", "follows").agg(F.count(F.lit(1)).alias("n")), "words-beside-items")
    by_item = beside.groupBy("item").agg(F.sum("n").alias("item_words"))
    variety = F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n")) / F.sum("n")
    terms = beside.groupBy("item", "term").agg(F.sum("n").alias("together"), variety.alias("variety"))
    terms = terms.filter((F.col("together") >= LEAST_MENTIONS) & (F.col("variety") >= LEAST_VARIETY)).join(by_item, "item")
    counted = stage(_all_words(documents).groupBy(F.xxhash64("word").alias("code")).agg(F.count(F.lit(1)).alias("mentions")), "word-counts")
    total = counted.agg(F.sum("mentions")).first()[0] or 0
    known = terms.join(counted, F.xxhash64("term") == F.col("code"))
    share = F.least(F.lit(1.0), F.col("together") / F.col("mentions"))
    disclosure = 1 + F.log2(share) / F.log2(F.greatest(F.lit(float(total)) / F.col("item_words"), F.lit(2.0)))
    by_term = known.groupBy("term").agg(F.max(disclosure).alias("disclosure")).filter(F.col("disclosure") >= GENERALISED_FROM)
    return stage(by_term.withColumn("removed", F.col("disclosure") >= REMOVED_FROM), "revealing-terms")


def _terms_by_text(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The revealing terms that each text has: id, key, generalised and removed."""
    own = _all_words(documents, F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    held = own.join(terms, own["word"] == terms["term"])
    either = lambda removed: F.collect_set(F.when(F.col("removed") == removed, F.col("term")))
    return held.groupBy("id", "key").agg(either(False).alias("generalised"), either(True).alias("removed"))


def _same_text() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key"))


def find_personal_data(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """One row for each document: doc_id and an array of start, end and value for each kind, and for ``term``.

    Kinds are email, ip, card and phone.  Matches of a kind don't overlap one
    another; kinds may.  Offsets count characters of the whole text, the end
    excluded.  A text that is NULL or empty has no items.  Rows that share a
    doc_id each get a row.  Other columns play no part.
    """
    plain = lambda name: F.transform(name, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    items = _items(documents).select("doc_id", "text_key", *(plain(k.name).alias(k.name) for k in KINDS))
    held = documents.select("doc_id", "text").join(_terms_by_text(documents, terms), _same_text()).dropDuplicates(["id", "key"])
    # An address is matched as a whole, so that its parts don't count as words.
    held = _located(held, "text", "word", rf"{KINDS[0].pattern}|\p{{L}}++")
    named = F.array_union("generalised", "removed")
    held = held.select("id", "key", F.filter(plain("word"), lambda s: F.array_contains(named, F.lower(s["value"]))).alias("term"))
    joined = items.join(held, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    return joined.select("doc_id", *(k.name for k in KINDS), F.coalesce("term", F.array()).alias("term"))


def _replaced(text: str, pattern: str, new) -> Column:
    """The text with ``new(match)`` for each match of ``pattern``."""
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), new)
    parts = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return F.array_join(parts, "")


def sanitized(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``documents`` with items in ``text`` replaced by their kind, revealing words generalised or removed.

    A generalised word leaves ``[name]`` if it has a capital, else ``[word]``.
    NULL stays NULL, and all other columns stay as they are.
    """
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "text")
    rows = rows.join(_terms_by_text(documents, terms), _same_text(), "left")
    for kind in KINDS:
        rows = rows.withColumn("text", F.when(F.col("text").rlike(kind.pattern), _replaced("text", kind.pattern, kind.label)).otherwise(F.col("text")))

    def general(word: Column) -> Column:
        label = F.when(word.rlike(r"\A\p{Lu}"), "[name]").otherwise("[word]")
        plain = F.lower(word)
        return F.when(F.array_contains("removed", plain), "").when(F.array_contains("generalised", plain), label).otherwise(word)

    cleaned = F.when(F.col("key").isNotNull(), _replaced("text", r"(?<!\[)\p{L}++", general)).otherwise(F.col("text"))
    return rows.withColumn("text", cleaned).select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))
