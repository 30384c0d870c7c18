"""How the tokens of two tokenizers line up, text by text and over a whole corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, a group of tokens closes, and its last two tokens are linked.  Links are
counted over the corpus, which tells for every text how usual its own are.

A range of bytes of a text gives a fragment: tokens before its first common end
(still open to the left), closed groups, and tokens after its last common end
(open to the right).  Two neighbours join to one fragment, and it does not
matter in which order neighbours are joined.  Very long texts are therefore cut
into ranges of equal size that Spark deals to all tasks, and joined in a tree.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import stage

#: Characters of a range; longer texts are cut.
RANGE = 1 << 16

#: Fragments joined by one task at each level of the tree.
JOINED = 8

#: Links that have at least this share of all of them are looked up in memory.
HEAVY_SHARE = 1e-5

#: Words whose tokens a process remembers; it forgets all when they are more.
REMEMBERED_WORDS = 300_000

#: Characters of groups that a task gathers before it passes them on.
HELD = 2 << 20

#: No token reaches over these places, nor does anything beyond them change one.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_ODD_SPACE = re.compile(r"^\s|\s$|\s | \s")

_FRAGMENT = (
    "valid boolean, n_a long, n_b long, cut boolean, head_a string, head_b string, closed string, tail_a string, tail_b string, "
    "pairs array<long>, times array<long>"
)
_PART = f"row long, doc_id long, part long, {_FRAGMENT}"
_TYPES = {"boolean": pa.bool_(), "long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (field.split() for field in _PART.split(", "))])


class Fragment(NamedTuple):
    """What a range of bytes holds, with token ids as comma-joined text.

    Without a common end, ``cut`` is false and all tokens are in the tail.
    """

    valid: bool = True
    n_a: int = 0
    n_b: int = 0
    cut: bool = False
    head_a: str = ""
    head_b: str = ""
    closed: str = ""
    tail_a: str = ""
    tail_b: str = ""
    pairs: list | np.ndarray = ()
    times: list | np.ndarray = ()


def _joined(a: str, b: str, by: str = ",") -> str:
    return f"{a}{by}{b}" if a and b else a or b


def _tallied(pairs: list | np.ndarray, times: list | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kinds, at = np.unique(pairs, return_inverse=True)
    return kinds, np.bincount(at, times, len(kinds)).astype(np.int64)


def join(f: Fragment, g: Fragment) -> Fragment:
    """The fragment of two ranges, ``f`` just before ``g``."""
    pairs, times = _tallied(*(np.concatenate((x, y)).astype(np.int64) for x, y in ((f.pairs, g.pairs), (f.times, g.times))))
    sums = (f.valid and g.valid, f.n_a + g.n_a, f.n_b + g.n_b, f.cut or g.cut)
    if not g.cut:
        tail = _joined(f.tail_a, g.tail_a), _joined(f.tail_b, g.tail_b)
        return Fragment(*sums, f.head_a, f.head_b, f.closed, *tail, pairs, times)
    middle = _joined(f.tail_a, g.head_a), _joined(f.tail_b, g.head_b)
    if not f.cut:
        return Fragment(*sums, *middle, g.closed, g.tail_a, g.tail_b, pairs, times)
    closed = _joined(_joined(f.closed, "|".join(middle), ";"), g.closed, ";")
    return Fragment(*sums, f.head_a, f.head_b, closed, g.tail_a, g.tail_b, pairs, times)


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary entry stands for.

    Printable Latin-1 characters stand for themselves, all other bytes in turn
    for the characters from 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(own)))}


class TokenizerPair:
    """Tokenizer A from a byte-level vocabulary in JSON, tokenizer B from a sentence-piece model."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        byte = _byte_of_character()
        entries = {n: entry for entry, n in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(n) for n in range(self.b.get_piece_size())]
        if self.a.normalizer or not byte.keys() <= set(entries.values()):
            raise ValueError("tokenizer A must keep every byte")
        self.bytes_a = [bytes(byte.get(c, 63) for c in entries.get(n, "")) for n in range(max(entries) + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
        self.sizes = [[len(content) for content in side] for side in (self.bytes_a, self.bytes_b)]
        self.names = [str(n) for n in range(max(map(len, self.sizes)))]
        self.known: dict[str, tuple | None] = {}

    def tokens(self, words: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Ids of a space and each word by both tokenizers; None if their bytes are not those of the text."""
        spaced, contents = [f" {w}" for w in words], self.bytes_b
        for text, a, b in zip(spaced, self.a.encode_batch_fast(spaced, add_special_tokens=False), self.b.encode(words, num_threads=1)):
            yield (a.ids, b) if text.encode() == b"".join([contents[n] for n in b]) else None

    def _groups(self, ids_a: list[int], ids_b: list[int], at_a: int = 0, at_b: int = 0) -> tuple:
        """Groups of tokens that begin at bytes ``at_a`` and ``at_b``: their texts and links, and the tokens still open."""
        (size_a, size_b), names = self.sizes, self.names
        groups, pairs, open_a, open_b = [], [], [], []
        rest, b = iter(ids_b), 0
        for a in ids_a:
            at_a += size_a[a]
            open_a.append(names[a])
            while at_b < at_a and (b := next(rest, None)) is not None:
                at_b += size_b[b]
                open_b.append(names[b])
            if at_a == at_b:
                groups.append(f"{','.join(open_a)}|{','.join(open_b)}")
                pairs.append(a << 32 | b)
                open_a, open_b = [], []
        open_b.extend([names[b] for b in rest])
        return groups, pairs, open_a, open_b

    def fragment(self, ids: tuple[list[int], list[int]] | None, least: int, most: int) -> Fragment:
        """The fragment of the tokens of a word that end after byte ``least``, up to ``most``."""
        if ids is None:
            return Fragment(valid=False)
        own, begins = [], []
        for side, size in zip(ids, self.sizes):
            ends = list(accumulate([size[n] for n in side]))
            first = bisect_right(ends, least)
            own.append(side[first : bisect_right(ends, most)])
            begins.append(ends[first - 1] if first else 0)
        groups, pairs, *rest = self._groups(*own, *begins)
        head = groups[0].split("|") if groups else ("", "")
        return Fragment(True, *map(len, own), bool(groups), *head, ";".join(groups[1:]), *map(",".join, rest), pairs, [1] * len(pairs))

    def _learn(self, words: list[str]) -> None:
        """Remember groups and links of words that were not met before."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set(words).difference(self.known))
        for word, ids in zip(new, self.tokens(new)) if new else ():
            if ids:
                groups, pairs, _, _ = self._groups(*ids)
                self.known[word] = ";".join(groups), len(ids[0]), len(ids[1]), array("q", pairs).tobytes()
            else:
                self.known[word] = None

    def whole(self, words: list[str]) -> Fragment:
        """The fragment of whole words, each after a space."""
        if not words:
            return Fragment()
        self._learn(words)
        found = list(map(self.known.__getitem__, words))
        if None in found:
            return Fragment(valid=False)
        groups, n_a, n_b, pairs = zip(*found)
        first, _, closed = ";".join(groups).partition(";")
        pairs, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
        return Fragment(True, sum(n_a), sum(n_b), True, *first.split("|"), closed, "", "", pairs, times)

    def part(self, text: str, least: int, most: int) -> Fragment:
        """The fragment of a range of ``text``, in bytes after the space that is put before it.

        The text begins and ends where no token of either tokenizer reaches over.
        """
        words = split(text)
        first = last = None
        if least:
            first = words.pop(0)
        size = len(text.encode()) + 1
        if words and most < size:
            last = words.pop()
        found = self.whole(words)
        for word, place in ((first, 0), (last, size - len((last or "").encode()) - 1)):
            if word is not None:
                edge = self.fragment(next(self.tokens([word])), least - place, most - place)
                found = join(found, edge) if place else join(edge, found)
        return found


def split(text: str) -> list[str]:
    """The words of a text between places that tokens never reach over, without the space before each."""
    return [w[1:] for w in _CUT.split(f" {text}")] if _ODD_SPACE.search(text) else text.split(" ")


@lru_cache(maxsize=1)
def _pair(vocabulary: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(vocabulary, model)


def ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a long text into ranges of about ``size`` characters, for ``TokenizerPair.part``.

    A range may begin and end within a word, which then comes whole with both
    ranges.  A word that fills several ranges is cut only once.
    """
    spaced = f" {text}"
    start = left = right = 0
    for at in range(size, len(spaced), size):
        if at < right:
            continue
        begin, place = right, at
        while (place := spaced.rfind(" ", begin + 1, place + 1)) > 0 and not _CUT.match(spaced, place):
            place -= 1
        begin = max(place, begin)
        found = _CUT.search(spaced, at)
        end = found.start() if found else len(spaced)
        whole = spaced[left:end]
        yield whole[1:], len(spaced[left:start].encode()), len(spaced[left:at].encode())
        start, left, right = at, begin, end
    yield spaced[left + 1 :], len(spaced[left:start].encode()), len(spaced[left:].encode())


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
            for part, (piece, least, most) in enumerate(ranges(text.as_py(), size)):
                ids = {"row": pa.array([row.as_py()]), "doc_id": pa.array([doc_id.as_py()], pa.int64())}
                yield pa.record_batch(ids | {"part": [part], "text": [piece], "least": [least], "most": [most]})


def _fragments(batches: Iterator[pa.RecordBatch], files) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair, rows, held = _pair(*files.value), [], 0
        for ids, text, least, most in zip(zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "part"))), *(batch[c] for c in ("text", "least", "most"))):
            found = pair.part(text.as_py(), least.as_py(), most.as_py())
            rows.append((*ids, *found))
            held += len(found.closed)
            if held > HELD:
                yield _batch(rows)
                rows, held = [], 0
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)] if rows else [pa.array([], f.type) for f in _SCHEMA], schema=_SCHEMA)


def _join_group(table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda r: r["part"])
    found = Fragment()
    for r in rows:
        arrays = {k: np.array(r[k], np.int64) for k in ("pairs", "times")}
        found = join(found, Fragment(**{k: v for k, v in r.items() if k in Fragment._fields} | arrays))
    return pa.Table.from_batches([_batch([(rows[0]["row"], rows[0]["doc_id"], rows[0]["part"] // JOINED, *found)])])


def _joined_texts(parts: DataFrame) -> DataFrame:
    """One fragment for each row of the corpus, joined level by level."""
    last = parts.agg(F.max("part")).first()[0] or 0
    while last:
        groups = parts.groupBy("row", F.expr(f"part div {JOINED}"))
        parts, last = stage(groups.applyInArrow(_join_group, _PART), "alignment-level"), last // JOINED
    return parts


def _usual(pairs: pa.Array, times: pa.Array, heavy) -> pa.Array:
    """What heavy links add to each text, and the links that are not heavy."""
    kinds, counts, best = heavy.value
    bounds = np.concatenate(([0], np.cumsum(pairs.value_lengths().fill_null(0).to_numpy())))
    pair, n = (c.flatten().to_numpy() for c in (pairs, times))
    at = np.minimum(np.searchsorted(kinds, pair), max(0, len(kinds) - 1))
    known = kinds[at] == pair if len(kinds) else np.zeros(len(pair), dtype=bool)
    upto = lambda values: np.concatenate(([0], np.cumsum(values)))
    worth = np.where(known, counts[at] * n, 0) if len(kinds) else np.zeros(len(pair), np.int64)
    top = np.where(known & best[at], n, 0) if len(kinds) else worth
    rest = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(n[~known])], ["pair", "times"])
    columns = [pa.array(np.diff(upto(v)[bounds]).astype(np.int64)) for v in (n, top, worth)]
    rest = pa.ListArray.from_arrays(pa.array(upto(~known)[bounds].astype(np.int32)), rest)
    return pa.StructArray.from_arrays([*columns, rest], ["n_links", "n_best", "count_sum", "rest"])


def align(documents: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """One row for each document: row (a number of its own), doc_id, n_a, n_b, groups, pairs and times.

    ``vocabulary`` is the JSON text of a byte-level tokenizer (A), ``model`` the
    content of a sentence-piece model (B); both encode a space and the whole
    text, without special tokens.  ``groups`` has the ids of all groups, like
    ``a1,a2|b1;a3|b2,b3``.  Each ends in one link; ``pairs`` has the kinds of
    links (A's id times 2**32, plus B's id), ``times`` how often each comes.

    Texts that are NULL, empty, or not given back byte by byte by both
    tokenizers have no tokens: zeros, an empty text and no links.  Rows that
    share a doc_id each get a row.  Other columns play no part.
    """
    files = documents.sparkSession.sparkContext.broadcast((vocabulary, model))
    tokenized = lambda parts: parts.mapInArrow(lambda batches: _fragments(batches, files), _PART)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > RANGE
    nothing, size = F.lit(0).cast("long"), (F.octet_length("text") + 1).cast("long")
    short = rows.filter(~long).select("row", "doc_id", nothing.alias("part"), "text", nothing.alias("least"), size.alias("most"))
    cut = rows.filter(long).withColumn("row", -1 - F.col("row"))
    cut = stage(cut.mapInArrow(lambda batches: _cut(batches, RANGE), "row long, doc_id long, part long, text string, least long, most long"), "alignment-ranges")
    joined = _joined_texts(stage(tokenized(cut.repartition("row", "part")), "alignment-parts"))

    groups = F.concat_ws(";", F.concat_ws("|", "head_a", "head_b"), F.when(F.col("closed") != "", F.col("closed")))
    there = F.col("valid") & F.col("cut")
    none = F.array().cast("array<long>")
    found = tokenized(short).unionByName(joined).select(
        "row", "doc_id",
        *(F.when(there, F.col(n)).otherwise(nothing).alias(n) for n in ("n_a", "n_b")),
        F.when(there, groups).otherwise("").alias("groups"),
        *(F.when(there, F.col(n)).otherwise(none).alias(n) for n in ("pairs", "times")),
    )
    return stage(found, "alignment")


def count_links(aligned: DataFrame) -> DataFrame:
    """How usual the links of each text are: row, n_links, n_best and count_sum.

    The count of a link is how often the whole corpus has it.  ``n_best`` are
    the links with the highest count of their B token, ties included;
    ``count_sum`` is the sum of the counts of all links.

    There can be no more than 1 / HEAVY_SHARE heavy links.  Their counts go to
    all tasks; only the rare rest is shuffled.
    """
    spark = aligned.sparkSession
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("link.*")
    token_b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    counted = stage(links.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count")).withColumn("b", token_b), "link-counts")
    highest = counted.groupBy("b").agg(F.max("count").alias("highest"))
    counted = stage(counted.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "link-ranks")
    total = counted.agg(F.sum("count")).first()[0] or 0
    is_heavy = F.col("count") >= total * HEAVY_SHARE
    table = counted.filter(is_heavy).orderBy("pair").toArrow()
    heavy = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "count", "best")))

    usual = F.arrow_udf(lambda pairs, times: _usual(pairs, times, heavy), "n_links long, n_best long, count_sum long, rest array<struct<pair: long, times: long>>")
    judged = stage(aligned.select("row", usual("pairs", "times").alias("usual")).select("row", "usual.*"), "link-sums")
    rare = judged.select("row", F.explode("rest").alias("link")).select("row", "link.*").join(counted.filter(~is_heavy), "pair")
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    sums = judged.drop("rest").unionByName(rare.select("row", F.lit(0).alias("n_links"), best.alias("n_best"), (F.col("times") * F.col("count")).alias("count_sum")))
    return sums.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))
