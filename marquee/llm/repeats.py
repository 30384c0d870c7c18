"""Stretches of a text that repeat the same words over and over.

Words are taken in order.  Where a word and those before it came earlier, the
distance between the two places opens a diagonal.  Its match length grows for as
long as words agree at that distance, and a diagonal that ends with enough of
them is a run, known at that moment.

Only few diagonals are ever opened.  A run at distance d matches at least d
words, so far places must agree in as many words as near ones lie apart.  Of
places that follow each other closely only the last can lead to a new run.
Texts of any length, also of one word repeated, therefore take a time near to
proportional.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import mixed, running_sums, span_hashes

#: Least words of a run.
LEAST_WORDS = 12

_KIND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_SPACE = re.compile(rb"[ \t\n\x0b\x0c\r]")
_BLOCK = 1 << 20


def numbered(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """Each word of a text as a number, and the words by number."""
    number: dict[bytes, int] = {}
    found, start = array("i"), 0
    while start < len(text):
        space = _SPACE.search(text, start + _BLOCK)
        end = space.start() if space else len(text)
        found.extend([number.setdefault(word, len(number)) for word in text[start:end].split()])
        start = end
    return np.frombuffer(found, np.int32) if found else np.zeros(0, np.int32), list(number)


def _matched(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
    """For how many words, ``most`` of them at most, the text goes on alike from places a and b, onwards or (-1) backwards."""
    alike, step = np.zeros(len(a), np.int64), 1 << int(most.max(initial=0)).bit_length()
    while step := step >> 1:
        longer = alike + step
        fits = np.flatnonzero(longer <= most)
        near, far = alike[fits], longer[fits]
        spans = [(x[fits] + (near if way > 0 else -far), x[fits] + (far if way > 0 else -near)) for x in (a, b)]
        same = span_hashes(sums, *spans[0]) == span_hashes(sums, *spans[1])
        alike[fits[same]] += step
    return alike


def _openings(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places and lags of diagonals that are long enough for a run, by lag and place.

    Contexts of ``width`` words serve lags from ``width`` up to twice as many.
    """
    width = LEAST_WORDS // 2
    if len(words) < LEAST_WORDS:
        return
    at = np.arange(width - 1, len(words))
    code = np.zeros(len(at), np.uint64)
    for k in range(width):
        code = mixed(code + words[k : k + len(at)].astype(np.uint64) + np.uint64(1))
    least, sums = 1, None
    while len(at):
        order = np.argsort(code, kind="stable")
        place, sorted_code = at[order], code[order]
        again = np.concatenate(([False], sorted_code[1:] == sorted_code[:-1]))
        gap = np.diff(place, prepend=0)
        rank = np.arange(len(place))
        # The place just before, and the last one of the cluster before this one.
        cluster = np.maximum.accumulate(np.where(again & (gap <= width), 0, rank))
        before = again[cluster] & (cluster < rank)
        now = np.concatenate((place[again], place[before]))
        lag = np.concatenate((gap[again], place[before] - place[cluster[before] - 1]))
        near = (lag >= least) & (lag < 2 * width)
        now, lag = now[near], lag[near]
        by_lag = np.lexsort((now, lag))
        now, lag = now[by_lag], lag[by_lag]
        first = np.ones(len(now), dtype=bool)
        first[1:] = (np.diff(now) != 1) | (np.diff(lag) != 0)
        now, lag = now[first], lag[first]
        if len(now):
            if sums is None:
                sums = running_sums(mixed(words.astype(np.uint64) + np.uint64(1)))
            needed = np.maximum(lag, LEAST_WORDS - lag)
            onwards = _matched(sums, now, now - lag, np.minimum(needed, len(words) - now), 1)
            back = _matched(sums, now, now - lag, np.minimum(needed, now - lag), -1)
            long = onwards + back >= needed
            yield from zip(now[long].tolist(), lag[long].tolist())

        # A context of twice the width comes again only if both its halves do.
        shared = again | np.append(again[1:], False)
        kept = np.sort(order[shared])
        at, code = at[kept], code[kept]
        half = np.searchsorted(at, at - width)
        whole = at[np.minimum(half, len(at) - 1)] == at - width if len(at) else np.zeros(0, dtype=bool)
        at, code = at[whole], mixed(code[whole] + mixed(code[half[whole]]))
        width *= 2
        least = width


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common at their beginning."""
    done, step, most = 0, 64, min(len(a), len(b))
    while done < most:
        end = min(most, done + step)
        other = np.flatnonzero(a[done:end] != b[done:end])
        if len(other):
            return done + int(other[0])
        done, step = end, 4 * step
    return most


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a sequence of numbers, by start and period.

    A run is a longest stretch in which words ``period`` apart are equal, has
    twice its smallest period at least, and LEAST_WORDS words.
    """
    found: dict[tuple[int, int], int] = {}
    followed: dict[int, int] = {}
    for place, lag in _openings(words):
        if place < followed.get(lag, 0):
            continue
        end = place + _agreeing(words[place:], words[place - lag :])
        begin = place - _agreeing(words[:place][::-1], words[: place - lag][::-1])
        followed[lag] = end
        start, length = begin - lag, end - begin + lag
        if length >= max(LEAST_WORDS, 2 * lag):
            found[start, length] = min(lag, found.get((start, length), lag))
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words: np.ndarray, names: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without what runs repeat."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    left = words[kept]
    return b" ".join(b" ".join([names[k] for k in left[at : at + _BLOCK].tolist()]) for at in range(0, len(left), _BLOCK))


def _judge(texts: pa.Array) -> pa.Array:
    sizes, runs, collapsed = [], [], []
    for text in texts.cast(pa.binary()):
        words, names = numbered(text.as_py() or b"")
        found = find_runs(words)
        sizes.append(len(words))
        runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
        collapsed.append(_collapsed(words, names, found))
    columns = [pa.array(sizes, pa.int64()), pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def repeated_runs(documents: DataFrame) -> DataFrame:
    """One row for each document: doc_id, n_words, runs and the ``collapsed`` text.

    Words end at ASCII white space.  ``runs`` has the start (a word's number,
    from 0), length and smallest period of every stretch of at least twelve
    words, and of two periods, that repeats itself; they may overlap.  The
    collapsed text keeps the first period of each run, unless another run drops
    it, and has one space between words.

    A NULL or empty text has no words, no runs and an empty collapsed text.
    Rows that share a doc_id each get a row.  Other columns play no part.  Each
    text is read whole, by one task, without a shuffle.
    """
    found = documents.select("doc_id", F.arrow_udf(_judge, _KIND)("text").alias("found"))
    return found.select("doc_id", "found.*")
