"""Words of many texts at once, as flat numpy arrays over their UTF-8 bytes.

Tasks that hash every word of a corpus work on whole Arrow batches here, with
no Python object for each word.  Texts are taken in slices of about a megabyte,
so memory does not depend on the size of a batch.  Of a longer text, only the
hashes of its words are held at once, not the working arrays over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_ODD = 0x9E3779B97F4A7C15
_MIXER = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Texts:
    """Some texts of a column: their bytes end to end, and where each begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column, in slices of up to ``limit`` bytes or one text.

    NULL counts as an empty text.  ``lower`` turns A-Z into a-z.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        part = data[offsets[row] : offsets[end]]
        yield Texts(row, _LOWER[part] if lower else part, offsets[row : end + 1] - offsets[row])
        row = end


def word_bounds(texts: Texts, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and the number of the first word of each text.

    Words are the longest runs of bytes that ``separators`` does not mark.  The
    last array has one more entry, the number of words.
    """
    solid = ~separators[texts.data]
    n = len(solid)
    if not n:
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(texts.offsets), np.int64)
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(solid & np.concatenate(([True], ~solid[:-1] | edge[1:-1])))
    ends = np.flatnonzero(solid & np.concatenate((~solid[1:] | edge[1:-1], [True]))) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2**64, and their inverses."""
    up = np.full(n, _ODD, dtype=np.uint64)
    down = np.full(n, pow(_ODD, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _MIXER
    h = (h ^ (h >> np.uint64(32))) * _MIXER
    return h ^ (h >> np.uint64(32))


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Sums of a sequence of 64-bit codes, from which ``span_hashes`` takes the hash of any part of it."""
    n = len(codes)
    up, _ = _powers(max(SLICE_BYTES, 1 << int(n).bit_length()))
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * up[:n])))


def byte_sums(texts: Texts) -> np.ndarray:
    """Running sums for the hashes of spans of bytes."""
    return running_sums(_BYTE_CODES[texts.data])


def _span_sums(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, down = _powers(max(SLICE_BYTES, 1 << int(len(sums) - 1).bit_length()))
    return (sums[ends] - sums[starts]) * down[starts]


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans; equal spans have equal hashes wherever they stand."""
    return mixed(_span_sums(sums, starts, ends))


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the number of the first word of each text and of the end."""
    if len(texts) > 1 or len(texts.data) <= SLICE_BYTES:
        starts, ends, first = word_bounds(texts)
        return span_hashes(byte_sums(texts), starts, ends), first
    parts = [np.zeros(0, np.uint64)]
    open_bytes = 0  # of a word that the last piece ended in
    for at in range(0, len(texts.data), SLICE_BYTES):
        data = texts.data[at : at + SLICE_BYTES]
        piece = Texts(0, data, np.array([0, len(data)]))
        starts, ends, _ = word_bounds(piece)
        sums = _span_sums(byte_sums(piece), starts, ends)
        if open_bytes and len(sums) and starts[0] == 0:
            parts[-1][-1:] += sums[:1] * np.uint64(pow(_ODD, open_bytes, 1 << 64))
            sums = sums[1:]
            starts[0] = -open_bytes
        open_bytes = int(ends[-1] - starts[-1]) if len(ends) and ends[-1] == len(data) else 0
        if len(sums):
            parts.append(sums)
    words = mixed(np.concatenate(parts))
    return words, np.array([0, len(words)])


def _shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles, and the number of the first one of each text and of the end."""
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    at = np.arange(len(words))
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        total = mixed(total * np.uint64(_ODD) + np.where(at + k < last, padded[k : k + len(words)], np.uint64(k)))
    whole = (at + width <= last) | (at == np.repeat(first[:-1], counts))
    return total[whole], np.concatenate(([0], np.cumsum(whole)))[first]


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of each text as sorted 64-bit hashes, and their number by text.

    A text with fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    words, first = word_hashes(texts)
    n = len(words) - width + 1
    if len(texts) == 1 and n > SLICE_BYTES:
        shingles = np.empty(n, np.uint64)
        for at in range(0, n, SLICE_BYTES):
            part = words[at : min(at + SLICE_BYTES, n) + width - 1]
            # The last words of a part begin no whole shingle of it, and the next part starts with them.
            shingles[at : at + SLICE_BYTES] = _shingles(part, np.array([0, len(part)]), width)[0]
        del words
        shingles.sort()
        new = np.ones(n, dtype=bool)
        np.not_equal(shingles[1:], shingles[:-1], out=new[1:])
        shingles = shingles[new]
        return shingles, np.array([len(shingles)])
    shingles, bounds = _shingles(words, first, width)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate(sets), np.array([len(s) for s in sets], np.int64)
