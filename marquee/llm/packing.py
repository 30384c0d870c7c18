"""Packing documents into training sequences of a fixed length.

Best fit under constraints: documents go in from the longest to the shortest,
each into the fullest sequence that has room for it and does not hold a copy of
it or too much of its source.  Open sequences are kept in order of their room
and carry a bitmap of sources and duplicate clusters; the search moves on from
the tightest sequence until the bitmap allows the document.  What all sequences
of a range hold is known too, so ranges that cannot take a document are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents packed together.  More fill sequences a little better and take more memory.
PACKED_TOGETHER = 16_384

PACKED = "doc_id long, piece int, first_word long, n_words long, sequence long, position long"


def _source_bits(sources: list, sizes: list[int], capacity: int) -> list[int]:
    """A bit for each document that only few others of its source share.

    A source may have twice its share of the documents of a sequence, and one at
    least.  Its documents take turns with that many bits.
    """
    by_sequence = len(sizes) * capacity / max(1, sum(sizes))
    counts, bits, turn, free = Counter(sources), {}, Counter(), 0
    for source, n in counts.items():
        width = max(1, math.ceil(2 * by_sequence * n / len(sizes)))
        bits[source] = (free, width)
        free += width
    out = []
    for source in sources:
        first, width = bits[source]
        out.append(1 << first + turn[source] % width)
        turn[source] += 1
    return out


def _cluster_bits(clusters: list) -> list[int]:
    """A bit for each cluster that has copies here; 0 for a document without any."""
    copies = (c for c, n in Counter(clusters).items() if n > 1)
    bit = {c: 1 << k for k, c in enumerate(copies)}
    return [bit.get(c, 0) for c in clusters]


class OpenSequences:
    """Sequences with room left, in a binary tree ordered by room and then by number.

    Each node has the bits that all sequences below it hold.  A document with
    one of those bits fits none of them, so the search passes over them at once.
    """

    def __init__(self, capacity: int, most: int):
        self._number_bits = most.bit_length()
        self._first_leaf = 1 << capacity.bit_length() + self._number_bits
        self._held: dict[int, int] = {}

    def _set(self, leaf: int, bits: int | None) -> None:
        node, held = leaf, self._held
        while node:
            if bits is None:
                held.pop(node, None)
            else:
                held[node] = bits
            beside = held.get(node ^ 1)
            if beside is not None:
                bits = beside if bits is None else bits & beside
            node >>= 1

    def add(self, room: int, sequence: int, bits: int) -> None:
        self._set(self._first_leaf | room << self._number_bits | sequence, bits)

    def take(self, size: int, bits: int) -> tuple[int, int, int] | None:
        """Remove the tightest sequence with room for ``size`` and none of ``bits``: its room, number and bits."""
        node, held = self._first_leaf | size << self._number_bits, self._held
        while node:
            if node in held and not held[node] & bits:
                if node >= self._first_leaf:
                    found, place = held[node], node - self._first_leaf
                    self._set(node, None)
                    return place >> self._number_bits, place & (1 << self._number_bits) - 1, found
                node *= 2
            else:
                while node & 1:
                    node >>= 1
                node += node > 0
        return None


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """The sequence of each document and its position there; no size is above ``capacity``."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    source_bits = _source_bits([sources[i] for i in order], sizes, capacity)
    cluster_bits = _cluster_bits(clusters)
    width = max(source_bits, default=0).bit_length()
    room = OpenSequences(capacity, len(sizes))
    placed = [(0, 0)] * len(sizes)
    n_sequences = 0
    for i, source in zip(order, source_bits):
        bits = source | cluster_bits[i] << width
        left, sequence, held = room.take(sizes[i], bits) or (capacity, n_sequences, 0)
        n_sequences += sequence == n_sequences
        placed[i] = (sequence, capacity - left)
        if left > sizes[i]:
            room.add(left - sizes[i], sequence, held | bits)
    return placed


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The rows in portions of PACKED_TOGETHER, whatever the size of the batches."""
    waiting, rows = [], 0
    for batch in batches:
        while rows + batch.num_rows >= PACKED_TOGETHER:
            waiting.append(batch.slice(0, PACKED_TOGETHER - rows))
            yield pa.Table.from_batches(waiting).to_pydict()
            batch, waiting, rows = batch.slice(PACKED_TOGETHER - rows), [], 0
        waiting.append(batch)
        rows += batch.num_rows
    if rows:
        yield pa.Table.from_batches(waiting).to_pydict()


def _pack_partition(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    sequence_id = None
    for columns in _together(batches):
        if sequence_id is None:
            sequence_id = columns["part"][0] << 40
        full, rest, rows = [], [], []
        for doc_id, size, source, cluster in zip(columns["doc_id"], columns["size"], columns["source"], columns["cluster"]):
            whole, left = divmod(size, capacity)
            full += [(doc_id, k, k * capacity, capacity) for k in range(whole)]
            if left:
                rest.append(((doc_id, whole, whole * capacity, left), source, cluster))
            elif not size:
                rows.append((doc_id, 0, 0, 0, None, None))
        for piece in full:
            rows.append((*piece, sequence_id, 0))
            sequence_id += 1
        placed = best_fit([p[3] for p, _, _ in rest], [s for _, s, _ in rest], [c for _, _, c in rest], capacity)
        rows += [(*piece, sequence_id + sequence, position) for (piece, _, _), (sequence, position) in zip(rest, placed)]
        sequence_id += 1 + max((sequence for sequence, _ in placed), default=-1)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "piece", "first_word", "n_words", "sequence", "position"]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def pack(documents: DataFrame, capacity: int = 2048) -> DataFrame:
    """Where each document goes: doc_id, piece, first_word, n_words, sequence and position.

    ``documents`` has doc_id, size (in words), source and cluster; documents
    with the same cluster are copies of each other and never share a sequence.
    NULL is a source and a cluster like any other.

    A document longer than ``capacity`` fills sequences of its own, and only
    its last piece is packed with others.  Nothing is cut off or left out.  A
    document without words has one row without a sequence.  Each partition is
    packed by itself, some thousand documents at a time, so there is no shuffle
    and memory stays bounded.
    """
    rows = documents.select("doc_id", F.coalesce("size", F.lit(0)).alias("size"), "source", "cluster", F.spark_partition_id().cast("long").alias("part"))
    return rows.mapInArrow(partial(_pack_partition, capacity=capacity), PACKED)
