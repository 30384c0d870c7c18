"""Number of word pieces in each text, without making the pieces.

Greedy longest match over a trie of the vocabulary.  Where no piece goes on, a
failure link leads to what is still unmatched after the pieces found so far,
and how many those are is stored with the link.  Every byte is therefore looked
at once, and no piece is ever cut out.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks the start of a word, in texts and in the pieces that can start one.
WORD_START = b" "

#: Words whose counts a task remembers; it forgets all when they are more.
REMEMBERED_WORDS = 200_000


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a vocabulary file that has a base64 piece and its rank in each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@dataclass
class PieceAutomaton:
    """The vocabulary trie.  Node 0 is the root; ``failure`` is -1 where nothing can follow."""

    children: list[dict[int, int]]
    failure: list[int]
    popped: list[int]

    @classmethod
    def build(cls, pieces: Iterable[bytes]) -> PieceAutomaton:
        children: list[dict[int, int]] = [{}]
        ends = set()
        for piece in filter(None, pieces):
            node = 0
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            ends.add(node)
        failure, popped = [-1] * len(children), [0] * len(children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in ends:
                    failure[node], popped[node] = 0, 1
                    continue
                at, count = failure[parent], popped[parent]
                while at >= 0 and byte not in children[at]:
                    count += popped[at]
                    at = failure[at]
                if at >= 0:
                    failure[node], popped[node] = children[at][byte], count
        return cls(children, failure, popped)

    def count(self, word: bytes) -> int:
        """Pieces of one word; -1 if the vocabulary cannot spell it."""
        children, failure, popped = self.children, self.failure, self.popped
        node = pieces = 0
        for byte in word:
            while byte not in children[node]:
                pieces += popped[node]
                node = failure[node]
                if node < 0:
                    return -1
            node = children[node][byte]
        while node > 0:
            pieces += popped[node]
            node = failure[node]
        return pieces if node == 0 else -1


def count_pieces(documents: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """``documents`` with ``pieces``: n_words, n_pieces and n_unknown of the whole ``text``.

    Words end at ASCII white space.  A word that the vocabulary cannot spell is
    one unknown piece.  All three numbers are 0 for a text that is NULL or
    empty.  A column named ``pieces`` is replaced.  No shuffle takes place.
    """
    shared = documents.sparkSession.sparkContext.broadcast(PieceAutomaton.build(pieces))
    known: dict[bytes, int] = {}

    def count(texts: pa.Array) -> pa.Array:
        automaton, rows = shared.value, []
        for text in texts.cast(pa.binary()):
            n_pieces = n_unknown = 0
            words = (text.as_py() or b"").split()
            for word in words:
                n = known.get(word)
                if n is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    n = known[word] = automaton.count(WORD_START + word)
                if n < 0:
                    n_unknown += 1
                else:
                    n_pieces += n
            rows.append((len(words), n_pieces + n_unknown, n_unknown))
        columns = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_pieces", "n_unknown"])

    return documents.withColumn("pieces", F.arrow_udf(count, "n_words long, n_pieces long, n_unknown long")("text"))
