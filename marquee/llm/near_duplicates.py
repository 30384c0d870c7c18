"""Groups of documents whose word shingles are nearly the same.

MinHash signatures find who may be alike, whole shingle sets decide:

1. Documents with one and the same set are folded into one node.
2. Each node is posted under its signature's (coordinate, value) pairs.  Two
   similar signatures agree in at least ``matches`` places, so they also meet
   under one of their rarest pairs; only those are posted (the prefix), and the
   long lists of common pairs are never merged (the skip).
3. Within a list, signatures that agree often enough are joined to a cluster.
4. Within a cluster, links are confirmed on the full shingle sets.

Lists and clusters of any length are compared in blocks, and a task returns at
most one link for each of its documents, so a large group neither ends up in
one task nor expands into all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import mixed, shingle_sets, slices
from marquee.operators.components import connected_components
from marquee.sources.tables import stage

COORDINATES = 64

#: Members of a posting list, and documents and shingles of a cluster, that one block holds.
LIST_BLOCK = 2048
CLUSTER_BLOCK = 1024
CLUSTER_BLOCK_SHINGLES = 4_000_000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def least_matches(percent: int) -> int:
    """Coordinates in which two signatures agree, but for one pair in some 100,000 at this similarity."""
    p = percent / 100
    return max(1, math.floor(COORDINATES * p - 4.5 * math.sqrt(COORDINATES * p * (1 - p))))


def _sketch(column: pa.Array, width: int) -> pa.Array:
    """Set size, a 128-bit digest of the set and the MinHash signature of each text; NULL without words."""
    sizes, digests, signatures = [], [], []
    for texts in slices(column, lower=True):
        shingles, counts = shingle_sets(texts, width)
        sizes.append(counts)
        full = counts > 0
        starts = (np.cumsum(counts) - counts)[full]
        digest = np.zeros((len(counts), 2), np.int64)
        signature = np.zeros((len(counts), COORDINATES), np.int32)
        if len(starts):
            digest[full, 0] = np.add.reduceat(shingles, starts).view(np.int64)
            digest[full, 1] = np.add.reduceat(mixed(shingles), starts).view(np.int64)
            for k, factor in enumerate(_FACTORS):
                lowest = np.minimum.reduceat(shingles * factor >> np.uint64(32), starts)
                signature[full, k] = lowest.astype(np.uint32).view(np.int32)
        digests.append(digest)
        signatures.append(signature)
    size = np.concatenate([np.zeros(0, np.int64), *sizes])
    digest = np.concatenate([np.zeros((0, 2), np.int64), *digests])
    values = pa.array(np.concatenate([np.zeros(0, np.int32), *(s.ravel() for s in signatures)]))
    offsets = pa.array(np.arange(len(size) + 1, dtype=np.int32) * COORDINATES)
    return pa.StructArray.from_arrays(
        [pa.array(size), pa.array(digest[:, 0].copy()), pa.array(digest[:, 1].copy()), pa.ListArray.from_arrays(offsets, values)],
        ["n_shingles", "set_a", "set_b", "signature"],
    )


def sketches(documents: DataFrame, width: int) -> DataFrame:
    kind = "n_shingles long, set_a long, set_b long, signature array<int>"
    sketch = F.arrow_udf(lambda text: _sketch(text, width), kind)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), sketch("text").alias("sketch"))
    return rows.select("doc_id", "text_key", "sketch.*")


def _in_blocks(rows: DataFrame, key: str, blocks: str) -> DataFrame:
    """Deal the rows of each key to blocks, and repeat them so that every two blocks meet.

    Rows that share ``block`` are to be compared with one another.  A key of
    one block keeps one copy of each row; of n blocks, n - 1 copies.
    """
    own = F.pmod(F.xxhash64("node"), F.col(blocks))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1), lambda j: j != own)
    meets = F.when(F.col(blocks) > 1, F.transform(others, lambda j: F.struct(F.least(j, own).alias("p"), F.greatest(j, own).alias("q"))))
    alone = F.array(F.struct(F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("q")))
    spread = rows.withColumn("meet", F.explode(F.coalesce(meets, alone)))
    return spread.withColumn("block", F.struct(key, "meet.p", "meet.q")).drop("meet", blocks)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from batches sorted by it.  Blocks of one row are left out."""
    rest: list[pa.RecordBatch] = []
    previous = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([c.to_numpy(zero_copy_only=False) for c in batch["block"].flatten()], axis=1)
        new = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        if previous is not None and (key[0] != previous).any():
            yield from _if_many(rest)
            rest = []
        bounds = [0, *new.tolist(), batch.num_rows]
        for a, b in zip(bounds[:-2], bounds[1:-1]):
            if rest or b - a > 1:
                yield from _if_many([*rest, batch.slice(a, b - a)])
            rest = []
        rest.append(batch.slice(bounds[-2]))
        previous = key[-1]
    yield from _if_many(rest)


def _if_many(parts: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if sum(p.num_rows for p in parts) > 1:
        yield pa.Table.from_batches(parts).combine_chunks()


def connect(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of the component of each of ``n`` things.

    ``linked(i, others)`` marks those of ``others`` that have a link with i.
    Members already reached are not compared with one another.
    """
    root = np.arange(n)
    left = np.arange(n)
    while len(left) > 1:
        head, left = left[0], left[1:]
        reached = [head]
        while reached and len(left):
            hit = linked(reached.pop(), left)
            found = left[hit]
            root[found] = head
            reached.extend(found.tolist())
            left = left[~hit]
    return root


def _links(table: pa.Table, root: np.ndarray) -> pa.RecordBatch:
    node = table["node"].to_numpy()
    moved = root != np.arange(len(root))
    return pa.record_batch({"a": node[moved], "b": node[root[moved]]})


def _alike_signatures(batches: Iterator[pa.RecordBatch], matches: int) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches):
        flat = group["signature"].combine_chunks().flatten().to_numpy()
        signature = flat.reshape(-1, COORDINATES)
        root = connect(len(signature), lambda i, others: (signature[others] == signature[i]).sum(axis=1) >= matches)
        yield _links(group, root)


def _alike_sets(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches):
        parts = [shingle_sets(texts, width) for texts in slices(group["text"].combine_chunks(), lower=True)]
        sizes = np.concatenate([p[1] for p in parts])
        _, shingle = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        held = np.zeros(shingle.max(initial=0) + 1, dtype=bool)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            close = (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
            near = others[close]
            if len(near):
                own = shingle[starts[i] : starts[i] + sizes[i]]
                held[own] = True
                if len(near) * 4 > len(sizes):
                    common = np.add.reduceat(held[shingle], starts, dtype=np.int64)[near]
                else:
                    common = np.array([held[shingle[starts[j] : starts[j] + sizes[j]]].sum() for j in near])
                held[own] = False
                close[close] = 100 * common >= percent * (sizes[near] + sizes[i] - common)
            return close

        yield _links(group, connect(len(sizes), linked))


def _candidate_links(nodes: DataFrame, matches: int) -> DataFrame:
    """Links (a, b) that join all nodes whose signatures agree in ``matches`` coordinates."""
    posts = nodes.select("node", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", F.shiftleft(F.col("coordinate").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(0xFFFFFFFF)).alias("post")
    )
    shared = posts.groupBy("post").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "post")))
    prefixes = (
        posts.join(shared, "post")
        .groupBy("node")
        .agg(rarest_first.alias("posts"))
        .filter(F.size("posts") >= matches)
        .select("node", F.explode(F.slice("posts", F.lit(1), F.size("posts") - matches + 1)).alias("post"))
        .select("node", "post.post", F.ceil(F.col("post.length") / LIST_BLOCK).alias("blocks"))
    )
    lists = _in_blocks(prefixes.join(nodes.select("node", "signature"), "node"), "post", "blocks")
    return (
        lists.repartition("block")
        .sortWithinPartitions("block", "node")
        .select("block", "node", "signature")
        .mapInArrow(partial(_alike_signatures, matches=matches), "a long, b long")
        .distinct()
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id and kept.

    Texts are compared by their distinct ``width``-word shingles, A-Z in lower
    case; words end at ASCII white space.  Documents are linked when the shared
    shingles are at least ``percent`` % of all shingles of both.
    ``component_id`` is the smallest doc_id that links lead to, and ``kept`` is
    true for the document that has it.

    A text with fewer words has one shingle, its whole sequence.  A text that is
    NULL or has no words has none and is linked with nothing.  Rows that share
    a doc_id each get a row; a NULL doc_id is kept, unless it has copies with an
    id.  Other columns of ``documents`` play no part.
    """
    return _judged(documents, width, percent).drop("text_key")


def _judged(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``near_duplicates`` with ``text_key``, which tells texts that share a doc_id apart."""
    found = stage(sketches(documents, width), "near-duplicate-sketches")
    first_row = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key"))
    nodes = stage(
        found.filter("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(first_row.alias("row"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .select("set_a", "set_b", "row.doc_id", "row.text_key", "n_shingles", "signature")
        .withColumn("node", F.monotonically_increasing_id()),
        "near-duplicate-nodes",
    )
    clusters = connected_components(_candidate_links(nodes, least_matches(percent)))
    sizes = clusters.join(nodes.select("node", "n_shingles"), "node").groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / CLUSTER_BLOCK), F.ceil(F.sum("n_shingles") / CLUSTER_BLOCK_SHINGLES)).alias("blocks")
    )
    members = clusters.join(sizes, "component").join(nodes.select("node", "doc_id", "text_key"), "node")
    texts = documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")
    with_text = members.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    compared = _in_blocks(with_text.select("node", "component", "blocks", "text"), "component", "blocks")
    links = (
        compared.repartition("block")
        .sortWithinPartitions("block", "node")
        .select("block", "node", "text")
        .mapInArrow(partial(_alike_sets, width=width, percent=percent), "a long, b long")
    )
    groups = nodes.select("node", "doc_id", "set_a", "set_b").join(connected_components(links), "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    verdicts = groups.join(smallest, "component").select("set_a", "set_b", "component_id")
    return (
        found.select("doc_id", "text_key", "n_shingles", "set_a", "set_b")
        .join(verdicts, ["set_a", "set_b"], "left")
        .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near duplicates."""
    dropped = _judged(documents, width, percent).filter("not kept").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_key"))
    same_row = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key"))
    return rows.join(dropped, same_row, "left_anti").select("row.*")
