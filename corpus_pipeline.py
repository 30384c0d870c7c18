"""From raw documents to training sequences: filter, de-duplicate, mix and pack a corpus.

    run(spark, folder)

reads ``documents`` and ``labels`` from the folder.  Each stage takes what the
one before it kept, and is written before the next begins, so that a failed
stage never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import digest_index, mixing, near_duplicates, packing, queries, toxicity
from marquee.sources.tables import read_input, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` does not find toxic."""
    labels = read_input(spark, sf_dir, "labels").filter(~queries.is_held_out())
    rows = docs.select(F.struct("*").alias("row"), "text")
    scored = toxicity.score(rows, toxicity.train(docs, labels))
    return scored.filter(scored["toxicity"]["score"] < queries.TOXIC).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return digest_index.drop_copies(docs, digest_index.new_index(spark), "documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated until each source has its share of words."""
    return mixing.mixed(docs, queries.plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and position of each document or piece."""
    return packing.pack(queries.sized_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_input(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
