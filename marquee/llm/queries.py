"""The operators of this package applied to whole tables, each as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm import alignment, digest_index, mixing, near_duplicates, packing, personal_data, quality_rules, repeats, sharding, toxicity, url_filter, warc, word_pieces
from marquee.llm.text_columns import word_count
from marquee.sources.tables import read_input, shared_work_root, stage

#: Scores from here on count as toxic.
TOXIC = 0.3

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

SITES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: Weights of sources in the order of their names, over and over.
SOURCE_WEIGHTS = (5, 2, 1)

SHARDS = 24


def run_token_counts(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document, by the vocabulary file or the one in TOKENIZER_DIR."""
    pieces = word_pieces.read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    counted = word_pieces.count_pieces(read_input(spark, sf_dir, "documents").select("doc_id", "text"), pieces)
    return counted.select("doc_id", "pieces.*")


def is_held_out() -> Column:
    """Marks a quarter of all documents, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    labels = read_input(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.train(read_input(spark, sf_dir, "documents"), labels)


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, and the sentence to blame where it is."""
    documents = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, fit_toxicity(spark, sf_dir)).select("doc_id", "toxicity.score", "toxicity.sentence")
    toxic = F.col("score") >= TOXIC
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", toxic.cast("int").alias("predicted"), F.when(toxic, F.col("sentence")).alias("sentence"))


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document's text, and whether it passes the quality rules."""
    judged = quality_rules.judge_quality(read_input(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "broken",
    )


def sized_documents(documents: DataFrame) -> DataFrame:
    """What packing asks of documents; texts that differ only in case and spacing are copies."""
    plain = F.lower(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return documents.select("doc_id", word_count("text").alias("size"), "source", F.xxhash64(plain).alias("cluster"))


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequence of every document, or of its pieces."""
    return packing.pack(sized_documents(read_input(spark, sf_dir, "documents")))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_input(spark, sf_dir, "documents"), width=3, percent=85)


def run_url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict on the URL of every page, by the site ``rule`` that fits it or else by an unwanted ``word``."""
    rules = [url_filter.site_rule(site, verdict) for site, verdict in SITES.items()] + url_filter.unwanted_pages()
    judged = url_filter.judge_urls(read_input(spark, sf_dir, "pages").select("page_id", "url"), rules).select("page_id", "site.*")
    by_site = F.col("rule").isin(*SITES)
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict", F.when(~by_site, F.col("rule")).alias("word"))


def run_warc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as it comes back from archives that were written with it."""
    folder = f"{shared_work_root(spark, 'warc')}/archives"
    warc.write_archives(read_input(spark, sf_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, payloads=False).filter("problem is null")
    return records.select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")


def run_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    index = digest_index.new_index(spark)
    found = stage(digest_index.find_copies(read_input(spark, sf_dir, "documents"), index, "first"), "exact-copies")
    digest_index.add_batch(found.filter("kept"), index, "first", "digest")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def weights_by_name(documents: DataFrame) -> DataFrame:
    """A weight for each source: SOURCE_WEIGHTS in the order of names, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, SOURCE_WEIGHTS))[place % len(SOURCE_WEIGHTS)]
    return documents.select("source").distinct().select("source", weight.cast("double").alias("weight"))


def plan_mix(documents: DataFrame) -> DataFrame:
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    return mixing.plan_mix(sizes, weights_by_name(documents))


def run_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    documents = read_input(spark, sf_dir, "documents")
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    taken = mixing.times_taken(sizes, plan_mix(documents))
    return taken.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.times")).alias("taken"), "source")


def run_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shards of nearly equal bytes, by length, alphabet and layout of the texts; equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long")
    rows = read_input(spark, sf_dir, "documents").select(
        "doc_id",
        (size + 8).alias("size"),
        F.crc32(text).alias("tie"),
        F.log1p(size).alias("length"),
        ((size - F.length(text)) / F.greatest(size, F.lit(1))).alias("accents"),
        F.log1p(size - F.octet_length(F.translate(text, "\n", ""))).alias("lines"),
    )
    placed = sharding.shard(rows, ["length", "accents", "lines"], SHARDS)
    return placed.select(
        "doc_id", "size", F.col("tie").alias("text_crc32"), F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def report_runs(documents: DataFrame) -> DataFrame:
    """The number of repeating stretches in each document, the longest of them, and digests of all and of the text without them."""
    found = repeats.repeated_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", "runs", longest.alias("longest"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, start, period = F.col("longest")["length"], -F.col("longest")["col2"], -F.col("longest")["col3"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def run_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, by the files in ``tokenizers`` or in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZERS[0]), encoding="utf-8") as a, open(os.path.join(folder, TOKENIZERS[1]), "rb") as b:
        aligned = alignment.align(read_input(spark, sf_dir, "documents"), a.read(), b.read())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = aligned.select("row", "doc_id", "n_a", "n_b", digest.alias("groups_sha256")).join(alignment.count_links(aligned), "row")
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def report_personal_data(documents: DataFrame) -> DataFrame:
    """Where each document has personal data, or words that reveal some that other documents have."""
    found = personal_data.find_personal_data(documents, personal_data.revealing_terms(documents))
    kinds = [kind.name for kind in personal_data.KINDS]
    place = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    places = lambda names: F.concat_ws(",", *map(place, names))
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(places(kinds), 256).alias("base_sha256"), places([*kinds, "term"]).alias("spans"),
    )


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return report_personal_data(read_input(spark, sf_dir, "documents"))
