"""Stages of the corpus pipeline on documents with columns of their own, made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_columns_of_any_name(spark, work_root):
    draw = random.Random(6)
    text = lambda: " ".join(f"w{draw.randrange(300)}" for _ in range(40))
    extra = ["id", "key", "mix", "mixed_source", "toxicity", "row", "place", "digest", "node"]
    rows = [(k, text() if k % 5 else "the same words", "en", f"s{k % 3}", 9, *extra) for k in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *extra])
    spark.createDataFrame([(k, 0) for k in range(40)], "doc_id long, toxic int").write.parquet(f"{work_root}/labels.parquet")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        found = apply(spark, docs, work_root)
        assert found.columns == docs.columns
        assert [tuple(r) for r in found.select(extra).distinct().collect()] == [tuple(extra)]
    assert corpus_pipeline.pack_sequences(spark, docs, work_root).count() == 60
