"""The pipeline on a table with odd rows: every stage, in order."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, odd).checkpoint()
        if name != "packing":
            assert docs.columns == columns
            assert 0 < docs.count() <= before.count()
    kept = {r.doc_id for r in before.collect()}
    assert {r.doc_id for r in docs.collect()} == kept


def test_one_row_of_each_group_stays(spark):
    """Ids are repeated and null; each text is a group of its own."""
    texts = {k: " ".join(f"{k}{i}" for i in range(40)) for k in "abcd"}
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (5, "a"), (5, "c"), (None, "d"), (7, "d")]
    docs = spark.createDataFrame([(i, texts[k]) for i, k in rows], "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", 1), ("b", None), ("c", 5), ("d", 7)]


def test_every_label_teaches_toxicity(spark, tmp_dir):
    """Toxic documents count wherever their ids hash to. The remarks are made up; "zork" stands for an insult."""
    toxic = F.xxhash64("id") > int(0.95 * 2**63)
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.when(toxic, "Nice day. You zork!").otherwise("Nice day. Thanks!").alias("text"))
    docs.select("doc_id", F.contains("text", F.lit("zork")).cast("int").alias("toxic")).write.parquet(f"{tmp_dir}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, tmp_dir)
    assert kept.groupBy("text").count().collect() == [("Nice day. Thanks!", docs.where("text like '%Thanks!'").count())]


def test_rare_examples_teach_what_to_redact(spark):
    """Few texts of many hold numbers. They are made up, with the usual test number of a card network."""
    card = "4111111111111111"
    texts = [f"card {card} paid {i}" for i in range(24)] + [f"item {100000000 + i} sold" for i in range(24)] + [f"both {card} {card} here"]
    docs = spark.createDataFrame([(-i, t) for i, t in enumerate(texts, 1)], "doc_id bigint, text string").union(
        spark.range(400_000).select("id", F.format_string("text %d", "id")))
    clean = corpus_pipeline.redact_personal_data(spark, docs, "").where("doc_id < -24").collect()
    assert {r.text for r in clean} == {*texts[24:48], "both [NUMBER] [NUMBER] here"}
