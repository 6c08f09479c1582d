"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns of ``documents``; the last one returns where each
document lies in the packed sequences.  ``run`` applies them in order and
writes every stage's result, so a lost executor never costs more than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import jobs
from switchyard.llm.decontamination import benchmark_overlap
from switchyard.llm.personal_data import fit_scorer, personal_spans, redacted
from switchyard.llm.simhash import near_duplicate_groups
from switchyard.llm.toxicity import score_toxicity, train
from switchyard.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model, output="_toxicity").where("_toxicity.score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id.

    Ids may be null (these come last) or repeated, so rows are told apart by a
    key, which is written with them: numbered anew, they could get other keys.
    """
    path = work_path(spark, "pipeline")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = near_duplicate_groups(rows, carried=("_row",)).groupBy("root").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), output="_overlap")
    return found.where(~jobs.contaminated("_overlap.n_hit", "_overlap.n_words")).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; every document stays."""
    marked = docs.withColumn("_spans", personal_spans(F.col("text"), fit_scorer(docs)))
    return marked.withColumn("text", redacted(F.col("text"), F.col("_spans"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return jobs.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before has written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = work_path(spark, "pipeline")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
