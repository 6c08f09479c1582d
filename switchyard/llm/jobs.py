"""The text operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` or, where its input is prepared
elsewhere, a DataFrame, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import (
    class_model,
    decontamination,
    fixity,
    length_packing,
    packing,
    personal_data,
    quality_rules,
    simhash,
    site_quality,
    source_divergence,
    target_sampling,
    toxicity,
)
from switchyard.llm.conversations import format_conversations, learned_texts, read_turns, thread_messages
from switchyard.llm.words import WORD_GAP

SEQUENCE_WORDS = 2_048
VOCABULARY = "byte_bpe_50k.tiktoken"  # in the folder that TOKENIZER_DIR names
DRAW_SEED = 2024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(id_column: str, parts: int) -> Column:
    """Rows kept from training: those whose id's CRC-32 is divisible by ``parts``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == 0, F.lit(False))


def _digest(parts: Column, separator: str = "") -> Column:
    return F.sha2(F.array_join(parts, separator), 256)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` and read every conversation back.

    One row per conversation: its number of turns, digests of all turns and
    of the texts under the loss mask as read from the output, and the
    formatted text itself.
    """
    done = format_conversations(thread_messages(turns))
    learned = learned_texts(F.col("conversation"), F.col("loss_spans"))
    read = done.withColumns({"read": read_turns(F.col("conversation")), "learned": F.array_join(learned, "")})
    return read.select(
        F.col("tree").alias("conv_id"), F.size("read").cast("bigint").alias("n_turns"),
        _digest(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("conversation").cast("bigint").alias("formatted_chars"), "conversation", "loss_spans")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the rules.

    ``base_failed`` marks texts under 10 words and those that are over a
    fifth repeated passages; they are never kept.
    """
    judged = quality_rules.quality_verdicts(_table(spark, data_dir, "documents")).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "broken")


def replica_damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two copies of ``(file, offset, url, html)`` differ."""
    hashes = [fixity.record_hashes(r, F.col("file"), F.col("offset"), [F.col("url"), F.col("html")]) for r in (original, replica)]
    return fixity.audit_replicas(*hashes)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and the spans found.

    ``base_sha256`` digests the spans that a check has settled; ``spans``
    lists all of them as kind:start:end.
    """
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data.find_personal_data(_table(spark, data_dir, "documents")).select("doc_id", "personal")
    found = found.withColumn("settled", F.filter("personal", lambda s: s["settled"]))
    counts = [F.size(F.filter("settled", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(written("settled"), 256).alias("base_sha256"), written("personal").alias("spans"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", _held_out("doc_id", 10).alias("held_out"))
    model = class_model.train(documents.where("not held_out").select("text"))
    scored = class_model.score_texts(documents, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
                         F.col("word_score").alias("base_score"), "score")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    documents, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = toxicity.train(documents, labels.where(~_held_out("doc_id", 5)))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model).select("doc_id", "toxicity.*")
    return scored.select("doc_id", _held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.arrays_zip("starts", "ends", "scores").alias("sentences"))


def packed_documents(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` by their number of words; near copies are one cluster."""
    words = F.size(F.split(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), WORD_GAP))
    groups = simhash.near_duplicate_groups(documents.withColumn("n_words", words), carried=("n_words", "source"))
    return packing.pack_documents(groups, F.col("n_words"), F.col("source"), F.col("root"), SEQUENCE_WORDS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document (or piece of a long one) in training sequences."""
    return packed_documents(_table(spark, data_dir, "documents"))


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark.

    A document is contaminated if a twentieth of its words or more lie in
    passages of the benchmark.
    """
    documents, benchmark = (_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.benchmark_overlap(documents.select("doc_id", "text"), benchmark).select("doc_id", "overlap.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        _digest(F.col("item_ids"), ",").alias("items_sha256"), contaminated().alias("contaminated"),
                        F.arrays_zip("starts", "ends").alias("passages"))


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def site_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its language there."""
    documents, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    return site_quality.site_quality(documents, labels, ("source", "lang"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1,024 tokens.

    The tokens themselves stay in the table that :func:`length_packing.pack_tokens`
    stores; their CRC-32 tells whether a piece was read back whole.
    """
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = length_packing.pack_tokens(_table(spark, data_dir, "documents"), ranks_file)
    return pieces.select("doc_id", "start", "length", F.col("checksum").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark; all are listed with their weights."""
    documents, benchmark = (_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    drawn = target_sampling.draw_like_target(documents, benchmark, percent=10, least_words=20, seed=DRAW_SEED)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each language's sources lies apart, and the words that set each source off."""
    compared = source_divergence.source_divergence(_table(spark, data_dir, "documents"))
    return compared.select("lang", "source", "part", "item", "value", "rank")
