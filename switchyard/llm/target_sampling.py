"""Drawing documents that resemble a target text (importance resampling).

Words are hashed to buckets.  A bucket's *gain* says how much more frequent it
is in the target than in the corpus, and a document's weight is the sum of the
gains of its words.  The weights are summed bit by bit: a document's bucket
counts become planes (plane i holds bit i of every bucket's count), gains
become signed planes likewise, and the set bits that a count plane shares with
a gain plane, times their powers of two, add up to the exact weight.

Adding Gumbel noise to the weights and taking the highest scores draws without
replacement in proportion to the weights' exponentials.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.words import word_table
from switchyard.operators.ordering import store_in_order
from switchyard.session import work_path

BUCKETS = 10_000
SCALE = 1_000  # gains and noise are whole thousandths
_WORDS = word_table("abcdefghijklmnopqrstuvwxyz0123456789")
_BLOCK_ROWS = 256  # documents whose planes are held at once


def features(text: bytes | None, longest_run: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest_run`` words."""
    words = (text or b"").translate(_WORDS).split()
    runs = [crc32(w) for w in words]
    for size in range(2, longest_run + 1):
        runs += [crc32(b" ".join(words[i:i + size])) for i in range(len(words) - size + 1)]
    return len(words), np.array(runs, dtype=np.int64) % buckets


def bucket_totals(texts: DataFrame, buckets: int = BUCKETS, longest_run: int = 1) -> np.ndarray:
    """Features of all ``texts`` (one column) in each bucket."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts += np.bincount(features(text.as_py(), longest_run, buckets)[1], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.mapInArrow(total, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of a bucket's smoothed shares of target and corpus, in whole ``1 / SCALE``."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(SCALE * math.log((int(t) + 1) * (all_corpus + buckets) / ((int(s) + 1) * (all_target + buckets))))
                     for s, t in zip(corpus, target)], dtype=np.int64)


def planes(numbers: np.ndarray) -> list[np.ndarray]:
    """Bit planes of the rows of a matrix of numbers >= 0, packed into 64-bit words."""
    padded = np.zeros((len(numbers), -(-numbers.shape[1] // 64) * 64), dtype=numbers.dtype)
    padded[:, :numbers.shape[1]] = numbers
    top = int(numbers.max(initial=0)).bit_length()
    return [np.packbits((padded >> i) & 1 == 1, axis=1).view(np.uint64) for i in range(top)]


def weights(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Sum of count times gain over the buckets of each row, by shared bits."""
    signed = [(sign, planes(np.maximum(sign * gains, 0)[None, :])) for sign in (1, -1)]
    out = np.zeros(len(counts), dtype=np.int64)
    for i, counted in enumerate(planes(counts)):
        some = np.flatnonzero(counted.any(axis=1))  # high planes are set in few documents
        for sign, gained in signed:
            for j, gain in enumerate(gained):
                shared = np.bitwise_count(counted[some] & gain).sum(axis=1, dtype=np.int64)
                out[some] += sign * (shared << (i + j))
    return out


def _scorer(gains: np.ndarray, longest_run: int):
    buckets = len(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                block = batch.slice(at, _BLOCK_ROWS)
                counts = np.zeros((block.num_rows, buckets), dtype=np.int32)
                n_words, n_features = [], []
                for row, text in enumerate(block.column(1).cast(pa.binary())):
                    words, found = features(text.as_py(), longest_run, buckets)
                    counts[row] = np.bincount(found, minlength=buckets)
                    n_words.append(words)
                    n_features.append(len(found))
                columns = [pa.array(n, pa.int64()) for n in (n_words, n_features, weights(counts, gains))]
                yield pa.RecordBatch.from_arrays([block.column(0), *columns], ["id", "n_words", "n_features", "weight"])

    return score


def noise(id_column: Column, seed: int) -> Column:
    """Gumbel noise in whole ``1 / SCALE``, drawn by hashing seed and id (a null id counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(share)))


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 0,
                     buckets: int = BUCKETS, longest_run: int = 1, id_column: str = "doc_id", text_column: str = "text",
                     target_column: str = "text") -> DataFrame:
    """Weigh all documents by their likeness to ``target`` and draw ``percent`` of them.

    Returns one row per document: ``id_column``, ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight and noise) and ``rank``: 1, 2, 3 ... for the
    drawn ones, highest score first, then smallest id (nulls last); else null.
    Documents under ``least_words`` words are weighed, but neither drawn nor
    counted in the percentage.  Null texts have no words and weight 0.

    The driver holds one number per bucket; documents are ranked by range.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_totals(texts.select("text"), buckets, longest_run),
                         bucket_totals(target.select(F.col(target_column).alias("text")), buckets, longest_run))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint"
    path = work_path(spark, "weights")
    weighed = texts.mapInArrow(_scorer(gains, longest_run), schema)
    weighed.withColumns({"score": F.col("weight") + noise(F.col("id"), seed), "row": F.monotonically_increasing_id()}).write.parquet(path)
    stored = spark.read.parquet(path)

    eligible = F.col("n_words") >= least_words
    drawn = stored.where(eligible).count() * percent // 100
    ordered = store_in_order(stored, eligible.desc(), F.desc("score"), F.asc_nulls_last("id"), "row")
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return ordered.select(F.col("id").alias(id_column), "n_words", "n_features", "weight", "score", rank.alias("rank"))
