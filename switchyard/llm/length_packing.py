"""Packing tokenised documents into training sequences by their lengths alone.

Documents are cut into pieces of a full sequence and a rest.  How many rests
have which length is a small histogram, whatever the size of the corpus.
Shortest-pack-first fills sequences from it, longest pieces first, each into
the sequence with the fewest tokens so far; equal sequences are kept as one
*pattern* with a count.  The n-th piece of a length then gets the n-th place
that the patterns have for that length.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.session import work_path

SEQUENCE_TOKENS = 1_024
# How texts are split before byte pairs are merged, and the vocabulary's mark
# for the end of a text, which is one id where a text holds it.
WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
SPECIAL_TOKENS = {"<|endoftext|>": 50_256}
BATCH_TOKENS = 2_000_000  # tokens that a task hands over at once

_PIECE = {"start": pa.int64(), "length": pa.int64(), "tokens": pa.binary(), "checksum": pa.int64(),
          "doc_tokens": pa.int64(), "task": pa.int32(), "place": pa.int64()}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's contents (a token in base 64 and its id per line)."""
    merged = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=merged, special_tokens=SPECIAL_TOKENS)


def _cutter(ranks, capacity: int, end_token: int):
    """Tokenise texts and cut them; number the pieces of each length in the task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = _encoding(ranks.value), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows, pieces, held = [], [], 0
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_token).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity].tobytes()
                    length = len(piece) // 4
                    pieces.append((start, length, piece, crc32(piece), len(ids), task, seen[length]))
                    rows.append(row)
                    seen[length] += 1
                held += len(ids)
                if held >= BATCH_TOKENS or row == batch.num_rows - 1:
                    columns = [pa.array(values, kind) for values, kind in zip(zip(*pieces), _PIECE.values())]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], ["id", *_PIECE])
                    rows, pieces, held = [], [], 0

    return cut


def fill_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences as (count, lengths of their pieces), from the number of pieces of each length."""
    packs: list[tuple[int, int, tuple[int, ...]]] = []  # tokens so far, count, lengths: the emptiest first
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                tokens, count, pattern = heappop(packs)
                used, added = min(count, left), 1
                if count > used:
                    heappush(packs, (tokens, count - used, pattern))
            else:  # new sequences take as many pieces of this length as they hold
                tokens, pattern, added = 0, (), min(capacity // length, left)
                used = left // added
            heappush(packs, (tokens + added * length, used, pattern + (length,) * added))
            left -= used * added
    return [(count, pattern) for _, count, pattern in sorted(packs)]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """Runs of places: the pieces of ``length`` from number ``first`` on lie in
    the sequences from ``sequence`` on, at ``offset``."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


def _placer(shared):
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        runs = shared.value
        # Lengths and numbers as one sort key; 2^44 pieces of one length fit.
        keys = (runs["length"].to_numpy() << 44) + runs["first"].to_numpy()
        run = np.searchsorted(keys, (length.to_numpy() << 44) + number.to_numpy(), side="right") - 1
        found = runs.iloc[run]
        return pd.DataFrame({"sequence_id": found["sequence"].to_numpy() + number.to_numpy() - found["first"].to_numpy(),
                             "offset": found["offset"].to_numpy()})

    return place


def pack_tokens(documents: DataFrame, ranks_file: str, capacity: int = SEQUENCE_TOKENS, end_token: int = 0,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise all documents and place every token in a sequence of ``capacity`` at most.

    A document's tokens are those of its text and ``end_token``; a null text
    counts as empty.  ``ranks_file`` is a byte-level vocabulary, read on the
    driver.  Returns one row per piece: ``id_column``, ``start`` (tokens of the
    document before it), ``length``, ``tokens`` (little-endian 32-bit ids) and
    their CRC-32 ``checksum``, ``doc_tokens`` (of the whole document),
    ``sequence_id`` and ``offset`` there.  Pieces of a sequence follow each
    other without gaps.  Rows with equal or null ids are packed each.

    Tokens are stored once and stay where they are unless a caller reads
    them: only lengths and numbers are shuffled.  What the driver holds depends
    on ``capacity``, not on the documents.
    """
    spark = documents.sparkSession
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    path = work_path(spark, "tokens")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, start bigint, length bigint, tokens binary, checksum bigint, " \
             "doc_tokens bigint, task int, place bigint"
    texts.mapInArrow(_cutter(ranks, capacity, end_token), schema).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.sparkContext.broadcast(_places(fill_patterns(histogram, capacity)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = F.pandas_udf(_placer(runs), "sequence_id bigint, offset bigint")
    numbered = pieces.join(before, ["length", "task"]).withColumn("at", placed("length", F.col("before") + F.col("place")))
    return numbered.select(F.col("id").alias(id_column), "start", "length", "tokens", "checksum", "doc_tokens", "at.*")


def training_sequences(pieces: DataFrame) -> DataFrame:
    """The tokens of each sequence, ``(sequence_id, tokens)``, from the pieces of :func:`pack_tokens`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["tokens"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("tokens"))
