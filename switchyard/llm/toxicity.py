"""Toxicity by multiple-instance learning.

Only documents are labelled, but a few sentences make a document toxic.  Each
sentence gets a probability from the words in it, and a document is toxic
unless all of its sentences are harmless (noisy-or).  Fitting that to
document labels teaches the model which sentences are to blame.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from switchyard.session import work_path

# The model knows at most this many words.
MODEL_WORDS = 5_000
# Labelled documents of one task while the model is fitted, and those it handles at once.
TASK_ROWS = 30_000
PIECE_ROWS = 5_000
# Different words that a task counts before it passes the counts on.
WORDS_AT_ONCE = 150_000
# Words whose features a task remembers.
KNOWN_WORDS = 200_000
# Standard deviations by which a word must be more frequent in toxic
# documents than chance would have it.
SURPLUS = 3.0

# Sentences end at . ! ? and line breaks; words are runs of letters (a-z and
# every non-ASCII character), so punctuation around a word doesn't matter.
_ENDS = b".!?\n\r"
_PLAIN = bytes(10 if c in _ENDS else c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())


STEM_BYTES = range(4, 9)  # a word also counts as its beginnings, so that unseen endings are recognised


class Model(NamedTuple):
    """Word and stem weights of a sentence's log-odds, and the chance of a label without a cause."""

    weights: dict[bytes, float]
    bias: float
    leak: float


def plain_text(text: str | None) -> bytes:
    """The text's words in lower case, with one sentence to a line."""
    return text.encode("utf-8", "replace").translate(_PLAIN) if text else b""


def word_features(word: bytes) -> list[bytes]:
    """The word and its stems, which end in a star."""
    return [word, *(word[:n] + b"*" for n in STEM_BYTES if n <= len(word))]


class FeatureTable(dict):
    """Names and values of the model's features in a word, by word.

    Words are looked up when first asked for and then remembered.
    """

    def __init__(self, features: dict[bytes, float | int]):
        super().__init__()
        self.features = features
        self.heads = {f.rstrip(b"*")[:STEM_BYTES[0]] for f in features}  # rules most words out with one look-up

    def __missing__(self, word: bytes) -> tuple[tuple[bytes, float | int], ...]:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        likely = word_features(word) if word[:STEM_BYTES[0]] in self.heads else ()
        self[word] = found = tuple([(f, self.features[f]) for f in likely if f in self.features])
        return found


def sentence_features(text: str | None, known: FeatureTable) -> list[tuple[int, dict[bytes, float | int]]]:
    """The number and the known features of each sentence that has any."""
    lines = (map(known.__getitem__, line.split()) for line in plain_text(text).split(b"\n"))
    return [(n, found) for n, line in enumerate(lines) if (found := dict(chain.from_iterable(line)))]


def sentence_scores(text: str | None, known: FeatureTable, bias: float) -> list[tuple[int, float]]:
    """Number and probability of each sentence that has a feature of the model."""
    sentences = sentence_features(text, known)
    odds = np.array([bias + sum(found.values()) for _, found in sentences])
    return list(zip([n for n, _ in sentences], (1 / (1 + np.exp(-odds))).tolist()))


def document_score(scores: list[tuple[int, float]], leak: float) -> float:
    """Noisy-or of the sentences and the leak."""
    return float(1 - (1 - leak) * np.prod([1 - p for _, p in scores]))


def sentence_spans(text: str, numbers: list[int]) -> list[tuple[int, int]]:
    """Start and end (exclusive) of sentences of the original text, in characters."""
    ends = [m.end() for m in re.finditer(r"[.!?\n\r]", text)] + [len(text)] if numbers else []
    spans = [(ends[n - 1] if n else 0, ends[n]) for n in numbers]
    return [(end - len(text[start:end].lstrip()), end) for start, end in spans]


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents of each feature, in pieces that fit into a task's memory."""
    words, documents = defaultdict(count().__next__), []
    for text, label in chain.from_iterable(zip(batch["text"], batch["label"]) for batch in batches):
        found = set(plain_text(text).split())
        documents.append((int(label), np.fromiter(map(words.__getitem__, found), "int32", len(found))))
        if len(words) >= WORDS_AT_ONCE or len(documents) >= PIECE_ROWS:
            yield _feature_counts(list(words), documents)
            words, documents = defaultdict(count().__next__), []
    yield _feature_counts(list(words), documents)


def _feature_counts(words: list[bytes], documents: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """Count features in documents, given as a label and the numbers of the words."""
    width = 1 + len(STEM_BYTES)
    features = defaultdict(count().__next__)
    # Short words have fewer features; theirs are repeated to fill the row.
    table = np.array([features[f] for w in words for f in (word_features(w) * width)[:width]], "int32").reshape(-1, width)
    counts = np.zeros((2, len(features)), "int64")
    for label, numbers in documents:
        counts[label, table[numbers]] += 1  # adds 1 to a feature, however often the document has it
    return pd.DataFrame({"word": pd.Series(list(features), dtype="object"), "clean": counts[0], "toxic": counts[1]})


class Bags(NamedTuple):
    """Documents as flat arrays; sentences with the same known words are one kind."""

    labels: np.ndarray  # of each document
    sentences: np.ndarray  # in each document
    kinds: np.ndarray  # of each sentence
    sizes: np.ndarray  # known words of each kind
    words: np.ndarray  # of all kinds, one after another


def _flat(documents: Iterator[Row]) -> Iterator[Bags]:
    """A task's documents in pieces of ``PIECE_ROWS``."""
    while piece := list(islice(documents, PIECE_ROWS)):
        numbers: dict[tuple[int, ...], int] = {}
        kinds = [numbers.setdefault(tuple(words), len(numbers)) for bag, _ in piece for words in bag]
        yield Bags(np.array([label for _, label in piece], "float64"), np.array([len(bag) for bag, _ in piece], "int32"),
                   np.array(kinds, "int32"), np.array([len(words) for words in numbers], "int32"),
                   np.fromiter(chain.from_iterable(numbers), "int32"))


def _gradient(documents: Bags, theta: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood of the documents' labels."""
    y, sentences, kinds, sizes, words = documents
    owner, rows = np.repeat(np.arange(len(y)), sentences), np.repeat(np.arange(len(sizes)), sizes)
    z = theta[-2] + np.bincount(rows, theta[words], len(sizes))
    harmless = np.minimum(-z, 0) - np.log1p(np.exp(-np.abs(z)))
    harmless = np.bincount(owner, harmless[kinds], len(y)) - np.logaddexp(0, theta[-1])
    clean = np.clip(np.exp(harmless), 1e-12, 1 - 1e-9)
    pull = np.where(y == 1, clean / (1 - clean), -1.0)
    by_kind = np.bincount(kinds, pull[owner], len(sizes)) / (1 + np.exp(-z))
    by_word = np.bincount(words, by_kind[rows], len(theta) - 2)
    return np.append(by_word, (by_kind.sum(), pull.sum() / (1 + np.exp(-theta[-1]))))


def fit(documents: RDD, n_documents: int, n_words: int, steps: int = 400, penalty: float = 1e-4
        ) -> tuple[np.ndarray, float, float]:
    """Fit weights, bias and leak by gradient ascent (Adam).

    ``documents`` holds flat arrays of sentences with their known words.  Each
    step sums the gradients of all documents where they lie.
    """
    theta = np.zeros(n_words + 2)
    theta[-2:] = -2, -4
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        gradient = documents.map(lambda d, at=theta: _gradient(d, at)).treeReduce(np.add)
        gradient = gradient / n_documents - penalty * np.append(theta[:-2], (0, 0))
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta = theta + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta[:-2], float(theta[-2]), float(1 / (1 + np.exp(-theta[-1])))


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", model_words: int = MODEL_WORDS) -> Model:
    """Learn the model from all labelled documents.

    Rows with a null id or label are left out.  Without toxic labels the
    model has no words and gives every document the same low score.
    """
    spark = documents.sparkSession
    path = work_path(spark, "toxicity")
    chosen = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts.join(chosen.where(F.col("label").isin(0, 1)), "id").select("text", "label").write.parquet(path)
    labelled = spark.read.parquet(path)
    n_clean, n_toxic = labelled.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    if not n_clean + n_toxic:
        return Model({}, 0.0, 0.01)

    counts = labelled.mapInPandas(_word_counts, "word binary, clean bigint, toxic bigint")
    counts = counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    expected = (F.col("toxic") + F.col("clean")) * (n_toxic / (n_toxic + n_clean))
    telling = counts.withColumn("surplus", (F.col("toxic") - expected) / F.sqrt(expected + 1)).where(F.col("surplus") > SURPLUS)
    words = [bytes(r.word) for r in telling.orderBy(F.desc("surplus"), "word").limit(model_words).collect()]
    number = {w: i for i, w in enumerate(words)}

    def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = FeatureTable(number)
        for batch in batches:
            bags = [[sorted(found.values()) for _, found in sentence_features(t, numbers)] for t in batch["text"]]
            yield pd.DataFrame({"bag": bags, "label": batch["label"]})

    rows = labelled.mapInPandas(known, "bag array<array<int>>, label int").checkpoint()
    bags = rows.coalesce(1 + (n_clean + n_toxic) // TASK_ROWS).rdd.mapPartitions(_flat).persist(StorageLevel.MEMORY_AND_DISK)
    weights, bias, leak = fit(bags, n_clean + n_toxic, len(words))
    bags.unpersist()
    return Model({w: float(x) for w, x in zip(words, weights) if abs(x) > 0.05}, bias, leak)


def score_toxicity(documents: DataFrame, model: Model, text_column: str = "text", output: str = "toxicity") -> DataFrame:
    """Add a struct column with ``score`` (0 to 1) and the offending sentences.

    ``starts``, ``ends`` (characters of the original text, end exclusive)
    and ``scores`` list the sentences whose own probability is 0.5 or more.
    Null and empty texts have no sentences and score the leak alone.  Scores
    depend on the text only; an existing column named ``output`` is replaced.
    """
    @F.pandas_udf("score double, starts array<int>, ends array<int>, scores array<double>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        rows, known = [], FeatureTable(model.weights)
        for text in texts:
            found = sentence_scores(text, known, model.bias)
            bad = [(n, p) for n, p in found if p >= 0.5]
            spans = sentence_spans(text, [n for n, _ in bad])
            rows.append((document_score(found, model.leak), [a for a, _ in spans], [b for _, b in spans], [p for _, p in bad]))
        return pd.DataFrame(rows, columns=["score", "starts", "ends", "scores"])

    return documents.withColumn(output, scored(F.col(text_column)))
