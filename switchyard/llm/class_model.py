"""A class-based bigram language model trained on the whole corpus.

Exchange clustering sorts words into classes whose sequence is most
predictable.  A text's probability is then the product of class transitions
and of each word's share of its class.

The most frequent words are clustered exactly, one exchange at a time.  All
other words join these classes in sweeps over a table of every word's
neighbours: tasks choose the best class of each of their words, and a sweep
counts only if the likelihood of the training texts rises.  Words seen once
stay in a class of their own, which also stands for unseen words.

Word counts follow the corpus: frequent words (a fixed number) go to every
task, the rest stay a distributed table that texts are joined with; they
share the class of words seen once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.words import lowered_words
from switchyard.session import checkpoint_root

SEED_WORDS = 1_000  # most frequent words, which start the classes
CLASSES = 50
SWEEPS = 6  # at most so many sweeps over the other words
LEAST_GAIN = 1e-4  # sweeps end when the likelihood grows by a smaller share
SHARED_WORDS = 300_000  # at most so many frequent words' counts are held by every task (about 40 MB)
SMOOTHING = 0.1  # added to every count, an unseen word's included
END = b"\n"  # closes every text; no word contains it
COUNTS_AT_ONCE = 2_000_000  # distinct keys a task holds before it passes counts on
WORDS_AT_ONCE = 1_000  # words whose moves a task weighs together


class Vocabulary(NamedTuple):
    """Counts of all words of the training texts (an end for each text included)."""

    counts: DataFrame  # word, n
    tokens: int
    words: int
    frequent: list[tuple[bytes, int]]  # most frequent first


class ClassModel(NamedTuple):
    """Class of each clustered word, and the counts of class transitions.

    Class 0 is the end of a text, class 1 all words that are not clustered.
    ``likelihood`` has one value for each accepted state, the seeds' first.
    """

    vocabulary: Vocabulary
    classes: np.ndarray
    transitions: np.ndarray
    likelihood: list[float]


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(lowered_words(text))
        counts[END] += len(batch)
        if len(counts) > COUNTS_AT_ONCE:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
            counts = Counter()
    if counts:
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def count_words(texts: DataFrame, shared_words: int = SHARED_WORDS) -> Vocabulary:
    """Count every word of ``texts(text)``."""
    counts = texts.mapInPandas(_word_counts, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The lowest count that no more than shared_words words reach; how many
    # words have each count is a short table.
    least, total = tokens + 1, 0
    for row in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        total += row.words
        if total > shared_words:
            break
        least = row.n
    top = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    return Vocabulary(counts, tokens, words, list(zip(map(bytes, top["word"]), top["n"].tolist())))


def _weigh(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def class_likelihood(table: np.ndarray) -> float:
    """Log likelihood of texts with these class transitions, but for a part
    that only depends on word counts."""
    return _weigh(table).sum() - _weigh(table.sum(0)).sum() - _weigh(table.sum(1)).sum()


def exchange_clusters(follows: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Sort symbols into classes so that class bigrams are most informative.

    ``follows[a, b]`` counts symbol b after symbol a.  Symbols 0 and 1 keep
    classes of their own; every other one moves to the class that raises the
    likelihood most, until a sweep moves none.  Symbols start in turn.
    """
    size = len(follows)
    free = max(1, classes - 2)
    label = np.array([i if i < 2 else 2 + (i - 2) % free for i in range(size)])
    member = np.eye(free + 2)[label]
    table = member.T @ follows @ member
    for _ in range(sweeps):
        moved = False
        for w in range(2, size):
            after, before, twice = follows[w] @ member, follows[:, w] @ member, follows[w, w]
            old = label[w]
            after[old] -= twice
            before[old] -= twice
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            rows, columns = table.sum(1), table.sum(0)
            gain = (_weigh(table + after) - _weigh(table)).sum(1) + (_weigh(table.T + before) - _weigh(table.T)).sum(1)
            own = np.diag(table)
            gain += _weigh(own + after + before + twice) + _weigh(own) - _weigh(own + after) - _weigh(own + before)
            gain -= _weigh(rows + after.sum() + twice) - _weigh(rows) + _weigh(columns + before.sum() + twice) - _weigh(columns)
            new = 2 + int(np.argmax(gain[2:]))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += twice
            if new != old:
                moved, label[w] = True, new
                member[w] = 0
                member[w, new] = 1
        if not moved:
            break
    return label


def _neighbour_pairs(texts: DataFrame, words: list[bytes]) -> DataFrame:
    """``(a, b, n)``: how often symbol b follows symbol a in ``texts(text)``.

    Symbol 0 is the end of a text (and what precedes its first word), 1 any
    word not in ``words``, and i + 2 the word at i.
    """
    shared, size = texts.sparkSession.sparkContext.broadcast(words), len(words) + 2

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols = {END: 0, **{w: i + 2 for i, w in enumerate(shared.value)}}
        line = [0]

        def counted():
            symbol = np.array(line, dtype=np.int64)
            pair, n = np.unique(symbol[:-1] * size + symbol[1:], return_counts=True)
            return pd.DataFrame({"a": pair // size, "b": pair % size, "n": n})

        for batch in batches:
            for text in batch["text"]:
                line.extend(symbols.get(w, 1) for w in lowered_words(text))
                line.append(0)
                if len(line) > COUNTS_AT_ONCE:
                    yield counted()
                    line = [0]
        yield counted()

    return texts.mapInPandas(pairs, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _neighbours(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Words, and for each neighbour its word's place, symbol, side (1: before) and count."""
    for batch in batches:
        lists = batch.column("neighbours")
        packed = lists.flatten().to_numpy(zero_copy_only=False)
        place = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        side = packed % span
        yield batch.column("word").to_numpy(), place, side >> 1, side & 1, packed // span


def _transitions(table: DataFrame, fixed: np.ndarray, label: np.ndarray, classes: int) -> np.ndarray:
    """Class transitions of all texts, from the neighbours of each word."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes)
        for word, place, symbol, before, n in _neighbours(batches, 2 * len(label)):
            own, other = label[word][place], label[symbol]
            cell = np.where(before == 1, other * classes + own, own * classes + other)
            # A pair of two clustered words is listed with both: count it once.
            total += np.bincount(cell, n * ((before == 0) | (symbol < 2)), classes * classes)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": found, "n": total[found].astype(np.int64)})

    counts = table.mapInArrow(cells, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    result = np.zeros(classes * classes)
    result[counts["cell"].to_numpy(dtype=np.int64)] = counts["n"]
    result = result.reshape(classes, classes)
    result[:2, :2] += fixed
    return result


def best_moves(own: np.ndarray, after: np.ndarray, before: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class in which each word raises the likelihood most.

    ``own`` is each word's class, ``after`` and ``before`` count the classes
    of its neighbours.  Words of class 1 always move, others only for a gain.
    """
    def gains(counts, lines):  # lines[c, k]: transitions between neighbour class c and class k
        word, c = np.nonzero(counts)
        # Few counts and classes make up most neighbours: weigh each pair of them once.
        pair, at = np.unique(counts[word, c].astype(np.int64) * len(table) + c, return_inverse=True)
        n, line = (pair // len(table))[:, None], lines[pair % len(table)]
        joined, left = _weigh(line + n) - _weigh(line), _weigh(line) - _weigh(np.maximum(line - n, 0))
        added, home = joined[at], own[word]
        added[np.arange(len(at)), home] = left[at, home]
        total = np.zeros((len(own), len(table)))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        if len(first):
            total[word[first]] = np.add.reduceat(added, first)
        size, sums = counts.sum(1, keepdims=True), lines.sum(0)[None]
        grown = _weigh(sums + size) - _weigh(sums)
        stay = sums[0][own][:, None]
        np.put_along_axis(grown, own[:, None], _weigh(stay) - _weigh(np.maximum(stay - size, 0)), 1)
        return total - grown

    gain = gains(after, table.T) + gains(before, table)
    gain[:, :2] = -np.inf
    best = gain.argmax(1)
    here = gain[np.arange(len(own)), own]
    return np.where(gain[np.arange(len(own)), best] > here + 1e-9, best, own)


def _sweep(table: DataFrame, label: np.ndarray, transitions: np.ndarray, turn: int) -> np.ndarray:
    """Move words to better classes: new ones all, of the others every second in turn."""
    classes = len(transitions)

    def moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, place, symbol, before, n in _neighbours(batches, 2 * len(label)):
            counts = np.bincount((place * 2 + before) * classes + label[symbol], n, len(word) * 2 * classes)
            counts, own = counts.reshape(len(word), 2, classes), label[word]
            parts = [slice(i, i + WORDS_AT_ONCE) for i in range(0, len(word), WORDS_AT_ONCE)]
            best = np.concatenate([best_moves(own[p], counts[p, 0], counts[p, 1], transitions) for p in parts] or [own])
            moved = (best != own) & ((own == 1) | ((word + turn) % 2 == 0))
            yield pa.RecordBatch.from_pydict({"word": word[moved], "class": best[moved].astype(np.int32)})

    moved = table.mapInArrow(moves, "word int, class int").toPandas()  # bounded by the shared words
    result = label.copy()
    result[moved["word"].to_numpy(dtype=np.int64)] = moved["class"]
    return result


def train(texts: DataFrame, seed_words: int = SEED_WORDS, classes: int = CLASSES,
          shared_words: int = SHARED_WORDS, sweeps: int = SWEEPS) -> ClassModel:
    """Train on all of ``texts(text)``; null texts count as empty."""
    checkpoint_root(texts.sparkSession)
    classes = max(3, classes)
    vocabulary = count_words(texts, shared_words)
    words = [w for w, n in vocabulary.frequent if w != END and n > 1]
    pairs = _neighbour_pairs(texts, words).checkpoint()

    seeds = min(seed_words, len(words)) + 2
    a, b = (F.when(F.col(c) < seeds, F.col(c)).otherwise(1).alias(c) for c in ("a", "b"))
    counts = pairs.groupBy(a, b).agg(F.sum("n").alias("n")).toPandas()  # bounded by the seeds
    follows = np.zeros((seeds, seeds))
    follows[counts["a"], counts["b"]] = counts["n"]
    label = np.ones(len(words) + 2, dtype=np.int64)
    label[:seeds] = exchange_clusters(follows, classes)
    member = np.eye(classes)[label[:seeds]]
    transitions = member.T @ follows @ member
    likelihood = [class_likelihood(transitions)]
    if seeds == len(label):
        return ClassModel(vocabulary, label, transitions, likelihood)

    span = 2 * len(label)
    sides = F.array(F.struct(F.col("a").alias("word"), (F.col("n") * span + F.col("b") * 2).alias("packed")),
                    F.struct(F.col("b").alias("word"), (F.col("n") * span + F.col("a") * 2 + 1).alias("packed")))
    table = pairs.select(F.inline(sides)).where("word > 1").groupBy("word").agg(
        F.collect_list("packed").alias("neighbours")).checkpoint()  # a word has at most span neighbours
    fixed = np.zeros((2, 2))
    for row in pairs.where("a < 2 and b < 2").collect():
        fixed[row.a, row.b] = row.n
    for turn in range(sweeps):
        moved = _sweep(table, label, transitions, turn)
        found = _transitions(table, fixed, moved, classes)
        gain = class_likelihood(found) - likelihood[-1]
        if gain <= 0:
            break
        label, transitions = moved, found
        likelihood.append(likelihood[-1] + gain)
        if turn and gain < LEAST_GAIN * abs(likelihood[-1]):
            break
    return ClassModel(vocabulary, label, transitions, likelihood)


def score_texts(documents: DataFrame, model: ClassModel, text_column: str = "text") -> DataFrame:
    """Add each text's log10 probability under the model and under single words.

    Added columns: ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``word_score`` (independent words with smoothed counts)
    and ``score`` (the class model); both sum over all tokens.  Null and
    empty texts are just an end.  Repeated rows are scored each; existing
    columns of these names are replaced, all others but the text are kept.
    """
    checkpoint_root(documents.sparkSession)
    words = model.vocabulary
    n_classes = len(model.transitions)
    arcs = np.log10((model.transitions + SMOOTHING) / (model.transitions.sum(1, keepdims=True) + SMOOTHING * n_classes))
    n = np.array([c for _, c in words.frequent] or [0], dtype=float)
    symbol, place = [], 2
    for word, _ in words.frequent:
        symbol.append(0 if word == END else place if place < len(model.classes) else 1)
        place += word != END
    label = model.classes[np.array(symbol or [1])]
    totals = np.bincount(label, n, n_classes)
    clustered = int((label != 1).sum())
    totals[1] = words.tokens - totals[np.arange(n_classes) != 1].sum()
    in_word = SMOOTHING * (words.words + 1) + words.tokens
    in_class = SMOOTHING * (words.words - clustered + 1) + totals[1]
    emit = np.where(label == 1, np.log10(n + SMOOTHING) - np.log10(in_class), np.log10(np.maximum(n, 1) / np.maximum(totals[label], 1)))
    shared = documents.sparkSession.sparkContext.broadcast({
        "words": [w for w, _ in words.frequent], "label": np.append(label, 1), "emit": np.append(emit, -np.log10(in_class)),
        "single": np.append(np.log10(n + SMOOTHING), 0.0) - np.log10(in_word), "arcs": arcs})

    @F.pandas_udf("n_tokens bigint, n_known bigint, word_score double, score double, _rare array<binary>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held = shared.value
        if "place" not in held:
            held["place"] = {w: i for i, w in enumerate(held["words"])}
        place, absent = held["place"], len(held["words"])
        for texts in batches:
            rows = []
            for text in texts:
                tokens = lowered_words(text)
                tokens.append(END)
                at = np.array([place.get(w, absent) for w in tokens])
                label = held["label"][at]
                rare = [tokens[i] for i in np.flatnonzero(at == absent)]
                path = held["arcs"][np.append(0, label[:-1]), label].sum()
                rows.append((len(tokens), len(tokens) - len(rare), held["single"][at].sum(), path + held["emit"][at].sum(), rare))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "word_score", "score", "_rare"])

    # The shares of rare words are still without their counts: join them in.
    results = ["n_tokens", "n_known", "word_score", "score"]
    kept = [c for c in documents.columns if c not in results]
    rows = documents.withColumn("_s", scored(F.col(text_column))).select(
        *[F.col(c) for c in kept if c != text_column], "_s.*", F.monotonically_increasing_id().alias("_row")).checkpoint()
    rare = rows.select("_row", F.explode("_rare").alias("word")).join(words.counts, "word", "left")
    rare = rare.groupBy("_row").agg(F.count("n").alias("_known"),
                                    F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_shares"))
    found = rows.join(rare, "_row", "left").withColumns({
        "n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)),
        "word_score": F.col("word_score") + F.coalesce("_shares", F.lit(0.0)),
        "score": F.col("score") + F.coalesce("_shares", F.lit(0.0))})
    return found.drop("_row", "_known", "_shares", "_rare")
