"""How differently the sources of each language use its words.

Tasks fold whole documents into *stripes*: per language and term, the number
of documents that hold it and how often each source uses it.  A task hands its
stripes over when they fill its memory, stripes of one term are merged after
a shuffle, and every merged stripe adds to the distances between sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.words import word_table
from switchyard.operators.common import estimated_bytes
from switchyard.session import work_path

# A term's share of a group's words, in billionths; every count is raised by
# SMOOTHING, so that no share is zero.
PARTS, SMOOTHING = 1_000_000_000, 5
LEAST_DOCUMENTS = 30
STRIPES_HELD = 300_000  # stripes in a task's memory, at about 500 bytes each
GROUP_BYTES = 64 * 1024 * 1024  # most that the table of sources may take in a task
_TERMS = word_table("abcdefghijklmnopqrstuvwxyz")
_BLOCK_TERMS = 1_024

STRIPE = "lang string, term string, n_documents bigint, sources array<string>, counts array<bigint>"


def _stripes(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"lang": pa.string(), "term": pa.string(), "n_documents": pa.int64(), "sources": pa.list_(pa.string()),
             "counts": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds.values())], list(kinds))


def _handed_over(held: dict[tuple[str, bytes], dict]) -> Iterator[pa.RecordBatch]:
    keys = list(held)
    for at in range(0, len(keys), 50_000):
        rows = []
        for lang, term in keys[at:at + 50_000]:
            stripe = held.pop((lang, term))
            n_documents = stripe.pop(None)
            rows.append((lang, term.decode("utf-8", "replace"), n_documents, list(stripe), list(stripe.values())))
        yield _stripes(rows)


def _fold(stripes_held: int):
    """Fold ``lang, source, text`` rows into stripes; the key None counts documents."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, bytes], dict] = {}
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i) for i in range(2)), batch.column(2).cast(pa.binary())):
                lang, source = lang.as_py(), source.as_py()
                for term, n in Counter(text.as_py().translate(_TERMS).split()).items():
                    stripe = held.get((lang, term))
                    if stripe is None:
                        stripe = held[lang, term] = {None: 0}
                    stripe[None] += 1
                    stripe[source] = stripe.get(source, 0) + n
                if len(held) >= stripes_held:
                    yield from _handed_over(held)
        yield from _handed_over(held)

    return fold


def _merge(least_documents: int):
    """Join neighbouring stripes of one term and keep terms in enough documents.

    Needs the stripes in order.  Most terms are rare: their rows are summed
    and dropped by the batch, and only the others are looked at one by one.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, n_documents, counts = None, 0, Counter()
        for batch in batches:
            if not batch.num_rows:
                continue
            lang, term, n, sources, found = batch.columns
            changes = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1]))
            starts = np.append(0, np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1)
            ends = np.append(starts[1:], batch.num_rows)
            frequent = np.add.reduceat(n.to_numpy(), starts) >= least_documents
            frequent[[0, -1]] = True  # may go on in the batch before or after
            rows = []
            for start, end in zip(starts[frequent].tolist(), ends[frequent].tolist()):
                if (run := (lang[start].as_py(), term[start].as_py())) != key:
                    if n_documents >= least_documents:
                        rows.append((*key, n_documents, list(counts), list(counts.values())))
                    key, n_documents, counts = run, 0, Counter()
                n_documents += pc.sum(n[start:end]).as_py()
                for names, numbers in zip(sources[start:end].to_pylist(), found[start:end].to_pylist()):
                    for source, count in zip(names, numbers):
                        counts[source] += count
            if rows:
                yield _stripes(rows)
        if key and n_documents >= least_documents:
            yield _stripes([(*key, n_documents, list(counts), list(counts.values()))])

    return merge


def term_stripes(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, stripes_held: int = STRIPES_HELD) -> DataFrame:
    """One stripe per language and term in at least ``least_documents`` of ``documents(lang, source, text)``, which has no nulls.

    A term comes from each task once for every time that its memory filled,
    so frequent terms don't gather in one task.
    """
    folded = documents.select("lang", "source", "text").mapInArrow(_fold(stripes_held), STRIPE)
    ordered = folded.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return ordered.mapInArrow(_merge(least_documents), STRIPE)


def shares(counts: np.ndarray, totals: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(PARTS * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly.

    The factor is applied in two steps, so that counts up to 10^14 don't
    overflow.
    """
    first = 32_000
    below = totals + SMOOTHING * terms
    whole, rest = np.divmod((counts + SMOOTHING) * first, below)
    return 1 + whole * (PARTS // first) + rest * (PARTS // first) // below


class Highest:
    """The ``size`` highest values and their terms; of equal values the first terms."""

    def __init__(self, size: int):
        self.size, self.least, self.held = size, 1, []

    def add(self, values: np.ndarray, terms: list[str]) -> None:
        chosen = np.flatnonzero(values >= self.least)
        self.held += [(-int(values[i]), terms[i]) for i in chosen]
        if len(self.held) > self.size:
            self.held = sorted(self.held)[:self.size]
            self.least = -self.held[-1][0]


def _distances(lang: str, part: str, rows: list[tuple[str, str, int]]) -> pa.RecordBatch:
    source, item, value = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(rows), pa.string()), pa.array([part] * len(rows), pa.string()), pa.array(source, pa.string()),
         pa.array(item, pa.string()), pa.array(value, pa.int64())], ["lang", "part", "source", "item", "value"])


def _emit(shared, top_terms: int):
    """What a task's merged stripes say: summed distances of all pairs of
    sources, and the terms that each source uses most above its language."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = shared.value  # by language: sources, their words, number of terms
        apart: dict[str, np.ndarray] = {}
        highest: dict[str, list[Highest]] = {}
        for batch in batches:
            stripes = defaultdict(list)
            for lang, *stripe in zip(*(batch.column(c).to_pylist() for c in ("lang", "term", "sources", "counts"))):
                stripes[lang].append(stripe)
            for lang, rows in stripes.items():
                names, totals, terms = groups[lang]
                number = {name: i for i, name in enumerate(names)}
                apart.setdefault(lang, np.zeros((len(names), len(names)), dtype=np.int64))
                highest.setdefault(lang, [Highest(top_terms) for _ in names])
                for at in range(0, len(rows), _BLOCK_TERMS):
                    block = rows[at:at + _BLOCK_TERMS]
                    used = np.zeros((len(block), len(names)), dtype=np.int64)
                    for row, (_, sources, counts) in enumerate(block):
                        used[row, [number[s] for s in sources]] = counts
                    share = shares(used, totals, terms)
                    over = np.where(used > 0, share - shares(used.sum(axis=1), int(totals.sum()), terms)[:, None], 0)
                    for i in range(len(names)):
                        apart[lang][i] += np.abs(share - share[:, i:i + 1]).sum(axis=0)
                        highest[lang][i].add(over[:, i], [stripe[0] for stripe in block])
        for lang, sums in apart.items():
            names = groups[lang][0]
            yield _distances(lang, "pair", [(a, b, sums[i, k]) for i, a in enumerate(names) for k, b in enumerate(names) if i != k])
            yield _distances(lang, "term", [(a, term, -value) for a, best in zip(names, highest[lang]) for value, term in best.held])

    return emit


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = 50, lang_column: str = "lang",
                      source_column: str = "source", text_column: str = "text", stripes_held: int = STRIPES_HELD) -> DataFrame:
    """Compare the word shares of all sources of a language with each other and with the language.

    Terms are runs of letters (A-Z in lower case) and non-ASCII characters;
    those in at least ``least_documents`` documents of their language count.
    Returns ``lang, source, part, item, value, rank``: part ``pair`` has every
    other source of the language with the summed difference of all shares
    (0 without terms), part ``term`` the ``top_terms`` terms that the source
    uses most above the language's share.  Ranks start at 1 per source and
    part, the highest value first, then by item.

    Null languages, sources and texts count as empty text.  The result has a
    row per pair of sources, so tasks can hold the list of sources, which is
    checked to be small.
    """
    spark = documents.sparkSession
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                              for c, n in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))])
    path = work_path(spark, "stripes")
    term_stripes(rows, max(1, least_documents), stripes_held).write.parquet(path)
    kept = spark.read.parquet(path)

    words = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("s")).groupBy(
        "lang", F.col("s.sources").alias("source")).agg(F.sum("s.counts").alias("n"))
    groups_path = work_path(spark, "sources")
    sources = rows.select("lang", "source").distinct().join(words, ["lang", "source"], "left").fillna(0, ["n"])
    sources.join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0, ["terms"]).write.parquet(groups_path)
    groups = spark.read.parquet(groups_path)
    if estimated_bytes(groups) > GROUP_BYTES:
        raise ValueError("too many sources to compare each with each other")
    by_lang = defaultdict(list)
    for row in groups.toLocalIterator():
        by_lang[row["lang"]].append(row)
    shared = spark.sparkContext.broadcast({
        lang: ([r["source"] for r in found], np.array([r["n"] for r in found], dtype=np.int64), found[0]["terms"])
        for lang, found in by_lang.items()})

    emitted = kept.select("lang", "term", "sources", "counts").mapInArrow(
        _emit(shared, top_terms), "lang string, part string, source string, item string, value bigint")
    # Without kept terms no stripe speaks for a language; its sources are equal.
    bare = groups.where("terms = 0").select("lang", "source")
    equal = bare.join(bare.select("lang", F.col("source").alias("item")), "lang").where("source != item").select(
        "lang", F.lit("pair").alias("part"), "source", "item", F.lit(0).cast("bigint").alias("value"))
    summed = emitted.unionByName(equal).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")
