"""Benchmark decontamination: find benchmark passages inside documents.

A passage is contaminated when a run of ``window`` words of a benchmark item
(the whole item if it is shorter) occurs in it.  One Aho-Corasick automaton
over pieces of all items scans each normalised text once.  The pieces lie
half a window apart, so every window holds a whole piece; a found piece is
extended word by word to the longest run shared with its item.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.session import checkpoint_root

WINDOW_WORDS = 13
# Characters of benchmark text in one automaton (about 40 bytes of memory
# each).  A larger benchmark is scanned for in several passes.
AUTOMATON_CHARS = 4_000_000

# Words are runs of 0-9, a-z (A-Z in lower case) and all non-ASCII
# characters; every other byte separates them.
_NORMAL = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

RESULT = ("n_words bigint, n_hit bigint, item_ids array<string>, first_words array<int>, last_words array<int>, "
          "starts array<int>, ends array<int>")


def normal_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_NORMAL).split() if text else []


class BenchmarkIndex:
    """The words of benchmark items and one automaton over their pieces."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.items = [(item_id, words) for item_id, text in items if (words := normal_words(text))]
        self.window = window
        size = (self.window + 1) // 2
        places: dict[bytes, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.items):
            for at in range(0, max(1, len(words) - size + 1), size):
                places.setdefault(b" ".join(words[at:at + size]), []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(f" {piece.decode('latin-1')} ", (piece.count(b" ") + 1, found))
        if places:
            self.automaton.make_automaton()

    def runs(self, words: list[bytes]) -> tuple[set[tuple[int, int]], set[str]]:
        """First and last word of every run shared with an item, and the items."""
        runs: set[tuple[int, int]] = set()
        ids: set[str] = set()
        if not words or not len(self.automaton):
            return runs, ids
        line = b" %b " % b" ".join(words)
        gaps = None
        done: dict[tuple[int, int], int] = {}  # how far each item's alignment with the text has been read
        for end, (length, found) in self.automaton.iter(line.decode("latin-1")):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
            piece = int(np.searchsorted(gaps, end)) - length
            for number, at in found:
                item_id, item = self.items[number]
                if done.get((number, piece - at), -1) >= piece:
                    continue
                first, last = piece, piece + length - 1
                while first > 0 and first > piece - at and words[first - 1] == item[at - (piece - first) - 1]:
                    first -= 1
                shift = at - piece
                while last + 1 < len(words) and last + 1 + shift < len(item) and words[last + 1] == item[last + 1 + shift]:
                    last += 1
                done[number, piece - at] = last
                if last - first + 1 >= min(self.window, len(item)):
                    runs.add((first, last))
                    if item_id is not None:
                        ids.add(item_id)
        return runs, ids


def joined(runs: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching runs as one, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each word of the original text, in characters."""
    data = text.encode("utf-8", "replace")
    inside = np.frombuffer(data.translate(_NORMAL), dtype=np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    characters = np.append(0, np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80))
    return characters[edges[::2]], characters[edges[1::2]]


def _scanner(shared, window):
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        held = shared.value
        if "index" not in held:  # a Python worker builds its automaton once and keeps it with the items
            held["index"] = BenchmarkIndex(held["items"], window)
        for texts, earlier in batches:
            rows = []
            for text, ids, firsts, lasts in zip(texts, earlier["item_ids"], earlier["first_words"], earlier["last_words"]):
                words = normal_words(text)
                runs, found = held["index"].runs(words)
                runs |= set(zip(map(int, firsts), map(int, lasts)))
                spans = joined(runs)
                starts, ends = word_offsets(text) if spans else ((), ())
                rows.append((len(words), sum(b - a + 1 for a, b in spans), sorted(found | set(ids)),
                             [a for a, _ in spans], [b for _, b in spans],
                             [int(starts[a]) for a, _ in spans], [int(ends[b]) for _, b in spans]))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids", "first_words", "last_words", "starts", "ends"])

    return scan


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                      item_text_column: str = "text", window: int = WINDOW_WORDS, output: str = "overlap",
                      automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """Add a struct column ``output`` that says what each text shares with the benchmark.

    Fields: ``n_words``; ``n_hit`` (words inside a shared run); ``item_ids``
    (sorted as strings); and, for each shared passage in order,
    ``first_words``/``last_words`` (word numbers) and ``starts``/``ends``
    (character offsets into the original text, end exclusive).

    Null and empty texts have no words and no hits.  Items without words
    match nothing; an item without an id counts as a hit but is not listed.
    An existing column named ``output`` is replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(item_text_column).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // automaton_chars))
    scanned = documents.withColumn(output, F.lit(None).cast(f"struct<{RESULT}>"))
    nothing = "named_struct('item_ids', array(), 'first_words', array(), 'last_words', array())"
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast({"items": [(r.id, r.text) for r in part.toLocalIterator()]})
        scan = F.pandas_udf(_scanner(shared, window), RESULT)
        earlier = F.expr(f"cast({nothing} as struct<item_ids: array<string>, first_words: array<int>, last_words: array<int>>)")
        if block:
            checkpoint_root(spark)
            scanned = scanned.checkpoint()  # one automaton in memory at a time
            earlier = F.struct(*[F.col(output)[c].alias(c) for c in ("item_ids", "first_words", "last_words")])
        scanned = scanned.withColumn(output, scan(F.col(text_column), earlier))
    return scanned
