"""Length packing, target sampling and source comparison against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchyard.llm import jobs, length_packing, source_divergence, target_sampling

DOCUMENT = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: blanks, nulls, marks, repeated rows, a long one and one source with a third of all."""
    draw = random.Random(11)
    words = ["Alpha", "beta", "ünder", "it's", "42", "x2y", "Épée", "<|endoftext|>", "\n\n ", "  ", "漢字", "O'Neill's"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 90))) for _ in range(150)]
    texts += ["", None, " \n", "word " * 9_000, texts[3], texts[3]]
    out = [(i, t, draw.choice(["en", "de", None]), "hot" if i % 3 == 0 else draw.choice(["a", "b", None])) for i, t in enumerate(texts)]
    return out + [out[7], (None, "no id Alpha " * 30, "en", "a"), (None, "no id Alpha " * 30, "en", "a"), (900, None, "fr", "only")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    frame = spark.createDataFrame(rows, DOCUMENT).repartition(5)
    return frame.withColumns({c: F.lit("clash") for c in ("id", "length", "task", "weight", "rank", "position", "_place")})


def test_every_token_is_packed_once(spark, documents, rows):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    packed = length_packing.pack_tokens(documents, os.path.join(folder, jobs.VOCABULARY), capacity=64)
    got = packed.toPandas()
    want = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0])) for r in rows)
    single = {k for k, n in Counter(r[0] for r in rows).items() if n == 1 and k is not None}
    for doc_id, pieces in got[got.doc_id.isin(single)].sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.tokens), dtype="<u4")
        assert want[doc_id, tuple(ids)] == 1 and set(pieces.doc_tokens) == {len(ids)}
        assert list(pieces.start) == [0, *pieces.length.cumsum()[:-1]]
    assert got.length.sum() == sum(len(ids) * n for (_, ids), n in want.items())
    assert all(crc32(t) == c and len(t) == 4 * n for t, c, n in zip(got.tokens, got.checksum, got.length))
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 64 and list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
    assert got.sequence_id.nunique() * 64 < 1.03 * got.length.sum() + 64
    sequences = length_packing.training_sequences(packed).collect()
    assert len(sequences) == got.sequence_id.nunique() and sum(len(r.tokens) for r in sequences) == 4 * got.length.sum()


def test_patterns_hold_all_lengths():
    draw = random.Random(2)
    for histogram in ({3: 10_000}, {1000: 5, 24: 7, 1: 1}, {draw.randint(1, 1024): draw.randint(1, 10**9) for _ in range(400)}, {}):
        patterns = length_packing.fill_patterns(histogram, 1024)
        held = Counter()
        for count, lengths in patterns:
            assert count > 0 and sum(lengths) <= 1024
            held.update({n: count * k for n, k in Counter(lengths).items()})
        assert held == Counter(histogram)
    assert sum(c for c, _ in length_packing.fill_patterns({3: 10_000}, 1024)) == 30


def test_draw_equals_brute_force(spark, documents, rows):
    target = spark.createDataFrame([("alpha Beta beta",), ("ünder 42",), (None,)], "text string")
    got = target_sampling.draw_like_target(documents, target, percent=30, least_words=10, seed=7, buckets=50, longest_run=2).collect()

    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = words + [" ".join(w) for w in zip(words, words[1:])]
        return len(words), [crc32(r.encode()) % 50 for r in runs]

    corpus, wanted = (Counter(b for t in texts for b in found(t)[1]) for texts in ([r[1] for r in rows], ["alpha Beta beta", "ünder 42"]))
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((corpus[b] + 1) * (t + 50)))) for b in range(50)]
    scored = []
    for doc_id, text, *_ in rows:
        n_words, buckets = found(text)
        weight = sum(gain[b] for b in buckets)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((n_words, doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    assert Counter((r.n_words, r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(scored)
    best = sorted((r for r in scored if r[0] >= 10), key=lambda r: (-r[4], r[1] is None, r[1]))
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(best) * 30 // 100 + 1))
    assert [(r.score, r.doc_id) for r in drawn] == [(r[4], r[1]) for r in best[:len(drawn)]]


def test_shared_bits_give_exact_weights():
    draw = np.random.default_rng(0)
    counts, gains = draw.integers(0, 70_000, (9, 130)) * draw.integers(0, 2, (9, 130)), draw.integers(-9_000, 9_000, 130)
    assert (target_sampling.weights(counts, gains) == counts @ gains).all()
    assert (target_sampling.weights(counts * 0, gains) == 0).all()


@pytest.mark.parametrize("held", [5, 300_000])  # a task that often hands over its stripes, and one that never does
def test_source_differences_equal_brute_force(spark, documents, rows, held):
    got = source_divergence.source_divergence(documents, least_documents=30, top_terms=4, stripes_held=held).collect()
    groups, in_documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        in_documents[lang or ""].update(set(terms))
    want = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in in_documents[lang].items() if n >= 30]
        sources = {s: c for (g, s), c in groups.items() if g == lang}

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = share(sum(sources.values(), Counter()))
        shares = {s: share(c) for s, c in sources.items()}
        for s, p in shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o) for o, q in shares.items() if o != s]
            terms = [(whole[t] - p[t], t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:4])):
                want |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    assert len(want) == len(got) and {(r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in got} == want
    assert {r[2] for r in want} == {"pair", "term"}


def test_large_counts_have_exact_shares():
    counts, total = np.array([10**13, 0, 7], dtype=np.int64), 3 * 10**13
    got = source_divergence.shares(counts, total, 1_000)
    assert list(got) == [1 + 10**9 * (int(c) + 5) // (total + 5_000) for c in counts]


def test_nothing_to_do(spark, documents):
    none = documents.limit(0)
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    assert length_packing.pack_tokens(none, ranks_file).isEmpty()
    assert target_sampling.draw_like_target(none, none).isEmpty()
    assert source_divergence.source_divergence(none).isEmpty()
