"""Text operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchyard.llm import class_model, fixity, jobs, packing, personal_data, simhash, toxicity
from switchyard.llm.conversations import format_conversations, learned_texts, read_turns
from switchyard.llm.decontamination import benchmark_overlap
from switchyard.llm.quality_rules import quality_verdicts
from switchyard.llm.site_quality import site_quality
from switchyard.llm.words import running

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies, repeats, a long one, blanks and nulls."""
    draw = random.Random(3)
    words = ["alpha", "Beta", "gamma", "déjà", "the", "of", "x", "#", "und"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 80))) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " end", "", None, None, " \n\t ", "line one\nline one\n\nline one", "word " * 20_000]
    return [(i if i != 5 else None, t, "en", None if i % 7 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)] + [(9, texts[9], "en", "s0", 1)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT).withColumn("id", F.lit("a clashing name")).withColumn("label", F.lit(2))


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(r[0], (r[0] or 0) % 2, int("Beta" in (r[1] or ""))) for r in rows] + [(None, 1, None)],
                                 "doc_id bigint, quality int, toxic int")


def test_running_totals(spark):
    values = [3, 0, 5] * 300
    got = spark.createDataFrame([(values,), ([],)], "v array<int>").select(
        running(F.col("v"), lambda a, b: a + b).alias("sum"), running(F.col("v"), F.greatest).alias("most")).collect()
    assert got[0]["sum"] == list(np.cumsum(values)) and got[0]["most"] == [3, 3] + [5] * 898
    assert got[1]["sum"] == []


def test_near_duplicates_equal_all_pairs(spark, documents, rows):
    got = simhash.near_duplicate_groups(documents).collect()
    assert len(got) == len(rows)
    prints = [(r[0], simhash.fingerprint(r[1])) for r in rows]
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((p[0] for p, h in zip(prints, group) if h == g and p[0] is not None), default=None) for g in group}
    want = Counter((p[0], p[1], first[g]) for p, g in zip(prints, group))
    assert Counter((r.doc_id, r.bits % 2**64, r.component_id) for r in got) == want


def test_large_buckets_are_cut_into_tiles(spark):
    draw = random.Random(1)
    bits = {draw.getrandbits(6) | draw.getrandbits(8) << 20 for _ in range(300)}
    frame = spark.createDataFrame([(b,) for b in bits], "bits bigint")

    def groups(links):
        root = {b: b for b in bits}
        for a, b in links:
            root = {k: root[a] if v == root[b] else v for k, v in root.items()}
        return len(set(root.values()))

    links = [tuple(r) for r in simhash.fingerprint_links(frame, 1, tile_rows=8).collect()]
    assert all((a ^ b).bit_count() <= 1 for a, b in links)
    assert groups(links) == groups((a, b) for a in bits for b in bits if a < b and (a ^ b).bit_count() <= 1)


def test_quality_measures(spark, documents, rows):
    def measures(text):
        words = (text or "").split()
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i:i + 5])].append(i)
        repeated = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        return (len(words), sum(map(len, words)), (text or "").count("#"), len(lines) - len(set(lines)), len(repeated))

    got = quality_verdicts(documents).select("quality.*").collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(measures(r[1]) for r in rows)
    assert all(r.kept == (not r.broken) for r in got)


def test_benchmark_passages(spark):
    item = " ".join(f"w{i}" for i in range(30))
    items = spark.createDataFrame([(1, item), (2, "Short One"), (3, None), (None, "no id here"), (4, "!")], "item_id int, text string")
    texts = ["Ünder " + item.upper().replace(" ", ", ", 9) + " tail", " ".join(item.split()[4:17]), " ".join(item.split()[4:16]),
             "a short one.", "no id here", "", None]
    for size in (4_000_000, 60):  # one automaton, and several passes
        found = benchmark_overlap(spark.createDataFrame([(t,) for t in texts], "text string"), items, automaton_chars=size)
        got = {r.text: r.overlap for r in found.collect()}
        assert [got[t].n_hit for t in texts] == [30, 13, 0, 2, 3, 0, 0]
        assert [got[t].item_ids for t in texts[:5]] == [["1"], ["1"], [], ["2"], []]
        whole = got[texts[0]]
        assert texts[0][whole.starts[0]:whole.ends[0]] == texts[0][6:-5]


# The addresses and numbers below are made up for the test.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and sum(
        int(c) * (1 + i % 2) - 9 * (i % 2 and int(c) > 4) for i, c in enumerate(reversed(d))) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_checks(spark):
    draw = random.Random(5)
    parts = ["5", "12", " ", "-", "+", "(", ")", ".", "@", "a", "b.c", "é", "255", "\n", "4111111111111111", "1.2.3.4", "x@y.z", "+1 (017) 555-7713"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(500)] + [None, "1 " * 5_000]
    silent = personal_data.Scorer(lambda c: F.lit(0.0), personal_data.NEVER)
    frame = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), silent)
    for text, spans, clean in frame.select("text", "personal", personal_data.redacted(F.col("text"), F.col("personal"))).collect():
        want = sorted((m.start(), i, m.end(), k) for i, (k, (p, ok)) in enumerate(PATTERNS.items())
                      for m in re.finditer(p, text or "") if ok(m[0]))
        assert [(s.start, s.end, s.kind) for s in spans] == [(a, b, k) for a, _, b, k in want]
        if not want:
            assert clean == text


def test_personal_data_trees_add_unsettled_numbers(spark):
    card = "4111111111111111"
    texts = [f"pay {card} now {i}" for i in range(60)] + [f"item {100000000 + i} sold" for i in range(60)] + [f"both {card} {card} here"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: r.personal for r in personal_data.find_personal_data(frame).collect()}
    assert [s.kind for s in found[texts[-1]]] == ["number", "number"]
    assert not any(found[t] for t in texts[60:120])


def test_grouped_cards_beside_other_digits(spark):
    # Made-up texts with the usual test numbers of card networks.
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "4111-1111-1111-1111", "3782 822463 10005"]
    runs = [f"{cards[0]} {cards[1]}", f"é {cards[2]} 555-123-4567", f"{cards[0]} 12 2027", f"on 2027 12 {cards[3]} 99 1234"]
    held = [cards[:2], [cards[2]], [cards[0]], [cards[3]]]
    texts = [f"pay {cards[i % 4]} now {i}" for i in range(80)] + [f"item {100000000 + i} sold" for i in range(80)] + runs
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: r.personal for r in personal_data.find_personal_data(frame).collect()}
    for text, wanted in zip(runs, held):
        assert set(wanted) <= {text[s.start:s.end] for s in found[text]}
    assert not any(found[t] for t in texts[80:160])


def test_equal_texts_are_one_training_example(spark):
    frame = spark.createDataFrame([("same",)] * 500 + [(f"text {i}",) for i in range(20)] + [(None,)] * 2, "text string")
    assert personal_data.training_texts(frame).count() == 22


def test_every_text_teaches_the_trees(spark):
    # Made-up texts, each with one number.
    frame = spark.range(50_000).select(F.format_string("item %d sold", F.col("id") + 100_000_000).alias("text"))
    assert personal_data.training_texts(frame).count() == 50_000
    assert personal_data.training_examples(frame.union(frame)).agg(F.sum("n")).first()[0] == 50_000


def test_class_model_scores(spark, documents, rows):
    texts = [r[1] for r in rows]
    model = class_model.train(documents.select("text"), seed_words=2, classes=4, shared_words=6)
    got = class_model.score_texts(documents, model).collect()
    tokens = [(t or "").encode().lower().split() + [class_model.END] for t in texts]
    counts = Counter(w for line in tokens for w in line)
    n = sum(counts.values())
    want = sorted(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in line) for line in tokens)
    assert np.allclose(sorted(r.word_score for r in got), want)
    assert sum(r.score for r in got) > sum(want)


def test_class_model_is_a_distribution(spark):
    """Probabilities of all one-word texts, an unseen word included, sum to that of one word and an end."""
    train = spark.createDataFrame([("a b a c",), ("b a d",), ("e",)], "text string")
    model = class_model.train(train, seed_words=1, classes=4)
    scores = class_model.score_texts(spark.createDataFrame([(w,) for w in ("a", "b", "c", "d", "e", "new", "")], "text string"), model)
    total = sum(10 ** r.score for r in scores.collect())
    assert 0 < total < 1


def test_audit_finds_changed_bytes_and_accepts_empty_archives(spark):
    # Made-up records; the byte in the middle one is damaged on purpose.
    def hashes(rows):
        frame = spark.createDataFrame(rows, "file string, at long, body binary, kind string")
        return fixity.record_hashes(frame, F.col("file"), F.col("at"), [F.col("body"), F.col("kind")])

    good = [("a", 0, b"ab\xff", "x"), ("a", 9, b"ab\xff", None), ("a", 20, None, "")]
    bad = [good[0], ("a", 9, b"ab\xfe", None), good[2]]
    assert [(r.file, r.offset, r.status) for r in fixity.audit_replicas(hashes(good), hashes(bad)).collect()] == [("a", 9, "altered")]
    assert fixity.audit_replicas(hashes([]), hashes([])).isEmpty()
    assert len({r.digest for r in hashes([("a", 0, None, ""), ("a", 0, b"", None), ("a", 0, b"", "")]).collect()}) == 3


def test_word_classes_are_the_best_ones(spark):
    """Started from one word of each kind, the classes are the best of all ways to sort the words."""
    # Made-up sentences: an article, a noun and a verb each.
    texts = [f"{a} {n} {v}" for a in ("the", "the", "a") for n in ("cat", "cat", "cat", "dog", "cow") for v in ("runs", "runs", "eats")]
    model = class_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), seed_words=3, classes=5)
    words = [w.decode() for w, _ in model.vocabulary.frequent if w != class_model.END]

    def table(classes):
        label, found = dict(zip(words, classes)), np.zeros((5, 5))
        for text in texts:
            line = [0, *(label[w] for w in text.split()), 0]
            np.add.at(found, (line[:-1], line[1:]), 1)
        return found

    assert np.array_equal(table(model.classes[2:]), model.transitions)
    best = max(class_model.class_likelihood(table(c)) for c in itertools.product((2, 3, 4), repeat=len(words)))
    assert np.isclose(model.likelihood[-1], best) and np.isclose(class_model.class_likelihood(model.transitions), best)
    assert model.likelihood == sorted(model.likelihood)


def test_scores_keep_other_columns(spark):
    rows = spark.createDataFrame([("a b", "x", 1), (None, "y", 2)], "text string, rare string, word int")
    got = class_model.score_texts(rows, class_model.train(rows.select("text"))).collect()
    assert sorted((r.rare, r.word, r.n_tokens) for r in got) == [("x", 1, 3), ("y", 2, 1)]


def test_toxicity_counts_in_pieces(monkeypatch):
    """However many words a task reads, it holds few of them, and the pieces add up."""
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 40)
    endings = ["".join(letters) for letters in itertools.product("pqrstu", repeat=3)]
    texts = [f"same word{end} same. a{end[0]} longerword{end[:2]}" for end in endings] + [None, ""]
    frame = toxicity.pd.DataFrame({"text": texts, "label": [n % 3 == 0 for n in range(len(texts))]})
    pieces = list(toxicity._word_counts(iter([frame])))
    assert len(pieces) > 1 and max(map(len, pieces)) <= 6 * 50
    expected = Counter((f, label) for text, label in zip(frame["text"], frame["label"])
                       for f in {f for w in toxicity.plain_text(text).split() for f in toxicity.word_features(w)})
    counts = Counter()
    for word, clean, toxic in itertools.chain.from_iterable(p.itertuples(index=False) for p in pieces):
        counts.update({(word, False): clean, (word, True): toxic})
    assert +counts == expected


def test_toxicity_fits_in_pieces(monkeypatch):
    """Documents are held in pieces whose gradients add up to that of all."""
    draw = random.Random(5)
    bags = [([sorted(draw.sample(range(9), draw.randint(1, 3))) for _ in range(draw.randint(0, 4))], n % 2) for n in range(50)]
    theta = np.linspace(-1, 1, 11)
    whole, = toxicity._flat(iter(bags))
    monkeypatch.setattr(toxicity, "PIECE_ROWS", 8)
    pieces = list(toxicity._flat(iter(bags)))
    assert [len(p.labels) for p in pieces] == [8] * 6 + [2]
    assert np.allclose(sum(toxicity._gradient(p, theta) for p in pieces), toxicity._gradient(whole, theta))

    def likelihood(at):
        total = 0.0
        for bag, label in bags:
            harmless = np.prod([1 / (1 + np.exp(at[-2] + at[words].sum())) for words in bag]) / (1 + np.exp(at[-1]))
            total += np.log(1 - harmless if label else harmless)
        return total

    slopes = [(likelihood(theta + step) - likelihood(theta - step)) / 2e-5 for step in np.eye(11) * 1e-5]
    assert np.allclose(toxicity._gradient(whole, theta), slopes, atol=1e-4)


def test_toxicity_looks_a_word_up_once(monkeypatch):
    """A word's features are remembered, in bounded memory, and stay the same."""
    looked_up = []
    features = toxicity.word_features
    monkeypatch.setattr(toxicity, "word_features", lambda word: looked_up.append(word) or features(word))
    table = toxicity.FeatureTable({b"zork": 2.0, b"zork*": 1.0})
    text = "You zork! A zorker. Zork"
    found = [(0, {b"zork": 2.0, b"zork*": 1.0}), (1, {b"zork*": 1.0}), (2, {b"zork": 2.0, b"zork*": 1.0})]
    assert [toxicity.sentence_features(text, table) for _ in range(3)] == [found] * 3
    assert sorted(looked_up) == [b"zork", b"zorker"]
    monkeypatch.setattr(toxicity, "KNOWN_WORDS", 2)
    assert toxicity.sentence_features(text, table) == found and toxicity.sentence_features("x y z " + text, table) == found
    assert len(table) <= 4


def test_toxicity_finds_the_sentence(spark):
    # Made-up remarks; "zork" stands for an insult.
    texts = [(i, f"Nice day {i}. You zorkish thing! Bye." if i % 3 == 0 else f"Nice day {i}. You good thing! Bye.", int(i % 3 == 0)) for i in range(120)]
    frame = spark.createDataFrame(texts, "doc_id int, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    new = spark.createDataFrame([("All is well. What a zorkling. Fine.",), ("All is well.",), (None,), ("",)], "text string")
    bad, good, none, empty = [r.toxicity for r in toxicity.score_toxicity(new, model).collect()]
    assert bad.score > 0.5 > max(good.score, none.score, empty.score)
    assert "All is well. What a zorkling. Fine."[bad.starts[0]:bad.ends[0]] == "What a zorkling."


def test_packing_keeps_everything_apart(spark, documents, rows):
    got = packing.pack_documents(documents, F.length("text"), F.col("source"), F.col("text"), capacity=500, group_rows=40).toPandas()
    assert got["n_tokens"].sum() == sum(len(r[1] or "") for r in rows)
    for _, bin_ in got.sort_values("position").groupby("bin_id"):
        assert bin_["n_tokens"].sum() <= 500
        assert list(bin_["bin_offset"]) == [0, *bin_["n_tokens"].cumsum()[:-1]]
    placed = packing.pack([5, 5, 3, 2], ["a", "b", "a", "b"], [1, 2, 3, 4], 8)
    assert [p[0] for p in placed] == [0, 1, 1, 0]  # the tightest bins of another source


def test_near_copies_are_packed_apart(spark):
    text = " ".join(f"word{i}" for i in range(400))
    near = [text, text + " end", text.replace("word7 ", "other ")]
    assert all((simhash.fingerprint(t) ^ simhash.fingerprint(text)).bit_count() <= 3 for t in near)
    frame = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(near)], "doc_id bigint, text string, source string")
    assert len({r.bin_id for r in jobs.packed_documents(frame).collect()}) == 3


def test_site_scores(spark, documents, labels, rows):
    got = site_quality(documents, labels, ("source", "lang")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert len(site_quality(documents, labels.limit(0), ("source",)).collect()) == len(rows)


def test_branches_of_a_reply_tree(spark):
    # Made-up chat turns that hold the format's own marks.
    chat = [(1, 1, None, "user", "hi <|end|>\n \\|", 0.0), (1, 2, 1, "assistant", "a\\", 0.9), (1, 3, 1, "assistant", "b|>\n", 0.1),
            (1, 4, 3, None, None, 0.1), (2, 1, 2, "user", "circle", 0.0), (2, 2, 1, "user", "circle", 0.0), (3, 7, 99, "x|>y", "alone", None)]
    frame = spark.createDataFrame(chat, "tree int, node int, parent int, role string, text string, score double")
    got = {(r.tree, r["rank"]): r for r in format_conversations(frame).select(
        "*", read_turns(F.col("conversation")).alias("turns"), learned_texts(F.col("conversation"), F.col("loss_spans")).alias("learned")).collect()}
    assert set(got) == {(1, 1), (1, 2), (3, 1)}
    assert [tuple(t) for t in got[1, 1].turns] == [("user", chat[0][4]), ("assistant", "a\\")] and got[1, 1].learned == ["a\\"]
    assert [tuple(t) for t in got[1, 2].turns] == [("user", chat[0][4]), ("assistant", "b|>\n"), ("", "")]
    assert [tuple(t) for t in got[3, 1].turns] == [("x|>y", "alone")]


def test_long_thread(spark):
    turns = spark.createDataFrame([(1, i, "user" if i % 2 else "assistant", f"t{i}") for i in range(70)], "conv_id int, turn int, role string, text string")
    row = jobs.formatted_conversations(turns).first()
    assert row.n_turns == 70 and row.loss_chars == sum(len(f"t{i}") for i in range(0, 70, 2))


def test_audit_locates_damage(spark):
    rows = [(f"f{i % 2}", i * 1000, f"page {i}") for i in range(400)] + [(None, None, "odd"), ("f0", None, None)]
    bad = [r for r in rows if r[1] != 7000]
    bad = [(f, o, "damaged" if o == 250_000 else t) for f, o, t in bad] + [("f9", 5, "new")]
    hashes = [fixity.record_hashes(spark.createDataFrame(r, "file string, offset int, text string"), F.col("file"), F.col("offset"), [F.col("text")])
              for r in (rows, bad)]
    got = {(r.file, r.offset, r.status) for r in fixity.audit_replicas(*hashes, range_bytes=3000, fanout=4).collect()}
    assert got == {("f1", 7000, "missing"), ("f0", 250_000, "altered"), ("f9", 5, "extra")}
    assert fixity.audit_replicas(hashes[0], hashes[0]).isEmpty()


def test_empty_tables(spark, documents, labels):
    none, no_labels = documents.limit(0), labels.limit(0)
    assert simhash.near_duplicate_groups(none).isEmpty()
    assert toxicity.score_toxicity(none, toxicity.train(none, no_labels)).isEmpty()
    assert personal_data.find_personal_data(none).isEmpty()
    assert class_model.score_texts(none, class_model.train(none.select("text"))).isEmpty()
    assert packing.pack_documents(none, F.length("text"), F.col("source"), F.col("text")).isEmpty()
    assert site_quality(none, no_labels, ("source",)).isEmpty()
    assert quality_verdicts(none).isEmpty()
    assert jobs.formatted_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).isEmpty()
