"""Personal data: high-recall candidates scored by boosted trees.

Patterns propose spans; four of them (e-mail, IP address, card, phone) also
have a check that settles them.  Boosted trees learn from settled spans what
personal data looks like (its format and the characters around it) without
seeing the checks, and so also judge candidates that no check can settle,
such as a card number run together with another one.  The trees are compiled
into a column expression: texts are read and redacted by built-in functions
only, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.words import bound, running
from switchyard.session import checkpoint_root

# A candidate is redacted from the lowest score on at which this share of
# candidates were real.
PRECISION = 0.95
NEVER = 2.0


def _luhn(match: Column) -> Column:
    """Whether a number's digits pass the Luhn check."""
    digits = F.reverse(F.translate(match, " -", ""))
    doubled = F.translate(digits, "0123456789", "0246813579")
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(
        F.when(i % 2 == 0, doubled).otherwise(digits), i, F.lit(1)).cast("int"))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Kind(NamedTuple):
    """A pattern for candidates, a text that every match needs, and a check."""

    name: str
    pattern: str
    needs: str
    check: Callable[[Column], Column] | None


# Matches are leftmost, longest and do not overlap within a kind.  The
# patterns start only where a run of their characters starts and never
# backtrack, so that long runs cost linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])", "", _luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         lambda m: F.length(F.translate(m, "+ ().-", "")).between(9, 15)),
    Kind("number", r"(?<![A-Za-z0-9])[0-9]{9,19}+(?![A-Za-z0-9])", "", None),
    Kind("local_phone", r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", "", None),
    Kind("secret", r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}+", "", None),
)
CHECKED = [k.name for k in KINDS if k.check]

# A card in groups of digits beside further digits.  Where the card starts in
# such a run is open, so these matches overlap: each is empty, and what follows
# is captured (the card, and a few characters after it).
_GROUPS = r"[0-9]{4}(?:(?:[\x20-][0-9]{4}){3}|[\x20-][0-9]{6}[\x20-][0-9]{4,5})(?![0-9])"
GROUPED_CARD = Kind("grouped_card", rf"(?<![0-9])(?=({_GROUPS})([\s\S]{{0,4}}))(?:(?<=[0-9][\x20-])|(?={_GROUPS}[\x20-][0-9]))", "", _luhn)

# Credentials written as an assignment teach what a secret looks like.
_ASSIGNED = r"""(?i)(?:token|secret|password|passwd|api_?key)["']?\s*[=:]\s*["']?$"""


def _features(match: Column, before: Column, after: Column) -> dict[str, Column]:
    """Format of a candidate and its context."""
    def count(pattern):
        return F.regexp_count(match, F.lit(pattern))

    return {
        "chars": F.length(match), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "capitals": count("[A-Z]"),
        "separators": count(r"[\x20().-]"), "changes": count(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "at_sign": count("@"), "plus": count(r"^\+"), "underscores": count("_"),
        "first_digit": F.coalesce(F.regexp_extract(match, r"^[^0-9]*([0-9])", 1).try_cast("int"), F.lit(-1)),
        "digit_before": before.rlike(r"[0-9][\x20.-]?$"), "digit_after": after.rlike(r"^[\x20.-]?[0-9]"),
        "quote_before": before.rlike("[\"']$"), "assigned": before.rlike("[=:]\\s*[\"']?$"),
    }


FEATURES = [
    "chars", "digits", "letters", "capitals", "separators", "changes", "at_sign", "plus", "underscores", "first_digit",
    "digit_before", "digit_after", "quote_before", "assigned"]


def _candidate(kind: Kind, match: Column, start: Column, before: Column, after: Column) -> Column:
    """A candidate with its offsets, features and check."""
    settled = kind.check(match) if kind.check else before.rlike(_ASSIGNED) if kind.name == "secret" else F.lit(False)
    return F.struct(
        start.cast("int").alias("start"), (start + F.length(match)).cast("int").alias("end"),
        F.lit(kind.name).alias("kind"), settled.alias("settled"),
        *[v.cast("double").alias(n) for n, v in _features(match, before, after).items()])


def _nothing() -> Column:
    fields = "".join(f", {n}: double" for n in FEATURES)
    return F.array().cast(f"array<struct<start: int, end: int, kind: string, settled: boolean{fields}>>")


def _grouped_cards(text: Column) -> Column:
    """Grouped cards inside longer runs of digits that pass the Luhn check.

    They are examples of cards for the trees, which also decide on them: by
    chance, one in ten other groups of digits passes the check as well.
    """
    def spans(matches):
        # The line break keeps an empty match from being the first character,
        # where it would not split the text.
        pieces = F.split(F.concat(F.lit("\n"), text), GROUPED_CARD.pattern, -1)
        after = F.regexp_extract_all(text, F.lit(GROUPED_CARD.pattern), F.lit(2))
        return bound(F.struct(pieces.alias("pieces"), after.alias("after")), lambda p: bound(
            running(F.transform(p["pieces"], F.length), add), lambda ends: F.transform(matches, lambda m, i: _candidate(
                GROUPED_CARD, m, ends[i] - 1, F.right(p["pieces"][i], F.lit(24)), p["after"][i]))))

    matches = F.regexp_extract_all(text, F.lit(GROUPED_CARD.pattern), F.lit(1))
    return bound(matches, lambda m: F.when(F.size(m) > 0, F.filter(spans(m), lambda c: c["settled"])).otherwise(_nothing()))


def _found(text: Column, kind: Kind) -> Column:
    """All candidates of one kind in a text."""
    def spans(matches):
        def placed(pieces):
            steps = F.transform(F.slice(pieces, F.lit(1), F.size(matches)), lambda p, i: F.length(p) + F.coalesce(
                F.length(F.get(matches, i - 1)), F.lit(0)))
            return bound(running(steps, add), lambda starts: F.transform(matches, lambda m, i: _candidate(
                kind, m, starts[i], F.right(pieces[i], F.lit(24)), F.left(pieces[i + 1], F.lit(4)))))

        return bound(F.split(text, kind.pattern, -1), placed)

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    some = bound(matches, lambda m: F.when(F.size(m) > 0, spans(m)).otherwise(_nothing()))
    return F.when(F.contains(text, F.lit(kind.needs)), some).otherwise(_nothing()) if kind.needs else some


def candidates(text: Column) -> Column:
    """The candidates of all kinds in one text; null counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    digits = F.when(whole.rlike(r"[0-9@]|[A-Za-z0-9_]{20}"), F.concat(*[_found(whole, k) for k in KINDS], _grouped_cards(whole)))
    return F.coalesce(digits, _found(F.lit(""), KINDS[0]))


def _tree(lines: list[str], of: Column) -> Column:
    """One printed decision tree as nested conditions on the fields of ``of``."""
    line = lines.pop(0)
    if leaf := re.search(r"Predict: (\S+)", line):
        return F.lit(float(leaf[1]))
    feature, threshold = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _tree(lines, of)
    lines.pop(0)  # the matching Else
    return F.when(of[FEATURES[int(feature)]] <= float(threshold), below).otherwise(_tree(lines, of))


def tree_score(model: GBTClassificationModel, of: Column) -> Column:
    """The model's probability as an expression over a struct of features."""
    votes = (weight * _tree(tree.toDebugString.splitlines()[1:], of) for tree, weight in zip(model.trees, model.treeWeights))
    return 1 / (1 + F.exp(-2 * sum(votes, F.lit(0.0))))


class Scorer(NamedTuple):
    """The score of a candidate struct, and the score from which it is redacted."""

    score: Callable[[Column], Column]
    threshold: float


def _examples(found: Column) -> Column:
    """Candidates as examples: of personal data if they overlap a settled span."""
    def labelled(real):
        return F.transform(found, lambda c: F.struct(
            (c["settled"] | F.exists(real, lambda r: (r["start"] < c["end"]) & (c["start"] < r["end"]))).cast("double").alias("label"),
            *[c[n].alias(n) for n in FEATURES]))

    return bound(F.filter(found, lambda c: c["settled"]), labelled)


def training_texts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Every different text once: its ``digest`` and the ``examples`` in it.

    Copies are told by the digest, so the texts themselves are not shuffled.
    """
    text = F.col(text_column)
    return documents.select(F.md5(text).alias("digest"), bound(candidates(text), _examples).alias("examples")).dropDuplicates(["digest"])


def training_examples(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The examples of all texts, with the number ``n`` of equal ones.

    ``half`` deals the texts into two halves.
    """
    rows = training_texts(documents, text_column).select(
        F.pmod(F.xxhash64("digest"), F.lit(2)).alias("half"), F.explode("examples").alias("example"))
    return rows.select("half", "example.*").groupBy("half", "label", *FEATURES).agg(F.count("*").cast("double").alias("n"))


def fit_scorer(documents: DataFrame, text_column: str = "text", precision: float = PRECISION) -> Scorer:
    """Fit the trees on the candidates of all documents, and calibrate the threshold.

    The threshold also comes from all candidates: those of each half of the
    texts are scored by trees fitted on the other half.  Documents without
    real and other candidates in both halves give a scorer that adds nothing.
    """
    checkpoint_root(documents.sparkSession)
    rows = training_examples(documents, text_column).cache()
    groups = rows.groupBy("half", "label").count().collect()
    if len(groups) < 4:
        rows.unpersist()
        return Scorer(lambda c: F.lit(0.0), NEVER)
    n_rows = sum(g["count"] for g in groups)
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.coalesce(1 + n_rows // 50_000))
    # Spark looks for split points in all rows only up to the square of maxBins.
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=7, weightCol="n", maxBins=max(32, math.isqrt(n_rows) + 1))
    first, second = (tree_score(trees.fit(table.where(F.col("half") != half)), F.struct(*FEATURES)) for half in (0, 1))
    model = trees.fit(table)
    steps = rows.groupBy(F.floor(F.when(F.col("half") == 0, first).otherwise(second) * 100).alias("step")).agg(
        F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("real")).orderBy(F.desc("step")).collect()
    rows.unpersist()
    threshold, n, real_ones = NEVER, 0.0, 0.0
    for step in steps:
        n, real_ones = n + step.n, real_ones + step.real
        if real_ones >= precision * n:
            threshold = max(0.5, step.step / 100)
    return Scorer(lambda c: tree_score(model, c), threshold)


def personal_spans(text: Column, scorer: Scorer) -> Column:
    """Spans ``(start, end, kind, settled)`` of a text to redact, by start and kind.

    Settled spans always stay.  Other candidates are added when their score
    reaches the threshold and no settled span overlaps them.
    """
    def chosen(found):
        def sure(c):
            return c["settled"] & c["kind"].isin(CHECKED)

        def added(real):
            return F.filter(found, lambda c: ~sure(c) & (scorer.score(c) >= scorer.threshold) & ~F.exists(
                real, lambda r: (r["start"] < c["end"]) & (c["start"] < r["end"])))

        return bound(F.filter(found, sure), lambda real: F.concat(real, added(real)))

    order = F.create_map(*[x for i, k in enumerate([*KINDS, GROUPED_CARD]) for x in (F.lit(k.name), F.lit(i))])
    ranked = F.array_sort(F.transform(bound(candidates(text), chosen), lambda c: F.struct(
        c["start"].alias("start"), order[c["kind"]].alias("rank"), c["end"].alias("end"), c["kind"].alias("kind"),
        (c["settled"] & c["kind"].isin(CHECKED)).alias("settled"))))
    return F.transform(ranked, lambda c: F.struct(*[c[n].alias(n) for n in ("start", "end", "kind", "settled")]))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.

    Of overlapping spans the first gives the label and all are removed.
    """
    def cut(done):  # done: how far the spans up to each one reach
        def piece(span, i):
            before = F.coalesce(F.get(done, i - 1), F.lit(0)).cast("int")
            gap = F.substring(text, before + 1, F.greatest(span["start"] - before, F.lit(0)))
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.concat(gap, F.when(span["start"] >= before, label).otherwise(""))

        rest = F.substring(text, F.element_at(done, -1).cast("int") + 1, F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) == 0, text).otherwise(bound(ends, cut))


def find_personal_data(documents: DataFrame, scorer: Scorer | None = None, text_column: str = "text",
                       output: str = "personal") -> DataFrame:
    """Add an array column with the spans of personal data in each text.

    Offsets count characters (code points) from 0, end exclusive.  Null and
    empty texts have no spans; repeated rows get equal results; an existing
    column named ``output`` is replaced.  Without a ``scorer`` one is fitted
    on the documents themselves.
    """
    scorer = scorer or fit_scorer(documents, text_column)
    return documents.withColumn(output, personal_spans(F.col(text_column), scorer))
