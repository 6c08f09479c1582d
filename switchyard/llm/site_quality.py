"""Quality scores that combine a document classifier with its site's record.

A logistic classifier over character statistics gives each document a
probability of being good.  Sites (and sections inside sites) get a beta
posterior of their mean probability, shrunk towards the level above by a
strength estimated from the data: a site with few documents keeps close to
the global mean, one with many speaks for itself.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.session import checkpoint_root

# The classifier is fitted on at most this many labelled documents, those
# with the smallest hashes of their ids.
TRAINING_ROWS = 20_000
FLOOR = 1e-4  # probabilities stay this far from 0 and 1


def text_features(text: Column) -> dict[str, Column]:
    """Character statistics of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line != "")

    def share(pattern):
        return F.coalesce(F.try_divide(F.regexp_count(text, F.lit(pattern)), size), F.lit(0.0))

    return {
        "log_length": F.log1p(size),
        "spaces": share(r"\s+"),
        "symbols": share(r"[#*$%&|<>!]"),
        "capitals": share(r"[A-Z]"),
        "digits": share(r"[0-9]"),
        "repeated_words": share(r"(?<!\S)(\S{1,99}+)\s\1(?!\S)"),
        "repeated_lines": F.coalesce(1 - F.try_divide(F.size(F.array_distinct(lines)), F.size(lines)), F.lit(0.0)),
    }


def _clipped(p: Column) -> Column:
    return F.greatest(F.lit(FLOOR), F.least(F.lit(1 - FLOOR), p))


def _logit(p: Column) -> Column:
    return F.log(_clipped(p)) - F.log(1 - _clipped(p))


def _logistic(z: Column) -> Column:
    return 1 / (1 + F.exp(-z))


def document_probability(features: DataFrame, names: list[str], labels: DataFrame, id_column: str, label_column: str,
                         training_rows: int = TRAINING_ROWS) -> Column:
    """Fit the classifier and return its probability as a column expression.

    With labels of one class only, or none, every document gets that class's
    share after one pseudo-count each way (0.5 without labels).
    """
    chosen = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("_id"), "label").limit(training_rows)
    rows = features.join(chosen, F.col("id") == F.col("_id")).select("label", *names).repartition(4).cache()
    total, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, total):
        return F.lit((good + 1) / (total + 2))
    table = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(table)
    rows.unpersist()
    return _logistic(sum((float(w) * F.col(n) for w, n in zip(model.coefficients, names)), F.lit(float(model.intercept))))


def _strength(groups: DataFrame, mean: str) -> float:
    """Pseudo-documents of the prior, from how much group means differ.

    Method of moments: the spread of the means around the level above, less
    what ``n`` documents each would show by chance.
    """
    gap = (F.col("total") / F.col("n") - F.col(mean)) ** 2
    chance = F.greatest(F.col(mean) * (1 - F.col(mean)), F.lit(FLOOR))
    many = F.col("n") > 1
    between, within = groups.where(many).agg(F.avg(gap - chance / F.col("n")), F.avg(chance)).first()
    if within is None:
        return 100.0
    return min(1e6, max(1.0, within / max(between, 1e-9) - 1))


def site_quality(documents: DataFrame, labels: DataFrame, levels: tuple[str, ...], id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score documents by their text and by the record of their site.

    ``levels`` names the site columns from the widest to the narrowest.
    Returns one row per input row with ``id_column``, the levels,
    ``document_score``, ``site_score`` (the narrowest level's posterior
    without the document itself), ``score`` and ``kept`` (score >= 0.5).

    Null and empty texts are scored like any text; null levels form a site
    of their own; repeated rows count as separate documents.
    """
    checkpoint_root(documents.sparkSession)
    keys = [f"level_{i}" for i in range(len(levels))]
    features = text_features(F.col(text_column))
    measured = documents.select(F.col(id_column).alias("id"), *[F.col(c).alias(k) for c, k in zip(levels, keys)],
                                *[v.cast("double").alias(k) for k, v in features.items()]).checkpoint()
    p = document_probability(measured, list(features), labels, id_column, label_column, training_rows)
    scored = measured.select("id", *keys, p.alias("p"))

    overall = scored.agg(F.avg("p")).first()[0] or 0.5
    sites = scored.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("p").alias("total")).checkpoint()
    above = sites.withColumn("mean_above", F.lit(overall))
    posterior = None
    for depth in range(1, len(keys) + 1):
        at = keys[:depth]
        groups = above.groupBy(*at).agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                                        F.first("mean_above").alias("mean_above"))
        strength = _strength(groups, "mean_above")
        groups = groups.withColumn("strength", F.lit(strength)).withColumn(
            "mean", (F.col("total") + strength * F.col("mean_above")) / (F.col("n") + strength))
        posterior = groups
        if depth < len(keys):
            means = groups.select(*[F.col(k).alias(f"_{k}") for k in at], F.col("mean").alias("_mean"))
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in at])
            above = sites.join(means, same).select(*keys, "n", "total", F.col("_mean").alias("mean_above"))

    record = posterior.select(*[F.col(k).alias(f"_{k}") for k in keys], "n", "total", "mean_above", "strength")
    joined = scored.join(record, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]))
    others = (F.col("total") - F.col("p") + F.col("strength") * F.col("mean_above")) / (F.col("n") - 1 + F.col("strength"))
    joined = joined.withColumn("site", others)
    score = _logistic(_logit(F.col("p")) + _logit(F.col("site")) - _logit(F.lit(overall)))
    return joined.select(F.col("id").alias(id_column), *[F.col(k).alias(c) for k, c in zip(keys, levels)],
                         F.col("p").alias("document_score"), F.col("site").alias("site_score"),
                         score.alias("score"), (score >= 0.5).alias("kept"))
