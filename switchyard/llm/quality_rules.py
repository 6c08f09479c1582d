"""Rule-based text quality: a threshold table compiled into one projection.

All measures are built-in column expressions, so Spark evaluates the whole
table of rules in the JVM while it scans the texts, without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.words import bound, word_array

WINDOW_WORDS = 5

# Function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on are be by this "
    "der die und das ist nicht mit von ein eine auf den zu sich "
    "de la le et les des en un une est que pour dans sur pas "
    "el y los las por con para se del no su al").split()


class Rule(NamedTuple):
    """A measure and the range a kept text must have it in (None: open)."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 10, None),
    Rule("word_length", 3, 12),
    Rule("symbol_ratio", None, 0.1),
    Rule("shout_ratio", None, 0.3),
    Rule("stop_word_ratio", 0.06, None),
    Rule("dup_line_ratio", None, 0.3),
    Rule("repeat_word_ratio", None, 0.2),
)


def _repeated_words(words: Column, window: int) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in a text.

    Windows are compared by 64-bit hashes.  Only texts that repeat a window
    sort their windows to find which ones.
    """
    def starts_of(order):
        def same(k, at):
            return F.coalesce(F.get(order, at)["h"] == k["h"], F.lit(False))

        repeated = F.filter(order, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.array_sort(F.transform(repeated, lambda x: x["i"]))

    def covered(starts):
        return F.aggregate(F.transform(starts, lambda s, i: F.least(F.lit(window), F.coalesce(
            F.get(starts, i + 1) - s, F.lit(window)))), F.lit(0), lambda a, x: a + x)

    def count(hashes):
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bound(order, lambda o: bound(starts_of(o), covered))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeats).otherwise(0)

    def windows(hashes):
        full = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, window)]))
        return F.slice(full, F.lit(1), F.size(hashes) - (window - 1))

    several = bound(bound(F.transform(words, lambda w: F.xxhash64(w)), windows), count)
    return F.when(F.size(words) > window, several).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of counts and ratios of one text; null counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    Ratios are per word (lines: per line with a word), 0 for no words.
    """
    text = F.coalesce(text, F.lit(""))

    def measures(words, lines):
        n_words, n_lines = F.size(words), F.size(lines)
        word_chars = F.length(F.array_join(words, ""))
        n_symbols = F.regexp_count(text, F.lit("[#*$%&|<>]"))
        n_dup_lines = n_lines - F.size(F.array_distinct(lines))
        n_repeat = _repeated_words(words, WINDOW_WORDS)
        n_stop = F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))
        counts = F.struct(*[c.cast("bigint").alias(n) for n, c in {
            "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat, "n_lines": n_lines, "n_stop": n_stop,
            "n_shouts": F.regexp_count(text, F.lit("!"))}.items()])

        def with_ratios(c):
            def ratio(part, whole="n_words"):
                return F.coalesce(F.try_divide(c[part], c[whole]), F.lit(0.0))

            return F.struct(
                *[c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                ratio("word_chars").alias("word_length"), ratio("n_symbols").alias("symbol_ratio"),
                ratio("n_shouts").alias("shout_ratio"), ratio("n_stop").alias("stop_word_ratio"),
                ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
                ratio("n_repeat_words").alias("repeat_word_ratio"))

        return bound(counts, with_ratios)

    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    return bound(word_array(text), lambda w: bound(lines, lambda x: measures(w, x)))


def broken_rules(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The measures of a text that lie outside their rule's range, as an array."""
    def broken(rule):
        value = measures[rule.measure]
        ends = [value < rule.least] if rule.least is not None else []
        ends += [value > rule.most] if rule.most is not None else []
        return F.when(reduce(or_, ends, F.lit(False)), F.lit(rule.measure))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def quality_verdicts(documents: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES,
                     output: str = "quality") -> DataFrame:
    """Add a struct column with a text's measures, ``broken`` rules and ``kept``.

    Works row by row: repeated rows get equal results, null and blank texts
    count as empty (and break the length rule), and an existing column named
    ``output`` is replaced.
    """
    measured = documents.withColumn(output, text_measures(F.col(text_column)))
    broken = broken_rules(F.col(output), rules)
    return measured.withColumn(output, F.col(output).withField("broken", broken)).withColumn(
        output, F.col(output).withField("kept", F.size(F.col(output)["broken"]) == 0))
