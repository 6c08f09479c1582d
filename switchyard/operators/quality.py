"""Declared quality rules, applied to all rows of a table in one pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION = "struct<rule_type:string,column_name:string,value:string>"
# Text that a value of each kind has from start to end.
PATTERNS = {"numeric": "[0-9]+", "uuid": "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"}
RULE_TYPES = ("not_null", "unique", *PATTERNS)


@dataclass(frozen=True)
class QualityRule:
    """``rule_type`` (one of ``RULE_TYPES``) that every value of ``column`` must meet."""

    rule_type: str
    column: str

    def __post_init__(self):
        if self.rule_type not in RULE_TYPES:
            raise ValueError(f"unknown quality rule {self.rule_type!r}")


def _broken(rule: QualityRule) -> Column:
    """The violation of one row, or null.  A null value breaks only ``not_null``."""
    value = F.col(rule.column).cast("string")
    breaks = value.isNull() if rule.rule_type == "not_null" else ~value.rlike(rf"\A{PATTERNS[rule.rule_type]}\z")
    return F.when(breaks, F.struct(F.lit(rule.rule_type).alias("rule_type"), F.lit(rule.column).alias("column_name"), value.alias("value")))


def quality_violations(rows: DataFrame, rules: list[QualityRule], keep: tuple[str, ...] = ("source_path",), within: tuple[str, ...] = ()) -> DataFrame:
    """One row per row, rule and column broken: ``keep``, ``rule_type, column_name, value``.

    All rules on single rows are checked in one projection.  For ``unique``,
    the values that occur more than once (among rows with equal ``within``)
    are counted first, so a value shared by very many rows isn't gathered in
    one task; every row that has one is listed.
    """
    single = [_broken(rule) for rule in rules if rule.rule_type != "unique"]
    found = rows.select(*keep, F.explode(F.filter(F.array(*single).cast(f"array<{VIOLATION}>"), lambda v: v.isNotNull())).alias("v"))
    found = found.select(*keep, "v.*")
    for rule in rules:
        if rule.rule_type == "unique":
            value = F.col(rule.column).cast("string")
            valued = rows.where(value.isNotNull()).select(*{*keep, *within}, value.alias("value"))
            shared = valued.groupBy(*within, "value").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
            found = found.unionByName(valued.join(shared, [*within, "value"], "left_semi").select(
                *keep, F.lit("unique").alias("rule_type"), F.lit(rule.column).alias("column_name"), "value"))
    return found
