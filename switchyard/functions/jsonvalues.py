"""Helpers for dirty JSON held as ``VARIANT`` values.

Landed documents mix good elements with junk (strings, numbers, nulls) at
every level.  Parsing into ``VARIANT`` keeps each element separately, so one
junk element never nulls its siblings, and field access on a non-object
simply yields null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_kind(value: Column | str) -> Column:
    """Upper-case JSON type name: OBJECT, ARRAY, STRING, BOOLEAN, VOID (null)
    or a numeric SQL type; null when the value is absent."""
    schema = F.schema_of_variant(_c(value))
    return F.when(schema.startswith("OBJECT"), F.lit("OBJECT")).when(
        schema.startswith("ARRAY"), F.lit("ARRAY")
    ).otherwise(schema)


def is_object(value: Column | str) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(_c(value)).startswith("OBJECT"), F.lit(False))


def field(value: Column | str, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``), null when absent or not an object."""
    return F.try_variant_get(_c(value), path, "variant")


def string_field(value: Column | str, path: str) -> Column:
    """The text at ``path`` when it is a JSON string, else null."""
    item = field(value, path)
    return F.when(F.schema_of_variant(item) == "STRING", F.variant_get(item, "$", "string"))


def nonempty_string(value: Column | str, path: str) -> Column:
    """The text at ``path`` when it is a non-empty JSON string, else null."""
    return F.nullif(string_field(value, path), F.lit(""))


def is_json_true(value: Column | str, path: str) -> Column:
    """True only for the JSON boolean ``true``; the string "true" is false."""
    return F.coalesce(F.to_json(field(value, path)) == F.lit("true"), F.lit(False))


def array_field(value: Column | str, path: str) -> Column:
    """The array at ``path`` as ``ARRAY<VARIANT>``; null when absent or not an array."""
    return F.try_variant_get(_c(value), path, "array<variant>")


def json_text(raw_text: Column, value: Column) -> Column:
    """Compact JSON text of a value, key order and non-ASCII kept.

    ``raw_text`` is the value as extracted by ``from_json`` into a string
    field (compact, source key order), which unquotes bare strings; those are
    re-serialised from the variant so they keep their quotes.
    """
    return F.when(F.schema_of_variant(value) == "STRING", F.to_json(value)).otherwise(raw_text)
