"""``{name}`` placeholder rendering for endpoint templates.

A string is rendered only when every placeholder in it has a value; one
unknown name leaves the whole string unchanged, so placeholders meant for
later stages (such as ``{conversationId}``) survive.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_PLACEHOLDER = r"\{([^{}]*)\}"
# In compact JSON a quoted text is a key exactly if a colon follows it.
_JSON_TEXT = re.compile(r'("(?:[^"\\]|\\.)*+")(:?)')


def render_template_text(template: Column, values: Column) -> Column:
    """Render one string column from a ``MAP<STRING,STRING>`` column, in the JVM.

    The text is cut at its placeholders and put together with their values,
    so a value that looks like a placeholder stays as it is.
    """
    names = F.regexp_extract_all(template, F.lit(_PLACEHOLDER), 1)
    known = F.forall(names, lambda n: F.array_contains(F.map_keys(values), n))
    filled = F.zip_with(F.split(template, _PLACEHOLDER, -1), names, lambda text, name: F.concat(
        text, F.when(name.isNull(), F.lit("")).otherwise(F.element_at(values, name))))
    return F.when((F.size(names) > 0) & known, F.array_join(filled, "")).otherwise(template)


def fill_text(text: str, values: dict[str, str]) -> str:
    """One string with its placeholders filled, or as it is if one has no value."""
    parts = re.split(_PLACEHOLDER, text)  # text, name, text, name, ..., text
    if not set(parts[1::2]) <= set(values):
        return text
    parts[1::2] = [str(values[name]) for name in parts[1::2]]
    return "".join(parts)


def render_json_template(template_json: Column, values: dict[str, str]) -> Column:
    """Render every string inside a JSON-text template column.

    Output is compact JSON with key order and non-ASCII characters kept;
    null stays null.  Templates are small configuration rows, so this is an
    Arrow-batched Python helper.
    """
    frozen = dict(values)

    @F.pandas_udf(StringType())
    def _render(texts: pd.Series) -> pd.Series:
        def one(text: str) -> str:
            compact = json.dumps(json.loads(text), ensure_ascii=False, separators=(",", ":"))
            return _JSON_TEXT.sub(lambda m: m[0] if m[2] else json.dumps(fill_text(json.loads(m[1]), frozen), ensure_ascii=False), compact)

        return texts.map(one, na_action="ignore")

    return _render(template_json)
