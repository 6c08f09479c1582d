"""Text rules: white-space stripping, upper case and accent removal."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(col: Column | str) -> Column:
    """Strip Unicode white space from both ends; inner white space stays.

    Spark's plain ``trim`` removes only the ASCII space, so the full set is
    passed to ``btrim``.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def uppercase(col: Column | str) -> Column:
    """Full Unicode upper case (``ß`` becomes ``SS``); accents are kept."""
    return F.upper(F.col(col) if isinstance(col, str) else col)


def plain_text(text: str) -> str:
    """NFKD-decompose, then drop every combining character."""
    if text.isascii():
        return text
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(StringType())
def _remove_accents(values: pd.Series) -> pd.Series:
    return values.map(plain_text, na_action="ignore")


def remove_accents(col: Column | str) -> Column:
    """Remove accents: NFKD, then drop combining marks (``ﬁ`` gives ``fi``).

    Spark has no Unicode normalisation built in, so this is an Arrow-batched
    Python function; ASCII values short-circuit without normalising.
    """
    return _remove_accents(F.col(col) if isinstance(col, str) else col)
