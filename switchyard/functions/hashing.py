"""Hash columns: delimiter-joined SHA-256 and the per-record surrogate key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_hash(values: list[Column], delimiter: str = "") -> Column:
    """Lower-case hex SHA-256 of the values joined by ``delimiter``.

    A null counts as empty text (bare ``concat_ws`` would skip it and shift
    the remaining values).
    """
    parts = [F.coalesce(v.cast("string"), F.lit("")) for v in values]
    return F.sha2(F.concat_ws(delimiter, *parts), 256)


def surrogate_key(run_id: str, *identity: Column) -> Column:
    """A 64-hex record key that is stable on rerun.

    It hashes the run id with the record's identity (its source path and any
    key columns), so a retried task or a rerun with the same run id yields
    the same key, unlike ``uuid()``, whose values follow partition layout.
    """
    parts = [F.lit(run_id)] + [F.coalesce(c.cast("string"), F.lit("\u0000")) for c in identity]
    return F.sha2(F.concat_ws("\u001f", *parts), 256)
