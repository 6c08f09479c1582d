"""Delivery files holding many JSON records.

Stream delivery services write records back to back with no separator, one
per line, as one array or alone.  Spark's JSON readers keep only the first
of ``{...}{...}`` and silently drop the rest, so splitting is done per file
in Python inside ``mapInArrow``: files are distributed over
tasks and each task streams Arrow batches.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.sources.documents import under_directory
from switchyard.sources.json_text import records

BATCH_ROWS = 10_000  # rows passed on at once
RECORD_SCHEMA = "source_path string, ordinal bigint, json string, error string"
_ARROW_SCHEMA = pa.schema(
    [("source_path", pa.string()), ("ordinal", pa.int64()), ("json", pa.string()), ("error", pa.string())]
)


def split_json_values(text: str) -> list[str]:
    """The JSON records of a text as they are written there; an array yields its elements.

    Raises ``ValueError`` on anything that is not JSON, a number such as
    ``NaN`` and an object with a repeated key included.
    """
    return [text[start:end] for start, end in records(text)]


def _splitter(require_objects: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_batches(batches, require_objects)

    return run


def _file_rows(path: str, content: bytes | None, require_objects: bool) -> Iterator[dict]:
    """A row per record of one file, or one row that says why it is rejected.

    The whole file is checked first; only the places of its records are kept
    until they are passed on.
    """
    reason = "not_utf8"
    places = array("q")
    try:
        text = (content or b"").decode("utf-8").removeprefix("\ufeff")
        reason = "malformed"
        for place in records(text):
            places.extend(place)
    except (ValueError, RecursionError):
        yield {"source_path": path, "error": reason}
        return
    if require_objects and any(text[start] != "{" for start in places[::2]):
        yield {"source_path": path, "error": "non-object record"}
        return
    for ordinal, (start, end) in enumerate(zip(places[::2], places[1::2])):
        yield {"source_path": path, "ordinal": ordinal, "json": text[start:end]}


def _split_batches(batches: Iterator[pa.RecordBatch], require_objects: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = zip(batch.column("path"), batch.column("content"))
        rows = (row for p, c in files for row in _file_rows(p.as_py(), c.as_py(), require_objects))
        while block := list(islice(rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(block, schema=_ARROW_SCHEMA)


def split_delivery_files(files: DataFrame, directory: str = "feeds/firehose", require_objects: bool = False) -> DataFrame:
    """Records and rejections of every file under ``directory``.

    One row per record (``error`` null) and one row per rejected file
    (``ordinal`` and ``json`` null, ``error`` the reason).  With
    ``require_objects`` a file holding any non-object record is rejected
    whole, decided inside the same pass so no shuffle is needed.
    """
    listed = files.where(under_directory(F.col("path"), directory)).select("path", "content")
    return listed.mapInArrow(_splitter(require_objects), RECORD_SCHEMA)


def scan_concatenated_json(
    files: DataFrame, directory: str = "feeds/firehose", require_objects: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)``: ``source_path, ordinal, json`` and ``source_path, reason``."""
    return records_and_rejections(split_delivery_files(files, directory, require_objects))


def records_and_rejections(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two kinds of rows of :func:`split_delivery_files`, as two tables."""
    rows = split.where(F.col("error").isNull()).select("source_path", "ordinal", "json")
    rejected = split.where(F.col("error").isNotNull()).select("source_path", F.col("error").alias("reason"))
    return rows, rejected
