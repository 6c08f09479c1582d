"""Request inputs: id lists, lookup requests and CSV exports."""

from __future__ import annotations

import codecs
import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.jsonvalues import array_field, is_object, json_kind, string_field
from switchyard.sources.documents import scan_json_documents, under_directory


def _as_list(doc: Column, wrapper: str | None) -> Column:
    """Entries of a document that is either a bare array or ``{wrapper: [...]}``
    (or, with no wrapper, a single object)."""
    bare = F.try_variant_get(doc, "$", "array<variant>")
    if wrapper is not None:
        return F.coalesce(array_field(doc, f"$.{wrapper}"), bare)
    return F.when(is_object(doc), F.array(doc)).otherwise(bare)


def read_id_lists(files: DataFrame, directory: str = "requests/id_lists") -> DataFrame:
    """``source_path, entries, reason`` of every id-list file; ``reason`` says why it is rejected."""
    docs = scan_json_documents(files, directory, keep_doc=True)
    entries = _as_list(F.col("doc"), "organizations")
    valid = F.forall(
        entries,
        lambda e: string_field(e, "$.organization_id").isNotNull() & array_field(e, "$.ids").isNotNull(),
    )
    return docs.select(
        "source_path",
        entries.alias("entries"),
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(entries.isNull(), F.lit("not a list of organizations"))
        .when(~valid, F.lit("entry without organization_id or ids"))
        .alias("reason"),
    )


def scan_id_lists(files: DataFrame, directory: str = "requests/id_lists") -> tuple[DataFrame, DataFrame]:
    """Id-list files to ``(ids, rejected)``.

    ``ids``: ``source_path, organization_id, id, id2``, one row per listed id,
    repeats kept; an id is a string (``id2`` null) or an object with
    ``conversationId`` and ``communicationId``.  A file is rejected whole when
    it does not read, or any entry lacks ``organization_id`` or an ``ids`` array.
    """
    checked = read_id_lists(files, directory)
    rejected = checked.where(F.col("reason").isNotNull()).select("source_path", "reason")
    entry = checked.where(F.col("reason").isNull()).select("source_path", F.explode("entries").alias("e"))
    item = entry.select(
        "source_path",
        string_field(F.col("e"), "$.organization_id").alias("organization_id"),
        F.explode(array_field(F.col("e"), "$.ids")).alias("i"),
    )
    kind = json_kind(F.col("i"))
    ids = item.select(
        "source_path",
        "organization_id",
        F.when(kind == "STRING", F.variant_get(F.col("i"), "$", "string"))
        .when(kind == "OBJECT", string_field(F.col("i"), "$.conversationId"))
        .alias("id"),
        F.when(kind == "OBJECT", string_field(F.col("i"), "$.communicationId")).alias("id2"),
    )
    return ids, rejected


def read_lookup_requests(files: DataFrame, directory: str = "requests/lookups") -> DataFrame:
    """``source_path, reqs, reason`` of every lookup file; ``reason`` says why it is rejected."""
    docs = scan_json_documents(files, directory, keep_doc=True)
    reqs = _as_list(F.col("doc"), None)

    def ok(r: Column) -> Column:
        day = string_field(r, "$.date")
        return (
            string_field(r, "$.organization_id").isNotNull()
            & array_field(r, "$.ids").isNotNull()
            & F.coalesce(day.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(day, "yyyy-MM-dd").isNotNull(), F.lit(False))
        )

    return docs.select(
        "source_path",
        reqs.alias("reqs"),
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(reqs.isNull(), F.lit("not a request or list of requests"))
        .when(~F.forall(reqs, ok), F.lit("request without organization_id, ids or date"))
        .alias("reason"),
    )


def scan_lookup_requests(files: DataFrame, directory: str = "requests/lookups") -> tuple[DataFrame, DataFrame]:
    """Lookup request files to ``(requests, rejected)``.

    ``requests``: ``source_path, tag, date, organization_id, id``, one row per
    requested id (repeats kept).  A file is rejected whole when unreadable or
    when any request lacks ``organization_id``, an ``ids`` array or a
    ``YYYY-MM-DD`` date.
    """
    checked = read_lookup_requests(files, directory)
    rejected = checked.where(F.col("reason").isNotNull()).select("source_path", "reason")
    req = checked.where(F.col("reason").isNull()).select("source_path", F.explode("reqs").alias("r"))
    rows = req.select(
        "source_path",
        string_field(F.col("r"), "$.tag").alias("tag"),
        F.to_date(string_field(F.col("r"), "$.date")).alias("date"),
        string_field(F.col("r"), "$.organization_id").alias("organization_id"),
        F.explode(array_field(F.col("r"), "$.ids")).alias("i"),
    )
    requests = rows.select(
        "source_path", "tag", "date", "organization_id", string_field(F.col("i"), "$").alias("id")
    ).where(F.col("id").isNotNull())
    return requests, rejected


# Output columns of CSV exports and the header names they come from.  The
# conversation id is ``conversationId``, else ``conversacion_id``.
CSV_COLUMNS = [
    ("communication_id", "communicationId"),
    ("organizacion", "Organizacion"),
    ("caso_uso_nombre", "caso_uso_nombre"),
    ("cola_nombre", "cola_nombre"),
    ("bucket_nombre", "bucket_nombre"),
    ("prefix_nombre", "prefix_nombre"),
    ("cliente_prefijo", "cliente_prefijo"),
]
CSV_SCHEMA = (
    "source_path string, row_number bigint, conversation_id string, communication_id string, "
    "organizacion string, caso_uso_nombre string, cola_nombre string, bucket_nombre string, "
    "prefix_nombre string, cliente_prefijo string, error string"
)
BATCH_ROWS = 10_000  # rows passed on at once
_CSV_FIELDS = [f.strip().split(" ")[0] for f in CSV_SCHEMA.split(",")]
_CSV_ARROW = pa.schema([(name, pa.int64() if name == "row_number" else pa.string()) for name in _CSV_FIELDS])


def _is_utf8(content: bytes, step: int = 1 << 20) -> bool:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for at in range(0, len(content), step):
            decoder.decode(content[at:at + step])
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return False
    return True


def parse_csv_export(path: str, content: bytes) -> Iterator[dict]:
    """Rows of one headed CSV export (quoted values may span lines), one by one.

    Gives one dict per data record, or a single dict with ``error`` set when
    the file cannot be used.  Text and rows are decoded as they are needed.
    """
    if not _is_utf8(content):
        yield {"source_path": path, "error": "not_utf8"}
        return
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))  # a value can be as long as its file
    reader = csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline=""), strict=False)
    position = {name: i for i, name in reversed(list(enumerate(next(reader, ()))))}
    id_col = position.get("conversationId", position.get("conversacion_id"))
    for number, record in enumerate(filter(None, reader), start=1):
        if id_col is None or "Organizacion" not in position:
            yield {"source_path": path, "error": "missing id or Organizacion column"}
            return
        places = {"conversation_id": id_col, **{out: position.get(name) for out, name in CSV_COLUMNS}}
        yield {"source_path": path, "row_number": number,
               **{out: None if i is None else record[i] if i < len(record) else "" for out, i in places.items()}}


def _csv_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = zip(batch.column("path"), batch.column("content"))
        rows = (row for path, content in files for row in parse_csv_export(path.as_py(), content.as_py() or b""))
        while block := list(islice(rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(block, schema=_CSV_ARROW)


def split_csv_exports(files: DataFrame, directory: str = "requests/csv", name_like: str = "%.csv") -> DataFrame:
    listed = files.where(under_directory(F.col("path"), directory) & F.lower(F.col("path")).like(name_like))
    return listed.select("path", "content").mapInArrow(_csv_batches, CSV_SCHEMA)


def scan_csv_ids(
    files: DataFrame, directory: str = "requests/csv", name_like: str = "%.csv"
) -> tuple[DataFrame, DataFrame]:
    """Headed CSV exports to ``(rows, rejected)``.

    ``rows``: one per data record with ``row_number`` from 1 in file order;
    values unquoted but not stripped, null when the column is absent.  A
    file with data rows but no id or ``Organizacion`` column is rejected.
    Each file is parsed by one task (quoted values may span lines, so a file
    cannot be split), while files spread over all tasks.
    """
    split = split_csv_exports(files, directory, name_like)
    rows = split.where(F.col("error").isNull()).drop("error")
    rejected = split.where(F.col("error").isNotNull()).select("source_path", F.col("error").alias("reason"))
    return rows, rejected
