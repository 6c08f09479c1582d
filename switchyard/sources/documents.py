"""One-document-per-file JSON sources with quarantine of unreadable files.

A file *reads* when it is non-empty, valid UTF-8 once one leading byte-order
mark is dropped, and holds exactly one JSON value with no trailing content
and no repeated key in any object.  Unreadable files are kept as rows with
an ``error`` (``empty``, ``not_utf8`` or ``invalid_json``, checked in that
order) instead of failing the batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.paths import tenant_from_path
from switchyard.operators.common import dimension
from switchyard.sources.json_text import list_pieces

BOM = "\ufeff"
# Files over this size are checked in pieces, as Spark's VARIANT type has a
# limit (its values can take up to three times the size of their text).
LARGE_BYTES = 32 * 1024 * 1024
PIECE_CHARS = 16 * 1024 * 1024


def object_files(spark: SparkSession, root: str, *globs: str) -> DataFrame:
    """List objects below ``root`` with Spark's ``binaryFile`` source.

    ``globs`` are directory patterns relative to ``root`` (for example
    ``landing/conversations_details/org_id=*/year=2026/month=08/day=25``), so
    partition folders are pruned by the listing itself.  ``path`` is returned
    relative to ``root`` so it matches object keys.  The ``binaryFile``
    source yields no row for an empty object, so empty objects are not
    counted as skipped when reading a bucket this way.
    """
    root = root.rstrip("/")
    targets = [f"{root}/{g.strip('/')}" for g in globs] or [root]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if "://" not in root or root.startswith("file:"):
        # Landed names contain colons, which Hadoop's checksummed local file
        # system cannot open (it derives a ".name.crc" path); local folders
        # are read through the raw local file system for this read only.
        reader = reader.option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem").option(
            "fs.file.impl.disable.cache", "true"
        )
    try:
        files = reader.load(targets)
    except AnalysisException as exc:
        # A day with no landed files is empty, not an error.
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], "path string, modified_at timestamp, length bigint, content binary")
    return files.select(
        relative_key(F.col("path"), root).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )


def relative_key(path: Column, root: str) -> Column:
    """An object's key below ``root`` from the absolute URI Spark lists."""
    scheme = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
    plain_root = re.sub(scheme, "", root.rstrip("/")) + "/"
    bare = F.regexp_replace(path, scheme, "")
    return F.when(bare.startswith(plain_root), F.substring(bare, len(plain_root) + 1, 1 << 30)).otherwise(path)


def under_directory(path: Column, directory: str) -> Column:
    """True for keys strictly inside ``directory`` (so ``P2/`` is not
    under ``P``); every key is under the empty directory."""
    return path.startswith(directory.rstrip("/") + "/") if directory else F.lit(True)


def json_name(path: Column) -> Column:
    """Name ends in ``.json`` in any letter case."""
    return F.lower(path).endswith(".json")


def decode_documents(files: DataFrame, keep_doc: bool = True, extra: tuple[str, ...] = (), list_field: str | None = None) -> DataFrame:
    """Decode and validate each file: ``source_path, text, error[, doc]``.

    ``doc`` is the parsed ``VARIANT`` (null unless the file reads).  Parsing
    stays in the JVM: ``try_parse_json`` rejects repeated keys, and wrapping
    the text in brackets must give an array of one value, and of two with
    another one behind it, which no trailing content does.

    A file over ``LARGE_BYTES`` doesn't fit a VARIANT.  With ``list_field`` it
    gives several rows, each with some elements of that list as ``doc`` and no
    text.  Without, it is checked as well if only the text is asked for, and
    is an error (``too_large``) if the whole ``doc`` is.  Spark holds a file's
    content about six times on its way to a task's Python process.
    """
    # A listing's own length lets Spark skip contents that a branch doesn't need.
    size = F.col("length") if "length" in files.columns else F.coalesce(F.octet_length("content"), F.lit(0))
    content = F.col("content")
    decoded = F.try_validate_utf8(content.cast("string"))
    text = F.when(decoded.startswith(BOM), F.substring(decoded, 2, 1 << 30)).otherwise(decoded)
    by_pieces = list_field is not None or not keep_doc
    staged = files.where(size <= LARGE_BYTES) if by_pieces else files
    staged = staged.select(
        *extra,
        F.col("path").alias("source_path"),
        (F.octet_length(content) == 0).alias("_empty"),
        (size > LARGE_BYTES).alias("_large"),
        text.alias("text"),
    )
    doc = F.try_parse_json(F.col("text"))
    single = (F.json_array_length(F.concat(F.lit("["), F.col("text"), F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), F.col("text"), F.lit(",0]"))) == 2)
    parsed = staged.withColumn("_doc", doc).withColumn(
        "error",
        F.when(F.col("_empty"), F.lit("empty"))
        .when(F.col("text").isNull(), F.lit("not_utf8"))
        .when(F.col("_large") & F.col("_doc").isNull(), F.lit("too_large"))
        .when(F.col("_doc").isNull() | ~F.coalesce(single, F.lit(False)), F.lit("invalid_json")),
    )
    cols = [*extra, F.col("source_path"), F.col("text"), F.col("error")]
    if keep_doc:
        cols.append(F.when(F.col("error").isNull(), F.col("_doc")).alias("doc"))
    if not by_pieces:
        return parsed.select(*cols)
    large = files.where(size > LARGE_BYTES).select(*extra, F.col("path").alias("source_path"), "content")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in large.schema.fields[:-1]]
    checked = large.mapInArrow(_large_documents(list_field, PIECE_CHARS), ", ".join([*kept, "text string", "error string"]))
    if list_field is None:
        return parsed.select(*cols).unionByName(checked)
    pieces = checked.withColumns({"doc": F.try_parse_json("text"), "text": F.lit(None).cast("string")})
    return parsed.select(*cols).unionByName(pieces if keep_doc else pieces.drop("doc"))


def _large_documents(list_field: str | None, piece_chars: int):
    """Check large files one by one; pass on their text, or documents with a part of their list each."""
    def outcomes(content: bytes) -> Iterator[tuple[str | None, str | None]]:
        try:
            text = content.decode("utf-8").removeprefix(BOM)
        except UnicodeDecodeError:
            yield None, "not_utf8"
            return
        try:
            pieces = list_pieces(text, list_field or "", piece_chars)
        except (ValueError, RecursionError):
            yield None if list_field else text, "invalid_json"
            return
        if list_field is None:
            yield text, None
        elif pieces is None:
            yield "{}", None
        else:
            for start, end in pieces or [(0, 0)]:
                yield f'{{"{list_field}":[{text[start:end]}]}}', None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                kept = batch.slice(row, 1).columns[:-1]
                for text, error in outcomes(batch.column("content")[row].as_py()):
                    yield pa.RecordBatch.from_arrays([*kept, pa.array([text], pa.string()), pa.array([error], pa.string())],
                                                     [*batch.schema.names[:-1], "text", "error"])

    return run


def _listed_columns(files: DataFrame) -> list[str]:
    return [c for c in ("path", "length", "content") if c in files.columns]


def scan_json_documents(files: DataFrame, directory: str, keep_doc: bool = False) -> DataFrame:
    """Every ``.json`` file (any case, any depth, ``_`` names included) under
    ``directory``: ``source_path, text, error``; text is null when not UTF-8."""
    listed = files.where(under_directory(F.col("path"), directory) & json_name(F.col("path")))
    return decode_documents(listed.select(*_listed_columns(files)), keep_doc=keep_doc)


def scan_quarantine(files: DataFrame, directory: str) -> DataFrame:
    """Split listed files into read and skipped: ``source_path, status, reason``."""
    docs = scan_json_documents(files, directory)
    return docs.select(
        "source_path",
        F.when(F.col("error").isNull(), F.lit("read")).otherwise(F.lit("skipped")).alias("status"),
        F.col("error").alias("reason"),
    )


def day_range(days) -> tuple[date, date]:
    """``(first, last)`` of a day or an inclusive ``(first, last)`` pair."""
    if isinstance(days, (tuple, list)):
        first, last = days
    else:
        first = last = days
    return date.fromisoformat(str(first)), date.fromisoformat(str(last))


def landing_day_listing(files: DataFrame, base: str, days, tenant: str | None = None) -> DataFrame:
    """Files of one landing day (or an inclusive range of days): ``organization_id, path[, length], content``.

    Only ``<base>/org_id=N/year=YYYY/month=MM/day=DD/<name>.json`` keys
    count, so stray folders (``_tmp/``) are ignored.  The key prefix is
    pushed into the Parquet scan; the day test runs on the key before any
    content is decoded.
    """
    first, last = day_range(days)
    prefix = base.rstrip("/") + "/org_id="
    layout = "^" + re.escape(prefix) + r"\d+/year=(\d{4})/month=(\d{2})/day=(\d{2})/[^/]+\.(?i:json)$"
    folder_day = F.try_to_date(
        F.concat_ws("-", *[F.regexp_extract(F.col("path"), layout, i) for i in (1, 2, 3)]), "yyyy-MM-dd"
    )
    listed = files.where(
        F.col("path").startswith(prefix)
        & F.col("path").rlike(layout)
        & folder_day.between(F.lit(first.isoformat()).cast("date"), F.lit(last.isoformat()).cast("date"))
    )
    listed = listed.select(tenant_from_path(F.col("path")).alias("organization_id"), *_listed_columns(files))
    if tenant is not None:
        listed = listed.where(F.col("organization_id") == F.lit(tenant))
    return listed


def scan_landing_day(files: DataFrame, base: str, day, tenant: str | None = None, keep_doc: bool = False) -> DataFrame:
    """Read files of one landing day for all tenants or one.

    Returns ``organization_id, source_path, text`` for readable files; a day
    with no files is simply empty.
    """
    listed = landing_day_listing(files, base, day, tenant)
    docs = decode_documents(listed.drop("organization_id"), keep_doc=keep_doc)
    docs = docs.where(F.col("error").isNull()).withColumn("organization_id", tenant_from_path(F.col("source_path")))
    cols = ["organization_id", "source_path", "text"] + (["doc"] if keep_doc else [])
    return docs.select(*cols)


def scan_landing_file(files: DataFrame, paths: list[str] | DataFrame, keep_doc: bool = False) -> DataFrame:
    """Read named landed files with their tenant; any bad path fails the job.

    ``paths`` is a list of keys or a DataFrame with a ``path`` column.  A path
    fails when it is not listed, lies outside an ``org_id=N`` folder, or does
    not read; the check runs as ``raise_error`` inside the plan, so nothing is
    returned when any path fails.  Paths that pass the size check are sent to
    the files, whose contents then stay where they are read.
    """
    spark = files.sparkSession
    named = paths.select("path") if isinstance(paths, DataFrame) else spark.createDataFrame([(p,) for p in paths], "path string")
    wanted = dimension(named.distinct())
    docs = decode_documents(files.select(*_listed_columns(files)).join(wanted, "path"), keep_doc=keep_doc)
    absent = wanted.join(files.select("path"), "path", "left_anti").select(F.col("path").alias("source_path"), F.lit("missing").alias("error"))
    docs = docs.unionByName(absent, allowMissingColumns=True).withColumn("organization_id", tenant_from_path(F.col("source_path")))
    problem = F.when(F.col("error") == "missing", F.col("error")).when(
        F.col("organization_id").isNull(), F.lit("outside a tenant folder")).otherwise(F.col("error"))
    failure = F.raise_error(F.concat(F.lit("cannot read landed file "), F.col("source_path"), F.lit(": "), problem))
    guarded = docs.withColumn("organization_id", F.when(problem.isNotNull(), failure).otherwise(F.col("organization_id")))
    cols = ["organization_id", "source_path", "text"] + (["doc"] if keep_doc else [])
    return guarded.select(*cols)
