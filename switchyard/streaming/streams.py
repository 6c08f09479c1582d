"""Streams of landed objects processed once each, across restarts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import contracts as c
from switchyard.operators import extract as x
from switchyard.operators import manifests as m
from switchyard.plans import manifests as job
from switchyard.session import work_path
from switchyard.sources.concatenated import scan_concatenated_json
from switchyard.sources.documents import relative_key, under_directory

OBJECT_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"


def object_stream(
    spark: SparkSession, archive_dir: str, table: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of landed objects (``path, modified_at, length, content``).

    With ``table``, reads the Parquet archive files of that table below
    ``archive_dir`` (``<table>.parquet`` and later ``<table>-<n>.parquet``
    files) as they appear; without it, reads raw objects below
    ``archive_dir`` with the ``binaryFile`` source, keyed relative to it.
    """
    if table is None:
        reader = (
            spark.readStream.format("binaryFile")
            .schema("path string, modificationTime timestamp, length bigint, content binary")
            .option("recursiveFileLookup", "true")
        )
        if "://" not in archive_dir or archive_dir.startswith("file:"):
            # Colons in landed names need the raw local file system (no .crc lookups).
            reader = reader.option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem").option(
                "fs.file.impl.disable.cache", "true"
            )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        raw = reader.load(archive_dir)
        return raw.select(
            relative_key(F.col("path"), archive_dir).alias("path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("length"),
            F.col("content"),
        )
    # A table is one file, several files, or a folder of part files.
    reader = spark.readStream.schema(OBJECT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{archive_dir.rstrip('/')}/{table}{{.parquet,-*.parquet}}")


def _batch_writer(output: str, transform: Callable[[DataFrame, int], DataFrame | None]):
    """``foreachBatch`` function: write ``transform(batch)`` under
    ``output/batch_id=<id>``, replacing that folder if the batch is replayed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id)
        if out is None:
            return
        out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(output)

    return write


def _run(stream: DataFrame, writer, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read(spark: SparkSession, output: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(output)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def stream_delivery_files(
    stream: DataFrame, tenants: DataFrame, output: str, checkpoint: str, unknown_output: str | None = None
) -> DataFrame:
    """Delivery files to appended per-tenant pairs (work items).

    Each micro-batch is parsed, rejected, mapped and reduced exactly as the
    batch job; unknown external tenant ids are listed per batch.  Returns
    the distinct pairs over everything appended so far.
    """
    spark = stream.sparkSession
    files = stream.where(under_directory(F.col("path"), x.DELIVERY_BASE))

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        records = scan_concatenated_json(batch, x.DELIVERY_BASE, require_objects=True)[0]
        pairs, unknown = x.delivery_record_pairs(records, tenants)
        if unknown_output is not None:
            unknown.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch_id").parquet(unknown_output)
        return pairs

    _run(files, _batch_writer(output, per_batch), checkpoint)
    schema = "organization_id string, conversation_id string, communication_id string"
    return _read(spark, output, schema).select("organization_id", "conversation_id", "communication_id").distinct()


def stream_event_files(stream: DataFrame, output: str, checkpoint: str, problems_output: str | None = None) -> DataFrame:
    """Single event files to appended per-tenant pairs; incomplete events are
    reported per batch.  Returns one row per complete event file."""
    spark = stream.sparkSession
    files = stream.where(under_directory(F.col("path"), x.EVENTS_BASE))

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        pairs, problems = x.transcript_event_ids(batch)
        if problems_output is not None:
            problems.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch_id").parquet(problems_output)
        return pairs

    _run(files, _batch_writer(output, per_batch), checkpoint)
    schema = "organization_id string, event_id string, conversation_id string, communication_id string"
    return _read(spark, output, schema).select(
        "organization_id", "event_id", "conversation_id", "communication_id"
    ).distinct()


def stream_unit_lists(
    stream: DataFrame,
    flows: DataFrame,
    endpoints: DataFrame,
    tenants: DataFrame,
    output: str,
    checkpoint: str,
    manifests_root: str | None = None,
) -> DataFrame:
    """Unit lists to dated unit work items, refreshing unit-flow manifests.

    Each batch yields its files' unit items dated by the ``year=/month=/day=``
    path segments; with ``manifests_root`` the manifests of every enabled
    flow of a unit kind are rewritten for the batch's tenants, each from the
    newest day that the batch has of that tenant.
    """
    spark = stream.sparkSession
    files = stream.where(under_directory(F.col("path"), x.UNITS_BASE))
    unit_flows = [
        f for f in m.select_flows(flows, [r["tag"] for r in flows.where(F.col("enabled")).select("tag").collect()])
        if f.id_kind in x.UNIT_KINDS
    ]

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        items = x.unit_list_ids(batch, keep=("organization_id", "date"))
        if manifests_root is not None and unit_flows:
            staged = work_path(spark, "unit-items")
            items.write.parquet(staged)
            items = spark.read.parquet(staged)
            newest = items.groupBy("organization_id").agg(F.max("date").alias("date"))
            current = items.join(newest, ["organization_id", "date"])
            # One run per date: most batches hold one, and there are never more than tenants.
            for (day,) in newest.where(F.col("date").isNotNull()).select("date").distinct().orderBy("date").collect():
                of_day = current.where(F.col("date") == F.lit(day)).drop("date")
                job.write_run(job.build_manifests(of_day, unit_flows, endpoints, tenants, day.isoformat()), manifests_root)
        return items

    _run(files, _batch_writer(output, per_batch), checkpoint)
    schema = "organization_id string, date date, id_kind string, id string, id2 string"
    return _read(spark, output, schema).select("organization_id", "date", "id_kind", "id", "id2").distinct()


def stream_contract_ingest(
    stream: DataFrame,
    contract: c.Contract,
    run_id: str,
    now: datetime,
    output: str,
    checkpoint: str,
) -> DataFrame:
    """Ingest each source file of a contract once, as it arrives.

    Each micro-batch is parsed once and deduplicated within the batch, into
    ``output/core`` and ``output/attributes``, with its conversation ids in
    ``output/ids``, all keyed by batch id.  A file that doesn't read or breaks
    its contract is recorded in ``output/rejected`` with the reason, and the
    stream goes on.  Returns the accumulated core rows reduced once more by
    the keep-best rule, with ``source_file``, the base name of the winning
    row's file.  The best rows are kept in ``output/best`` by the last batch
    they cover, so a run reads them and new batches, not all earlier rows;
    only the newest of these folders is needed.
    """
    from switchyard.plans.ingest import prepare

    spark = stream.sparkSession
    files = stream.where(under_directory(F.col("path"), contract.source_dir))
    core_dir, ids_dir = f"{output}/core", f"{output}/ids"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch, contract).persist(StorageLevel.MEMORY_AND_DISK)
        reason = F.coalesce("error", "_error")
        clean = rows.where(reason.isNull()).drop("error", "_error")
        tech = c.add_technical_columns(c.dedup_keep_best(clean, contract), contract, run_id, now)
        outputs = {
            f"{output}/rejected": rows.where(reason.isNotNull()).select("source_path", reason.alias("reason")),
            core_dir: c.core_output(tech, contract, extra=("source_path",)),
            f"{output}/attributes": c.eav_output(tech, contract),
            ids_dir: c.conversation_ids(clean, contract),
        }
        try:
            for folder, frame in outputs.items():
                _batch_writer(folder, lambda _, __, frame=frame: frame)(batch, batch_id)
        finally:
            rows.unpersist()

    _run(files, per_batch, checkpoint)
    accumulated = _read(spark, core_dir, "source_path string")
    if "batch_id" not in accumulated.columns:
        return accumulated.withColumn("source_file", F.lit(None).cast("string"))
    best = _best_rows(accumulated, contract, f"{output}/best")
    return best.withColumn("source_file", F.substring_index(F.col("source_path"), "/", -1)).drop("source_path")


def _best_rows(accumulated: DataFrame, contract: c.Contract, output: str) -> DataFrame:
    """The best row per key of all batches, from those kept earlier and newer batches."""
    spark = accumulated.sparkSession
    newest = accumulated.agg(F.max("batch_id")).first()[0]
    kept, rows, covered = _read(spark, output, "through int"), accumulated, None
    if kept.columns != ["through"]:
        covered = kept.agg(F.max("through")).first()[0]
        rows = accumulated.where(F.col("batch_id") > covered).drop("batch_id").unionByName(
            kept.where(F.col("through") == covered).drop("through"))
    if covered != newest:
        best = c.dedup_keep_best(rows.drop("batch_id"), contract)
        best.withColumn("through", F.lit(newest)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("through").parquet(output)
    return spark.read.parquet(output).where(F.col("through") == newest).drop("through")
