"""Contract ingest jobs: files to core table, attribute table and conversation ids."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from switchyard.operators.contracts import (
    Contract,
    ContractError,
    add_technical_columns,
    apply_rules,
    cast_columns,
    conversation_ids,
    core_output,
    dedup_keep_best,
    eav_output,
    load_contracts,
)
from switchyard.sinks.parquet import write_partitioned_parquet, written_together
from switchyard.sources.documents import scan_json_documents

AUDIT_SCHEMA = (
    "contract_path string, status string, error string, files_read bigint, files_skipped bigint, "
    "conversation_ids bigint, core_rows bigint, attribute_rows bigint"
)


@dataclass
class IngestResult:
    """Outcome of one contract: counts for the audit and the lazy outputs."""

    contract_path: str
    status: str
    error: str | None = None
    files_read: int | None = None
    files_skipped: int | None = None
    conversation_ids: int | None = None
    core_rows: int = 0
    attribute_rows: int = 0
    contract: Contract | None = None
    ids: DataFrame | None = field(default=None, repr=False)
    kept: DataFrame | None = field(default=None, repr=False)
    core: DataFrame | None = field(default=None, repr=False)  # the core table, as stored if it was written

    def audit_row(self) -> tuple:
        return (
            self.contract_path, self.status, self.error, self.files_read, self.files_skipped,
            self.conversation_ids, self.core_rows, self.attribute_rows,
        )


def prepare(files: DataFrame, contract: Contract) -> DataFrame:
    """Every listed source file with its read outcome (``error``) and, for
    readable files, typed and ruled columns with ``_error`` set where the
    record fails its contract."""
    docs = scan_json_documents(files, contract.source_dir, keep_doc=True)
    return apply_rules(cast_columns(docs, contract, extra=("error",)), contract)


def ingest_contract(
    files: DataFrame,
    contract: Contract,
    run_id: str,
    now: datetime,
    core_path: str | None = None,
    attributes_path: str | None = None,
    ids_path: str | None = None,
) -> IngestResult:
    """Ingest one contract; raises :class:`ContractError` on bad data.

    Steps: list and read the contract's files (unreadable ones are skipped
    and counted), map and strictly cast the columns, apply the text rules,
    take conversation ids before deduplication, keep the best row per
    record key, add lineage columns, and append the core and attribute
    tables as one step, partitioned by the contract's columns and the
    processing date.  ``attributes_path`` needs a ``core_path``.
    One aggregate counts the files and decides whether the contract fails
    before anything is written; the typed rows are persisted so the source
    is parsed once.
    """
    rows = prepare(files, contract).persist(StorageLevel.MEMORY_AND_DISK)
    cached = [rows]
    try:
        readable = F.col("error").isNull()
        stats = rows.agg(
            F.count_if(readable).alias("read"),
            F.count_if(~readable).alias("skipped"),
            F.min(F.when(readable & F.col("_error").isNotNull(),
                         F.concat(F.col("source_path"), F.lit(": "), F.col("_error")))).alias("why"),
        ).first()
        if stats["why"] is not None:
            raise ContractError(f"contract {contract.path} failed: {stats['why']}")
        clean = rows.where(readable).drop("error", "_error")
        ids = conversation_ids(clean, contract)
        if ids_path is not None:
            # Written once (a new folder per run), so later unions read the
            # small id table instead of parsing the sources again.
            counted = Observation(f"ids-{uuid.uuid4().hex}")
            ids.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(ids_path)
            id_count = int(counted.get.get("rows", 0))
            ids = files.sparkSession.read.parquet(ids_path)
        else:
            id_count = ids.count()
        kept = dedup_keep_best(clean, contract)
        tech = add_technical_columns(kept, contract, run_id, now)
        if attributes_path is not None:
            # Both tables come from the kept records: keep them once instead
            # of deduplicating (one shuffle) for each write, and release the
            # larger pre-dedup rows.
            tech = tech.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(tech)
        core = core_output(tech, contract)
        if core_path is None:
            core_rows = core.count()
        else:
            # Attributes become visible first, so a core row never lacks them.
            tables = [attributes_path, core_path] if attributes_path is not None else [core_path]
            with written_together(files.sparkSession, *tables) as folders:
                observed = Observation(f"core-{uuid.uuid4().hex}")
                counted = core.observe(observed, F.count(F.lit(1)).alias("rows"))
                keys = write_partitioned_parquet(counted, folders[-1], contract.partition_by, now)
                core_rows = int(observed.get.get("rows", 0))
                # The kept records are cached now; the pre-dedup rows are not needed.
                rows.unpersist()
                if attributes_path is not None:
                    write_partitioned_parquet(eav_output(tech, contract), folders[0], contract.partition_by, now,
                                              row_count=core_rows * len(contract.columns))
            fields = [f for f in core.schema.fields if f.name not in keys]
            stored = StructType(fields + [StructField(k, StringType()) for k in keys])
            core = files.sparkSession.read.schema(stored).parquet(core_path)
        return IngestResult(
            contract_path=contract.path,
            status="ok",
            files_read=int(stats["read"]),
            files_skipped=int(stats["skipped"]),
            conversation_ids=id_count,
            core_rows=core_rows,
            attribute_rows=core_rows * len(contract.columns),
            contract=contract,
            ids=ids,
            kept=kept,
            core=core,
        )
    finally:
        for frame in cached:
            frame.unpersist()


def ingest_contracts(
    specs: DataFrame,
    files: DataFrame,
    run_id: str,
    now: datetime,
    output_root: str | None = None,
    parallelism: int = 4,
    own_folders: bool = False,
) -> tuple[DataFrame, DataFrame, list[IngestResult]]:
    """Ingest every contract in path order, isolating failures.

    Returns ``(ids, audit, results)``: the distinct ``(organization_id,
    conversacion_id)`` of all succeeded contracts (contracts sharing a tenant
    are unioned without repeats), one audit row per contract, and the
    per-contract results.  Output tables go to
    ``<output_root>/<output prefix>`` when a root is given; with
    ``own_folders`` each contract has its own root below that one, so that
    tables that contracts share elsewhere stay apart.
    """
    spark = files.sparkSession

    def run(item: tuple[str, Contract | ContractError]) -> IngestResult:
        path, parsed = item
        if isinstance(parsed, ContractError):
            return IngestResult(contract_path=path, status="failed", error=str(parsed))
        core_path = atts_path = ids_path = None
        if output_root is not None:
            root = f"{output_root.rstrip('/')}/{path}" if own_folders else output_root
            core_path = _output_path(root, parsed.raw.get("output_core") or {}, "core")
            atts_path = _output_path(root, parsed.raw.get("output_atts") or {}, "atts")
            ids_path = f"{output_root.rstrip('/')}/conversation_ids/{uuid.uuid4().hex}"
        try:
            return ingest_contract(files, parsed, run_id, now, core_path, atts_path, ids_path)
        except ContractError as exc:
            return IngestResult(contract_path=path, status="failed", error=str(exc), contract=parsed)
        except Exception as exc:
            # Any other failure of one contract's jobs is recorded too; the
            # remaining contracts still run.
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            return IngestResult(contract_path=path, status="failed", error=f"{path}: {message}", contract=parsed)

    # Contracts are independent Spark jobs; submitting them from a few
    # threads lets small contracts share the cluster instead of queueing.
    contracts = load_contracts(specs)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(contracts)))) as pool:
        results = list(pool.map(run, contracts))
    ids = union_tenant_ids(spark, [r.ids for r in results if r.ids is not None])
    audit = spark.createDataFrame([r.audit_row() for r in results], AUDIT_SCHEMA)
    return ids, audit, results


def union_tenant_ids(spark: SparkSession, frames: list[DataFrame]) -> DataFrame:
    """Distinct union of ``(organization_id, conversacion_id)`` frames."""
    if not frames:
        return spark.createDataFrame([], "organization_id string, conversacion_id string")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.distinct()


def _output_path(root: str, spec: dict, fallback: str) -> str:
    parts = [spec.get("bucket_name"), spec.get("prefix_pattern")]
    rel = "/".join(p.strip("/") for p in parts if p) or fallback
    return f"{root.rstrip('/')}/{rel}"
