"""Packaged contract-ingest jobs over the contract and transcription tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from switchyard.operators import contracts as c
from switchyard.plans import ingest
from switchyard.plans.catalog import CONTRACT_PATH, NOW, RUN_ID, load
from switchyard.session import work_path
from switchyard.sources.documents import scan_json_documents

# Candidates of the packaged field-mapping job: a row field, a skipped
# marker, a contract field and a reference into the contract's core output.
FIELD_MAPPING_CANDIDATES = ["interaccion_resultado", "No apply", "channel_id", "output_core[output_name_file]"]


def _contract(spark: SparkSession, data_dir: str, path: str = CONTRACT_PATH) -> c.Contract:
    specs = load(spark, data_dir, "contract_specs").where(F.col("path") == F.lit(path))
    rows = specs.select("path", "content").collect()
    if not rows:
        raise c.ContractError(f"no contract at {path}")
    return c.parse_contract(rows[0]["path"], rows[0]["content"])


def _docs(spark: SparkSession, data_dir: str, contract: c.Contract) -> DataFrame:
    files = load(spark, data_dir, "transcript_files")
    return scan_json_documents(files, contract.source_dir, keep_doc=True).where(F.col("error").isNull())


def _ruled(spark: SparkSession, data_dir: str) -> tuple[c.Contract, DataFrame]:
    contract = _contract(spark, data_dir)
    typed = c.guard_casts(c.cast_columns(_docs(spark, data_dir, contract), contract), contract)
    return contract, c.apply_rules(typed, contract)


def _kept(spark: SparkSession, data_dir: str) -> tuple[c.Contract, DataFrame]:
    contract, ruled = _ruled(spark, data_dir)
    return contract, c.dedup_keep_best(ruled, contract)


def contract_map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packaged contract's columns as text, one row per read file."""
    contract = _contract(spark, data_dir)
    return c.map_columns(_docs(spark, data_dir, contract), contract)


def contract_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packaged contract's columns strictly typed; a bad value fails the query."""
    contract = _contract(spark, data_dir)
    return c.guard_casts(c.cast_columns(_docs(spark, data_dir, contract), contract), contract)


def contract_apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns after the contract's text rules."""
    return _ruled(spark, data_dir)[1]


def conform_output_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns cast leniently to their declared types."""
    contract = _contract(spark, data_dir)
    mapped = c.map_columns(_docs(spark, data_dir, contract), contract)
    types = {col.name: col.type for col in contract.columns}
    return c.conform_output_types(mapped, types)


def technical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage columns of every record of the packaged contract."""
    contract, ruled = _ruled(spark, data_dir)
    return c.technical_columns(ruled, contract, RUN_ID, NOW)


def dedup_keep_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best record per interaction id."""
    return _kept(spark, data_dir)[1]


def core_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide core table of the packaged contract."""
    contract, kept = _kept(spark, data_dir)
    return c.core_output(c.add_technical_columns(kept, contract, RUN_ID, NOW), contract)


def eav_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribute table of the packaged contract, with the interaction id."""
    contract, kept = _kept(spark, data_dir)
    eav = c.eav_output(c.add_technical_columns(kept, contract, RUN_ID, NOW), contract, extra=("interaccion_id",))
    return eav.select(
        "registro_id", "interaccion_id", "atributo_nombre", "atributo_tipo", "atributo_posicion", "atributo_valor",
        "ejecucion_id", "base_id", "cargue_id", "parquet_nombre", "cliente_prefijo", "operacion_prefijo",
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record key of every kept record."""
    contract, kept = _kept(spark, data_dir)
    tech = c.add_technical_columns(kept, contract, RUN_ID, NOW)
    return tech.select("interaccion_id", F.col(c.TECH_PREFIX + "registro_id").alias("registro_id"))


def field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """First non-null of a row field, a contract field and a reference."""
    contract, ruled = _ruled(spark, data_dir)
    return ruled.select("source_path", c.field_mapping(ruled, contract, FIELD_MAPPING_CANDIDATES).alias("value"))


def contract_conversation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversation ids of the packaged contract, before deduplication."""
    contract, ruled = _ruled(spark, data_dir)
    return c.conversation_ids(ruled, contract)


def _run_all(spark: SparkSession, data_dir: str):
    specs = load(spark, data_dir, "contract_specs")
    files = load(spark, data_dir, "transcript_files")
    return ingest.ingest_contracts(specs, files, RUN_ID, NOW, work_path(spark, "ingest"))


def ingest_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every contract; each tenant's conversation ids of succeeded contracts."""
    return _run_all(spark, data_dir)[0]


def union_tenant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct conversation ids per tenant over succeeded contracts."""
    return _run_all(spark, data_dir)[0]


def contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per contract file."""
    return _run_all(spark, data_dir)[1]


def ingest_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the packaged contract (writing both tables); its kept business rows."""
    contract = _contract(spark, data_dir)
    root = work_path(spark, "ingest")
    result = ingest.ingest_contract(
        load(spark, data_dir, "transcript_files"), contract, RUN_ID, NOW, f"{root}/core", f"{root}/attributes"
    )
    return result.kept.select(*contract.business_names)


def write_partitioned_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the packaged contract's core rows and read the folder back."""
    contract, kept = _kept(spark, data_dir)
    core = c.core_output(c.add_technical_columns(kept, contract, RUN_ID, NOW), contract)
    from switchyard.sinks.parquet import write_partitioned_parquet as write

    path = work_path(spark, "core")
    keys = write(core, path, contract.partition_by, NOW)
    schema = StructType(
        [f for f in core.schema.fields if f.name not in keys] + [StructField(k, StringType()) for k in keys]
    )
    back = spark.read.schema(schema).parquet(path)
    return back.select("interaccion_id", "conversacion_id", "cliente_prefijo", "operacion_prefijo", "year", "month", "day")


def attribute_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the packaged contract, then check its two tables against each other."""
    contract = _contract(spark, data_dir)
    root = work_path(spark, "ingest")
    ingest.ingest_contract(
        load(spark, data_dir, "transcript_files"), contract, RUN_ID, NOW, f"{root}/core", f"{root}/attributes"
    )
    core = spark.read.parquet(f"{root}/core")
    attributes = spark.read.parquet(f"{root}/attributes")
    return c.attribute_integrity(core, attributes, len(contract.columns))
