"""Packaged jobs on all ingested interactions: their quality, and their protected copy."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from switchyard.operators import contracts as c
from switchyard.operators import protection as p
from switchyard.operators.quality import QualityRule, quality_violations
from switchyard.plans.catalog import NOW, RUN_ID, load
from switchyard.plans.ingest import ingest_contract, prepare
from switchyard.session import work_path
from switchyard.sinks.parquet import write_partitioned_parquet, written_together

OPTIONAL_COLUMNS = ("consumidor_tipo_persona", "interaccion_resultado")
TYPED_RULES = [QualityRule("numeric", "consumidor_id"), QualityRule("uuid", "conversacion_id"), QualityRule("unique", "interaccion_id")]
PERSONAL_COLUMNS = ["consumidor_id", "consumidor_nombre", "consumidor_apellido", "mensajes"]
# What a protected value is bound to: client, operation, segment and process.
OWNER_COLUMNS = ["cliente_prefijo", "operacion_prefijo", "operacion_segmento", "operacion_proceso"]
SECRET_SETTING = "spark.switchyard.secret"


def _contracts(spark: SparkSession, data_dir: str) -> list[c.Contract]:
    return [k for _, k in c.load_contracts(load(spark, data_dir, "contract_specs")) if isinstance(k, c.Contract)]


def interaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of a contract that breaks a quality rule, with rule, column and value.

    All columns but the optional ones must be filled.  Records are judged as
    they are read, before repeated ones are dropped; contracts that fail to
    ingest are left out.
    """
    files = load(spark, data_dir, "transcript_files")
    reports = [spark.createDataFrame([], "contract_path string, source_path string, rule_type string, column_name string, value string")]
    for contract in _contracts(spark, data_dir):
        path = work_path(spark, "interactions")
        prepare(files, contract).where("error is null").write.parquet(path)
        rows = spark.read.parquet(path)
        if not rows.where("_error is not null").isEmpty():
            continue
        names = contract.business_names
        rules = [QualityRule("not_null", n) for n in names if n not in OPTIONAL_COLUMNS] + [r for r in TYPED_RULES if r.column in names]
        reports.append(quality_violations(rows, rules).withColumn("contract_path", F.lit(contract.path)))
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report


def write_protected(files: DataFrame, contract: c.Contract, keys: p.Keys, core_path: str, attributes_path: str) -> StructType:
    """Ingest one contract with its personal columns encrypted in both tables.

    Nothing readable is written on the way.  Returns the core table's schema.
    """
    kept = ingest_contract(files, contract, RUN_ID, NOW).kept
    tech = c.add_technical_columns(kept, contract, RUN_ID, NOW)
    owner = [c.TECH_PREFIX + name for name in OWNER_COLUMNS]
    core = c.core_output(tech, contract).withColumn("consumidor_token", p.token(F.col("consumidor_id"), keys))
    core = p.encrypt_columns(core, PERSONAL_COLUMNS, OWNER_COLUMNS, keys)
    attributes = c.eav_output(tech, contract, extra=tuple(owner)).drop(*OWNER_COLUMNS).withColumnsRenamed(dict(zip(owner, OWNER_COLUMNS)))
    name, value = F.col("atributo_nombre"), F.col("atributo_valor")
    personal = name.isin(PERSONAL_COLUMNS)
    attributes = attributes.withColumns({
        "atributo_cifrado": F.when(personal, p.encrypt(value, name, OWNER_COLUMNS, keys)),
        "atributo_valor": F.when(~personal, value)})
    with written_together(files.sparkSession, attributes_path, core_path) as (attributes_folder, core_folder):
        write_partitioned_parquet(attributes, attributes_folder, contract.partition_by, NOW)
        partitions = write_partitioned_parquet(core, core_folder, contract.partition_by, NOW)
    return StructType([f for f in core.schema.fields if f.name not in partitions] + [StructField(k, StringType()) for k in partitions])


def protected_interactions(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Store all ingested interactions with their personal data encrypted, and read them back with the secret.

    The secret is an argument or the session's ``spark.switchyard.secret``
    (Spark hides settings of such names in its logs).  Without one, a random
    secret is used for this run alone.
    """
    keys = p.derive_keys(spark, secret or spark.conf.get(SECRET_SETTING, None) or token_hex(32))
    files = load(spark, data_dir, "transcript_files")
    columns = ["contract_path", "interaccion_id", *PERSONAL_COLUMNS, "consumidor_token"]
    out = spark.createDataFrame([], ", ".join(f"{name} string" for name in columns))
    for contract in _contracts(spark, data_dir):
        root = work_path(spark, "protected")
        try:
            schema = write_protected(files, contract, keys, f"{root}/core", f"{root}/attributes")
        except c.ContractError:
            continue
        stored = spark.read.schema(schema).parquet(f"{root}/core")
        readable = p.decrypt_columns(stored, PERSONAL_COLUMNS, OWNER_COLUMNS, keys)
        out = out.unionByName(readable.withColumn("contract_path", F.lit(contract.path)).select(*columns))
    return out
