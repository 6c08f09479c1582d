"""Packaged reports across all intake sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import extract as x
from switchyard.operators import groups as g
from switchyard.operators import reports
from switchyard.plans import contract_jobs, feed_jobs, ingest, routing_jobs
from switchyard.plans.catalog import ALL_DAYS, NOW, RUN_ID, load
from switchyard.session import work_path
from switchyard.sources.requests import split_csv_exports

INTERACTION_COLUMNS = ("interaccion_id", "conversacion_id", "cliente_prefijo", "interaccion_resultado")


def conversation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which intake sources have each conversation.

    Shows recordings whose details, events or transcripts never arrived.
    """
    landing = x.landing_day_ids(load(spark, data_dir, "landing_files"), ALL_DAYS, ("conversation",))
    events = feed_jobs.transcript_event_ids(spark, data_dir).select("conversation_id").unionByName(
        feed_jobs.delivery_file_ids(spark, data_dir).select("conversation_id"))
    ingested = contract_jobs.ingest_contracts(spark, data_dir)
    return reports.reconcile_conversations(load(spark, data_dir, "call_sessions"), landing, events, ingested)


def interaction_use_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all contracts, then give every interaction the use case of its conversation."""
    _, _, results = ingest.ingest_contracts(
        load(spark, data_dir, "contract_specs"), load(spark, data_dir, "transcript_files"), RUN_ID, NOW,
        work_path(spark, "ingest"), own_folders=True)
    interactions = spark.createDataFrame([], ", ".join(f"{c} string" for c in ("contract_path", *INTERACTION_COLUMNS)))
    for result in results:
        if result.core is not None:
            columns = [F.col(c).cast("string") if c in result.core.columns else F.lit(None).cast("string").alias(c)
                       for c in INTERACTION_COLUMNS]
            interactions = interactions.unionByName(
                result.core.select(F.lit(result.contract_path).alias("contract_path"), *columns))
    return reports.with_use_case(interactions, routing_jobs.first_eligible_queue(spark, data_dir))


def intake_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every request and feed file: read or rejected, skipped, displaced, unknown."""
    requests = load(spark, data_dir, "request_files")
    name = F.lower(F.substring_index("path", "/", -1))
    exports = requests.where(name.like(g.PAIRS_LIKE) | name.like(g.RECORDINGS_LIKE) | name.like(g.USECASES_LIKE))
    # Written once: the rows are needed for the counts and for each conversation's first use case.
    path = work_path(spark, "csv-rows")
    split_csv_exports(exports, reports.CSV_DIRECTORY).write.parquet(path)
    return reports.intake_outcomes(requests, load(spark, data_dir, "feed_files"), load(spark, data_dir, "tenants"),
                                   spark.read.parquet(path))
