"""Packaged manifest jobs: landing day, id lists, recordings by date and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.timefmt import date_text
from switchyard.operators import extract as x
from switchyard.operators import groups as g
from switchyard.operators import manifests as m
from switchyard.operators import routing as r
from switchyard.plans import manifests as job
from switchyard.plans.catalog import (
    ALL_DAYS,
    DELIVERY_DAY,
    DELIVERY_FLOW,
    ID_LIST_FLOW,
    LANDING_DAY,
    NOW,
    RECORDINGS_FLOW,
    load,
)
from switchyard.plans.feed_jobs import delivery_record_pairs
from switchyard.plans.request_jobs import ids_by_tenant
from switchyard.session import work_path
from switchyard.sinks.manifests import read_manifests

DAY = LANDING_DAY.isoformat()


def _config(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "flows"), load(spark, data_dir, "endpoints"), load(spark, data_dir, "tenants")


def _landing_run(spark: SparkSession, data_dir: str, selection="all") -> job.ManifestRun:
    flows, endpoints, tenants = _config(spark, data_dir)
    picked = m.select_flows(flows, selection, feeds=x.CONVERSATION_KINDS)
    items = x.landing_day_ids(load(spark, data_dir, "landing_files"), LANDING_DAY)
    return job.build_manifests(items, picked, endpoints, tenants, DAY)


def fan_out_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing day's items given to every flow of their kind (selection "all")."""
    flows, _, _ = _config(spark, data_dir)
    picked = m.select_flows(flows, "all")
    items = x.landing_day_ids(load(spark, data_dir, "landing_files"), LANDING_DAY)
    return m.fan_out_flows(items, m.flows_frame(spark, picked))


def split_servable_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servable or failed, per flow and tenant of the landing day."""
    return _landing_run(spark, data_dir).split


def expand_request_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request stages per flow and servable tenant."""
    return _landing_run(spark, data_dir).stages


def failed_tenant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed tenants with their ids."""
    run = _landing_run(spark, data_dir)
    return m.failed_tenant_report(run.split, run.items).select("tag", "organization_id", "error", "id_count", "ids")


def assemble_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One manifest row per flow and servable tenant of the landing day."""
    run = _landing_run(spark, data_dir)
    return m.with_id_lists(run.manifests, run.fanned).select(
        "tag", "caso_uso_nombre", "organization_id", "date", "id_count", "ids", "stages", "failed_count",
        "bucket_nombre", "prefix_nombre",
    )


def manifest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index rows of the landing day's manifests."""
    return _landing_run(spark, data_dir).index


def manifest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage keys of the landing day's manifests, and of every use case the
    queue catalog names under every enabled recording flow."""
    flows = load(spark, data_dir, "flows").where("enabled and id_kind = 'recording'").select("tag")
    use_cases = g.catalog_use_cases(load(spark, data_dir, "queues"))
    grouped = m.with_locations(use_cases.crossJoin(F.broadcast(flows)), use_cases)  # both are small configuration
    cols = ["tag", "caso_uso_nombre", "organization_id", "location"]
    return _landing_run(spark, data_dir).manifests.select(*cols).unionByName(grouped.select(*cols))


def _written(spark: SparkSession, run: job.ManifestRun) -> DataFrame:
    root = work_path(spark, "manifests")
    job.write_run(run, root)
    back = read_manifests(spark, root, run.written or [])
    doc = F.col("document")
    return back.select(
        "location",
        F.get_json_object(doc, "$.tag").alias("tag"),
        F.get_json_object(doc, "$.organization_id").alias("organization_id"),
        F.json_array_length(F.get_json_object(doc, "$.ids")).cast("bigint").alias("id_count"),
    )


def write_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing day's manifests and read them back."""
    return _written(spark, _landing_run(spark, data_dir))


def _summary(spark: SparkSession, run: job.ManifestRun) -> DataFrame:
    job.write_run(run, work_path(spark, "manifests"))
    return job.manifest_summary(run)


def landing_day_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifests of every selectable flow for the landing day, written and summarised."""
    return _summary(spark, _landing_run(spark, data_dir))


def id_list_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifests of the packaged flow from every id-list file."""
    flows, endpoints, tenants = _config(spark, data_dir)
    picked = m.select_flows(flows, [ID_LIST_FLOW])
    kind = picked[0].id_kind
    items = ids_by_tenant(spark, data_dir).withColumn("id_kind", F.lit(kind))
    return _summary(spark, job.build_manifests(items, picked, endpoints, tenants, date_text(NOW)))


def delivery_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcript-event manifests from the packaged day's delivery files.

    Rejected files and unknown tenants are reported under ``_reports`` beside the manifests.
    """
    flows, endpoints, tenants = _config(spark, data_dir)
    picked = m.select_flows(flows, [DELIVERY_FLOW], feeds=("transcript_event",))
    directory = f"{x.DELIVERY_BASE}/{DELIVERY_DAY:year=%Y/month=%m/day=%d}"
    root = work_path(spark, "manifests")
    pairs = delivery_record_pairs(spark, data_dir, f"{root}/_reports", directory)
    items = pairs.select("organization_id", F.lit("transcript_event").alias("id_kind"), F.col("conversation_id").alias("id"),
                         F.col("communication_id").alias("id2"))
    run = job.build_manifests(items, picked, endpoints, tenants, DELIVERY_DAY.isoformat())
    return job.manifest_summary(job.write_run(run, root))


def _recordings_run(spark: SparkSession, data_dir: str) -> job.ManifestRun:
    flows, endpoints, tenants = _config(spark, data_dir)
    picked = m.select_flows(flows, [RECORDINGS_FLOW], feeds=("recording",))
    routed = r.route_recorded_conversations(
        load(spark, data_dir, "call_sessions"), load(spark, data_dir, "call_segments"), load(spark, data_dir, "queues"),
        LANDING_DAY, LANDING_DAY,
    )
    grouped = g.routed_use_case_rows(routed)
    items = grouped.select(
        "organization_id", F.lit("recording").alias("id_kind"), F.col("conversacion_id").alias("id"),
        F.lit(None).cast("string").alias("id2"), *m.GROUP_COLUMNS,
    )
    catalog = g.catalog_use_cases(load(spark, data_dir, "queues"))
    run = job.build_manifests(items, picked, endpoints, tenants, DAY, use_cases=catalog)
    run.checks["destinations"] = g.check_group_destinations(grouped)
    return run


def recordings_by_date_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings manifests per use case and tenant for the landing day's routed conversations."""
    run = _recordings_run(spark, data_dir)
    job.write_run(run, work_path(spark, "manifests"))
    return run.manifests.select(
        "location", "tag", "organization_id", "caso_uso_nombre", "date", "id_count", "bucket_nombre",
        "prefix_nombre", "failed_count",
    )


def landing_manifests_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: manifests of every selectable flow for every landing
    day, one per flow, day and tenant (``<tag>/<date>/<tenant>.json``)."""
    flows, endpoints, tenants = _config(spark, data_dir)
    picked = m.select_flows(flows, "all", feeds=x.CONVERSATION_KINDS)
    items = x.landing_day_ids(load(spark, data_dir, "landing_files"), ALL_DAYS, by_day=True)
    return _summary(spark, job.build_manifests(items, picked, endpoints, tenants, None))
