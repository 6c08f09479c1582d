"""Packaged jobs around failure reports: ids of tenants that have no server yet.

A run's failure report is a table with one row per id, in a folder per
landing day.  Manifests point to it, and a later run reads it to make up for
the manifests that could not be written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import extract as x
from switchyard.operators import manifests as m
from switchyard.plans import manifests as job
from switchyard.plans.catalog import ALL_DAYS, RECORDINGS_FLOW, load
from switchyard.session import work_path
from switchyard.sinks.manifests import write_manifests

FAILURE_SCHEMA = "organization_id string, id_kind string, id string, id2 string, error string, day date"
# The tenant whose server became known after the packaged runs.
NEW_SERVERS = [("org-9", "org_9", "sae1", "org_id=9/")]
SERVER_SCHEMA = "organization_id string, server_key string, region_id string, relative_path string"


def _failing_run(spark: SparkSession, data_dir: str, flows: list[m.Flow], days=ALL_DAYS) -> tuple[DataFrame, DataFrame, str]:
    """Ids of the flows' kinds by landing day, and the written report of those that failed."""
    kinds = tuple(sorted({f.id_kind for f in flows}))
    staged = work_path(spark, "manifest-items")
    x.landing_day_ids(load(spark, data_dir, "landing_files"), days, kinds, by_day=True).write.parquet(staged)
    items = spark.read.parquet(staged)
    folder = work_path(spark, "failures")
    m.failed_items(items, load(spark, data_dir, "tenants")).write.partitionBy("day").parquet(folder)
    return items, spark.read.schema(FAILURE_SCHEMA).parquet(folder), folder


def failed_tenant_references(spark: SparkSession, data_dir: str, selection="all", days=ALL_DAYS) -> DataFrame:
    """Manifests per flow, landing day and tenant that point to their day's failure report.

    However many ids fail, they are stored once and not in every manifest.
    """
    flows = m.select_flows(load(spark, data_dir, "flows"), selection, feeds=None if selection == "all" else x.CONVERSATION_KINDS)
    flows = [f for f in flows if f.id_kind in x.CONVERSATION_KINDS]
    items, failures, folder = _failing_run(spark, data_dir, flows, days)
    selected = m.flows_frame(spark, flows)
    fanned = m.fan_out_flows(items, selected)
    split = m.split_servable_tenants(fanned, load(spark, data_dir, "tenants"))
    stages = m.expand_request_stages(split, load(spark, data_dir, "endpoints"), selected)
    manifests = m.with_locations(m.assemble_manifests(fanned, stages, split, None, None), dated=True)
    path = work_path(spark, "manifest-runs")
    m.refer_to_failures(manifests, failures, folder).write.parquet(path)
    written = spark.read.parquet(path)
    write_manifests(m.manifest_fragments(written, fanned), work_path(spark, "manifests"), m.FRAGMENT_ORDER)
    return written.select("location", "tag", "organization_id", "date", "id_count", "failures_location", "failed_count",
                          "failed_id_count")


def rerun(failures: DataFrame, flows: list[m.Flow], endpoints: DataFrame, servers: DataFrame, output_root: str) -> job.ManifestRun:
    """Write the manifests of reported tenants whose server is in ``servers``.

    Reads the failure report alone.  Tenants still without a server are
    reported again, beside the manifests; other manifests stay as they are.
    """
    known = m.dimension(servers.where(F.col("server_key").isNotNull()).select("organization_id"))
    items = failures.join(known, "organization_id", "left_semi").drop("error")
    run = job.build_manifests(items, flows, endpoints, servers, None)
    run.checks["still_failed"] = failures.join(known, "organization_id", "left_anti")
    return job.write_run(run, output_root)


def rerun_failed_tenants(spark: SparkSession, data_dir: str, tag: str = RECORDINGS_FLOW) -> DataFrame:
    """Make up for the manifests of tenants that had no server when their landing days ran."""
    flows = m.select_flows(load(spark, data_dir, "flows"), [tag], feeds=x.CONVERSATION_KINDS)
    _, failures, _ = _failing_run(spark, data_dir, flows)
    servers = spark.createDataFrame(NEW_SERVERS, SERVER_SCHEMA)
    run = rerun(failures, flows, load(spark, data_dir, "endpoints"), servers, work_path(spark, "manifests"))
    return run.manifests.select("location", "tag", "organization_id", "date", "id_count", "stages")
