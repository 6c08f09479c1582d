"""Packaged jobs over event files and delivery files.

Jobs with a ``reports`` argument write what they rejected or skipped to that
folder (see :func:`switchyard.plans.reported.with_reports`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import extract as x
from switchyard.plans.catalog import load
from switchyard.plans.reported import staged, with_reports
from switchyard.sources.concatenated import records_and_rejections, split_delivery_files
from switchyard.sources.documents import scan_json_documents


def _feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feed_files")


def event_session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversation and communication of every readable event file."""
    docs = scan_json_documents(_feeds(spark, data_dir), x.EVENTS_BASE, keep_doc=True).where(F.col("error").isNull())
    return x.event_session_pairs(docs)


def transcript_event_ids(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Complete events per tenant and event id; reports ``skipped_events`` (unreadable or incomplete)."""
    pairs, problems = x.transcript_event_ids(_feeds(spark, data_dir))
    return with_reports(pairs, reports, skipped_events=problems)


def resolve_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every stored event key (tenant, event id) to its pair and status."""
    events = x.event_files(_feeds(spark, data_dir)).where(F.col("organization_id").isNotNull())
    requested = events.select("organization_id", "event_id")
    return x.resolve_event_ids(_feeds(spark, data_dir), requested)


def _deliveries(spark: SparkSession, data_dir: str, require_objects: bool, directory: str = x.DELIVERY_BASE) -> tuple[DataFrame, DataFrame]:
    """Records of the accepted delivery files and the rejected files, each file parsed once."""
    return records_and_rejections(staged(split_delivery_files(_feeds(spark, data_dir), directory, require_objects), "deliveries"))


def scan_concatenated_json(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Every record of every accepted delivery file; reports ``rejected_files``."""
    records, rejected = _deliveries(spark, data_dir, require_objects=False)
    return with_reports(records, reports, rejected_files=rejected)


def delivery_record_pairs(spark: SparkSession, data_dir: str, reports: str | None = None, directory: str = x.DELIVERY_BASE) -> DataFrame:
    """Distinct tenant pairs of delivery records; reports ``rejected_files`` and ``unknown_tenants``."""
    records, rejected = _deliveries(spark, data_dir, require_objects=True, directory=directory)
    pairs, unknown = x.delivery_record_pairs(records, load(spark, data_dir, "tenants"))
    return with_reports(pairs, reports, rejected_files=rejected, unknown_tenants=unknown)


def delivery_file_ids(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Distinct tenant pairs over all accepted delivery files, with the reports of :func:`delivery_record_pairs`."""
    return delivery_record_pairs(spark, data_dir, reports)


def map_tenant_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delivery tenant id mapped to its tenant."""
    records = _deliveries(spark, data_dir, require_objects=False)[0]
    values = x.delivery_entries(records).select("external_id").where(F.col("external_id").isNotNull()).distinct()
    return x.map_tenant_alias(values, load(spark, data_dir, "tenants")).select("external_id", "organization_id", "known")
