"""Packaged id-extraction jobs over landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import extract as x
from switchyard.plans.catalog import ALL_DAYS, load
from switchyard.plans.reported import staged, with_reports
from switchyard.sources import documents as d
from switchyard.sources.requests import scan_lookup_requests as _scan_lookups

# Kinds of the packaged lookup jobs.
LOOKUP_IDS_KIND = "survey"
LOOKUP_CONVERSATIONS_KIND = "conversation"


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "landing_files")


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable detail documents of every landing day, with ``doc``."""
    return d.scan_landing_day(_landing(spark, data_dir), x.DETAILS_BASE, ALL_DAYS, keep_doc=True)


def scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON object of the transcription, landing and request stores, with its read outcome."""
    parts = [
        d.scan_json_documents(load(spark, data_dir, "transcript_files"), ""),
        d.scan_json_documents(_landing(spark, data_dir), "landing"),
        d.scan_json_documents(load(spark, data_dir, "request_files"), "requests"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def scan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read or skipped, with the reason, for every transcription and landed JSON file."""
    return d.scan_quarantine(load(spark, data_dir, "transcript_files"), "").unionByName(
        d.scan_quarantine(_landing(spark, data_dir), "landing")
    )


def scan_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable detail and unit-list files of every landing day."""
    files = _landing(spark, data_dir)
    return d.scan_landing_day(files, x.DETAILS_BASE, ALL_DAYS).unionByName(d.scan_landing_day(files, x.UNITS_BASE, ALL_DAYS))


def scan_landing_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed files named by key (here: every readable tenant file of the span)."""
    files = _landing(spark, data_dir)
    named = scan_landing_day(spark, data_dir).select(F.col("source_path").alias("path"))
    return d.scan_landing_file(files, named)


def unnest_envelope(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Every element of every detail document's endpoint list; reports ``skipped_files`` without one."""
    elements, skipped = x.unnest_envelope(_details(spark, data_dir))
    return with_reports(elements, reports, skipped_files=skipped)


def _kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    items = x.landing_day_ids(_landing(spark, data_dir), ALL_DAYS, (kind,))
    ids = x.kind_ids(items, kind)
    return ids if kind == "transcript_session" else ids.select("organization_id", "id")


def conversation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct conversation ids per tenant."""
    return _kind(spark, data_dir, "conversation")


def finished_survey_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct finished survey ids per tenant."""
    return _kind(spark, data_dir, "survey")


def recorded_voice_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded voice (conversation, session) pairs per tenant."""
    return _kind(spark, data_dir, "transcript_session")


def recorded_conversation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations with a recorded session, per tenant."""
    return _kind(spark, data_dir, "recording")


def landing_day_ids(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Ids of every conversation-fed kind, one pass over the landed details; reports ``files`` read and skipped per tenant."""
    found = staged(x.items_and_files(_landing(spark, data_dir), ALL_DAYS).distinct(), "landing-items")
    is_file = F.col("id_kind") == x.FILE_MARKER
    outcomes = found.where(is_file).groupBy("organization_id", F.col("id2").alias("status")).agg(F.count("*").alias("files"))
    return with_reports(found.where(~is_file), reports, files=outcomes)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files listed, read and skipped and ids per tenant and kind."""
    return x.source_audit(_landing(spark, data_dir), ALL_DAYS)


def union_ids_across_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's ids over all kinds, repeats kept."""
    return x.union_ids_across_kinds(landing_day_ids(spark, data_dir))


def _units(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    items = x.landing_unit_ids(_landing(spark, data_dir), ALL_DAYS, (kind,))
    ids = x.kind_ids(items, kind)
    return ids if kind == "management_unit_schedule" else ids.select("organization_id", "id")


def management_unit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct management unit ids per tenant."""
    return _units(spark, data_dir, "management_unit")


def unit_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(unit, business unit) pairs per tenant."""
    return _units(spark, data_dir, "management_unit_schedule")


def business_unit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct business units per tenant."""
    return _units(spark, data_dir, "business_unit")


def unit_list_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All unit kinds from every landed unit list."""
    return x.unit_list_ids(_landing(spark, data_dir)).select(*x.ITEM_COLUMNS)


def scan_lookup_requests(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Requested ids of every accepted lookup file; reports ``rejected_files``."""
    requests, rejected = _scan_lookups(load(spark, data_dir, "request_files"))
    return with_reports(requests, reports, rejected_files=rejected)


def lookup_requested_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the requested conversations, per tenant and day."""
    requests = scan_lookup_requests(spark, data_dir)
    return x.lookup_requested_conversations(_landing(spark, data_dir), requests, LOOKUP_CONVERSATIONS_KIND)


def lookup_requested_ids(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Distinct ids of one kind over all accepted lookup requests; reports ``rejected_files``."""
    requests = scan_lookup_requests(spark, data_dir, reports)
    found = x.lookup_requested_conversations(_landing(spark, data_dir), requests, LOOKUP_IDS_KIND)
    return found.select("organization_id", "id", "id2").distinct()


def landing_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read outcome of every landed file per tenant, folder and day."""
    return x.landing_quarantine_report(_landing(spark, data_dir), ALL_DAYS)
