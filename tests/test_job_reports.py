"""Reports that jobs write beside their result, read back."""

from __future__ import annotations

from pyspark.sql import functions as F

from switchyard.plans import feed_jobs, landing_jobs, report_jobs, request_jobs, routing_jobs
from switchyard.plans.catalog import load


def test_reports_account_for_every_file(spark, sf001, tmp_dir):
    """Rejected, skipped and unknown counts equal those of the intake report."""
    intake = report_jobs.intake_run_report(spark, sf001)
    rejected = intake.where("status = 'rejected'")
    total = {c: intake.agg(F.sum(c)).first()[0] for c in intake.columns if dict(intake.dtypes)[c] == "bigint"}
    assert total

    def report(job, name):
        folder = f"{tmp_dir}/{job.__name__}"
        assert not job(spark, sf001, folder).isEmpty()
        return spark.read.parquet(f"{folder}/{name}")

    def rejected_below(directory):
        return {r["source_path"] for r in rejected.where(F.col("source_path").startswith(directory)).collect()}

    assert {r["source_path"] for r in report(request_jobs.scan_id_lists, "rejected_files").collect()} == rejected_below("requests/id_lists")
    assert {r["source_path"] for r in report(landing_jobs.lookup_requested_ids, "rejected_files").collect()} == rejected_below("requests/lookups")
    pairs = report(feed_jobs.delivery_record_pairs, "rejected_files")
    assert {r["source_path"] for r in pairs.collect()} == rejected_below("feeds/firehose")
    unknown = spark.read.parquet(f"{tmp_dir}/delivery_record_pairs/unknown_tenants")
    known = {r["external_id"] for r in load(spark, sf001, "tenants").collect()}
    assert unknown.count() > 0 and not {r["external_id"] for r in unknown.collect()} & known
    skipped = report(request_jobs.csv_export_ids, "skipped_rows")
    assert skipped.agg(F.sum("skipped")).first()[0] == request_jobs.clean_id_rows(spark, sf001).where("not valid").count()


def test_skipped_documents_and_routed_groups(spark, sf001, tmp_dir):
    listed = landing_jobs.landing_quarantine_report(spark, sf001).where("base = 'conversations_details'")
    landing_jobs.landing_day_ids(spark, sf001, f"{tmp_dir}/ids")
    files = {(r["organization_id"], r["status"]): r["files"] for r in spark.read.parquet(f"{tmp_dir}/ids/files").collect()}
    totals = listed.groupBy("organization_id").agg(F.sum("files_read"), F.sum("files_listed") - F.sum("files_read")).collect()
    assert files == {(r[0], status): n for r in totals for status, n in (("read", r[1]), ("skipped", r[2])) if n}
    landing_jobs.unnest_envelope(spark, sf001, f"{tmp_dir}/envelope")
    assert spark.read.parquet(f"{tmp_dir}/envelope/skipped_files").count() == listed.agg(F.sum("no_endpoint")).first()[0] > 0
    feed_jobs.transcript_event_ids(spark, sf001, f"{tmp_dir}/events")
    assert spark.read.parquet(f"{tmp_dir}/events/skipped_events").count() > 0

    routed = routing_jobs.route_recorded_conversations(spark, sf001, f"{tmp_dir}/routing")
    ids = spark.read.parquet(f"{tmp_dir}/routing/use_cases")
    assert ids.select("conversacion_id").distinct().count() == routed.select("conversacion_id").distinct().count()
    assert spark.read.parquet(f"{tmp_dir}/routing/destinations").count() >= 1
    request_jobs.route_by_use_case_csv(spark, sf001, f"{tmp_dir}/use_cases")
    assert spark.read.parquet(f"{tmp_dir}/use_cases/displaced_rows").agg(F.sum("displaced_rows")).first()[0] > 0
