"""Failure reports beside manifests, and reruns from them, on rows made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from switchyard.operators import manifests as m
from switchyard.plans import failure_jobs as jobs
from switchyard.plans import landing_jobs
from switchyard.plans.catalog import load

ENDPOINTS = [("e", "t", "url", "GET", "/u", None, None, None, None)]
ENDPOINT_SCHEMA = ("name string, tag string, type string, method string, url string, path string, result_data string, "
                   "body_template string, params_template string")


def test_rerun_writes_known_tenants_and_reports_the_rest(spark, tmp_dir):
    items = spark.createDataFrame(
        [("org-1", "conversation", "a", "2026-08-01"), ("org-8", "conversation", "b", "2026-08-01"),
         ("org-9", "conversation", "c", "2026-08-01"), ("org-9", "conversation", "d", "2026-08-02")],
        "organization_id string, id_kind string, id string, day string").select(
            "organization_id", "id_kind", "id", F.lit(None).cast("string").alias("id2"), F.to_date("day").alias("day"))
    tenants = spark.createDataFrame([("org-1", "org_1", "r", "p/"), ("org-8", None, None, None)], jobs.SERVER_SCHEMA)
    failures = m.failed_items(items, tenants)
    assert sorted(r["id"] for r in failures.collect()) == ["b", "c", "d"]
    other = os.path.join(tmp_dir, "t", "2026-08-01", "org-1.json")
    os.makedirs(os.path.dirname(other))
    with open(other, "w") as file:
        file.write("earlier")
    servers = spark.createDataFrame([("org-9", "org_9", "r", "p/")], jobs.SERVER_SCHEMA)
    run = jobs.rerun(failures, [m.Flow("t", "conversation", "d")], spark.createDataFrame(ENDPOINTS, ENDPOINT_SCHEMA), servers, tmp_dir)
    assert run.written == ["t/2026-08-01/org-9.json", "t/2026-08-02/org-9.json"]
    assert [json.load(open(os.path.join(tmp_dir, w)))["ids"] for w in run.written] == [["c"], ["d"]]
    assert open(other).read() == "earlier"
    assert [r["id"] for r in spark.read.parquet(run.reports["still_failed"]).collect()] == ["b"]


def test_manifests_point_to_their_days_failures(spark):
    day = F.to_date(F.lit("2026-08-01"))
    failures = spark.createDataFrame([("org-8", "b"), ("org-9", "c"), ("org-9", "c")], "organization_id string, id string")
    manifests = spark.createDataFrame([("2026-08-01", 0, '"ids":["a"]'), ("2026-08-02", 0, None)],
                                      "date string, failed_count bigint, closing string")
    got = {r["date"]: r for r in m.refer_to_failures(manifests, failures.withColumn("day", day), "root").collect()}
    assert json.loads("{" + got["2026-08-01"]["closing"] + "}") == {
        "ids": ["a"], "failures_location": "root/day=2026-08-01", "failed_count": 2, "failed_id_count": 3}
    assert json.loads("{" + got["2026-08-02"]["closing"] + "}") == {
        "failures_location": None, "failed_count": 0, "failed_id_count": 0}


def test_stored_failures_are_those_of_the_landing_days(spark, sf001):
    rows = jobs.failed_tenant_references(spark, sf001).where("failures_location is not null").collect()
    stored = {r["failures_location"]: r for r in rows}
    served = [r["organization_id"] for r in load(spark, sf001, "tenants").where("server_key is not null").collect()]
    for location, row in stored.items():
        report = spark.read.parquet(location)
        assert report.count() == row["failed_id_count"] > 0
        assert report.where(F.col("organization_id").isin(served)).count() == 0
    ids = landing_jobs.conversation_ids(spark, sf001).where(~F.col("organization_id").isin(served))
    assert ids.count() == 0 or stored


def test_disabled_flow_fails_before_reading(spark, sf001):
    with pytest.raises(m.FlowError):
        jobs.failed_tenant_references(spark, sf001, ["no such flow"])
