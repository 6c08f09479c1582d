"""Manifests from exports, lookups, unit lists, contracts and routing backfills."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from switchyard.operators import manifests as m
from switchyard.plans import manifests as job
from switchyard.plans.catalog import load
from tests.conftest import written_documents


def served(spark, data_dir) -> set[str]:
    return {r["organization_id"] for r in load(spark, data_dir, "tenants").where("server_key is not null").collect()}


def ids_written(run, *columns) -> set[tuple]:
    """The ids in a run's documents, pairs as two values, with fields of their manifests."""
    documents = written_documents(run)
    return {(*[r[c] for c in columns], *(i.values() if isinstance(i, dict) else (i, None)))
            for r in run.manifests.collect() for i in documents[r["location"]]["ids"]}


def test_failures_belong_to_their_day(spark, tmp_dir):
    items = spark.createDataFrame(
        [("org-1", "conversation", "c1", None, "2026-08-01"), ("org-1", "conversation", "c2", None, "2026-08-02"),
         ("org-9", "conversation", "c9", None, "2026-08-02")],
        "organization_id string, id_kind string, id string, id2 string, day string").withColumn("day", F.to_date("day"))
    tenants = spark.createDataFrame([("org-1", "org_1", "r1", "org_id=1/"), ("org-9", None, None, None)],
                                    "organization_id string, server_key string, region_id string, relative_path string")
    endpoints = spark.createDataFrame([("e", "t", "url", "GET", "/u", None, None, None, None)],
                                      "name string, tag string, type string, method string, url string, path string, "
                                      "result_data string, body_template string, params_template string")
    run = job.build_manifests(items, [m.Flow("t", "conversation", "d")], endpoints, tenants, None)
    rows = {r["date"]: r for r in run.manifests.collect()}
    assert {d: r["failed_count"] for d, r in rows.items()} == {"2026-08-01": 0, "2026-08-02": 1}
    documents = written_documents(job.write_run(run, tmp_dir))
    assert documents["t/2026-08-01/org-1.json"]["failed_organizations"] == []
    assert documents["t/2026-08-02/org-1.json"]["failed_organizations"][0]["ids"] == ["c9"]
    assert all(r["stages"] == ["request_url"] for r in rows.values())
    assert {r["location"]: len(r["failed"] or []) for r in run.index.collect()} == {
        "t/2026-08-01/org-1.json": 0, "t/2026-08-02/org-1.json": 1}
