"""Flows, servers, request stages, failures and manifest documents."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from switchyard.operators import manifests as m
from switchyard.plans import manifests as job
from switchyard.sinks.manifests import read_manifests, write_manifests
from tests.conftest import written_documents


# Made-up flows, endpoints, tenants and ids for the test.
@pytest.fixture
def config(spark):
    flows = spark.createDataFrame(
        [("conv", True, "transacciones", None), ("surv", True, "transacciones", "survey"),
         ("old", False, "transacciones", "survey"), ("units", True, "funcionarios", "management_unit")],
        "tag string, enabled boolean, domain string, id_kind string",
    )
    endpoints = spark.createDataFrame(
        [("e1", "conv", "url", "GET", "/v2/{conversationId}/link", "p", "state", None, '{"format":"{format}"}'),
         ("e2", "conv", "context", "GET", "/v2/{conversationId}", "p", "state", '{"a":"{x}"}', None),
         ("e3", "surv", "context", "GET", "/v2/s/{surveyId}", "p", "state", None, None),
         ("e4", None, "context", "GET", "/v2/none", "p", "state", None, None)],
        "name string, tag string, type string, method string, url string, path string, result_data string, "
        "body_template string, params_template string",
    )
    tenants = spark.createDataFrame(
        [("org-1", "x1", "org_1", "sae1", "org_id=1/"), ("org-9", "x9", None, None, None)],
        "organization_id string, external_id string, server_key string, region_id string, relative_path string",
    )
    return flows, endpoints, tenants


def items(spark):
    return spark.createDataFrame(
        [("org-1", "conversation", "c2", None), ("org-1", "conversation", "c1", None), ("org-9", "conversation", "c9", None),
         ("org-9", "survey", "s9", None), ("org-1", "survey", "s1", None), ("org-1", "transcript_session", "c1", "m1")],
        "organization_id string, id_kind string, id string, id2 string",
    )


def test_select_flows(config):
    flows, _, _ = config
    assert [f.tag for f in m.select_flows(flows, "all")] == ["surv"]
    assert [(f.tag, f.id_kind) for f in m.select_flows(flows, ["conv"])] == [("conv", "conversation")]
    with pytest.raises(m.FlowError, match="disabled"):
        m.select_flows(flows, ["old"])
    with pytest.raises(m.FlowError, match="not declared"):
        m.select_flows(flows, ["nope"])
    with pytest.raises(m.FlowError, match="cannot feed"):
        m.select_flows(flows, ["units"], feeds=("conversation", "survey"))


def test_manifest_run(spark, config, tmp_dir):
    flows, endpoints, tenants = config
    picked = m.select_flows(flows, ["conv", "surv"])
    run = job.build_manifests(items(spark), picked, endpoints, tenants, "2026-08-16")
    split = {(r["tag"], r["organization_id"]): r for r in run.split.collect()}
    assert split[("conv", "org-9")]["error"] == "no server for org-9" and split[("conv", "org-1")]["servable"]
    stages = {(r["tag"], r["stage"]): r for r in run.stages.collect()}
    assert stages[("conv", "request_url")]["base_url"] == "https://api.sae1.cloud.example"
    assert stages[("conv", "request_url")]["headers"]["Authorization"] == "Bearer {token}"
    assert stages[("conv", "request_url")]["base_path"] == "transacciones/contact/api"
    manifests = {r["location"]: r for r in run.manifests.collect()}
    assert sorted(manifests) == ["conv/org-1.json", "surv/org-1.json"]
    conv = manifests["conv/org-1.json"]
    assert conv["stages"] == ["request_context", "request_url"] and conv["failed_count"] == 1
    written = job.write_run(run, tmp_dir).written
    assert written == ["conv/org-1.json", "surv/org-1.json"]
    doc = written_documents(run)["conv/org-1.json"]
    assert doc["tag"] == "conv" and doc["ids"] == ["c1", "c2"] and doc["date"] == "2026-08-16"
    assert doc["request_context"]["payload"] == {"a": "{x}"} and "params" not in doc["request_context"]
    assert doc["request_url"]["params"] == {"format": "{format}"}
    assert doc["failed_organizations"] == [{"organization_id": "org-9", "ids": ["c9", "s9"], "error": "no server for org-9"}]
    assert "method" in doc["request_url"]
    failed = run.failed.collect()
    assert [(r["tag"], r["organization_id"], r["id_count"]) for r in sorted(failed)] == [("conv", "org-9", 2), ("surv", "org-9", 2)]
    index = {r["location"]: r for r in run.index.collect()}
    assert [tuple(f) for f in index["conv/org-1.json"]["failed"]] == [("org-9", 2, "no server for org-9")]


def test_write_replaces_only_written_locations(spark, tmp_dir):
    first = spark.createDataFrame([("t/a.json", '{"v":1}'), ("t/b.json", '{"v":1}')], "location string, text string")
    write_manifests(first, tmp_dir)
    second = spark.createDataFrame([("t/a.json", '{"v":2,"n":null}')], "location string, text string")
    write_manifests(second, tmp_dir)
    write_manifests(spark.createDataFrame([], "location string, text string"), tmp_dir)
    assert json.load(open(os.path.join(tmp_dir, "t", "a.json"))) == {"v": 2, "n": None}
    assert json.load(open(os.path.join(tmp_dir, "t", "b.json"))) == {"v": 1}
    back = {r["location"]: r["document"] for r in read_manifests(spark, tmp_dir, ["t/a.json", "t/b.json"]).collect()}
    assert json.loads(back["t/b.json"]) == {"v": 1}
    assert sorted(os.listdir(tmp_dir)) == ["t"]


def test_grouped_manifests_and_collisions(spark, config, tmp_dir):
    flows, endpoints, tenants = config
    grouped = spark.createDataFrame(
        [("org-1", "conversation", "c1", None, "A/B", "bk", "p1"), ("org-1", "conversation", "c2", None, "A-B", "bk", "p2"),
         ("org-1", "conversation", "c3", None, "C", "bk", "p3")],
        "organization_id string, id_kind string, id string, id2 string, caso_uso_nombre string, bucket_nombre string, "
        "prefix_nombre string",
    )
    run = job.build_manifests(grouped, m.select_flows(flows, ["conv"]), endpoints, tenants, "2026-08-16")
    rows = {r["caso_uso_nombre"]: r for r in run.manifests.collect()}
    assert rows["A-B"]["location"] == "conv/A-B/org-1.json" and rows["C"]["location"] == "conv/C/org-1.json"
    assert rows["A/B"]["location"].startswith("conv/A-B~") and rows["A/B"]["location"].endswith("/org-1.json")
    doc = written_documents(job.write_run(run, tmp_dir))[rows["A/B"]["location"]]
    assert (doc["caso_uso_nombre"], doc["prefix_nombre"], doc["ids"]) == ("A/B", "p1", ["c1"])
    # Locations follow the catalog, not which use cases are there.
    alone = grouped.where("caso_uso_nombre = 'A/B'")
    again = job.build_manifests(alone, m.select_flows(flows, ["conv"]), endpoints, tenants, "2026-08-17", use_cases=grouped)
    assert again.manifests.first()["location"] == rows["A/B"]["location"]


def test_ids_stay_in_order_when_sorts_spill(spark, config, tmp_dir):
    """Many ids for one tenant, sorted in pieces on disk; pairs and repeats too."""
    flows, endpoints, tenants = config
    ids = spark.range(30_000).select(
        F.lit("org-1").alias("organization_id"), F.lit("conversation").alias("id_kind"),
        F.sha2(F.col("id").cast("string"), 256).alias("id"), F.lit(None).cast("string").alias("id2"))
    failing = ids.where("id < '1'").withColumn("organization_id", F.lit("org-9"))
    pairs = spark.createDataFrame([("org-1", "survey", "b[", None), ("org-1", "survey", '"{', None), ("org-1", "survey", "b[", None)], ids.schema)
    everything = ids.unionByName(failing).unionByName(pairs)
    limits = {"spark.sql.windowExec.buffer.in.memory.threshold": "100", "spark.sql.windowExec.buffer.spill.threshold": "500"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        run = job.build_manifests(everything, m.select_flows(flows, ["conv", "surv"]), endpoints, tenants, "2026-08-16", repeats=True)
        docs = written_documents(job.write_run(run, tmp_dir))
    finally:
        for name in limits:
            spark.conf.unset(name)
    expected = sorted(r["id"] for r in ids.collect())
    assert docs["conv/org-1.json"]["ids"] == expected
    assert docs["surv/org-1.json"]["ids"] == ['"{', "b[", "b["]
    assert docs["conv/org-1.json"]["failed_organizations"][0]["ids"] == [i for i in expected if i < "1"]


def test_backfill_by_day_matches_single_day(spark, sf001):
    from switchyard.plans import manifest_jobs
    from switchyard.plans.catalog import LANDING_DAY

    day = LANDING_DAY.isoformat()
    single = {(r["tag"], r["organization_id"]): (r["id_count"], tuple(r["stages"]))
              for r in manifest_jobs.landing_day_manifests(spark, sf001).collect()}
    backfill = manifest_jobs.landing_manifests_by_day(spark, sf001).collect()
    on_day = {(r["tag"], r["organization_id"]): (r["id_count"], tuple(r["stages"])) for r in backfill if r["date"] == day}
    assert on_day == single and single
    assert all(r["location"] == f"{r['tag']}/{r['date']}/{r['organization_id']}.json" for r in backfill)
    assert len({r["date"] for r in backfill}) > 10


def test_read_back_names_with_spaces(spark, tmp_dir):
    docs = spark.createDataFrame([("t/Fraude - Seguridad/org-3.json", '{"v":1}'), ("t/a+b/org-1.json", '{"v":2}')],
                                 "location string, text string")
    written = write_manifests(docs, tmp_dir)
    back = {r["location"]: r["document"] for r in read_manifests(spark, tmp_dir, written).collect()}
    assert back == {"t/Fraude - Seguridad/org-3.json": '{"v":1}', "t/a+b/org-1.json": '{"v":2}'}
