"""Streams equal their batch twins and restarts add no rows."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from switchyard.operators import extract as x
from switchyard.streaming import streams as s
from tests.conftest import listing


# Made-up delivery and event files for the test, one malformed on purpose.
def archive(folder: str, name: str, objects: dict[str, str]) -> None:
    table = pa.table({
        "path": list(objects),
        "modified_at": pa.array([0] * len(objects), pa.timestamp("us", tz="UTC")),
        "length": [len(v.encode()) for v in objects.values()],
        "content": [v.encode() for v in objects.values()],
    })
    pq.write_table(table, os.path.join(folder, name))


def delivery(org, *pairs):
    return json.dumps({"tag": "t", "organizations": [
        {"organization_id": org, "ids": [{"conversationId": a, "communicationId": b} for a, b in pairs]}]})


def test_delivery_stream_equals_batch_and_survives_restart(spark, tmp_dir):
    tenants = spark.createDataFrame([("org-1", "ext-1")], "organization_id string, external_id string")
    src = os.path.join(tmp_dir, "archive")
    os.makedirs(src)
    first = {
        "feeds/firehose/year=2026/month=09/day=07/hour=01/a": delivery("ext-1", ("c1", "m1")) + delivery("ext-1", ("c1", "m1")),
        "feeds/firehose/year=2026/month=09/day=07/hour=01/b": delivery("org-2", ("c2", "m2")) + "\n[1]",
        "feeds/transcript_events/org_id=1/e1.json": json.dumps({"detail": {"eventBody": {"conversationId": "c", "sessionId": "s"}}}),
    }
    archive(src, "feed_files.parquet", first)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")

    def run():
        stream = s.object_stream(spark, src, "feed_files", files_per_batch=1)
        return sorted(tuple(r) for r in s.stream_delivery_files(stream, tenants, out, ckpt).collect())

    assert run() == [("org-1", "c1", "m1")]
    stored = spark.read.parquet(out).count()
    assert run() == [("org-1", "c1", "m1")]
    assert spark.read.parquet(out).count() == stored

    second = {"feeds/firehose/year=2026/month=09/day=08/hour=01/c": delivery("ext-1", ("c3", "m3"), ("c1", "m1"))}
    archive(src, "feed_files-0001.parquet", second)
    got = run()
    records, _ = s.scan_concatenated_json(listing(spark, {**first, **second}), x.DELIVERY_BASE, require_objects=True)
    batch = sorted(tuple(r) for r in x.delivery_record_pairs(records, tenants)[0].collect())
    assert got == batch == [("org-1", "c1", "m1"), ("org-1", "c3", "m3")]


def test_event_stream_equals_batch(spark, tmp_dir):
    src = os.path.join(tmp_dir, "archive")
    os.makedirs(src)
    objects = {
        f"feeds/transcript_events/org_id=2/e{i}.json": json.dumps(
            {"detail": {"eventBody": {"conversationId": f"c{i}", "communicationId": f"m{i}" if i % 2 else ""}}})
        for i in range(6)
    }
    archive(src, "feed_files.parquet", objects)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    for _ in range(2):
        got = s.stream_event_files(s.object_stream(spark, src, "feed_files"), out, ckpt)
        rows = sorted(tuple(r) for r in got.collect())
    batch = sorted(tuple(r) for r in x.transcript_event_ids(listing(spark, objects))[0].collect())
    assert rows == batch and len(rows) == 3


def test_unit_stream_dates_items_and_writes_manifests(spark, tmp_dir):
    src = os.path.join(tmp_dir, "archive")
    os.makedirs(src)
    units = {"endpoint": [{"id": "u1", "businessUnit": {"id": "b1"}}, {"id": "u2"}, "junk"]}
    archive(src, "landing_files.parquet", {
        "landing/management_units/org_id=1/year=2026/month=09/day=27/a.json": json.dumps(units),
        "landing/management_units/org_id=1/year=2026/month=09/day=28/b.json": json.dumps({"endpoint": [{"id": "u1"}]}),
        "landing/management_units/org_id=2/year=2026/month=09/day=27/d.json": json.dumps({"endpoint": [{"id": "u9"}]}),
        "landing/conversations_details/org_id=1/year=2026/month=09/day=27/c.json": json.dumps({"endpoint": []}),
    })
    flows = spark.createDataFrame([("mu", True, "funcionarios", "management_unit"), ("x", True, "t", "survey")],
                                  "tag string, enabled boolean, domain string, id_kind string")
    endpoints = spark.createDataFrame([("e", "mu", "init", "POST", "/v2/{mu_id}", "p", "jobId", None, None)],
                                      "name string, tag string, type string, method string, url string, path string, "
                                      "result_data string, body_template string, params_template string")
    tenants = spark.createDataFrame([("org-1", "x1", "org_1", "sae1", "org_id=1/"), ("org-2", "x2", "org_2", "sae1", "org_id=2/")],
                                    "organization_id string, external_id string, server_key string, region_id string, "
                                    "relative_path string")
    out, ckpt, manifests = (os.path.join(tmp_dir, n) for n in ("out", "ckpt", "manifests"))
    for _ in range(2):
        got = s.stream_unit_lists(s.object_stream(spark, src, "landing_files"), flows, endpoints, tenants, out, ckpt,
                                  manifests)
        rows = sorted((r["date"].isoformat(), r["id_kind"], r["id"], r["id2"] or "") for r in got.collect())
    assert rows == [
        ("2026-09-27", "business_unit", "b1", ""), ("2026-09-27", "management_unit", "u1", ""),
        ("2026-09-27", "management_unit", "u2", ""), ("2026-09-27", "management_unit", "u9", ""),
        ("2026-09-27", "management_unit_schedule", "u1", "b1"),
        ("2026-09-28", "management_unit", "u1", ""),
    ]
    docs = [json.load(open(os.path.join(manifests, "mu", f"org-{n}.json"))) for n in (1, 2)]
    assert [(d["date"], d["ids"]) for d in docs] == [("2026-09-28", ["u1"]), ("2026-09-27", ["u9"])]
    assert "request_init" in docs[0]


def test_binary_file_stream_over_a_folder(spark, tmp_dir):
    bucket = os.path.join(tmp_dir, "bucket", "feeds", "transcript_events", "org_id=4")
    os.makedirs(bucket)
    with open(os.path.join(bucket, "ev:1.json"), "w") as fh:
        fh.write(json.dumps({"detail": {"eventBody": {"conversationId": "c", "communicationId": "m"}}}))
    keyed = s.object_stream(spark, os.path.join(tmp_dir, "bucket"))
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    rows = [tuple(r) for r in s.stream_event_files(keyed, out, ckpt).collect()]
    assert rows == [("org-4", "ev:1", "c", "m")]
