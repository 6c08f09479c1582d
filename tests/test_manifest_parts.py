"""Manifests in parts, and manifests of requested events."""

from __future__ import annotations

import json
import os
from collections import defaultdict

from switchyard.operators import extract as x
from switchyard.operators import manifests as m
from switchyard.plans import part_jobs
from switchyard.plans.catalog import ALL_DAYS, load

ITEM = "organization_id string, id_kind string, id string, id2 string"


def test_every_id_is_in_one_part(spark, tmp_dir):
    # Made-up ids; org-1 has 25, then only 12 of them and later 3.
    endpoints = spark.createDataFrame([("e", "t", "url", "GET", "/u", None, None, None, None)],
                                      "name string, tag string, type string, method string, url string, path string, "
                                      "result_data string, body_template string, params_template string")
    tenants = spark.createDataFrame([("org-1", "org_1", "r", "p/"), ("org-2", "org_2", "r", "p/"), ("org-9", None, None, None)],
                                    "organization_id string, server_key string, region_id string, relative_path string")
    for n, sizes in ((25, [10, 10, 5]), (12, [10, 2]), (3, [3]), (20, [10, 10])):
        rows = [(org, "conversation", f"c{i:03d}", None) for org, k in (("org-1", n), ("org-2", 1), ("org-9", 4)) for i in range(k)]
        items = spark.createDataFrame(rows + rows[:2], ITEM)
        index = part_jobs.write_parts(items, [m.Flow("t", "conversation", "d")], endpoints, tenants, "2026-08-16", tmp_dir, 10).collect()
        parts = sorted((r for r in index if r["organization_id"] == "org-1"), key=lambda r: r["part"])
        assert [r["id_count"] for r in parts] == sizes and {(r["parts"], r["total_count"]) for r in parts} == {(len(sizes), n)}
        assert parts[0]["location"] == "t/org-1.json" and {r["organization_id"] for r in index} == {"org-1", "org-2"}
        documents = [json.load(open(os.path.join(tmp_dir, r["location"]))) for r in parts]
        assert [i for d in documents for i in d["ids"]] == [f"c{i:03d}" for i in range(n)]
        # Whatever an earlier run left is without ids now.
        left = [json.load(open(os.path.join(folder, f))) for folder, _, names in os.walk(os.path.join(tmp_dir, "t", "org-1")) for f in names if f.endswith(".json")]
        assert sum(len(d["ids"]) for d in left) == n - sizes[0]


def test_parts_of_landed_ids(spark, sf001):
    index = part_jobs.sharded_manifest_index(spark, sf001, part_ids=100).collect()
    flows = {f.tag: f.id_kind for f in m.select_flows(load(spark, sf001, "flows"), "all")}
    landed = x.landing_day_ids(load(spark, sf001, "landing_files"), ALL_DAYS, tuple(set(flows.values())))
    counts = {(r["organization_id"], r["id_kind"]): r["count"] for r in landed.distinct().groupBy("organization_id", "id_kind").count().collect()}
    got = defaultdict(int)
    for r in index:
        got[r["organization_id"], flows[r["tag"]]] += r["id_count"]
        assert r["id_count"] == 100 or r["part"] == r["parts"]
    served = {r["organization_id"] for r in load(spark, sf001, "tenants").where("server_key is not null").collect()}
    assert got == {k: n for k, n in counts.items() if k[0] in served and k[1] in flows.values()} and len(index) > len(got)
    assert len({r["location"] for r in index}) == len(index)
