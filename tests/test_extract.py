"""Id extraction from landed documents, events and delivery records."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from switchyard.operators import extract as x
from tests.conftest import listing

DAY = "2026-08-16"
DETAILS = "landing/conversations_details/org_id={n}/year=2026/month=08/day=16/{name}.json"
UNITS = "landing/management_units/org_id={n}/year=2026/month=08/day=16/{name}.json"


# Made-up landing documents, event files and delivery records for the test,
# with junk elements and malformed files on purpose.
def conv(cid, surveys=None, participants=None):
    out = {"conversationId": cid}
    if surveys is not None:
        out["surveys"] = surveys
    if participants is not None:
        out["participants"] = participants
    return out


def session(sid, media="voice", recording=True):
    s = {"sessionId": sid, "mediaType": media}
    if recording is not None:
        s["recording"] = recording
    return s


def details_files(spark):
    first = {"endpoint": [
        conv("a", surveys=[{"surveyId": "s1", "surveyStatus": "Finished"}, {"surveyId": "s2", "surveyStatus": "Expired"},
                           {"surveyStatus": "Finished"}, {"surveyId": "", "surveyStatus": "Finished"}, "junk", None,
                           {"surveyId": "s3", "surveyStatus": "finished"}]),
        conv("b", participants=[{"sessions": [session("x1"), session("x2", recording=False), session("x3", recording=None),
                                               session("x4", media="chat"), session("x5", recording="true"), 7]},
                                "junk"]),
        conv("c", participants=[{"sessions": [session("y1", media="chat")]}]),
        conv("", surveys=[{"surveyId": "s4", "surveyStatus": "Finished"}]),
        "junk", 12, None,
    ], "pageSize": 100}
    second = {"endpoint": [conv("a"), conv("d")]}
    return listing(spark, {
        DETAILS.format(n=1, name="f1"): json.dumps(first),
        DETAILS.format(n=1, name="f2"): json.dumps(second),
        DETAILS.format(n=2, name="f3"): json.dumps({"error": "rate limited"}),
        DETAILS.format(n=2, name="f4"): "",
        "landing/conversations_details/org_id=1/year=2026/month=08/day=17/f5.json": json.dumps({"endpoint": [conv("z")]}),
    })


def test_landing_day_ids_all_kinds(spark):
    items = x.landing_day_ids(details_files(spark), DAY)
    got = sorted((r["id_kind"], r["id"], r["id2"] or "") for r in items.collect())
    assert got == [
        ("conversation", "a", ""), ("conversation", "b", ""), ("conversation", "c", ""), ("conversation", "d", ""),
        ("recording", "b", ""), ("recording", "c", ""),
        ("survey", "s1", ""), ("survey", "s4", ""),
        ("transcript_session", "b", "x1"),
    ]
    assert {r["organization_id"] for r in items.collect()} == {"org-1"}


def test_unnest_envelope_and_audit(spark):
    files = details_files(spark)
    from switchyard.sources.documents import scan_landing_day

    docs = scan_landing_day(files, x.DETAILS_BASE, DAY, keep_doc=True)
    elements, skipped = x.unnest_envelope(docs)
    assert elements.where(F.col("source_path").endswith("f1.json")).count() == 7
    assert elements.where(~F.col("is_object")).count() == 3
    assert [r["source_path"][-7:] for r in skipped.collect()] == ["f3.json"]
    audit = {(r["organization_id"], r["id_kind"]): r for r in x.source_audit(files, DAY).collect()}
    assert (audit[("org-2", "conversation")]["files_listed"], audit[("org-2", "conversation")]["files_read"]) == (2, 0)
    assert audit[("org-1", "conversation")]["id_count"] == 4
    assert audit[("org-2", "survey")]["id_count"] == 0


def test_unit_kinds(spark):
    units = {"endpoint": [
        {"id": "u1", "businessUnit": {"id": "b1"}},
        {"id": "u2"},
        {"id": "u3", "businessUnit": {}},
        {"id": "u4", "businessUnit": "b9"},
        {"businessUnit": {"id": "b2"}},
        {"id": "", "businessUnit": {"id": "b3"}},
        "junk",
    ], "status": "ok"}
    files = listing(spark, {UNITS.format(n=3, name="u"): json.dumps(units)})
    got = sorted((r["id_kind"], r["id"], r["id2"] or "") for r in x.unit_list_ids(files).collect())
    assert got == [
        ("business_unit", "b1", ""), ("business_unit", "b2", ""), ("business_unit", "b3", ""),
        ("management_unit", "u1", ""), ("management_unit", "u2", ""), ("management_unit", "u3", ""),
        ("management_unit", "u4", ""), ("management_unit_schedule", "u1", "b1"),
    ]


def test_lookup_requested_conversations(spark):
    files = listing(spark, {
        DETAILS.format(n=1, name="f1"): json.dumps({"endpoint": [conv("a"), conv("b")]}),
        DETAILS.format(n=2, name="f2"): json.dumps({"endpoint": [conv("a")]}),
        "landing/conversations_details/org_id=1/year=2026/month=08/day=17/f3.json": json.dumps({"endpoint": [conv("a")]}),
    })
    requests = spark.createDataFrame([("org-1", DAY, "a"), ("org-1", DAY, "zz")], "organization_id string, date string, id string")
    requests = requests.withColumn("date", F.to_date("date"))
    got = [(r["organization_id"], str(r["date"]), r["id"]) for r in
           x.lookup_requested_conversations(files, requests, "conversation").collect()]
    assert got == [("org-1", DAY, "a")]


def test_events(spark):
    base = "feeds/transcript_events/org_id=3/"

    def body(**kw):
        return json.dumps({"detail": {"eventBody": kw}})

    files = listing(spark, {
        base + "e1.json": body(conversationId="c1", communicationId="m1", eventTime=1),
        base + "e2.json": body(conversationId="c1", communicationId="", sessionId="s1"),
        base + "e3.json": body(conversationId="c2"),
        base + "e4.json": body(conversationId="c1", communicationId="m1"),
        base + "e5.json": "{",
    })
    pairs, problems = x.transcript_event_ids(files)
    assert sorted(tuple(r) for r in pairs.collect()) == [
        ("org-3", "e1", "c1", "m1"), ("org-3", "e2", "c1", "s1"), ("org-3", "e4", "c1", "m1"),
    ]
    assert sorted((r["event_id"], r["status"]) for r in problems.collect()) == [("e3", "incomplete"), ("e5", "unreadable")]
    asked = spark.createDataFrame([("org-3", "e1"), ("org-3", "e3"), ("org-3", "nope")], "organization_id string, event_id string")
    got = sorted((r["event_id"], r["status"], r["conversation_id"]) for r in x.resolve_event_ids(files, asked).collect())
    assert got == [("e1", "ok", "c1"), ("e3", "incomplete", "c2"), ("nope", "missing", None)]


def test_delivery_pairs_and_aliases(spark):
    tenants = spark.createDataFrame([("org-1", "ext-1")], "organization_id string, external_id string")

    def rec(org, ids):
        return json.dumps({"tag": "t", "organizations": [{"organization_id": org, "ids": ids}]})

    def pair(a, b):
        return {"conversationId": a, "communicationId": b}

    records = spark.createDataFrame(
        [
            ("f", 0, rec("ext-1", [pair("c1", "m1"), pair("c1", "m1"), pair("c2", ""), "junk"])),
            ("f", 1, rec("org-4", [pair("c3", "m3")])),
            ("f", 2, rec("mystery", [pair("c4", "m4")])),
        ],
        "source_path string, ordinal bigint, json string",
    )
    pairs, unknown = x.delivery_record_pairs(records, tenants)
    assert sorted(tuple(r) for r in pairs.collect()) == [("org-1", "c1", "m1"), ("org-4", "c3", "m3")]
    assert [r["external_id"] for r in unknown.collect()] == ["mystery"]


def test_ids_by_tenant_and_ordered_lists(spark):
    ids = spark.createDataFrame(
        [("org-1", "b", None), ("org-1", "a", "z"), ("org-1", "a", None), ("org-1", "b", None), ("org-2", "", None),
         ("org-2", None, None)],
        "organization_id string, id string, id2 string",
    )
    merged = x.ids_by_tenant(ids)
    assert merged.count() == 3
    lists = x.ordered_id_lists(merged).collect()
    assert len(lists) == 1 and lists[0]["id_count"] == 3
    assert [(p["id"], p["id2"]) for p in lists[0]["ids"]] == [("a", None), ("a", "z"), ("b", None)]
