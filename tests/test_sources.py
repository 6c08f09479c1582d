"""Readers: document quarantine, landing layout, delivery splitting, requests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.utils import CapturedException

from switchyard.sources import (
    documents,
    scan_concatenated_json,
    scan_csv_ids,
    scan_id_lists,
    scan_json_documents,
    scan_landing_day,
    scan_landing_file,
    scan_lookup_requests,
    scan_quarantine,
)
from switchyard.sources.concatenated import split_json_values
from switchyard.sources.requests import parse_csv_export
from tests.conftest import listing


# Objects below are made up for the test; several are deliberately corrupted
# (empty, Latin-1, truncated or with repeated keys).
def test_quarantine_reasons_and_listing_rule(spark):
    files = listing(spark, {
        "p/a.json": '{"a": 1}',
        "p/deep/B.JSON": "\ufeff" + '{"b": "ñ"}',
        "p/_manifest_0.json": "[1, 2]",
        "p/empty.json": b"",
        "p/latin.json": '{"a": "é"}'.encode("latin-1"),
        "p/two.json": '{"a": 1}{"b": 2}',
        "p/trail.json": '{"a": 1} x',
        "p/dup.json": '{"a": 1, "a": 2}',
        "p/notes.txt": '{"a": 1}',
        "p2/a.json": '{"a": 1}',
    })
    got = {r["source_path"]: (r["status"], r["reason"]) for r in scan_quarantine(files, "p").collect()}
    assert got == {
        "p/a.json": ("read", None),
        "p/deep/B.JSON": ("read", None),
        "p/_manifest_0.json": ("read", None),
        "p/empty.json": ("skipped", "empty"),
        "p/latin.json": ("skipped", "not_utf8"),
        "p/two.json": ("skipped", "invalid_json"),
        "p/trail.json": ("skipped", "invalid_json"),
        "p/dup.json": ("skipped", "invalid_json"),
    }
    texts = {r["source_path"]: r["text"] for r in scan_json_documents(files, "p").collect()}
    assert texts["p/deep/B.JSON"] == '{"b": "ñ"}'
    assert texts["p/latin.json"] is None


def test_landing_day_layout(spark):
    base = "landing/conversations_details"
    files = listing(spark, {
        f"{base}/org_id=1/year=2026/month=08/day=16/f:1.json": '{"endpoint": []}',
        f"{base}/org_id=2/year=2026/month=08/day=16/g.JSON": '{"endpoint": []}',
        f"{base}/org_id=2/year=2026/month=08/day=17/h.json": '{"endpoint": []}',
        f"{base}/_tmp/year=2026/month=08/day=16/stray.json": '{"endpoint": []}',
        f"{base}/org_id=3/year=2026/month=08/day=16/bad.json": "",
    })
    day = scan_landing_day(files, base, "2026-08-16")
    assert sorted((r["organization_id"], r["source_path"].rsplit("/", 1)[1]) for r in day.collect()) == [
        ("org-1", "f:1.json"), ("org-2", "g.JSON"),
    ]
    assert scan_landing_day(files, base, "2026-08-16", tenant="org-2").count() == 1
    assert scan_landing_day(files, base, "2026-01-01").count() == 0
    assert scan_landing_day(files, base, ("2026-08-16", "2026-08-17")).count() == 3


def test_landing_file_fails_on_any_bad_path(spark):
    good = "landing/management_units/org_id=4/year=2026/month=07/day=11/u.json"
    files = listing(spark, {good: '{"endpoint": []}', "landing/management_units/x/u.json": '{"endpoint": []}'})
    rows = scan_landing_file(files, [good]).collect()
    assert [(r["organization_id"], r["source_path"]) for r in rows] == [("org-4", good)]
    with pytest.raises(CapturedException):
        scan_landing_file(files, [good, "landing/management_units/x/u.json"]).collect()
    with pytest.raises(CapturedException):
        scan_landing_file(files, [good, "landing/missing.json"]).collect()


def test_split_json_values():
    assert split_json_values('{"a":1}{"b":2}') == ['{"a":1}', '{"b":2}']
    assert split_json_values('{"a":1}\n{"b":2}\n') == ['{"a":1}', '{"b":2}']
    assert split_json_values('[{"a":1},{"b":"é"}]') == ['{"a":1}', '{"b":"é"}']
    assert split_json_values("  ") == []
    with pytest.raises(ValueError):
        split_json_values('{"a":1}{"b":')


def test_scan_concatenated_json(spark):
    files = listing(spark, {
        "feeds/firehose/year=2026/month=09/day=07/hour=01/a": '{"x":1}{"y":2}',
        "feeds/firehose/year=2026/month=09/day=07/hour=01/b": '[{"x":3}]',
        "feeds/firehose/year=2026/month=09/day=07/hour=01/c": '{"x":4} {oops',
        "feeds/firehose/year=2026/month=09/day=07/hour=01/d": '{"x":5}\n7',
    })
    records, rejected = scan_concatenated_json(files)
    assert sorted((r["source_path"][-1], r["ordinal"], r["json"]) for r in records.collect()) == [
        ("a", 0, '{"x":1}'), ("a", 1, '{"y":2}'), ("b", 0, '{"x":3}'), ("d", 0, '{"x":5}'), ("d", 1, "7"),
    ]
    assert [(r["source_path"][-1], r["reason"]) for r in rejected.collect()] == [("c", "malformed")]
    _, strict = scan_concatenated_json(files, require_objects=True)
    assert sorted(r["source_path"][-1] for r in strict.collect()) == ["c", "d"]


def test_scan_id_lists(spark):
    files = listing(spark, {
        "requests/id_lists/a.json": '{"organizations": [{"organization_id": "org-1", "ids": ["c1", "c1", {"conversationId": "c2", "communicationId": "m2"}]}, {"organization_id": "org-1", "ids": ["c3"]}]}',
        "requests/id_lists/b.json": '[{"organization_id": "org-2", "ids": ["c4"]}]',
        "requests/id_lists/c.json": '[{"organization_id": "org-2"}]',
    })
    ids, rejected = scan_id_lists(files)
    assert sorted((r["organization_id"], r["id"], r["id2"]) for r in ids.collect()) == [
        ("org-1", "c1", None), ("org-1", "c1", None), ("org-1", "c2", "m2"), ("org-1", "c3", None), ("org-2", "c4", None),
    ]
    assert [r["source_path"] for r in rejected.collect()] == ["requests/id_lists/c.json"]


def test_scan_lookup_requests(spark):
    files = listing(spark, {
        "requests/lookups/a.json": '{"tag": "t", "date": "2026-08-16", "organization_id": "org-1", "ids": ["c1", "c2"]}',
        "requests/lookups/b.json": '[{"tag": "t", "date": "2026-08-16", "organization_id": "org-2", "ids": ["c3"]}, {"tag": "t", "organization_id": "org-2", "ids": ["c4"]}]',
        "requests/lookups/c.json": '{"tag": "t", "date": "16/08/2026", "organization_id": "org-1", "ids": []}',
    })
    rows, rejected = scan_lookup_requests(files)
    assert sorted((r["organization_id"], str(r["date"]), r["id"]) for r in rows.collect()) == [
        ("org-1", "2026-08-16", "c1"), ("org-1", "2026-08-16", "c2"),
    ]
    assert sorted(r["source_path"] for r in rejected.collect()) == ["requests/lookups/b.json", "requests/lookups/c.json"]


def test_csv_exports(spark):
    text = (
        '"conversacion_id","cliente_prefijo","Organizacion"\r\n'
        '" c1 ",BVA,org-1\r\n'
        '"c2\nmore",CMF,org-2\r\n'
        '"c""3",,\r\n'
    )
    rows = list(parse_csv_export("requests/csv/recordings_1.csv", text.encode()))
    assert [(r["row_number"], r["conversation_id"], r["organizacion"], r["communication_id"]) for r in rows] == [
        (1, " c1 ", "org-1", None), (2, "c2\nmore", "org-2", None), (3, 'c"3', "", None),
    ]
    files = listing(spark, {
        "requests/csv/recordings_1.csv": text,
        "requests/csv/pairs_1.csv": "conversationId,communicationId,cliente_prefijo,Organizacion\na,b,X,org-1\n",
        "requests/csv/bad_1.csv": "foo,bar\n1,2\n",
        "requests/csv/header_only.csv": "foo,bar\n",
    })
    got, rejected = scan_csv_ids(files)
    assert got.count() == 4
    assert [r["source_path"] for r in rejected.collect()] == ["requests/csv/bad_1.csv"]


def test_object_files_lists_a_folder(spark, tmp_dir):
    import os

    from switchyard.sources import object_files

    root = os.path.join(tmp_dir, "bucket")
    day = os.path.join(root, "landing", "conversations_details", "org_id=1", "year=2026", "month=08", "day=16")
    os.makedirs(day)
    with open(os.path.join(day, "a.json"), "w") as fh:
        fh.write('{"endpoint": [{"conversationId": "c1"}]}')
    with open(os.path.join(day, "b.json"), "w") as fh:
        fh.write("")
    with open(os.path.join(day, "details_2026-08-16T16:00:00_x.json"), "w") as fh:
        fh.write('{"endpoint": [{"conversationId": "c2"}]}')
    files = object_files(spark, root, "landing/conversations_details/org_id=*/year=2026/month=08/day=16")
    paths = sorted(r["path"] for r in files.select("path").collect())
    # Spark's binaryFile source lists no row for an empty object.
    assert paths == ["landing/conversations_details/org_id=1/year=2026/month=08/day=16/a.json",
                     "landing/conversations_details/org_id=1/year=2026/month=08/day=16/details_2026-08-16T16:00:00_x.json"]
    from switchyard.operators.extract import landing_day_ids

    got = sorted(tuple(r) for r in landing_day_ids(files, "2026-08-16").collect())
    assert got == [("org-1", "conversation", "c1", None), ("org-1", "conversation", "c2", None)]

    assert object_files(spark, root, "landing/conversations_details/org_id=*/year=2026/month=01/day=01").count() == 0


def test_delivery_records_keep_their_text(spark):
    # A made-up record with half of a surrogate pair, which has no UTF-8 form.
    files = listing(spark, {"feeds/firehose/a": '[{"a":"\\ud83d"}, {"b": 1.0}]', "feeds/firehose/b": '{"a":1}{"a":1,"a":2}', "feeds/firehose/c": "1 2\n3"})
    records, rejected = scan_concatenated_json(files)
    assert [(r.source_path[-1], r.ordinal, r.json) for r in records.orderBy("source_path", "ordinal").collect()] == [
        ("a", 0, '{"a":"\\ud83d"}'), ("a", 1, '{"b": 1.0}'), ("c", 0, "1"), ("c", 1, "2"), ("c", 2, "3")]
    assert [(r.source_path[-1], r.reason) for r in rejected.collect()] == [("b", "malformed")]


def test_large_documents_read_like_small_ones(spark, sf001, monkeypatch):
    from switchyard.operators import extract as x
    from switchyard.plans.catalog import ALL_DAYS, load

    files = load(spark, sf001, "landing_files")
    jobs = {
        "ids": lambda f: x.landing_day_ids(f, ALL_DAYS, by_day=True),
        "audit": lambda f: x.source_audit(f, ALL_DAYS),
        "skipped": lambda f: x.skipped_landing_files(f, x.DETAILS_BASE, ALL_DAYS),
        "texts": lambda f: documents.scan_json_documents(f, "landing"),
    }
    small = {name: sorted(map(repr, job(files).collect())) for name, job in jobs.items()}
    monkeypatch.setattr(documents, "LARGE_BYTES", 3_000)
    monkeypatch.setattr(documents, "PIECE_CHARS", 1_000)
    for given in (files, files.drop("length")):
        assert {name: sorted(map(repr, job(given).collect())) for name, job in jobs.items()} == small


def test_landing_file_beyond_the_limit_of_variants(spark, tmp_dir):
    """Made-up conversations of 135 MB in one landed file."""
    from switchyard.operators import extract as x

    day = os.path.join(tmp_dir, "landing", "conversations_details", "org_id=1", "year=2026", "month=08", "day=16")
    os.makedirs(day)
    count, padding = 1_350, "x" * 100_000
    with open(os.path.join(day, "big.json"), "w") as file:
        file.write('{"pageSize":1,"endpoint":[')
        for i in range(count):
            file.write(f'{"," if i else ""}{{"conversationId":"c{i}","note":"{padding}"}}')
        file.write("]}")
    ids = x.landing_day_ids(documents.object_files(spark, tmp_dir), "2026-08-16", ("conversation",))
    assert ids.count() == count
