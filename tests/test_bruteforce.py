"""Jobs without reference SQL, compared with plain-Python versions over the table sets.

The Python versions follow the documented rules directly (one JSON value
per file, no repeated keys, junk elements ignored) and read the tables with
pyarrow, so they share no code with the Spark plans beyond the file split.
"""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from switchyard.plans import contract_jobs, feed_jobs, landing_jobs, request_jobs
from switchyard.plans.catalog import FIRST_DAY, LAST_DAY

FOLDERS = ["sf0.01", "odd"]


class Repeated(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Repeated("repeated key")
    return dict(pairs)


def read_rule(content: bytes):
    """(document, error) by the one-document-per-file rule."""
    if not content:
        return None, "empty"
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None, "not_utf8"
    if text.startswith("\ufeff"):
        text = text[1:]
    try:
        return json.loads(text, object_pairs_hook=_no_repeats), None
    except ValueError:
        return None, "invalid_json"


def objects(data_dir, table):
    t = pq.read_table(f"{data_dir}/{table}.parquet", columns=["path", "content"]).to_pylist()
    return [(r["path"], r["content"]) for r in t]


def nonempty(v):
    return v if isinstance(v, str) and v != "" else None


def as_list(v):
    return v if isinstance(v, list) else []


LANDING = re.compile(r"^landing/conversations_details/org_id=(\d+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/[^/]+\.json$", re.I)


def python_landing_ids(data_dir):
    out = set()
    for path, content in objects(data_dir, "landing_files"):
        m = LANDING.match(path)
        if not m or not path.startswith("landing/conversations_details/org_id="):
            continue
        day = date(int(m.group(2)), int(m.group(3)), int(m.group(4)))
        if not FIRST_DAY <= day <= LAST_DAY:
            continue
        doc, err = read_rule(content)
        if err or not isinstance(doc, dict) or not isinstance(doc.get("endpoint"), list):
            continue
        org = f"org-{m.group(1)}"
        for c in doc["endpoint"]:
            if not isinstance(c, dict):
                continue
            cid = nonempty(c.get("conversationId"))
            if cid:
                out.add((org, "conversation", cid, None))
            for s in as_list(c.get("surveys")):
                if isinstance(s, dict) and s.get("surveyStatus") == "Finished" and nonempty(s.get("surveyId")):
                    out.add((org, "survey", s["surveyId"], None))
            recorded = False
            for p in as_list(c.get("participants")):
                if not isinstance(p, dict):
                    continue
                for s in as_list(p.get("sessions")):
                    if not isinstance(s, dict) or s.get("recording") is not True:
                        continue
                    recorded = True
                    if cid and s.get("mediaType") == "voice" and nonempty(s.get("sessionId")):
                        out.add((org, "transcript_session", cid, s["sessionId"]))
            if cid and recorded:
                out.add((org, "recording", cid, None))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_day_ids(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {tuple(r) for r in landing_jobs.landing_day_ids(spark, data_dir).collect()}
    assert got == python_landing_ids(data_dir) and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_unit_list_ids(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = set()
    for path, content in objects(data_dir, "landing_files"):
        if not path.startswith("landing/management_units/") or not path.lower().endswith(".json"):
            continue
        doc, err = read_rule(content)
        if err or not isinstance(doc, dict) or not isinstance(doc.get("endpoint"), list):
            continue
        org = "org-" + re.search(r"(?:^|/)org_id=(\d+)(?:/|$)", path).group(1)
        for u in doc["endpoint"]:
            if not isinstance(u, dict):
                continue
            uid = nonempty(u.get("id"))
            bu = u.get("businessUnit")
            bid = nonempty(bu.get("id")) if isinstance(bu, dict) else None
            if uid:
                want.add((org, "management_unit", uid, None))
            if uid and bid:
                want.add((org, "management_unit_schedule", uid, bid))
            if bid:
                want.add((org, "business_unit", bid, None))
    got = {tuple(r) for r in landing_jobs.unit_list_ids(spark, data_dir).collect()}
    assert got == want and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_reasons(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = {}
    for table, root in (("transcript_files", ""), ("landing_files", "landing/")):
        for path, content in objects(data_dir, table):
            if path.startswith(root) and path.lower().endswith(".json"):
                err = read_rule(content)[1]
                want[path] = ("read" if err is None else "skipped", err)
    got = {r["source_path"]: (r["status"], r["reason"]) for r in landing_jobs.scan_quarantine(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_transcript_event_ids(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = set()
    for path, content in objects(data_dir, "feed_files"):
        m = re.match(r"^feeds/transcript_events/org_id=(\d+)/(.+)\.json$", path, re.I)
        if not m:
            continue
        doc, err = read_rule(content)
        body = ((doc or {}).get("detail") or {}).get("eventBody") if isinstance(doc, dict) else None
        if err or not isinstance(body, dict):
            continue
        conv = nonempty(body.get("conversationId"))
        comm = nonempty(body.get("communicationId")) or nonempty(body.get("sessionId"))
        if conv and comm:
            want.add((f"org-{m.group(1)}", m.group(2), conv, comm))
    got = {tuple(r) for r in feed_jobs.transcript_event_ids(spark, data_dir).collect()}
    assert got == want and got


def split_values(text):
    dec, pos, out = json.JSONDecoder(), 0, []
    while True:
        while pos < len(text) and text[pos] in " \t\r\n":
            pos += 1
        if pos >= len(text):
            return out
        value, pos = dec.raw_decode(text, pos)
        out.extend(value if isinstance(value, list) else [value])


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_file_ids(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    aliases = {r["external_id"]: r["organization_id"] for r in pq.read_table(f"{data_dir}/tenants.parquet").to_pylist()}
    want = set()
    for path, content in objects(data_dir, "feed_files"):
        if not path.startswith("feeds/firehose/"):
            continue
        try:
            records = split_values(content.decode("utf-8").lstrip("\ufeff"))
        except ValueError:
            continue
        if any(not isinstance(r, dict) for r in records):
            continue
        for r in records:
            for o in as_list(r.get("organizations")):
                if not isinstance(o, dict):
                    continue
                ext = o.get("organization_id")
                org = aliases.get(ext) or (ext if isinstance(ext, str) and ext.startswith("org-") else None)
                for i in as_list(o.get("ids")):
                    if org and isinstance(i, dict) and nonempty(i.get("conversationId")) and nonempty(i.get("communicationId")):
                        want.add((org, i["conversationId"], i["communicationId"]))
    got = {tuple(r) for r in feed_jobs.delivery_file_ids(spark, data_dir).collect()}
    assert got == want and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_ids_by_tenant(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = set()
    for path, content in objects(data_dir, "request_files"):
        if not path.startswith("requests/id_lists/") or not path.lower().endswith(".json"):
            continue
        doc, err = read_rule(content)
        entries = doc.get("organizations") if isinstance(doc, dict) else doc
        if err or not isinstance(entries, list):
            continue
        if not all(isinstance(e, dict) and isinstance(e.get("organization_id"), str) and isinstance(e.get("ids"), list)
                   for e in entries):
            continue
        for e in entries:
            for i in e["ids"]:
                if isinstance(i, str) and i:
                    want.add((e["organization_id"], i, None))
                elif isinstance(i, dict) and nonempty(i.get("conversationId")):
                    comm = i.get("communicationId")
                    want.add((e["organization_id"], i["conversationId"], comm if isinstance(comm, str) else None))
    got = {tuple(r) for r in request_jobs.ids_by_tenant(spark, data_dir).collect()}
    assert got == want and got


WHITE = "\t\n\x0b\x0c\r \x85\xa0                　"


def test_keep_best_per_interaction(spark, sf001):
    """The kept file of every interaction id: latest export (null first), ties to the smallest path."""
    root = "providers-landing/external/nexo/transacciones/voicebot/transcripciones/BVA/"
    best = {}
    for path, content in objects(sf001, "transcript_files"):
        if not path.startswith(root) or not path.lower().endswith(".json"):
            continue
        doc, err = read_rule(content)
        if err:
            continue
        key = doc.get("trace_id")
        key = key.strip(WHITE) if isinstance(key, str) else key
        ended = doc.get("exported_at")
        if isinstance(ended, str):
            parsed = datetime.fromisoformat(ended.replace("Z", "+00:00"))
            ended = (parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)).astimezone(timezone.utc)
        rank = (0, 0, path) if ended is None else (1, -ended.timestamp(), path)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, path)
    want = {(k, v[1]) for k, v in best.items()}
    got = {(r["interaccion_id"], r["source_path"]) for r in contract_jobs.dedup_keep_best(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_quarantine_report(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want: dict = {}
    pattern = re.compile(r"^landing/(conversations_details|management_units)/org_id=(\d+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/[^/]+\.json$", re.I)
    for path, content in objects(data_dir, "landing_files"):
        m = pattern.match(path)
        if not m or not path.startswith(f"landing/{m.group(1)}/org_id="):
            continue
        day = date(int(m.group(3)), int(m.group(4)), int(m.group(5)))
        if not FIRST_DAY <= day <= LAST_DAY:
            continue
        doc, err = read_rule(content)
        if err is None and not (isinstance(doc, dict) and isinstance(doc.get("endpoint"), list)):
            err = "no_endpoint"
        key = (f"org-{m.group(2)}", m.group(1), day)
        row = want.setdefault(key, {"files_listed": 0, "files_read": 0, "empty": 0, "not_utf8": 0,
                                    "invalid_json": 0, "no_endpoint": 0})
        row["files_listed"] += 1
        row["files_read" if err is None else err] += 1
    got = {(r["organization_id"], r["base"], r["date"]): {k: r[k] for k in want.get((r["organization_id"], r["base"], r["date"]), {})} or r.asDict()
           for r in landing_jobs.landing_quarantine_report(spark, data_dir).collect()}
    assert got == want and got


def csv_rows(data_dir, prefix):
    import csv
    import io

    out = []
    for path, content in sorted(objects(data_dir, "request_files")):
        name = path.rsplit("/", 1)[-1].lower()
        if not path.startswith("requests/csv/") or not name.startswith(prefix) or not name.endswith(".csv"):
            continue
        try:
            text = content.decode("utf-8-sig")
        except UnicodeDecodeError:
            continue
        reader = csv.DictReader(io.StringIO(text, newline=""))
        number = 0
        for row in reader:
            number += 1
            out.append((path, number, row))
    return out


def strip(v):
    return v.strip(WHITE) if isinstance(v, str) else v


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_by_use_case_csv(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    first = {}
    for path, number, row in csv_rows(data_dir, "usecases_"):
        org, conv = strip(row.get("Organizacion")), strip(row.get("conversacion_id") or row.get("conversationId"))
        if not org or not conv:
            continue
        use_case = strip(row.get("caso_uso_nombre")) or "CASO_USO_UNKNOWN"
        key = (org, conv)
        if key not in first:
            first[key] = (use_case, strip(row.get("bucket_nombre")), strip(row.get("prefix_nombre")))
    want = {(o, u, c, b, p) for (o, c), (u, b, p) in first.items()}
    got = {tuple(r) for r in request_jobs.route_by_use_case_csv(spark, data_dir).collect()}
    assert got == want and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_export_ids(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = set()
    for prefix, kind in (("pairs_", "transcript_session"), ("recordings_", "recording")):
        rows = csv_rows(data_dir, prefix)
        lacking = {path for path, _, row in rows if prefix == "pairs_" and "communicationId" not in row}
        for path, _, row in rows:
            if path in lacking:
                continue
            org = strip(row.get("Organizacion"))
            conv = strip(row.get("conversationId") if "conversationId" in row else row.get("conversacion_id"))
            comm = strip(row.get("communicationId")) if kind == "transcript_session" else None
            if org and conv and (kind == "recording" or comm):
                want.add((org, kind, conv, comm))
    got = {tuple(r) for r in request_jobs.csv_export_ids(spark, data_dir).collect()}
    assert got == want and got
