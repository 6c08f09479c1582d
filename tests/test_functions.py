"""Column functions on small invented values."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import functions as F

from switchyard.functions import (
    concat_hash,
    date_from_path,
    file_name,
    manifest_location,
    remove_accents,
    fill_text,
    render_json_template,
    render_template_text,
    strip_whitespace,
    tenant_from_path,
    timestamp_text,
    to_utc_timestamp,
    uppercase,
)
from switchyard.functions.text import plain_text


def one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_whitespace_unicode(spark):
    values = [" \t x y \n", "　 a ", " b ", None, "\x1cz\x1c"]
    assert one(spark, values, strip_whitespace) == ["x y", "a", "b", None, "\x1cz\x1c"]


def test_uppercase_full_mapping(spark):
    assert one(spark, ["straße", "niño", None], uppercase) == ["STRASSE", "NIÑO", None]


def test_remove_accents(spark):
    got = one(spark, ["Niño", "ﬁesta²", "ßøł", "José Ñandú", None, "plain"], remove_accents)
    assert got == ["Nino", "fiesta2", "ßøł", "Jose Nandu", None, "plain"]
    assert plain_text("Ärger") == "Arger"


def test_to_utc_timestamp(spark):
    values = [
        "2026-08-16T15:53:07-05:00",
        "2026-08-16T20:53:07Z",
        "2026-08-16T20:53:07",
        "2026-08-16 20:53:07.123456+00:00",
        "2026",
        "not a date",
        "2026-08-16",
    ]
    got = one(spark, values, to_utc_timestamp)
    assert got[:3] == [datetime(2026, 8, 16, 20, 53, 7)] * 3
    assert got[3] == datetime(2026, 8, 16, 20, 53, 7, 123456)
    assert got[4:] == [None, None, None]


def test_every_iso_form_parses(spark):
    # All are the same minute; 2026-08-16 is day 228 and the Sunday of week 33.
    days = ["2026-08-16", "20260816", "2026-W33-7", "2026W337", "2026-228", "2026228"]
    times = ["20:53:00", "205300", "2053", "20:53", "20:53:00,0", "20:53:00.000Z", "2053+00", "1553-0500", "15:53-05:00"]
    values = [f"{d}T{t}" for d in days for t in times]
    assert set(one(spark, values, to_utc_timestamp)) == {datetime(2026, 8, 16, 20, 53)}
    got = one(spark, ["2026-08-16T20Z", "2026-08-16T20:53:07,5Z", "2026-12-31T24:00:00Z", "2020-W53-5T00:00", "2024-366T00Z"], to_utc_timestamp)
    assert got == [datetime(2026, 8, 16, 20), datetime(2026, 8, 16, 20, 53, 7, 500000), datetime(2027, 1, 1), datetime(2021, 1, 1), datetime(2024, 12, 31)]
    bad = ["2026-W54-1T00:00", "2026-366T00:00", "2026-000T00:00", "2026-02-30T00:00", "2026-08-16T24:01", "2026-08-16T25:00", "2026-W33T00:00", ""]
    assert one(spark, bad, to_utc_timestamp) == [None] * len(bad)


def test_timestamp_text(spark):
    df = spark.createDataFrame([("2026-08-16T20:53:07Z",), ("2026-08-16T20:53:07.120Z",)], "v string")
    got = [r[0] for r in df.select(timestamp_text(F.col("v").cast("timestamp"))).collect()]
    assert got == ["2026-08-16T20:53:07+00:00", "2026-08-16T20:53:07.120000+00:00"]


def test_concat_hash_null_as_empty(spark):
    df = spark.createDataFrame([("X", None)], "a string, b string")
    got = df.select(concat_hash([F.col("a"), F.col("b")], "#")).first()[0]
    assert got == hashlib.sha256(b"X#").hexdigest()
    got = df.select(concat_hash([F.col("a"), F.col("b")])).first()[0]
    assert got == hashlib.sha256(b"X").hexdigest()


def test_paths(spark):
    paths = [
        "landing/conversations_details/org_id=03/year=2026/month=7/day=5/a:b.json",
        "landing/conversations_details/_tmp/year=2026/month=07/day=01/x.json",
        "feeds/firehose/year=2026/month=09/day=07/hour=01/f",
    ]
    assert one(spark, paths, tenant_from_path) == ["org-03", None, None]
    assert one(spark, paths, file_name) == ["a:b.json", "x.json", "f"]
    now = datetime(2026, 10, 1, 6)
    got = one(spark, paths + ["no/date/here.json"], lambda c: date_from_path(c, now=now))
    assert [str(d) for d in got] == ["2026-07-05", "2026-07-01", "2026-09-07", "2026-10-01"]
    assert [str(d) for d in one(spark, paths[:1], lambda c: date_from_path(c, explicit="2026-01-02"))] == ["2026-01-02"]


def test_render_templates(spark):
    values = {"a": "1", "b": "2"}
    assert fill_text("x{a}y{b}", values) == "x1y2"
    assert fill_text("x{a}y{c}", values) == "x{a}y{c}"
    nested = spark.createDataFrame([('{"k{a}": ["{a}", {"n": "{b}: \\"{a}\\""}], "z": 3}',), (None,)], "t string")
    assert [r[0] for r in nested.select(render_json_template(F.col("t"), values)).collect()] == [
        '{"k{a}":["1",{"n":"2: \\"1\\""}],"z":3}', None]
    looks_like_one = F.create_map(F.lit("a"), F.lit("{b}"), F.lit("b"), F.lit("X"))
    assert spark.range(1).select(render_template_text(F.lit("{a}-{b}"), looks_like_one)).first()[0] == "{b}-X"
    df = spark.createDataFrame([("x{a}y{b}",), ("x{a}y{c}",), ("none",), (None,)], "t string")
    vmap = F.create_map(F.lit("a"), F.lit("1"), F.lit("b"), F.lit("2"))
    got = [r[0] for r in df.select(render_template_text(F.col("t"), vmap)).collect()]
    assert got == ["x1y2", "x{a}y{c}", "none", None]


def test_manifest_location(spark):
    df = spark.createDataFrame([("t", None, "org-1"), ("t", "A/B", "org-2")], "tag string, g string, o string")
    got = [r[0] for r in df.select(manifest_location(F.col("tag"), F.col("g"), F.col("o"))).collect()]
    assert got == ["t/org-1.json", "t/A-B/org-2.json"]
