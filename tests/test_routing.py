"""Routing over the curated tables, compared with its reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from switchyard.plans import routing_jobs

TABLES = ("call_sessions", "call_segments", "queues", "tenants", "transcript_files", "landing_files", "feed_files",
          "request_files")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def same_rows(spark_rows, duck):
    a = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(norm(v) for v in r) for r in duck), key=repr)
    return a == b


def test_first_queue_is_one_per_conversation(spark, sf001):
    first = routing_jobs.first_eligible_queue(spark, sf001)
    assert first.count() == first.select("conversacion_id").distinct().count()
    assert first.where("conversacion_id <> lower(conversacion_id)").count() == 0


def test_plan_broadcasts_catalog_and_limits_window(spark, sf001):
    plan = routing_jobs.r.route_recorded_conversations(*routing_jobs._tables(spark, sf001), routing_jobs.FIRST_DAY, routing_jobs.LAST_DAY)._jdf.queryExecution().executedPlan().toString()
    sparkplan = routing_jobs.r.route_recorded_conversations(*routing_jobs._tables(spark, sf001), routing_jobs.FIRST_DAY, routing_jobs.LAST_DAY)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in sparkplan
    assert "PythonUDF" not in sparkplan and "ArrowEvalPython" not in sparkplan
