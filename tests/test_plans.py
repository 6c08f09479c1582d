"""Physical-plan checks: pushdown, pruning, JVM-only hot paths, broadcasts, top-1 limits."""

from __future__ import annotations

import pytest

from switchyard.operators import extract
from switchyard.plans import contract_jobs, feed_jobs, manifest_jobs, routing_jobs
from switchyard.plans.catalog import ALL_DAYS, load
from switchyard.sources.concatenated import split_delivery_files
from switchyard.sources.documents import LARGE_BYTES

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "PythonMapInArrow", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_landing_scan_is_pushed_and_pruned(spark, sf001):
    """Python reads files over the size limit alone, and the scan skips all others for it."""
    plan = formatted(extract.landing_day_ids(load(spark, sf001, "landing_files"), ALL_DAYS))
    scans = [part for part in plan.split("\n\n") if "Scan parquet" in part and "PushedFilters" in part]
    assert len(scans) == 2
    assert all("StringStartsWith(path,landing/conversations_details/org_id=)" in scan for scan in scans)
    assert all("ReadSchema: struct<path:string,length:bigint,content:binary>" in scan for scan in scans)
    assert [f"GreaterThan(length,{LARGE_BYTES})" in scan for scan in scans].count(True) == 1
    assert sum(plan.count(f") {node}") for node in PYTHON_NODES) <= 2


def test_session_filter_is_pushed(spark, sf001):
    plan = formatted(routing_jobs.filter_recorded_sessions(spark, sf001))
    assert "GreaterThanOrEqual(conversacion_fecha_inicio,2026-07-01 00:00:00.0)" in plan
    assert "LessThan(conversacion_fecha_inicio,2026-11-01 00:00:00.0)" in plan
    assert "EqualTo(interaccion_grabada,true)" in plan


@pytest.mark.parametrize("job,python", [
    (contract_jobs.contract_cast, False),
    (contract_jobs.contract_apply_rules, True),
    (feed_jobs.transcript_event_ids, False),
    (lambda spark, data_dir: split_delivery_files(load(spark, data_dir, "feed_files")), True),
])
def test_python_only_where_needed(spark, sf001, job, python):
    plan = plan_of(job(spark, sf001))
    assert any(node in plan for node in PYTHON_NODES) == python


def test_keep_best_is_a_group_limit(spark, sf001):
    plan = contract_jobs.dedup_keep_best(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_configuration_tables_are_broadcast(spark, sf001):
    plan = plan_of(manifest_jobs.split_servable_tenants(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
