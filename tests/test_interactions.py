"""Publishing two tables at once, quality rules and encrypted columns."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from switchyard.plans import contract_jobs, ingest, interaction_jobs
from switchyard.plans.catalog import CONTRACT_PATH, NOW, load


def parts(folder: str) -> list[str]:
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")]


def test_failed_attribute_write_leaves_no_core_rows(spark, sf001, tmp_dir, monkeypatch):
    contract = contract_jobs._contract(spark, sf001)
    files = load(spark, sf001, "transcript_files")
    paths = f"{tmp_dir}/core", f"{tmp_dir}/attributes"
    whole = ingest.eav_output
    monkeypatch.setattr(ingest, "eav_output", lambda tech, k: whole(tech, k).withColumn("atributo_valor", F.raise_error(F.lit("made to fail"))))
    with pytest.raises(Exception, match="made to fail"):
        ingest.ingest_contract(files, contract, "r1", NOW, *paths)
    assert parts(tmp_dir) == []
    monkeypatch.undo()
    done = ingest.ingest_contract(files, contract, "r1", NOW, *paths)
    assert spark.read.parquet(paths[0]).count() == done.core_rows > 0
    assert spark.read.parquet(paths[1]).count() == done.attribute_rows
    assert not [d for d in os.listdir(paths[0]) if d.startswith("_staging")]


def test_quality_report_equals_brute_force(spark, sf001):
    report = Counter(map(tuple, interaction_jobs.interaction_quality_report(spark, sf001).where(F.col("contract_path") == CONTRACT_PATH).select(
        "source_path", "rule_type", "column_name", "value").collect()))
    rows = contract_jobs.contract_apply_rules(spark, sf001).collect()
    times, expected = Counter(r["interaccion_id"] for r in rows), Counter()
    for r in rows:
        values = {k: v for k, v in r.asDict().items() if k not in ("source_path", "_error", "error")}
        for name, value in values.items():
            if value is None and name not in ("consumidor_tipo_persona", "interaccion_resultado"):
                expected[r["source_path"], "not_null", name, None] += 1
        for kind, name, pattern in (("numeric", "consumidor_id", "[0-9]+"), ("uuid", "conversacion_id", "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")):
            if values[name] is not None and not re.fullmatch(pattern, values[name]):
                expected[r["source_path"], kind, name, values[name]] += 1
        if values["interaccion_id"] is not None and times[values["interaccion_id"]] > 1:
            expected[r["source_path"], "unique", "interaccion_id", values["interaccion_id"]] += 1
    assert report == expected and {k[1] for k in expected} >= {"not_null", "unique"}
