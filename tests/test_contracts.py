"""Contract ingest operators on invented records."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from switchyard.operators import contracts as c
from switchyard.plans.ingest import ingest_contract, ingest_contracts
from switchyard.sources.documents import scan_json_documents

NOW = datetime(2026, 10, 1, 6, 0, tzinfo=timezone.utc)
SRC = "bucket/exports/ABC"


def record(trace, ended, name=" José ", conv="c1", turns=7, **extra):
    doc = {"name": name, "conv": conv, "trace": trace, "ended": ended, "turns": turns,
           "messages": [{"role": "a", "content": "hola ñ"}]}
    doc.update(extra)
    return json.dumps(doc, ensure_ascii=False)


def docs_of(spark, files):
    return scan_json_documents(files, SRC, keep_doc=True).where(F.col("error").isNull())


def test_attribute_integrity_flags_mismatches(spark):
    core = spark.createDataFrame([("k1",), ("k2",), ("k3",)], "registro_id string")
    attributes = spark.createDataFrame(
        [("k1", "a"), ("k1", "b"), ("k2", "a"), ("k9", "a"), ("k9", "b")], "registro_id string, atributo_nombre string"
    )
    row = c.attribute_integrity(core, attributes, 2).first().asDict()
    assert row == {"core_rows": 3, "attribute_rows": 5, "expected_attribute_rows": 6, "orphan_attribute_keys": 1,
                   "core_keys_without_attributes": 1, "keys_with_wrong_count": 1}
