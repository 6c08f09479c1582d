"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from switchyard.session import configure


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="switchyard-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("switchyard-tests")
        .config("spark.driver.memory", "3g")  # Spark copies a file of 135 MB several times
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="switchyard-case-")


def listing(spark, files: dict[str, bytes | str]):
    """A file listing DataFrame (``path, content``) from a dict of objects."""
    rows = [(p, c.encode("utf-8") if isinstance(c, str) else c) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, content binary")


def written_documents(run) -> dict[str, dict]:
    """The manifests that a run has written, parsed, by location."""
    out = {}
    for location in run.written:
        with open(os.path.join(run.root, location), encoding="utf-8") as file:
            out[location] = json.load(file)
    return out
