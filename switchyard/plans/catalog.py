"""Table loading and the fixed parameters of the packaged jobs.

Each packaged job is a function ``(spark, data_dir) -> DataFrame`` that reads
the intake tables (Parquet, one folder per table name) below ``data_dir``
and runs one operator or job with the parameters below.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from switchyard.session import configure

# Run identity and processing instant of the packaged jobs.
RUN_ID = "run-20261001T060000Z"
NOW = datetime(2026, 10, 1, 6, 0, 0, tzinfo=timezone.utc)
# The span the intake tables cover (late files land up to a month after it).
FIRST_DAY = date(2026, 7, 1)
LAST_DAY = date(2026, 10, 31)
SPAN = (FIRST_DAY, LAST_DAY)
ALL_DAYS = (date.min, date.max)
# A landing day with traffic for every tenant, used by the per-day jobs.
LANDING_DAY = date(2026, 8, 16)
# A day with delivery files, used by the delivery manifest job.
DELIVERY_DAY = date(2026, 9, 7)
# The contract packaged single-contract jobs run.
CONTRACT_PATH = "contracts/ctl_trx_bva_sac_transcripciones.json"
# Flows of the packaged manifest jobs.
ID_LIST_FLOW = "encuestas"
RECORDINGS_FLOW = "grabaciones"
DELIVERY_FLOW = "eventos_transcripcion"
# Most ids in one document of a manifest that is written in parts.
PART_IDS = 1_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one intake table (``<data_dir>/<name>.parquet``)."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
