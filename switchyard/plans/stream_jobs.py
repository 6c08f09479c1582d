"""Packaged streaming jobs: each reads an object archive table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.plans.catalog import NOW, RUN_ID, load
from switchyard.plans.contract_jobs import _contract
from switchyard.session import configure, work_path
from switchyard.streaming import streams as s


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_path(spark, "streams", name)
    return f"{root}/output", f"{root}/checkpoint"


def stream_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery files streamed into per-tenant pairs."""
    configure(spark)
    output, checkpoint = _paths(spark, "delivery")
    stream = s.object_stream(spark, data_dir, "feed_files")
    return s.stream_delivery_files(stream, load(spark, data_dir, "tenants"), output, checkpoint, f"{output}-unknown")


def stream_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event files streamed into per-tenant pairs."""
    configure(spark)
    output, checkpoint = _paths(spark, "events")
    stream = s.object_stream(spark, data_dir, "feed_files")
    return s.stream_event_files(stream, output, checkpoint, f"{output}-problems")


def stream_unit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit lists streamed into dated unit work items and refreshed manifests."""
    configure(spark)
    output, checkpoint = _paths(spark, "units")
    stream = s.object_stream(spark, data_dir, "landing_files")
    return s.stream_unit_lists(
        stream, load(spark, data_dir, "flows"), load(spark, data_dir, "endpoints"), load(spark, data_dir, "tenants"),
        output, checkpoint, f"{output}-manifests",
    )


def stream_contract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packaged contract's files streamed through ingest, once each."""
    configure(spark)
    output, checkpoint = _paths(spark, "ingest")
    stream = s.object_stream(spark, data_dir, "transcript_files")
    best = s.stream_contract_ingest(stream, _contract(spark, data_dir), RUN_ID, NOW, output, checkpoint)
    return best.select("interaccion_id", "conversacion_id", "interaccion_fecha_fin", "consumidor_nombre", "source_file")
