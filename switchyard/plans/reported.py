"""Reports that jobs write beside their result: what was rejected, skipped or doubtful."""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchyard.session import work_path


def staged(frame: DataFrame, name: str) -> DataFrame:
    """``frame``, written once, so that a result and its reports come from the same parsed rows."""
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def with_reports(result: DataFrame, folder: str | None, **reports: DataFrame) -> DataFrame:
    """Write each report as a table ``<folder>/<name>`` and return ``result``.

    Without a folder they go to a new one in ``reports`` under the checkpoint
    folder.  Reports of earlier runs are never replaced: a folder that holds
    one of the same name is an error.
    """
    folder = (folder or work_path(result.sparkSession, "reports")).rstrip("/")
    for name, report in reports.items():
        report.write.parquet(f"{folder}/{name}")
    return result
