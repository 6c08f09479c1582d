"""Packaged jobs over id lists and CSV exports.

Jobs with a ``reports`` argument write what they rejected or skipped to that
folder (see :func:`switchyard.plans.reported.with_reports`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import extract as x
from switchyard.operators import groups as g
from switchyard.plans.catalog import load
from switchyard.plans.reported import staged, with_reports
from switchyard.sources.requests import scan_csv_ids as _scan_csv
from switchyard.sources.requests import scan_id_lists as _scan_id_lists


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "request_files")


def scan_id_lists(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """One row per listed id of every accepted id-list file; reports ``rejected_files``."""
    ids, rejected = _scan_id_lists(_requests(spark, data_dir))
    return with_reports(ids, reports, rejected_files=rejected)


def ids_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids per tenant over all id lists."""
    return x.ids_by_tenant(scan_id_lists(spark, data_dir))


def ordered_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's sorted id list."""
    return x.ordered_id_lists(ids_by_tenant(spark, data_dir)).select("organization_id", "id_count", "ids")


def scan_csv_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of every CSV export."""
    return _scan_csv(_requests(spark, data_dir))[0]


def csv_rows(spark: SparkSession, data_dir: str, *names: str) -> tuple[DataFrame, DataFrame]:
    """Parsed rows of the exports with these names, written once, and the rejected files."""
    def named(frame):
        name = F.lower(F.substring_index("source_path", "/", -1))
        return frame.where(F.greatest(*[name.like(n) for n in names], F.lit(False)))

    rows, rejected = _scan_csv(_requests(spark, data_dir))
    return staged(named(rows), "csv-rows"), named(rejected)


def clean_id_rows(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Stripped pair and recording rows with a validity flag; reports ``skipped_rows`` per file."""
    cleaned = g.clean_id_rows(csv_rows(spark, data_dir, g.PAIRS_LIKE, g.RECORDINGS_LIKE)[0])
    return with_reports(cleaned, reports, skipped_rows=g.skipped_per_file(cleaned))


def csv_export_ids(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Clean per-tenant ids of pair and recording exports; reports ``skipped_rows`` per file and ``rejected_files``."""
    rows, rejected = csv_rows(spark, data_dir, g.PAIRS_LIKE, g.RECORDINGS_LIKE)
    cleaned, no_pairs = g.clean_id_rows(rows), g.rejected_pair_files(rows)
    return with_reports(g.csv_export_ids(cleaned, no_pairs), reports, skipped_rows=g.skipped_per_file(cleaned),
                        rejected_files=rejected, files_without_pairs=no_pairs)


def _use_case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.use_case_rows(csv_rows(spark, data_dir, g.USECASES_LIKE)[0])


def first_group_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use-case rows marked displaced when their id's first use case differs."""
    marked = g.first_group_wins(_use_case_rows(spark, data_dir))
    return marked.select(
        "source_path", "row_number", "organization_id", "conversacion_id", "caso_uso_nombre", "winning_caso_uso",
        "displaced",
    )


def group_by_use_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids grouped by tenant and use case with their destination."""
    grouped = g.group_by_use_case(g.first_group_wins(_use_case_rows(spark, data_dir)))
    return grouped.select("organization_id", "caso_uso_nombre", "bucket_nombre", "prefix_nombre", "id_count", "ids")


def check_group_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant use cases naming more than one destination."""
    return g.check_group_destinations(g.first_group_wins(_use_case_rows(spark, data_dir)))


def route_by_use_case_csv(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Each exported id with its first use case and destination.

    Reports ``displaced_rows`` per tenant and ``destinations`` (use cases that name two).
    """
    marked = g.first_group_wins(_use_case_rows(spark, data_dir))
    return with_reports(g.route_by_use_case(marked), reports, displaced_rows=g.displaced_per_tenant(marked),
                        destinations=g.check_group_destinations(marked))
