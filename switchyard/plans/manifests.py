"""Work-manifest job: any id source to manifests, their index and a failure report."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators.manifests import (
    FRAGMENT_ORDER,
    GROUP_COLUMNS,
    Flow,
    assemble_manifests,
    expand_request_stages,
    failed_tenants,
    fan_out_flows,
    flows_frame,
    manifest_fragments,
    manifest_index,
    split_servable_tenants,
    with_locations,
)
from switchyard.session import work_path
from switchyard.sinks.manifests import write_manifests

MANIFEST_SUMMARY_COLUMNS = ["location", "tag", "organization_id", "date", "id_count", "stages", "failed_count"]


@dataclass
class ManifestRun:
    """Lazy outputs of a manifest run.

    ``manifests`` has a row per manifest, ``items`` the ids of the run and
    ``fanned`` those of each flow.
    ``checks`` names reports on the input (rejected files, skipped rows and
    the like).  Once written, ``written`` lists the manifests' locations below ``root`` and
    ``reports`` the folder of each check's table.
    """

    manifests: DataFrame
    index: DataFrame
    failed: DataFrame
    split: DataFrame
    stages: DataFrame
    items: DataFrame
    fanned: DataFrame
    root: str | None = None
    written: list[str] | None = None
    checks: dict[str, DataFrame] = field(default_factory=dict)
    reports: dict[str, str] = field(default_factory=dict)


def build_manifests(
    items: DataFrame,
    flows: list[Flow],
    endpoints: DataFrame,
    tenants: DataFrame,
    day: str | None,
    token: str = "{token}",
    use_cases: DataFrame | None = None,
    repeats: bool = False,
) -> ManifestRun:
    """Compose fan-out, server split, request stages, failures and documents.

    ``items``: ``organization_id, id_kind, id, id2`` (plus group columns for
    grouped sources, and ``day`` for a backfill of many landing days, which
    then gives one manifest per flow, day and tenant under ``<tag>/<date>/``).
    A repeated id is listed once, unless ``repeats`` are to stay.  ``flows`` is
    an already validated selection, so an invalid selection has failed before
    this is called.  ``use_cases`` is the catalog that decides which use cases
    need a location of their own (see :func:`with_locations`).
    """
    spark = items.sparkSession
    # The id set feeds the fan-out, the server split, the failure report and
    # the documents; it is written once as a table under the checkpoint
    # folder so the source is scanned and parsed once, lineage is cut and
    # every branch plans against a small table.
    if not repeats:
        destination = [c for c in GROUP_COLUMNS[1:] if c in items.columns]
        keys = [c for c in items.columns if c not in destination]
        place = F.min(F.struct(*destination)).alias("_dest") if destination else None
        items = items.groupBy(*keys).agg(place).select(*keys, "_dest.*") if destination else items.distinct()
    staged_items = work_path(spark, "manifest-items")
    items.write.parquet(staged_items)
    items = spark.read.parquet(staged_items)
    selected = flows_frame(spark, flows)
    fanned = fan_out_flows(items, selected)
    split = split_servable_tenants(fanned, tenants)
    stages = expand_request_stages(split, endpoints, selected, token)
    dated = "day" in items.columns
    failed = failed_tenants(split, items)
    manifests = with_locations(assemble_manifests(fanned, stages, split, failed, day), use_cases, dated)
    index = manifest_index(manifests, failed)
    return ManifestRun(manifests=manifests, index=index, failed=failed, split=split, stages=stages, items=items, fanned=fanned)


def write_run(run: ManifestRun, output_root: str) -> ManifestRun:
    """Write every manifest document to its location under ``output_root``.

    The rows of the manifests (not their ids) are first written once as a
    Parquet table under the checkpoint folder; documents, index and summaries
    are then read from that table, so the aggregation never runs twice and the
    lineage is cut.
    Each of the run's checks becomes a Parquet table of its own under
    ``_reports/<name>/``; tables of earlier runs stay.
    """
    spark = run.manifests.sparkSession
    staged_path = work_path(spark, "manifest-runs")
    run.manifests.write.parquet(staged_path)
    run.manifests = spark.read.parquet(staged_path)
    run.index = manifest_index(run.manifests, run.failed)
    fragments = manifest_fragments(run.manifests, run.fanned, run.failed, run.items)
    run.root = output_root
    run.written = write_manifests(fragments, output_root, FRAGMENT_ORDER)
    for name, report in run.checks.items():
        run.reports[name] = f"{output_root.rstrip('/')}/_reports/{name}/{uuid.uuid4().hex}"
        report.write.parquet(run.reports[name])
    return run


def manifest_summary(run: ManifestRun) -> DataFrame:
    """One row per manifest: location, tag, tenant, date, id count, stages, failed count."""
    return run.manifests.select(*MANIFEST_SUMMARY_COLUMNS)


def union_items(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
