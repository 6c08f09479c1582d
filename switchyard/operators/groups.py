"""Id rows from CSV exports and their grouping by use case.

CSV rows carry their file path and line number, so "first row" means file
order: path, then ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.tenants import normalize_tenant_code
from switchyard.functions.text import strip_whitespace

UNKNOWN_USE_CASE = "CASO_USO_UNKNOWN"
PAIRS_LIKE = r"pairs\_%.csv"
RECORDINGS_LIKE = r"recordings\_%.csv"
USECASES_LIKE = r"usecases\_%.csv"


def _stripped(name: str):
    return strip_whitespace(F.col(name))


def clean_id_rows(rows: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Strip values; a row is valid with non-empty tenant and conversation
    and, for pairs files (``pairs_*.csv``), a non-empty communication id.

    One row per input row: ``source_path, row_number, organizacion,
    conversation_id, communication_id, valid``.
    """
    is_pairs = F.lower(F.substring_index(F.col("source_path"), "/", -1)).like(PAIRS_LIKE)
    org, conv, comm = _stripped("organizacion"), _stripped("conversation_id"), _stripped("communication_id")
    valid = (
        F.coalesce(org != F.lit(""), F.lit(False))
        & F.coalesce(conv != F.lit(""), F.lit(False))
        & (~is_pairs | F.coalesce(comm != F.lit(""), F.lit(False)))
    )
    return rows.select(
        "source_path",
        "row_number",
        org.alias("organizacion"),
        conv.alias("conversation_id"),
        comm.alias("communication_id"),
        valid.alias("valid"),
    )


def rejected_pair_files(rows: DataFrame) -> DataFrame:
    """Pairs exports whose rows lack a ``communicationId`` column.

    An absent column reads as null (a present, empty value is ``''``), so a
    pairs file with a null communication id has no such column and is
    rejected whole rather than having every row skipped.
    """
    is_pairs = F.lower(F.substring_index(F.col("source_path"), "/", -1)).like(PAIRS_LIKE)
    return (
        rows.where(is_pairs & F.col("communication_id").isNull())
        .select("source_path", F.lit("missing communicationId column").alias("reason"))
        .distinct()
    )


def skipped_per_file(cleaned: DataFrame) -> DataFrame:
    """``source_path, rows, skipped`` counts of cleaned CSV rows."""
    return cleaned.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).alias("skipped")
    )


def csv_export_ids(cleaned: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Distinct ``(organization_id, id_kind, id, id2)`` of valid rows:
    pairs files give transcript sessions, recordings files give recordings.
    Rows of ``rejected`` files (see :func:`rejected_pair_files`) are left out."""
    if rejected is not None:
        cleaned = cleaned.join(rejected.select("source_path"), "source_path", "left_anti")
    name = F.lower(F.substring_index(F.col("source_path"), "/", -1))
    kind = F.when(name.like(PAIRS_LIKE), F.lit("transcript_session")).when(
        name.like(RECORDINGS_LIKE), F.lit("recording")
    )
    return (
        cleaned.where(F.col("valid"))
        .select(
            F.col("organizacion").alias("organization_id"),
            kind.alias("id_kind"),
            F.col("conversation_id").alias("id"),
            F.when(kind == "transcript_session", F.col("communication_id")).alias("id2"),
        )
        .where(F.col("id_kind").isNotNull())
        .distinct()
    )


def use_case_rows(rows: DataFrame) -> DataFrame:
    """Valid use-case rows with stripped values and blank use cases named
    ``CASO_USO_UNKNOWN``."""
    use_case = _stripped("caso_uso_nombre")
    out = rows.select(
        "source_path",
        "row_number",
        _stripped("organizacion").alias("organization_id"),
        _stripped("conversation_id").alias("conversacion_id"),
        F.when(F.coalesce(use_case, F.lit("")) == F.lit(""), F.lit(UNKNOWN_USE_CASE)).otherwise(use_case).alias(
            "caso_uso_nombre"
        ),
        _stripped("bucket_nombre").alias("bucket_nombre"),
        _stripped("prefix_nombre").alias("prefix_nombre"),
    )
    return out.where(
        F.coalesce(F.col("organization_id") != F.lit(""), F.lit(False))
        & F.coalesce(F.col("conversacion_id") != F.lit(""), F.lit(False))
    )


def first_group_wins(rows: DataFrame, order: tuple[str, ...] = ("source_path", "row_number")) -> DataFrame:
    """Mark rows displaced from their id's first use case within a tenant.

    Adds ``winning_caso_uso`` (the use case of the id's first row by
    ``order``) and ``displaced`` (true when the row names another one).  The
    winner is an aggregate (``min_by``), so a hot id is reduced map-side
    before the shuffle, and joined back on (tenant, id), which adaptive
    execution splits when one id is skewed.
    """
    key = ["organization_id", "conversacion_id"]
    rank = F.struct(*[F.col(c) for c in order])
    winners = rows.groupBy(*key).agg(F.min_by("caso_uso_nombre", rank).alias("winning_caso_uso"))
    return rows.join(winners, key, "inner").withColumn(
        "displaced", F.col("caso_uso_nombre") != F.col("winning_caso_uso")
    )


def displaced_per_tenant(marked: DataFrame) -> DataFrame:
    return marked.groupBy("organization_id").agg(F.count_if(F.col("displaced")).alias("displaced_rows"))


def group_by_use_case(marked: DataFrame) -> DataFrame:
    """One row per (tenant, use case) of non-displaced rows: the smallest
    destination pair, ``id_count`` and the sorted distinct ids.
    """
    key = ["organization_id", "caso_uso_nombre"]
    kept = marked.where(~F.col("displaced"))
    dest = kept.groupBy(*key).agg(F.min(F.struct("bucket_nombre", "prefix_nombre")).alias("_dest"))
    lists = kept.select(*key, "conversacion_id").distinct().groupBy(*key).agg(F.sort_array(F.collect_list("conversacion_id")).alias("ids"))
    return lists.join(dest, key, "inner").select(
        "organization_id",
        "caso_uso_nombre",
        F.col("_dest.bucket_nombre").alias("bucket_nombre"),
        F.col("_dest.prefix_nombre").alias("prefix_nombre"),
        F.size("ids").cast("bigint").alias("id_count"),
        "ids",
    )


def check_group_destinations(marked: DataFrame) -> DataFrame:
    """Tenant use cases whose non-displaced rows name two or more destinations.

    ``destinations`` counts distinct (bucket, prefix) pairs; ``pairs`` lists
    them as ``bucket/prefix`` sorted and joined by `` | ``.  Empty means valid.
    """
    kept = marked.where(~F.col("displaced"))
    dest = F.struct(F.col("bucket_nombre"), F.col("prefix_nombre"))
    grouped = kept.groupBy("organization_id", "caso_uso_nombre").agg(F.sort_array(F.collect_set(dest)).alias("_pairs"))
    text = F.transform(
        F.col("_pairs"),
        lambda p: F.concat(F.coalesce(p["bucket_nombre"], F.lit("")), F.lit("/"), F.coalesce(p["prefix_nombre"], F.lit(""))),
    )
    return grouped.where(F.size("_pairs") > 1).select(
        "organization_id",
        "caso_uso_nombre",
        F.size("_pairs").cast("bigint").alias("destinations"),
        F.array_join(text, " | ").alias("pairs"),
    )


def route_by_use_case(marked: DataFrame) -> DataFrame:
    """One row per (tenant, id): its use case and the destination of its first row."""
    w = Window.partitionBy("organization_id", "conversacion_id").orderBy("source_path", "row_number")
    first = marked.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return first.select("organization_id", "caso_uso_nombre", "conversacion_id", "bucket_nombre", "prefix_nombre")


def routed_use_case_rows(routed: DataFrame) -> DataFrame:
    """Routed rows (from the routing tables) as use-case rows.

    Each routed conversation has a single first queue, hence one use case,
    so no row is displaced; blank use cases become ``CASO_USO_UNKNOWN``.
    """
    use_case = strip_whitespace(F.col("caso_uso_nombre"))
    return routed.select(
        F.col("organizacion_id").alias("organization_id"),
        F.col("conversacion_id"),
        F.when(F.coalesce(use_case, F.lit("")) == F.lit(""), F.lit(UNKNOWN_USE_CASE)).otherwise(use_case).alias(
            "caso_uso_nombre"
        ),
        strip_whitespace(F.col("bucket_nombre")).alias("bucket_nombre"),
        strip_whitespace(F.col("prefix_nombre")).alias("prefix_nombre"),
        F.lit(False).alias("displaced"),
        *[c for c in routed.columns if c == "day"],
    ).where(F.col("organization_id").isNotNull())


def catalog_use_cases(queues: DataFrame) -> DataFrame:
    """Every ``(organization_id, caso_uso_nombre)`` that the queue catalog can route to."""
    tenants = queues.withColumn("organizacion_id", normalize_tenant_code(F.col("organizacion_id")))
    rows = routed_use_case_rows(tenants.withColumn("conversacion_id", F.lit(None).cast("string")))
    return rows.select("organization_id", "caso_uso_nombre").distinct()
