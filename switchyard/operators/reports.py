"""Reports across intake sources: what arrived, what was lost, and where it went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.jsonvalues import array_field, is_object, string_field
from switchyard.functions.text import strip_whitespace
from switchyard.operators import extract as x
from switchyard.operators import groups as g
from switchyard.operators.common import or_empty
from switchyard.sources.concatenated import split_delivery_files
from switchyard.sources.documents import under_directory
from switchyard.sources.requests import read_id_lists, read_lookup_requests

PRESENCE_FLAGS = ("in_sessions", "recorded", "in_landing", "has_event", "ingested")
CSV_DIRECTORY = "requests/csv"
DELIVERY_DIRECTORY = "feeds/firehose"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def reconcile_conversations(sessions: DataFrame, landing: DataFrame, events: DataFrame, ingested: DataFrame) -> DataFrame:
    """Which sources have each conversation, ignoring the case of its id.

    ``sessions`` has ``conversacion_id`` and ``interaccion_grabada``, the
    others an id in ``id``, ``conversation_id`` and ``conversacion_id``.
    Null and empty ids are left out; flags are never null.
    """
    def seen(frame: DataFrame, column: str, **flags: Column) -> DataFrame:
        return frame.where(F.col(column) != "").select(
            F.lower(column).alias("conversacion_id"), *[flags.get(f, F.lit(False)).alias(f) for f in PRESENCE_FLAGS])

    yes = F.lit(True)
    rows = _union([
        seen(sessions, "conversacion_id", in_sessions=yes, recorded=F.coalesce("interaccion_grabada", F.lit(False))),
        seen(landing, "id", in_landing=yes),
        seen(events, "conversation_id", has_event=yes),
        seen(ingested, "conversacion_id", ingested=yes),
    ])
    return rows.groupBy("conversacion_id").agg(*[F.bool_or(f).alias(f) for f in PRESENCE_FLAGS])


def with_use_case(interactions: DataFrame, first_queue: DataFrame) -> DataFrame:
    """Add ``cola_nombre`` and ``caso_uso_nombre`` of each conversation's first queue.

    Both stay null where the conversation is null, empty or was in no
    eligible queue; a queue without a use case counts as ``CASO_USO_UNKNOWN``.
    Every interaction stays once, as ``first_queue`` has a conversation once.
    """
    use_case = F.nullif(strip_whitespace(F.col("caso_uso_nombre")), F.lit(""))
    queues = first_queue.where(F.col("conversacion_id") != "").select(
        F.lower("conversacion_id").alias("_conversation"), "cola_nombre",
        F.coalesce(use_case, F.lit(g.UNKNOWN_USE_CASE)).alias("caso_uso_nombre"))
    return interactions.join(queues, F.lower(interactions["conversacion_id"]) == queues["_conversation"], "left").drop("_conversation")


def _outcome(frame: DataFrame, source: str, rejected: Column | None = None, records: Column | int = 0,
             skipped: Column | int = 0, displaced: Column | int = 0, unknown: Column | None = None) -> DataFrame:
    """Part of a file's outcome; the parts of a file add up."""
    def count(value: Column | int) -> Column:
        return (value if isinstance(value, Column) else F.lit(value)).cast("bigint")

    return frame.select(
        "source_path", F.lit(source).alias("source"), (F.lit(False) if rejected is None else rejected).alias("rejected"),
        count(records).alias("records"), count(skipped).alias("skipped"), count(displaced).alias("displaced"),
        (F.lit(None).cast("string") if unknown is None else unknown).alias("unknown"))


def _listed(files: DataFrame, directory: str) -> DataFrame:
    return files.where(under_directory(F.col("path"), directory)).select(F.col("path").alias("source_path"))


def _delivery_outcomes(files: DataFrame, tenants: DataFrame) -> DataFrame:
    """One part per record and external tenant id in it."""
    organizations = array_field(F.try_parse_json("json"), "$.organizations")
    external = F.transform(F.filter(organizations, is_object), lambda o: string_field(o, "$.organization_id"))
    records = split_delivery_files(files, DELIVERY_DIRECTORY, require_objects=True)
    entries = records.select("source_path", "error", F.posexplode_outer(F.array_distinct(external)).alias("pos", "external_id"))
    mapped = x.map_tenant_alias(entries, tenants.dropDuplicates(["external_id"]))
    first = F.coalesce("pos", F.lit(0)) == 0
    return _outcome(mapped, "delivery", F.col("error").isNotNull(), first, unknown=F.when(~F.col("known"), F.col("external_id")))


def intake_outcomes(requests: DataFrame, feeds: DataFrame, tenants: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Outcome of every request and feed file, one row per file.

    ``csv_rows`` are the parsed rows of the pair, recording and use-case
    exports among ``requests``, rejected files included (see
    ``split_csv_exports``).  A rejected file has null counts and unknown
    tenants.  ``records`` counts tenant entries of id lists, lookup requests,
    rows of exports, events and delivery records; ``skipped`` rows and events
    lack an id; ``displaced`` rows name another use case than their
    conversation's first row.  Files without any content count as read.
    """
    rejected = F.col("reason").isNotNull()
    events = x.event_files(feeds).where(F.col("organization_id").isNotNull())
    conversation, communication = x.event_session_pair(F.col("doc"))
    name = F.lower(F.substring_index("source_path", "/", -1))
    is_pairs = name.like(g.PAIRS_LIKE)
    exports = _listed(requests, CSV_DIRECTORY).where(is_pairs | name.like(g.RECORDINGS_LIKE) | name.like(g.USECASES_LIKE))
    # Rejected exports have no row number; pairs exports without a communication column have null ids.
    unusable = F.col("row_number").isNull() | (is_pairs & F.col("communication_id").isNull())
    displaced = g.first_group_wins(g.use_case_rows(csv_rows.where(name.like(g.USECASES_LIKE)))).where("displaced")
    parts = _union([
        _outcome(read_id_lists(requests), "id_list", rejected, F.size("entries")),
        _outcome(read_lookup_requests(requests), "lookup", rejected, F.size("reqs")),
        _outcome(exports, "csv"),
        _outcome(g.clean_id_rows(csv_rows), "csv", unusable, 1, ~F.col("valid")),
        _outcome(displaced, "csv", displaced=1),
        _outcome(events, "event", F.col("error").isNotNull(), 1, conversation.isNull() | communication.isNull()),
        _outcome(_listed(feeds, DELIVERY_DIRECTORY), "delivery"),
        _delivery_outcomes(feeds, tenants),
    ])
    files = parts.groupBy("source_path", "source").agg(
        F.bool_or("rejected").alias("rejected"), *[F.sum(c).alias(c) for c in ("records", "skipped", "displaced")],
        F.sort_array(F.collect_set("unknown")).alias("unknown_tenants"))
    read = ~F.col("rejected")
    return files.select(
        "source_path", "source", F.when(read, F.lit("read")).otherwise(F.lit("rejected")).alias("status"),
        *[F.when(read, F.col(c)).alias(c) for c in ("records", "skipped", "displaced")],
        F.when(read, or_empty(F.col("unknown_tenants"), "string")).alias("unknown_tenants"))
