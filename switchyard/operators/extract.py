"""Id extraction from landed documents, event files and delivery records.

All kinds of one landing day come out of a single scan: each conversation
is turned into an array of ``(id_kind, id, id2)`` items by higher-order
functions over ``VARIANT`` values, then exploded once and de-duplicated
(map-side partial aggregation first, so repeated ids never cross the
network twice).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.jsonvalues import array_field, is_json_true, is_object, nonempty_string, string_field
from switchyard.functions.paths import file_name, tenant_from_path
from switchyard.operators.common import (
    ITEM_TYPE,
    PAIR_TYPE,
    dimension,
    empty_array,
    or_empty,
)
from switchyard.sources.documents import decode_documents, landing_day_listing, under_directory

DETAILS_BASE = "landing/conversations_details"
UNITS_BASE = "landing/management_units"
EVENTS_BASE = "feeds/transcript_events"
DELIVERY_BASE = "feeds/firehose"

CONVERSATION_KINDS = ("conversation", "survey", "transcript_session", "recording")
UNIT_KINDS = ("management_unit", "management_unit_schedule", "business_unit")
ITEM_COLUMNS = ["organization_id", "id_kind", "id", "id2"]


# --------------------------------------------------------------------------
# Envelope
# --------------------------------------------------------------------------

def endpoint_list(doc: Column) -> Column:
    return array_field(doc, "$.endpoint")


def unnest_envelope(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(elements, skipped)`` of documents with ``organization_id, source_path, doc``.

    ``elements``: one row per element of the top-level ``endpoint`` array,
    ``position`` from 0, the element as JSON text and ``is_object``.
    ``skipped``: documents whose ``endpoint`` is absent or not an array.
    """
    with_list = docs.withColumn("_endpoint", endpoint_list(F.col("doc")))
    skipped = with_list.where(F.col("_endpoint").isNull()).select(
        "organization_id", "source_path", F.lit("no endpoint list").alias("reason")
    )
    elements = with_list.where(F.col("_endpoint").isNotNull()).select(
        "organization_id", "source_path", F.posexplode("_endpoint").alias("position", "_e")
    ).select(
        "organization_id",
        "source_path",
        F.col("position").cast("bigint").alias("position"),
        F.to_json(F.col("_e")).alias("element"),
        is_object(F.col("_e")).alias("is_object"),
    )
    return elements, skipped


# --------------------------------------------------------------------------
# Conversation-detail kinds
# --------------------------------------------------------------------------

def _item(kind: str, id_: Column, id2: Column | None = None) -> Column:
    return F.struct(
        F.lit(kind).alias("id_kind"), id_.alias("id"), (id2 if id2 is not None else F.lit(None).cast("string")).alias("id2")
    )


def conversation_items(conv: Column, kinds: tuple[str, ...] = CONVERSATION_KINDS) -> Column:
    """``ARRAY<STRUCT<id_kind, id, id2>>`` of one conversation element.

    * conversation: non-empty ``conversationId``;
    * survey: non-empty ``surveyId`` of surveys whose status is exactly
      ``Finished`` (no conversation id needed);
    * transcript_session: (conversation, session) of each session whose
      ``recording`` is the JSON ``true`` and ``mediaType`` is ``voice``;
    * recording: the conversation when any session has ``recording`` true.

    Non-object elements at any level yield nothing.
    """
    cid = nonempty_string(conv, "$.conversationId")
    parts = []
    if "conversation" in kinds:
        parts.append(F.when(cid.isNotNull(), F.array(_item("conversation", cid))).otherwise(empty_array(ITEM_TYPE)))
    if "survey" in kinds:
        surveys = or_empty(array_field(conv, "$.surveys"), "variant")
        finished = F.filter(
            surveys,
            lambda s: (string_field(s, "$.surveyStatus") == F.lit("Finished"))
            & nonempty_string(s, "$.surveyId").isNotNull(),
        )
        parts.append(F.transform(finished, lambda s: _item("survey", nonempty_string(s, "$.surveyId"))))
    participants = or_empty(array_field(conv, "$.participants"), "variant")

    def sessions(p: Column) -> Column:
        return or_empty(array_field(p, "$.sessions"), "variant")

    if "transcript_session" in kinds:
        voice = F.flatten(
            F.transform(
                participants,
                lambda p: F.transform(
                    F.filter(
                        sessions(p),
                        lambda s: is_json_true(s, "$.recording")
                        & (string_field(s, "$.mediaType") == F.lit("voice"))
                        & nonempty_string(s, "$.sessionId").isNotNull(),
                    ),
                    lambda s: _item("transcript_session", cid, nonempty_string(s, "$.sessionId")),
                ),
            )
        )
        parts.append(F.when(cid.isNotNull(), voice).otherwise(empty_array(ITEM_TYPE)))
    if "recording" in kinds:
        recorded = F.exists(participants, lambda p: F.exists(sessions(p), lambda s: is_json_true(s, "$.recording")))
        parts.append(
            F.when(cid.isNotNull() & recorded, F.array(_item("recording", cid))).otherwise(empty_array(ITEM_TYPE))
        )
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def unit_items(unit: Column, kinds: tuple[str, ...] = UNIT_KINDS) -> Column:
    """Items of one management-unit element.

    management_unit: non-empty ``id``; management_unit_schedule: (``id``,
    ``businessUnit.id``) when both are non-empty strings and
    ``businessUnit`` is an object; business_unit: ``businessUnit.id`` alone.
    """
    uid = nonempty_string(unit, "$.id")
    bid = nonempty_string(unit, "$.businessUnit.id")
    none = empty_array(ITEM_TYPE)
    parts = []
    if "management_unit" in kinds:
        parts.append(F.when(uid.isNotNull(), F.array(_item("management_unit", uid))).otherwise(none))
    if "management_unit_schedule" in kinds:
        parts.append(
            F.when(uid.isNotNull() & bid.isNotNull(), F.array(_item("management_unit_schedule", uid, bid))).otherwise(none)
        )
    if "business_unit" in kinds:
        parts.append(F.when(bid.isNotNull(), F.array(_item("business_unit", bid))).otherwise(none))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def extract_items(elements: DataFrame, items: Column, keep: tuple[str, ...] = ("organization_id",)) -> DataFrame:
    """Explode per-element item arrays and de-duplicate."""
    return (
        elements.select(*keep, F.explode(items).alias("_i"))
        .select(*keep, "_i.id_kind", "_i.id", "_i.id2")
        .distinct()
    )


def endpoint_elements(docs: DataFrame, keep: tuple[str, ...] = ("organization_id",)) -> DataFrame:
    """``keep`` columns plus ``e``: each element of every readable document's endpoint list."""
    return docs.select(*keep, F.explode(endpoint_list(F.col("doc"))).alias("e"))


def landing_docs(files: DataFrame, base: str, day: date | str, tenant: str | None = None) -> DataFrame:
    """Listed files of a landing day with their read outcome.

    ``organization_id, source_path, error, doc, has_endpoint``; ``doc`` is
    null for files that do not read.  A very large file gives several rows,
    each with a part of its endpoint list.
    """
    listed = landing_day_listing(files, base, day, tenant)
    docs = decode_documents(listed.drop("organization_id"), keep_doc=True, list_field="endpoint")
    return docs.select(
        tenant_from_path(F.col("source_path")).alias("organization_id"),
        "source_path",
        "error",
        "doc",
        endpoint_list(F.col("doc")).isNotNull().alias("has_endpoint"),
    )


def landing_day_ids(
    files: DataFrame, day, kinds: tuple[str, ...] = CONVERSATION_KINDS, tenant: str | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Ids of every conversation-fed kind for one landing day (or a range), all
    tenants, one pass.

    One row per distinct ``(organization_id, id_kind, id, id2)``; with
    ``by_day`` the landing ``day`` (from the folder) is kept as a column.
    """
    from switchyard.functions.paths import date_from_path

    docs = landing_docs(files, DETAILS_BASE, day, tenant)
    keep = ("organization_id", "day") if by_day else ("organization_id",)
    if by_day:
        docs = docs.withColumn("day", date_from_path(F.col("source_path")))
    elements = endpoint_elements(docs.where(F.col("has_endpoint")), keep)
    return extract_items(elements, conversation_items(F.col("e"), kinds), keep).select(*keep, *ITEM_COLUMNS[1:])


def kind_ids(items: DataFrame, kind: str) -> DataFrame:
    """``organization_id, id[, id2]`` of one kind."""
    picked = items.where(F.col("id_kind") == F.lit(kind))
    return picked.select("organization_id", "id", "id2")


FILE_MARKER = "__file__"


def items_and_files(files: DataFrame, day, kinds: tuple[str, ...] = CONVERSATION_KINDS) -> DataFrame:
    """Ids and read outcomes of landed details from one pass over the files.

    ``organization_id, id_kind, id, id2``, repeats kept.  A listed file is a
    row too, with ``FILE_MARKER`` as kind, its path as ``id`` and ``read`` or
    ``skipped`` as ``id2``.
    """
    docs = landing_docs(files, DETAILS_BASE, day)
    read = F.col("error").isNull() & F.col("has_endpoint")
    listed = docs.select(
        "organization_id", "source_path", read.alias("_read"), F.when(read, endpoint_list(F.col("doc"))).alias("_list")
    )
    elements = listed.select(
        "organization_id", "source_path", "_read", F.posexplode_outer("_list").alias("_pos", "e")
    )
    marker = F.struct(
        F.lit(FILE_MARKER).alias("id_kind"),
        F.col("source_path").alias("id"),
        F.when(F.col("_read"), F.lit("read")).otherwise(F.lit("skipped")).alias("id2"),
    )
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    found = F.when(F.col("e").isNotNull(), conversation_items(F.col("e"), kinds)).otherwise(empty_array(ITEM_TYPE))
    items = F.when(first, F.concat(F.array(marker), found)).otherwise(found)
    return elements.select("organization_id", F.explode(items).alias("_i")).select(
        "organization_id", "_i.id_kind", "_i.id", "_i.id2"
    )


def source_audit(files: DataFrame, day, kinds: tuple[str, ...] = CONVERSATION_KINDS) -> DataFrame:
    """Files listed, read and skipped, and distinct ids per tenant and kind.

    One row per ``(organization_id, id_kind)`` for tenants with at least one
    listed file that day; ``files_read`` counts readable files with an
    endpoint list.  File counts and id counts come out of a single
    aggregation over one pass.
    """
    exploded = items_and_files(files, day, kinds)
    counted = exploded.groupBy("organization_id", "id_kind").agg(
        F.count_distinct(F.struct("id", "id2")).alias("id_count"),
        F.count_distinct(F.when(F.col("id2") == F.lit("read"), F.col("id"))).alias("files_read"),
    )
    # At most one row per tenant and kind: fold them into one small map per
    # tenant, then lay out the kinds (no second scan, no self-join).
    per_tenant = counted.groupBy("organization_id").agg(
        F.map_from_entries(F.collect_list(F.struct("id_kind", F.struct("id_count", "files_read")))).alias("_m")
    )
    files_listed = F.col("_m")[FILE_MARKER]["id_count"]
    files_read = F.col("_m")[FILE_MARKER]["files_read"]
    return per_tenant.select(
        "organization_id", "_m", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("id_kind")
    ).select(
        "organization_id",
        "id_kind",
        files_listed.cast("bigint").alias("files_listed"),
        files_read.cast("bigint").alias("files_read"),
        (files_listed - files_read).cast("bigint").alias("files_skipped"),
        F.coalesce(F.col("_m")[F.col("id_kind")]["id_count"], F.lit(0)).cast("bigint").alias("id_count"),
    )


# --------------------------------------------------------------------------
# Management units
# --------------------------------------------------------------------------

def unit_documents(files: DataFrame, base: str = UNITS_BASE, strict_tenant: bool = True) -> DataFrame:
    """Unit-list files under ``base`` with tenant and date from the path.

    ``organization_id, date, source_path, error, doc``.  A file outside an
    ``org_id=N`` folder fails the job when ``strict_tenant`` is set.
    """
    from switchyard.functions.paths import date_from_path

    listed = files.where(under_directory(F.col("path"), base) & F.lower(F.col("path")).endswith(".json"))
    docs = decode_documents(listed.select("path", "content"), keep_doc=True)
    tenant = tenant_from_path(F.col("source_path"))
    if strict_tenant:
        tenant = F.when(
            tenant.isNull(),
            F.raise_error(F.concat(F.lit("unit list outside a tenant folder: "), F.col("source_path"))),
        ).otherwise(tenant)
    return docs.select(
        tenant.alias("organization_id"),
        date_from_path(F.col("source_path")).alias("date"),
        "source_path",
        "error",
        "doc",
    )


def unit_list_ids(files: DataFrame, kinds: tuple[str, ...] = UNIT_KINDS, base: str = UNITS_BASE,
                  keep: tuple[str, ...] = ("organization_id",)) -> DataFrame:
    """Unit, schedule-pair and business-unit ids per tenant from unit lists."""
    docs = unit_documents(files, base)
    readable = docs.where(F.col("error").isNull() & endpoint_list(F.col("doc")).isNotNull())
    elements = endpoint_elements(readable, keep)
    return extract_items(elements, unit_items(F.col("e"), kinds), keep)


def landing_unit_ids(files: DataFrame, day, kinds: tuple[str, ...] = UNIT_KINDS, by_day: bool = False) -> DataFrame:
    """Unit ids of one landing day (or a range), all tenants; with ``by_day``
    the landing ``day`` is kept as a column."""
    from switchyard.functions.paths import date_from_path

    docs = landing_docs(files, UNITS_BASE, day).where(F.col("has_endpoint"))
    keep = ("organization_id", "day") if by_day else ("organization_id",)
    if by_day:
        docs = docs.withColumn("day", date_from_path(F.col("source_path")))
    elements = endpoint_elements(docs, keep)
    return extract_items(elements, unit_items(F.col("e"), kinds), keep).select(*keep, *ITEM_COLUMNS[1:])


def skipped_landing_files(files: DataFrame, base: str, day) -> DataFrame:
    """``organization_id, source_path, reason`` of landed files that give no ids."""
    docs = landing_docs(files, base, day).where(F.col("error").isNotNull() | ~F.col("has_endpoint"))
    return docs.select("organization_id", "source_path", F.coalesce("error", F.lit("no endpoint list")).alias("reason"))


# --------------------------------------------------------------------------
# Transcript events
# --------------------------------------------------------------------------

def event_session_pair(doc: Column) -> tuple[Column, Column]:
    """(conversation id, communication id) of an event body; the communication
    is ``communicationId`` when non-empty, else ``sessionId``."""
    conversation = nonempty_string(doc, "$.detail.eventBody.conversationId")
    communication = F.coalesce(
        nonempty_string(doc, "$.detail.eventBody.communicationId"),
        nonempty_string(doc, "$.detail.eventBody.sessionId"),
    )
    return conversation, communication


def event_session_pairs(docs: DataFrame) -> DataFrame:
    """``source_path, conversation_id, communication_id, complete`` per readable event."""
    conversation, communication = event_session_pair(F.col("doc"))
    return docs.select(
        "source_path",
        conversation.alias("conversation_id"),
        communication.alias("communication_id"),
        (conversation.isNotNull() & communication.isNotNull()).alias("complete"),
    )


def event_files(files: DataFrame, base: str = EVENTS_BASE) -> DataFrame:
    """Event files with ``organization_id`` and ``event_id`` from the key."""
    listed = files.where(under_directory(F.col("path"), base) & F.lower(F.col("path")).endswith(".json"))
    docs = decode_documents(listed.select("path", "content"), keep_doc=True)
    name = file_name(F.col("source_path"))
    return docs.select(
        tenant_from_path(F.col("source_path")).alias("organization_id"),
        F.regexp_replace(name, r"(?i)\.json$", "").alias("event_id"),
        "source_path",
        "error",
        "doc",
    )


def transcript_event_ids(files: DataFrame, base: str = EVENTS_BASE) -> tuple[DataFrame, DataFrame]:
    """``(pairs, problems)`` of single transcript-event files.

    ``pairs``: one row per complete event file (two events with the same
    pair both appear).  ``problems``: unreadable and incomplete events with
    tenant, event id and status.
    """
    docs = event_files(files, base)
    conversation, communication = event_session_pair(F.col("doc"))
    resolved = docs.select(
        "organization_id", "event_id", "source_path",
        conversation.alias("conversation_id"), communication.alias("communication_id"),
        F.when(F.col("error").isNotNull(), F.lit("unreadable"))
        .when(conversation.isNull() | communication.isNull(), F.lit("incomplete"))
        .otherwise(F.lit("ok")).alias("status"),
    ).where(F.col("organization_id").isNotNull())
    pairs = resolved.where(F.col("status") == "ok").select(
        "organization_id", "event_id", "conversation_id", "communication_id"
    )
    problems = resolved.where(F.col("status") != "ok").select(
        "organization_id", "event_id", "source_path", "status"
    )
    return pairs, problems


def resolve_event_ids(files: DataFrame, requested: DataFrame, base: str = EVENTS_BASE) -> DataFrame:
    """Look requested ``(organization_id, event_id)`` up as event files.

    One row per request: ``ok`` with both ids, ``incomplete`` with what was
    found, or ``missing`` when the file is absent or unreadable.  Requests
    are joined to the listing on the object key; a request set that passes
    the size check is broadcast, so the listing (with contents) is streamed,
    never shuffled, and only requested files are decoded.
    """
    keyed = requested.select(
        "organization_id",
        "event_id",
        F.concat(
            F.lit(base.rstrip("/") + "/org_id="), F.substring_index(F.col("organization_id"), "-", -1),
            F.lit("/"), F.col("event_id"), F.lit(".json"),
        ).alias("path"),
    )
    listed = files.where(under_directory(F.col("path"), base)).select("path", "content")
    found = listed.join(dimension(keyed), "path", "inner")
    docs = decode_documents(found, keep_doc=True, extra=("organization_id", "event_id"))
    conversation, communication = event_session_pair(F.col("doc"))
    resolved = docs.select(
        "organization_id",
        "event_id",
        F.when(F.col("doc").isNull(), F.lit("missing"))
        .when(conversation.isNotNull() & communication.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("incomplete")).alias("status"),
        conversation.alias("conversation_id"),
        communication.alias("communication_id"),
    )
    absent = keyed.join(found.select("path"), "path", "left_anti").select(
        "organization_id", "event_id", F.lit("missing").alias("status"),
        F.lit(None).cast("string").alias("conversation_id"), F.lit(None).cast("string").alias("communication_id"),
    )
    return resolved.unionByName(absent)


# --------------------------------------------------------------------------
# Delivery records
# --------------------------------------------------------------------------

def map_tenant_alias(values: DataFrame, tenants: DataFrame, column: str = "external_id") -> DataFrame:
    """Add ``organization_id`` and ``known`` to rows with an external tenant id.

    A ``tenants.external_id`` match gives its ``organization_id``; a value
    starting ``org-`` passes through; others get null and ``known`` false.
    The tenant table is configuration and is broadcast after a size check.
    """
    alias = dimension(tenants.select(F.col("external_id").alias("_ext"), F.col("organization_id").alias("_org")))
    joined = values.join(alias, values[column] == alias["_ext"], "left")
    org = F.coalesce(F.col("_org"), F.when(F.col(column).startswith("org-"), F.col(column)))
    return joined.withColumn("organization_id", org).drop("_ext", "_org").withColumn(
        "known", F.col("organization_id").isNotNull()
    )


def delivery_records(records: DataFrame) -> DataFrame:
    """Parse delivery record text: ``source_path, ordinal, rec`` (VARIANT)."""
    return records.select("source_path", "ordinal", F.try_parse_json(F.col("json")).alias("rec"))


def delivery_entries(records: DataFrame) -> DataFrame:
    """``source_path, external_id, conversation_id, communication_id`` of every
    ``organizations[].ids[]`` element of object records (pairs may be incomplete)."""
    recs = delivery_records(records)
    orgs = recs.select("source_path", F.explode(array_field(F.col("rec"), "$.organizations")).alias("o"))
    orgs = orgs.where(is_object(F.col("o")))
    items = orgs.select(
        "source_path",
        string_field(F.col("o"), "$.organization_id").alias("external_id"),
        F.explode_outer(array_field(F.col("o"), "$.ids")).alias("i"),
    )
    return items.select(
        "source_path",
        "external_id",
        nonempty_string(F.col("i"), "$.conversationId").alias("conversation_id"),
        nonempty_string(F.col("i"), "$.communicationId").alias("communication_id"),
    )


def delivery_record_pairs(records: DataFrame, tenants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pairs, unknown)`` from delivery records of accepted files.

    ``pairs``: distinct ``(organization_id, conversation_id, communication_id)``
    with both ids non-empty strings and a mapped tenant.  ``unknown``: the
    distinct external tenant ids that map to no tenant.
    """
    entries = map_tenant_alias(delivery_entries(records), tenants)
    pairs = (
        entries.where(
            F.col("known") & F.col("conversation_id").isNotNull() & F.col("communication_id").isNotNull()
        )
        .select("organization_id", "conversation_id", "communication_id")
        .distinct()
    )
    unknown = entries.where(~F.col("known") & F.col("external_id").isNotNull()).select("external_id").distinct()
    return pairs, unknown


# --------------------------------------------------------------------------
# Id sets
# --------------------------------------------------------------------------

def ids_by_tenant(ids: DataFrame) -> DataFrame:
    """Distinct ``(organization_id, id, id2)``; null or empty ids are dropped,
    repeated tenants merge and tenants left without ids vanish."""
    return (
        ids.where(F.col("organization_id").isNotNull() & F.col("id").isNotNull() & (F.col("id") != F.lit("")))
        .select("organization_id", "id", "id2")
        .distinct()
    )


def ordered_id_lists(ids: DataFrame, group: tuple[str, ...] = ("organization_id",)) -> DataFrame:
    """One row per group: distinct ``(id, id2)`` sorted by id then id2 (null
    id2 first), and ``id_count``."""
    pairs = ids.select(*group, F.struct("id", "id2").cast(PAIR_TYPE).alias("_p")).distinct()
    return pairs.groupBy(*group).agg(F.sort_array(F.collect_list("_p")).alias("ids")).select(
        *group, F.size("ids").cast("bigint").alias("id_count"), "ids"
    )


def union_ids_across_kinds(items: DataFrame) -> DataFrame:
    """Bag union of ``(organization_id, id, id2)`` over kinds; repeats kept."""
    return items.select("organization_id", "id", "id2")


def requested_landing_docs(files: DataFrame, requests: DataFrame, base: str = DETAILS_BASE) -> DataFrame:
    """Detail documents of the requested ``(organization_id, date)`` days only.

    Files are semi-joined to the distinct requested tenant-days on keys
    derived from their paths before any content is decoded.
    """
    from switchyard.functions.paths import date_from_path

    # The requested tenant-days are few; adaptive execution broadcasts them
    # at run time from their measured size, without an extra counting job.
    days = requests.select("organization_id", "date").distinct()
    listed = files.where(
        F.col("path").startswith(base.rstrip("/") + "/org_id=")
        & F.col("path").rlike(r"/org_id=\d+/year=\d+/month=\d+/day=\d+/[^/]+\.(?i:json)$")
    ).select(
        tenant_from_path(F.col("path")).alias("organization_id"),
        date_from_path(F.col("path")).alias("date"),
        "path",
        "content",
    )
    wanted = listed.join(days, ["organization_id", "date"], "left_semi")
    docs = decode_documents(wanted, keep_doc=True, extra=("organization_id", "date"))
    return docs.where(F.col("error").isNull())


def requested_items(
    files: DataFrame, requests: DataFrame, kinds: tuple[str, ...], base: str = DETAILS_BASE
) -> DataFrame:
    """Ids of several kinds from only the requested conversations, in one pass.

    A conversation is kept when its ``conversationId`` is a requested id of
    the same tenant and date.  One row per distinct
    ``(organization_id, date, id_kind, id, id2)``.
    """
    docs = requested_landing_docs(files, requests, base)
    elements = endpoint_elements(docs, ("organization_id", "date"))
    elements = elements.withColumn("_cid", nonempty_string(F.col("e"), "$.conversationId"))
    asked = requests.select("organization_id", "date", F.col("id").alias("_cid")).distinct()
    matched = elements.join(asked, ["organization_id", "date", "_cid"], "left_semi")
    return extract_items(matched, conversation_items(F.col("e"), kinds), ("organization_id", "date"))


def lookup_requested_conversations(
    files: DataFrame, requests: DataFrame, kind: str, base: str = DETAILS_BASE
) -> DataFrame:
    """``organization_id, date, id, id2`` of one kind; see :func:`requested_items`."""
    return requested_items(files, requests, (kind,), base).select("organization_id", "date", "id", "id2")


def landing_quarantine_report(files: DataFrame, days, bases: tuple[str, ...] = (DETAILS_BASE, UNITS_BASE)) -> DataFrame:
    """Read outcome of every landed file per tenant, folder and day.

    One row per (organization_id, base, date) with files listed, read (with
    an endpoint list) and skipped by reason: empty, not_utf8, invalid_json,
    no_endpoint.  Operations use it to spot tenants whose landing is broken.
    """
    from switchyard.functions.paths import date_from_path

    frames = []
    for base in bases:
        docs = landing_docs(files, base, days)
        frames.append(docs.select(
            "organization_id",
            F.lit(base.rsplit("/", 1)[-1]).alias("base"),
            date_from_path(F.col("source_path")).alias("date"),
            "source_path",
            F.coalesce(F.col("error"), F.when(~F.col("has_endpoint"), F.lit("no_endpoint"))).alias("outcome"),
        ))
    outcomes = frames[0]
    for frame in frames[1:]:
        outcomes = outcomes.unionByName(frame)
    counts = [F.count_if(F.col("outcome") == F.lit(o)).cast("bigint").alias(o)
              for o in ("empty", "not_utf8", "invalid_json", "no_endpoint")]
    # A large file has several rows with one outcome.
    return outcomes.distinct().groupBy("organization_id", "base", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("files_listed"),
        F.count_if(F.col("outcome").isNull()).cast("bigint").alias("files_read"),
        *counts,
    )
