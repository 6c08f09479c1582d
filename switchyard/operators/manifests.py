"""Work manifests: ids fanned out to flows, tenants split by server, request
stages per flow, failure reports and one flat JSON document per manifest.

Flows, endpoints and tenants are configuration tables: they are validated on
the driver (so a bad flow selection fails before any data is read) and
broadcast after a size check.  Ids stay rows up to the files: a document is
written line by line, so no tenant's ids are ever held in one value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.paths import manifest_location
from switchyard.functions.templates import render_template_text
from switchyard.operators.common import PAIR_TYPE, dimension
from switchyard.operators.ordering import store_in_order

# Kinds that "all" selects, the order of request stages in a flow, the
# field names of two-part ids in manifests, and the regional API address.
ALL_SELECTABLE_KINDS = ("conversation", "survey", "transcript_session")
STAGE_ORDER = ("request_context", "request_init", "request_status", "request_url", "request_activity")
PAIR_FIELDS = {
    "transcript_session": ("conversationId", "communicationId"),
    "transcript_event": ("conversationId", "communicationId"),
    "management_unit_schedule": ("managementUnitId", "businessUnitId"),
}
DEFAULT_PAIR_FIELDS = ("conversationId", "communicationId")
BASE_URL_TEMPLATE = "https://api.{region_id}.cloud.example"
DEFAULT_TOKEN = "{token}"
GROUP_COLUMNS = ("caso_uso_nombre", "bucket_nombre", "prefix_nombre")
PART_COLUMNS = ("part", "parts", "total_count")


class FlowError(ValueError):
    """A flow selection names an undeclared or disabled flow, or a kind the source cannot feed."""


@dataclass(frozen=True)
class Flow:
    tag: str
    id_kind: str
    domain: str | None


def select_flows(flows: DataFrame, selection: str | list[str], feeds: tuple[str, ...] | None = None) -> list[Flow]:
    """Validate a flow selection against the flow table (configuration).

    ``"all"`` means enabled flows whose ``id_kind`` is explicitly one of
    conversation, survey or transcript_session; a list of tags must name
    declared, enabled flows.  A null kind means conversation.  With
    ``feeds``, a selected flow whose kind the source cannot produce is an
    error.  Runs before any data is read.
    """
    rows = {r["tag"]: r for r in flows.select("tag", "enabled", "domain", "id_kind").collect()}
    if selection == "all":
        picked = [r for r in rows.values() if r["enabled"] and r["id_kind"] in ALL_SELECTABLE_KINDS]
    else:
        tags = [selection] if isinstance(selection, str) else list(selection)
        picked = []
        for tag in tags:
            if tag not in rows:
                raise FlowError(f"flow {tag!r} is not declared")
            if not rows[tag]["enabled"]:
                raise FlowError(f"flow {tag!r} is disabled")
            picked.append(rows[tag])
    out = [Flow(r["tag"], r["id_kind"] or "conversation", r["domain"]) for r in picked]
    if feeds is not None:
        for flow in out:
            if flow.id_kind not in feeds:
                raise FlowError(f"flow {flow.tag!r} needs {flow.id_kind} ids, which this source cannot feed")
    return sorted(out, key=lambda f: f.tag)


def flows_frame(spark, flows: list[Flow]) -> DataFrame:
    return spark.createDataFrame([(f.tag, f.id_kind, f.domain) for f in flows], "tag string, id_kind string, domain string")


def fan_out_flows(items: DataFrame, selected: DataFrame) -> DataFrame:
    """Give each selected flow the work items of its kind.

    ``items``: ``organization_id, id_kind, id, id2`` (plus optional group
    columns).  A tenant without ids of a flow's kind gets no row.
    """
    extra = [c for c in items.columns if c in GROUP_COLUMNS + ("day",)]
    picked = F.broadcast(selected.select("tag", "id_kind"))
    return items.join(picked, "id_kind", "inner").select("tag", "organization_id", "id_kind", "id", "id2", *extra)


def _day_column(frame: DataFrame) -> list[str]:
    return ["day"] if "day" in frame.columns else []


def split_servable_tenants(fanned: DataFrame, tenants: DataFrame) -> DataFrame:
    """One row per (tag, tenant): servable with its server, or an error.

    Items of many days (with a ``day`` column) give one row per day too.
    """
    servers = dimension(tenants.select("organization_id", "server_key", "region_id", "relative_path"))
    keys = ["tag", "organization_id", *_day_column(fanned)]
    pairs = fanned.select(*keys).distinct()
    joined = pairs.join(servers, "organization_id", "left")
    servable = F.col("server_key").isNotNull()
    return joined.select(
        *keys,
        servable.alias("servable"),
        *[F.when(servable, F.col(c)).alias(c) for c in ("server_key", "region_id", "relative_path")],
        F.when(~servable, F.concat(F.lit("no server for "), F.col("organization_id"))).alias("error"),
    )


def expand_request_stages(
    split: DataFrame, endpoints: DataFrame, selected: DataFrame, token: str = DEFAULT_TOKEN
) -> DataFrame:
    """One request per (tag, servable tenant, stage).

    The base URL is rendered with the tenant's region and the headers with
    the token; URL, body and params stay unrendered for the stage executors.
    """
    eps = dimension(endpoints.where(F.col("tag").isNotNull()))
    domains = F.broadcast(selected.select("tag", "domain"))
    served = split.where(F.col("servable"))
    if "day" in split.columns:
        served = served.drop("day").distinct()
    joined = served.join(eps, "tag", "inner").join(domains, "tag", "inner")
    region = F.create_map(F.lit("region_id"), F.col("region_id"))
    return joined.select(
        "tag",
        "organization_id",
        F.concat(F.lit("request_"), F.col("type")).alias("stage"),
        render_template_text(F.lit(BASE_URL_TEMPLATE), region).alias("base_url"),
        "url",
        "method",
        F.create_map(
            F.lit("Authorization"), F.lit("Bearer " + token), F.lit("Content-Type"), F.lit("application/json")
        ).alias("headers"),
        F.col("body_template").alias("payload"),
        F.col("params_template").alias("params"),
        "type",
        "path",
        "result_data",
        F.concat(F.col("domain"), F.lit("/contact/api")).alias("base_path"),
        F.col("relative_path").alias("server_path"),
    )


def failed_tenants(split: DataFrame, items: DataFrame) -> DataFrame:
    """Failed (tag, tenant, error) with the number of the tenant's ids of all kinds, repeats counted.

    With a ``day`` column in both inputs, each day reports only its own
    failures and ids.
    """
    key = ["organization_id", *_day_column(split)]
    failed = split.where(~F.col("servable")).select("tag", *key, "error")
    counts = items.groupBy(*key).agg(F.count("*").alias("id_count"))
    return failed.join(counts, key, "left").fillna(0, ["id_count"]).select("tag", *key, "error", "id_count")


def failed_tenant_report(split: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`failed_tenants` with the tenant's ids as one sorted list, for callers that want them in a row.

    Manifests don't: they list failed ids line by line (:func:`manifest_fragments`).
    """
    failed = failed_tenants(split, items)
    key = ["organization_id", *_day_column(split)]
    ids = items.join(dimension(failed.select("organization_id").distinct()), "organization_id", "left_semi")
    lists = ids.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("id", "id2").cast(PAIR_TYPE))).alias("ids"))
    return failed.join(lists, key, "left").withColumn("ids", F.coalesce("ids", F.array().cast(f"array<{PAIR_TYPE}>")))


# --------------------------------------------------------------------------
# Documents
# --------------------------------------------------------------------------

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _members(obj_json: Column) -> Column:
    """The member list of a JSON object text (without braces)."""
    return obj_json.substr(F.lit(2), F.length(obj_json) - 2)


def json_object(*members: Column) -> Column:
    """Join member lists (``"k":v,...``, empty or null ones skipped) into one object."""
    return F.concat(F.lit("{"), _member_list(*members), F.lit("}"))


def _member_list(*members: Column) -> Column:
    return F.array_join(F.filter(F.array(*members), lambda m: m.isNotNull() & (m != F.lit(""))), ",")


def _member(name: str, json_value: Column) -> Column:
    return F.when(json_value.isNotNull(), F.concat(F.lit(f'"{name}":'), json_value))


def id_json(kind: Column) -> Column:
    """JSON text of the id in ``id`` and ``id2``: a string, or an object with the kind's field names for pairs."""
    text = _members(F.to_json(F.array("id")))
    for names in set(PAIR_FIELDS.values()):
        kinds = [k for k, n in PAIR_FIELDS.items() if n == names]
        pair = F.to_json(F.struct(F.col("id").alias(names[0]), F.col("id2").alias(names[1])), _KEEP_NULLS)
        text = F.when(kind.isin(kinds), pair).otherwise(text)
    return text


def stage_json(stages: DataFrame) -> DataFrame:
    """``tag, organization_id, stage, stage_rank, member``: each stage as a
    ``"request_x":{...}`` member with null fields kept and payload/params
    embedded as JSON only when present."""
    head = F.to_json(F.struct("base_url", "url", "method", "headers"), _KEEP_NULLS)
    tail = F.to_json(F.struct("type", "path", "result_data", "base_path", "server_path"), _KEEP_NULLS)
    body = json_object(_members(head), _member("payload", F.col("payload")), _member("params", F.col("params")), _members(tail))
    rank = F.array_position(F.array(*[F.lit(s) for s in STAGE_ORDER]), F.col("stage"))
    return stages.select(
        "tag", "organization_id", "stage", rank.alias("stage_rank"),
        F.concat(F.lit('"'), F.col("stage"), F.lit('":'), body).alias("member"),
    )


def _manifest_keys(fanned: DataFrame) -> list[str]:
    return ["tag", "organization_id", *[c for c in (GROUP_COLUMNS[0], "day", *PART_COLUMNS) if c in fanned.columns]]


def number_parts(fanned: DataFrame, part_ids: int) -> DataFrame:
    """Deal the distinct ids of each (tag, tenant) in their order to parts of ``part_ids`` ids.

    Adds ``part`` (from 1), ``parts`` and ``total_count``; only the last part
    may hold fewer ids.  An id's number comes from its position in one order
    of all ids, so a tenant's ids are neither sorted nor counted in one task.
    """
    keys = ["tag", "organization_id"]
    ordered = store_in_order(fanned.select(*keys, "id_kind", "id", "id2").distinct(), *keys, "id", "id2")
    totals = ordered.groupBy(*keys).agg(F.min("position").alias("_first"), F.count("*").alias("total_count"))
    part = F.floor((F.col("position") - F.col("_first")) / part_ids) + 1
    return ordered.join(totals, keys).select(
        *keys, "id_kind", "id", "id2", part.alias("part"), F.ceil(F.col("total_count") / part_ids).alias("parts"), "total_count")


def assemble_manifests(fanned: DataFrame, stages: DataFrame, split: DataFrame, failed: DataFrame | None, day: str | None) -> DataFrame:
    """One row per manifest: (tag, group, servable tenant) with ids, but never the ids themselves.

    ``fanned`` holds an id once for every time that it is to be listed.  When
    it carries a ``day`` column (a backfill over many landing days), the day
    is part of the key and of each document instead of the single ``day``
    argument.  With the columns of :func:`number_parts`, each part is a
    manifest of its own.

    Columns: ``tag, caso_uso_nombre, organization_id, date, id_count, stages,
    failed_count, bucket_nombre, prefix_nombre, id_kind`` and the JSON members
    ``opening`` (tag, date, tenant), ``requests`` (one per stage) and
    ``closing`` (the group, or null).  :func:`manifest_fragments` makes the
    documents of them.  ``failed`` (:func:`failed_tenants`) gives the counts.
    """
    grouped = GROUP_COLUMNS[0] in fanned.columns
    keys = _manifest_keys(fanned)
    served = split.where(F.col("servable")).select(*[c for c in ("tag", "organization_id", "day") if c in split.columns])
    place = F.min(F.struct(*GROUP_COLUMNS[1:])).alias("_dest") if grouped else F.lit(None).alias("_dest")
    counted = fanned.groupBy(*keys).agg(F.count("*").alias("id_count"), F.min("id_kind").alias("id_kind"), place)
    counted = counted.join(served, served.columns, "left_semi")
    members = stage_json(stages).groupBy("tag", "organization_id").agg(
        F.sort_array(F.collect_list(F.struct("stage_rank", "stage", "member"))).alias("_stages"))
    joined = counted.join(members, ["tag", "organization_id"], "left")
    if failed is None:
        joined = joined.withColumn("failed_count", F.lit(0).cast("bigint"))
    else:
        per_run = ["tag", *_day_column(fanned)]
        tenants = failed.groupBy(*per_run).agg(F.count_distinct("organization_id").alias("failed_count"))
        joined = joined.join(tenants, per_run, "left").fillna(0, ["failed_count"])
    if grouped:
        joined = joined.withColumns({c: F.col("_dest")[c] for c in GROUP_COLUMNS[1:]})
    else:
        joined = joined.withColumns({c: F.lit(None).cast("string") for c in GROUP_COLUMNS})
    date_text = F.date_format("day", "yyyy-MM-dd") if "day" in keys else F.lit(day)
    stage_list = F.coalesce("_stages", F.array())
    parts = [c for c in PART_COLUMNS if c in keys]
    head = F.to_json(F.struct("tag", date_text.alias("date"), "organization_id", *parts), _KEEP_NULLS)
    return joined.select(
        "tag", "caso_uso_nombre", "organization_id", date_text.alias("date"), *parts, "id_count",
        F.coalesce(F.sort_array(F.transform(stage_list, lambda s: s["stage"])), F.array().cast("array<string>")).alias("stages"),
        "failed_count", "bucket_nombre", "prefix_nombre", "id_kind", _members(head).alias("opening"),
        F.array_join(F.transform(stage_list, lambda s: s["member"]), ",").alias("requests"),
        (_members(F.to_json(F.struct(*GROUP_COLUMNS), _KEEP_NULLS)) if grouped else F.lit(None).cast("string")).alias("closing"))


def with_id_lists(manifests: DataFrame, fanned: DataFrame) -> DataFrame:
    """Manifests with their distinct ids as one sorted list, for callers that want them in a row."""
    keys = _manifest_keys(fanned)
    lists = fanned.groupBy(*keys).agg(F.sort_array(F.collect_set(F.struct("id", "id2").cast(PAIR_TYPE))).alias("ids"))
    if "day" in keys:
        lists = lists.withColumn("date", F.date_format("day", "yyyy-MM-dd")).drop("day")
    return manifests.join(lists, [c for c in lists.columns if c != "ids"])


FRAGMENT_ORDER = ("section", "tenant", "part", "id", "id2")


def manifest_fragments(manifests: DataFrame, fanned: DataFrame, failed: DataFrame | None = None,
                       items: DataFrame | None = None) -> DataFrame:
    """The documents of located manifests as rows: opening, one row per id, and closing.

    ``location``, ``text`` and the columns of ``FRAGMENT_ORDER``, by which the
    rows of a location make a JSON object once commas stand between them.  No
    row grows with a tenant.  With ``failed`` and ``items``
    (:func:`failed_tenants` and the ids it counted) a document lists its
    run's failed tenants with their ids of all kinds.
    """
    def rows(frame, section, text, tenant=F.lit(None), part=F.lit(0), ids=False):
        id_columns = [F.col(c) if ids else F.lit(None).cast("string").alias(c) for c in ("id", "id2")]
        return frame.select("location", F.lit(section).alias("section"), tenant.cast("string").alias("tenant"),
                            part.alias("part"), *id_columns, text.alias("text"))

    keys = _manifest_keys(fanned)
    places = manifests.select("location", *[F.to_date("date").alias("day") if c == "day" else F.col(c) for c in keys])
    listed = fanned.join(dimension(places), keys)
    heads = manifests.where(F.col("location").isNotNull())
    parts = [
        rows(heads, 0, F.concat(F.lit("{"), _member_list(F.col("opening"), F.lit('"ids":[')))),
        rows(listed, 1, id_json(F.col("id_kind")), ids=True),
        rows(heads, 2, F.concat(F.lit("]"), F.when(F.col("requests") != "", F.concat(F.lit(","), "requests")).otherwise(""))),
        rows(heads, 5, F.concat(_member_list(F.col("closing")), F.lit("}"))),
    ]
    if failed is not None:
        run = ["tag", *_day_column(fanned)]
        in_run = failed.join(dimension(places.select("location", *run)), run)
        of_tenant = ["organization_id", *_day_column(fanned)]
        failed_ids = items.join(dimension(in_run.select("location", *of_tenant)), of_tenant)
        tenant = F.col("organization_id")
        opening = F.concat(F.lit("{"), _members(F.to_json(F.struct("organization_id"))), F.lit(',"ids":['))
        parts += [
            rows(heads, 3, F.lit('"failed_organizations":[')),
            rows(in_run, 4, opening, tenant),
            rows(failed_ids, 4, id_json(F.col("id_kind")), tenant, F.lit(1), ids=True),
            rows(in_run, 4, F.concat(F.lit("],"), _members(F.to_json(F.struct("error"), _KEEP_NULLS)), F.lit("}")), tenant, F.lit(2)),
            rows(heads, 5, F.lit("]"), part=F.lit(-1)),
        ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def failed_items(items: DataFrame, tenants: DataFrame) -> DataFrame:
    """Work items of tenants without a server, with the ``error``; one row per item."""
    served = dimension(tenants.where(F.col("server_key").isNotNull()).select("organization_id"))
    return items.join(served, "organization_id", "left_anti").withColumn(
        "error", F.concat(F.lit("no server for "), F.col("organization_id")))


def refer_to_failures(manifests: DataFrame, failures: DataFrame, folder: str) -> DataFrame:
    """Let dated manifests name their day's failure report instead of holding its ids.

    ``failures`` are the rows of :func:`failed_items` with their ``day``, as
    stored below ``folder``.  Adds ``failures_location``, ``failed_count``
    (tenants) and ``failed_id_count`` to the rows and to the end of the documents.
    """
    date = F.date_format("day", "yyyy-MM-dd")
    per_day = failures.groupBy(date.alias("date"), "organization_id").agg(F.count("*").alias("_ids")).groupBy("date").agg(
        F.count("*").alias("failed_count"), F.sum("_ids").alias("failed_id_count"))
    located = per_day.withColumn("failures_location", F.concat(F.lit(f"{folder}/day="), F.col("date")))
    joined = manifests.drop("failed_count").join(located, "date", "left").fillna(0, ["failed_count", "failed_id_count"])
    reference = F.to_json(F.struct("failures_location", "failed_count", "failed_id_count"), _KEEP_NULLS)
    return joined.withColumn("closing", _member_list(F.col("closing"), _members(reference)))


def with_locations(manifests: DataFrame, catalog: DataFrame | None = None, dated: bool = False) -> DataFrame:
    """Add the ``location`` of every manifest; no two share one.

    Use cases of a tenant whose names differ only by ``/`` and ``-`` would
    share a key.  A name without ``/`` keeps it; the others get a suffix made
    from their full name.  Whether names clash is read from ``catalog``
    (``organization_id, caso_uso_nombre``, by default the manifests), so that
    locations do not depend on which use cases a day has.
    """
    dashed = F.replace("caso_uso_nombre", F.lit("/"), F.lit("-"))
    names = (manifests if catalog is None else catalog).select("organization_id", "caso_uso_nombre").distinct()
    shared = names.groupBy("organization_id", dashed.alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1")
    located = manifests.withColumn("_key", dashed).join(shared, ["organization_id", "_key"], "left")
    suffix = F.concat(F.lit("~"), F.substr(F.sha2("caso_uso_nombre", 256), F.lit(1), F.lit(12)))
    own = F.when(F.contains("caso_uso_nombre", F.lit("/")) & F.col("_n").isNotNull(), F.concat("caso_uso_nombre", suffix))
    folder = F.concat_ws("/", "tag", "date") if dated else F.col("tag")  # backfills keep a folder per day
    location = manifest_location(folder, F.coalesce(own, F.col("caso_uso_nombre")), F.col("organization_id"))
    return located.withColumn("location", location).drop("_key", "_n").select(*manifests.columns, "location")


def manifest_index(manifests: DataFrame, failed: DataFrame) -> DataFrame:
    """One small row per manifest: location, tag, tenant, stage names, the
    tag's failed tenants (of the manifest's day, if failures have one) as
    (organization_id, id_count, error), group fields."""
    key = ["tag"]
    if "day" in failed.columns:
        key.append("date")
        failed = failed.withColumn("date", F.date_format("day", "yyyy-MM-dd"))
    per_tenant = failed.groupBy(*key, "organization_id", "error").agg(F.sum("id_count").cast("bigint").alias("id_count"))
    summary = per_tenant.select(*key, F.struct("organization_id", "id_count", "error").alias("_f")).groupBy(*key).agg(
        F.sort_array(F.collect_list("_f")).alias("failed")
    )
    located = manifests if "location" in manifests.columns else with_locations(manifests)
    joined = located.join(summary, key, "left")
    empty = F.array().cast("array<struct<organization_id:string,id_count:bigint,error:string>>")
    return joined.select(
        "location", "tag", "organization_id", "stages", F.coalesce(F.col("failed"), empty).alias("failed"),
        *GROUP_COLUMNS,
    )
