"""Contract-driven ingest of one-record-per-file JSON exports.

A *contract* is a JSON specification: where the source files live, which
top-level fields become which typed columns, text rules, deduplication,
lineage ("technical") columns and two outputs, a wide *core* table and an
entity-attribute-value (*attribute*) table.  Contracts are small
configuration documents, parsed on the driver into :class:`Contract`; every
record-level step is a DataFrame expression.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from datetime import datetime
from graphlib import CycleError, TopologicalSorter
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, TimestampType, _parse_datatype_string

from switchyard.functions.hashing import concat_hash, surrogate_key
from switchyard.functions.jsonvalues import is_object, json_text
from switchyard.functions.paths import file_name
from switchyard.functions.text import remove_accents, strip_whitespace, uppercase
from switchyard.functions.timefmt import date_text, instant, timestamp_text, to_utc_timestamp

RULE_TYPES = ("trim", "uppercase", "remove_accents")
ATTRIBUTE_KINDS = ("column_name", "column_type_data", "column_index_position_map", "column_value")
TECHNICAL_KINDS = (
    "execution_id", "uniqe", "concatetation", "field_mapping", "file_name", "file_landing_date",
) + ATTRIBUTE_KINDS
NO_APPLY = "No apply"
CONVERSATION_COLUMN = "conversacion_id"
_NUMERIC = ("DECIMAL", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


class ContractError(ValueError):
    """A contract cannot be ingested: invalid specification or bad data."""


@dataclass(frozen=True)
class ColumnSpec:
    position: int
    name: str
    type: str
    source_column: str | None
    default_value: Any = None

    @property
    def spark_type(self) -> DataType:
        return spark_type(self.type)


@dataclass(frozen=True)
class Contract:
    path: str
    name: str
    tenant: str
    source_dir: str
    columns: tuple[ColumnSpec, ...]
    rules: tuple[dict, ...]
    dedup: dict
    technical: tuple[tuple[str, dict], ...]
    partition_by: tuple[str, ...]
    core_keep: tuple[str, ...]
    atts_keep: tuple[str, ...]
    raw: dict = field(repr=False, compare=False, hash=False, default_factory=dict)

    @property
    def business_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def technical_kinds(self) -> dict[str, str]:
        return {name: spec.get("calculus_type") for name, spec in self.technical}


def spark_type(declared: str) -> DataType:
    """Spark type of a declared contract type; other names are Spark DDL types."""
    return {
        "string": StringType(),
        "integer": LongType(),
        "timestamp": TimestampType(),
        "json": StringType(),
    }.get(declared) or _parse_datatype_string(declared)


def parse_contract(path: str, text: str | bytes | None) -> Contract:
    """Validate a contract document; raises :class:`ContractError`."""
    try:
        if isinstance(text, (bytes, bytearray)):
            text = bytes(text).decode("utf-8-sig")
        raw = json.loads(text or "")
    except (UnicodeDecodeError, ValueError) as exc:
        raise ContractError(f"{path}: not a JSON document ({exc})") from None
    if not isinstance(raw, dict):
        raise ContractError(f"{path}: not a JSON object")
    for key in ("source", "columns", "cloud_organization"):
        if not raw.get(key):
            raise ContractError(f"{path}: missing {key}")
    source = raw["source"]
    if not isinstance(source, dict) or not source.get("prefix_pattern"):
        raise ContractError(f"{path}: source needs a prefix_pattern")
    source_dir = "/".join(p.strip("/") for p in (source.get("bucket_name", ""), source["prefix_pattern"]) if p)
    columns = []
    for c in raw["columns"]:
        if not isinstance(c, dict) or "name" not in c:
            raise ContractError(f"{path}: column without a name")
        columns.append(
            ColumnSpec(
                position=int(c.get("position", len(columns) + 1)),
                name=c["name"],
                type=c.get("type", "string"),
                source_column=c.get("source_column"),
                default_value=c.get("default_value"),
            )
        )
    for c in columns:
        try:
            spark_type(c.type)
        except Exception:
            raise ContractError(f"{path}: unknown type {c.type!r} of column {c.name}") from None
    rules = tuple(raw.get("transformations") or ())
    for rule in rules:
        if rule.get("type") not in RULE_TYPES:
            raise ContractError(f"{path}: unknown transformation {rule.get('type')!r}")
    technical = tuple((raw.get("technical_columns") or {}).items())
    for name, spec in technical:
        if spec.get("calculus_type") not in TECHNICAL_KINDS:
            raise ContractError(f"{path}: unknown technical column kind {spec.get('calculus_type')!r} of {name}")
    output = raw.get("output") or {}
    partition_by = tuple(((output.get("iceberg") or {}).get("partition_by")) or ())
    contract = Contract(
        path=path,
        name=raw.get("contract_name") or path.rsplit("/", 1)[-1].rsplit(".", 1)[0],
        tenant=raw["cloud_organization"],
        source_dir=source_dir,
        columns=tuple(columns),
        rules=rules,
        dedup=raw.get("deduplication") or {},
        technical=technical,
        partition_by=partition_by,
        core_keep=tuple((raw.get("output_core") or {}).get("technical_col_keep") or ()),
        atts_keep=tuple((raw.get("output_atts") or {}).get("technical_col_keep") or ()),
        raw=raw,
    )
    technical_order(contract)  # rejects circles before any data is read
    return contract


def _from_contract(raw: dict, name: str) -> tuple[bool, Any]:
    """Whether a name stands for a contract field (``a`` or ``a[b]``), and its value."""
    outer, bracket, inner = name.rstrip("]").partition("[")
    if bracket and isinstance(raw.get(outer), dict):
        return True, raw[outer].get(inner)
    return name in raw and not isinstance(raw[name], (dict, list)), raw.get(name)


def technical_order(contract: Contract) -> list[str]:
    """Technical columns in the order to compute them: as declared, but each
    after the ones that only it can take its values from.

    Row fields and contract fields come before a technical column of the same
    name, unless that column has been computed already.
    """
    specs = dict(contract.technical)
    needs = {
        name: [n for n in spec.get("columns") or () if n in specs and n not in contract.business_names
               and not _from_contract(contract.raw, n)[0]]
        if spec.get("calculus_type") in ("concatetation", "field_mapping") else []
        for name, spec in specs.items()}
    order: dict[str, None] = {}
    for name in specs:
        branch, todo = {}, [name]
        while todo:
            at = todo.pop()
            if at not in branch and at not in order:
                branch[at] = [n for n in needs[at] if n not in order]
                todo += branch[at]
        try:
            order.update(dict.fromkeys(TopologicalSorter(branch).static_order()))
        except CycleError as exc:
            raise ContractError(f"{contract.path}: technical columns form a cycle through {exc.args[1][0]}") from None
    return list(order)


def load_contracts(specs: DataFrame) -> list[tuple[str, Contract | ContractError]]:
    """Parse every contract file of a contract table, in path order.

    Contract tables are configuration (a handful of small documents that do
    not grow with the data), so they are collected to the driver.
    """
    rows = specs.select("path", "content").orderBy("path").collect()
    out: list[tuple[str, Contract | ContractError]] = []
    for row in rows:
        try:
            out.append((row["path"], parse_contract(row["path"], row["content"])))
        except ContractError as exc:
            out.append((row["path"], exc))
        except (AttributeError, KeyError, TypeError, ValueError) as exc:  # a part of another shape than expected
            out.append((row["path"], ContractError(f"{row['path']}: malformed contract ({exc})")))
    return out


# --------------------------------------------------------------------------
# Records: map, cast, rules
# --------------------------------------------------------------------------

def _source_struct(contract: Contract) -> str:
    names = sorted({c.source_column for c in contract.columns if c.source_column})
    return "struct<" + ", ".join(f"`{n.replace('`', '``')}`: string" for n in names) + ">"


def _default_literal(value: Any) -> Column:
    if value is None:
        return F.lit(None).cast("string")
    if isinstance(value, str):
        return F.lit(value)
    return F.lit(json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def _json_path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def with_source_values(docs: DataFrame, contract: Contract) -> DataFrame:
    """Add ``_src`` (each source field as text) to readable documents.

    ``from_json`` into string fields keeps non-string values as compact JSON
    text in source key order (``7.0`` stays ``7.0``) and unquotes strings.
    """
    return docs.withColumn("_src", F.from_json(F.col("text"), _source_struct(contract)))


def map_columns(docs: DataFrame, contract: Contract) -> DataFrame:
    """Contract columns as text: ``source_path`` plus one column per contract column.

    Missing fields and JSON null are null; sourceless columns take their
    default value; other fields are dropped.
    """
    src = with_source_values(docs, contract)
    cols = [F.col("source_path")]
    for c in contract.columns:
        if c.source_column:
            cols.append(F.col("_src").getField(c.source_column).alias(c.name))
        else:
            cols.append(_default_literal(c.default_value).alias(c.name))
    return src.select(*cols)


def _cast_one(c: ColumnSpec) -> tuple[Column, Column]:
    """(typed value, failed flag) of one sourced column."""
    raw = F.col("_src").getField(c.source_column)
    value = F.try_variant_get(F.col("doc"), _json_path(c.source_column), "variant")
    kind = F.schema_of_variant(value)
    present = value.isNotNull() & (kind != F.lit("VOID"))
    numeric = F.lit(False)
    for prefix in _NUMERIC:
        numeric = numeric | kind.startswith(prefix)
    if c.type == "string":
        typed = raw
    elif c.type == "integer":
        # 7, 7.0 and 7e0 are whole; no fraction is rounded away.
        plain = F.when(raw.rlike(r"^[+-]?\d+(\.0*)?$"), F.regexp_extract(raw, r"^[+-]?\d+", 0).try_cast("bigint"))
        real = raw.try_cast("double")
        whole = F.coalesce(plain, F.when(raw.rlike("[eE]") & (real == F.floor(real)), real.try_cast("bigint")))
        literal = F.when(F.trim(raw).rlike(r"^[+-]?\d+$"), F.trim(raw).try_cast("bigint"))
        typed = F.when(kind == "STRING", literal).when(numeric, whole)
    elif c.type == "timestamp":
        typed = F.when(kind == "STRING", to_utc_timestamp(raw))
    elif c.type == "json":
        typed = json_text(raw, value)
    else:
        typed = raw.try_cast(c.spark_type)
    typed = F.when(present, typed).cast(c.spark_type)
    return typed, present & typed.isNull()


def cast_columns(docs: DataFrame, contract: Contract, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed contract columns plus ``_error``: why the record fails, else null.

    A record fails when its document is not a JSON object or any sourced
    value cannot be cast strictly: integers accept JSON integers, numbers
    with a zero fraction and integer text; timestamps accept ISO-8601 text
    (UTC when there is no offset); json keeps compact text in key order.
    """
    src = with_source_values(docs, contract)
    cols = [*[F.col(n) for n in extra], F.col("source_path")]
    error = F.when(~is_object(F.col("doc")), F.lit("document is not a JSON object"))
    for c in contract.columns:
        if c.source_column:
            typed, failed = _cast_one(c)
            error = error.when(failed, F.lit(f"cannot cast {c.source_column} to {c.type} for {c.name}"))
        else:
            typed = _default_literal(c.default_value).cast(c.spark_type)
        cols.append(typed.alias(c.name))
    cols.append(error.alias("_error"))
    return src.select(*cols)


def guard_casts(typed: DataFrame, contract: Contract) -> DataFrame:
    """Fail evaluation with an error naming the contract when any record fails."""
    message = F.concat(F.lit(f"contract {contract.path}: "), F.col("source_path"), F.lit(": "), F.col("_error"))
    return typed.withColumn(
        "source_path", F.when(F.col("_error").isNotNull(), F.raise_error(message)).otherwise(F.col("source_path"))
    ).drop("_error")


def _rule_targets(rule: dict, contract: Contract) -> list[str]:
    if rule.get("selector") == "all-string":
        return [c.name for c in contract.columns if c.type == "string"]
    declared = {c.name: c.type for c in contract.columns}
    return [n for n in rule.get("columns") or () if declared.get(n) == "string"]


def apply_rules(rows: DataFrame, contract: Contract) -> DataFrame:
    """Apply the contract's text rules in order, as one projection.

    ``all-string`` selects every column declared ``string`` (defaults
    included); json and other types are untouched.
    """
    exprs = {c.name: F.col(c.name) for c in contract.columns}
    for rule in contract.rules:
        fn = {"trim": strip_whitespace, "uppercase": uppercase, "remove_accents": remove_accents}[rule["type"]]
        for name in _rule_targets(rule, contract):
            exprs[name] = fn(exprs[name])
    keep = [c for c in rows.columns if c not in exprs]
    return rows.select(*keep, *[exprs[c.name].alias(c.name) for c in contract.columns])


def conversation_ids(rows: DataFrame, contract: Contract) -> DataFrame:
    """Distinct non-empty conversation ids (after stripping) with the contract's tenant."""
    cid = strip_whitespace(F.col(CONVERSATION_COLUMN))
    return (
        rows.select(F.lit(contract.tenant).alias("organization_id"), cid.alias("conversacion_id"))
        .where(F.col("conversacion_id") != F.lit(""))
        .distinct()
    )


def dedup_order(contract: Contract) -> tuple[list[str], list[Column]]:
    """Partition key and sort order of the keep-best rule.

    Ascending puts nulls last and descending puts them first, so a null beats
    any value; a single ``order_type`` covers only the first column and the
    rest ascend.  Ties go to the smallest ``source_path``.
    """
    spec = contract.dedup or {}
    keys = list(spec.get("record_key") or ())
    order_by = list(spec.get("order_by") or ())
    order_type = spec.get("order_type", "asc")
    if isinstance(order_type, str):
        directions = [order_type] + ["asc"] * (len(order_by) - 1)
    else:
        directions = list(order_type) + ["asc"] * (len(order_by) - len(order_type))
    order = [
        F.col(c).desc_nulls_first() if str(d).lower() == "desc" else F.col(c).asc_nulls_last()
        for c, d in zip(order_by, directions)
    ]
    return keys, order + [F.col("source_path").asc()]


def dedup_keep_best(rows: DataFrame, contract: Contract) -> DataFrame:
    """Keep one row per record key by the contract's order (see :func:`dedup_order`).

    ``row_number() == 1`` is planned as a window group limit: each map task
    keeps its best row per key before the shuffle, so a hot key ships one
    row per task rather than all of its rows.  Null keys form one group.
    """
    spec = contract.dedup or {}
    keys, order = dedup_order(contract)
    if not spec.get("enabled", False) or not keys:
        return rows
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


# --------------------------------------------------------------------------
# Technical (lineage) columns
# --------------------------------------------------------------------------

def value_text(col: Column, declared: str) -> Column:
    """Text form of a typed value for hashes and attribute values."""
    if declared == "timestamp":
        return timestamp_text(col)
    return col.cast("string")


def _literal_text(value: Any) -> Column:
    if value is None:
        return F.lit(None).cast("string")
    if isinstance(value, str):
        return F.lit(value)
    if isinstance(value, bool):
        return F.lit("true" if value else "false")
    return F.lit(json.dumps(value, ensure_ascii=False, separators=(",", ":")))


Lineage = dict[str, tuple[Column, Column]]  # value and text of each column


def _constant(text: Column) -> tuple[Column, Column]:
    return text, text


def _load_date(name: str, now: datetime) -> tuple[Column, Column]:
    if name.endswith("_id"):
        return _constant(F.lit(date_text(now)))
    return instant(now), timestamp_text(instant(now))


def _first_value(found: list[tuple[Column, Column]]) -> tuple[Column, Column]:
    nothing = F.lit(None).cast("string")
    return F.coalesce(*[v.cast("string") for v, _ in found], nothing), F.coalesce(*[t for _, t in found], nothing)


def lineage_columns(contract: Contract, run_id: str, now: datetime) -> Lineage:
    """Value and text of every technical column over the business columns."""
    fields = {c.name: (F.col(c.name), value_text(F.col(c.name), c.type)) for c in contract.columns}
    done: Lineage = {}

    def named(name: str) -> tuple[Column, Column]:
        if name in done or name in fields:
            return done.get(name) or fields[name]
        known, value = _from_contract(contract.raw, name)
        return _constant(_literal_text(value if known else None))

    for name in technical_order(contract):
        spec = dict(contract.technical)[name]
        found = [named(n) for n in spec.get("columns") or () if n != NO_APPLY or spec["calculus_type"] == "concatetation"]
        match spec["calculus_type"]:
            case "execution_id":
                done[name] = _constant(F.lit(run_id))
            case "uniqe":
                done[name] = _constant(surrogate_key(run_id, F.lit(contract.path), F.col("source_path")))
            case "concatetation":
                done[name] = _constant(concat_hash([text for _, text in found], spec.get("delimiter", "")))
            case "field_mapping":
                done[name] = _first_value(found)
            case "file_name":
                done[name] = _constant(file_name(F.col("source_path")))
            case "file_landing_date":
                done[name] = _load_date(name, now)
            case _:  # filled per attribute row
                done[name] = _constant(F.lit(None).cast("string"))
    return done


TECH_PREFIX = "_t_"


def add_technical_columns(rows: DataFrame, contract: Contract, run_id: str, now: datetime) -> DataFrame:
    """Add every technical column as ``_t_<name>`` next to the business columns."""
    lineage = lineage_columns(contract, run_id, now)
    return rows.withColumns({TECH_PREFIX + name: value for name, (value, _) in lineage.items()})


def technical_columns(rows: DataFrame, contract: Contract, run_id: str, now: datetime) -> DataFrame:
    """``source_path`` plus every non-attribute technical column, by name."""
    tech = add_technical_columns(rows, contract, run_id, now)
    kinds = contract.technical_kinds
    names = [n for n, _ in contract.technical if kinds[n] not in ATTRIBUTE_KINDS]
    return tech.select("source_path", *[F.col(TECH_PREFIX + n).alias(n) for n in names])


def core_output(tech: DataFrame, contract: Contract, extra: tuple[str, ...] = ()) -> DataFrame:
    """Wide core table: business columns, then kept technical columns in order.

    A kept technical column overwrites the business column of that name (at
    the business position); a kept name with no definition is a null string.
    """
    kinds = contract.technical_kinds
    keep = list(contract.core_keep)

    def kept(name: str) -> Column:
        if name in kinds and kinds[name] not in ATTRIBUTE_KINDS:
            return F.col(TECH_PREFIX + name)
        return F.lit(None).cast("string")

    cols = [(kept(c.name) if c.name in keep else F.col(c.name)).alias(c.name) for c in contract.columns]
    business = set(contract.business_names)
    cols += [kept(n).alias(n) for n in keep if n not in business]
    return tech.select(*cols, *[F.col(n) for n in extra])


def eav_output(tech: DataFrame, contract: Contract, extra: tuple[str, ...] = ()) -> DataFrame:
    """Attribute table: one row per record and business column.

    ``atributo_valor`` is the business value as text (not a technical
    overwrite); null values are kept.  Lineage columns are the attribute
    table's kept technical columns.  The expansion is a generator over a
    literal-shaped array, so it needs no shuffle.
    """
    kinds = contract.technical_kinds
    attribute_cols = {
        "column_name": "atributo_nombre",
        "column_type_data": "atributo_tipo",
        "column_index_position_map": "atributo_posicion",
        "column_value": "atributo_valor",
    }
    names = {kind: name for name, kind in kinds.items() if kind in ATTRIBUTE_KINDS}
    label = {kind: names.get(kind, default) for kind, default in attribute_cols.items()}
    entries = F.array(
        *[
            F.struct(
                F.lit(c.name).alias(label["column_name"]),
                F.lit(c.type).alias(label["column_type_data"]),
                F.lit(c.position).cast("bigint").alias(label["column_index_position_map"]),
                value_text(F.col(c.name), c.type).alias(label["column_value"]),
            )
            for c in contract.columns
        ]
    )
    lineage = []
    for name in contract.atts_keep:
        kind = kinds.get(name)
        if kind in ATTRIBUTE_KINDS:
            lineage.append(F.col("_a").getField(name).alias(name))
        elif kind is not None:
            lineage.append(F.col(TECH_PREFIX + name).alias(name))
        else:
            lineage.append(F.lit(None).cast("string").alias(name))
    if not any(kinds.get(n) in ATTRIBUTE_KINDS for n in contract.atts_keep):
        lineage += [F.col("_a").getField(label[k]).alias(label[k]) for k in attribute_cols]
    exploded = tech.select("*", F.explode(entries).alias("_a"))
    return exploded.select(*lineage, *[F.col(c) for c in extra])


def field_mapping(rows: DataFrame, contract: Contract, names: list[str]) -> Column:
    """First non-null of ``names`` resolved against the rows and the contract
    (see :func:`technical_order`); ``No apply`` entries are skipped."""
    spec = {"calculus_type": "field_mapping", "columns": list(names)}
    probe = Contract(**{**contract.__dict__, "technical": contract.technical + (("\u0000value", spec),)})
    return lineage_columns(probe, "", datetime(1970, 1, 1))["\u0000value"][0]


def conform_output_types(
    rows: DataFrame, column_types: dict[str, str], null_strings: tuple[str, ...] = ()
) -> DataFrame:
    """Cast leniently before writing: a value that cannot be cast becomes null.

    Present columns take their declared type (integer, timestamp in UTC,
    string; json is text); declared columns absent from ``rows`` are
    ignored; ``null_strings`` names (kept lineage columns with no value)
    are added as null strings so an all-null column is still typed.
    """
    out = []
    for name in rows.columns:
        declared = column_types.get(name)
        col = F.col(name)
        if declared == "integer":
            col = F.coalesce(col.try_cast("bigint"), F.trim(col.cast("string")).try_cast("bigint"))
        elif declared == "timestamp":
            col = col if dict(rows.dtypes)[name] == "timestamp" else to_utc_timestamp(col.cast("string"))
        elif declared in ("string", "json"):
            col = col.cast("string")
        elif declared is not None:
            col = col.try_cast(spark_type(declared))
        out.append(col.alias(name))
    out += [F.lit(None).cast("string").alias(n) for n in null_strings if n not in rows.columns]
    return rows.select(*out)


def attribute_integrity(core: DataFrame, attributes: DataFrame, columns_per_record: int,
                        key: str = "registro_id") -> DataFrame:
    """Check that the core and attribute tables describe the same records.

    One row: core and attribute row counts, the attribute rows expected
    (core rows times contract columns), attribute keys without a core row,
    core keys without attributes and keys whose attribute count is not the
    number of contract columns.  All zero differences mean the two tables
    agree.
    """
    per_key = attributes.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    core_keys = core.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    joined = core_keys.join(per_key, key, "full_outer")
    return joined.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("core_rows"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("attribute_rows"),
        (F.coalesce(F.sum("_c"), F.lit(0)) * F.lit(columns_per_record)).cast("bigint").alias("expected_attribute_rows"),
        F.count_if(F.col("_c").isNull()).cast("bigint").alias("orphan_attribute_keys"),
        F.count_if(F.col("_n").isNull()).cast("bigint").alias("core_keys_without_attributes"),
        F.count_if(F.col("_n").isNotNull() & F.col("_c").isNotNull() & (F.col("_n") != F.col("_c") * columns_per_record))
        .cast("bigint").alias("keys_with_wrong_count"),
    )
