"""Packaged job that writes long manifests in parts.

One document per tenant is written and read by one worker at a time.  Parts of
a fixed number of ids let many workers write and fetch a large tenant's ids;
the index tells them which parts there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.timefmt import date_text
from switchyard.operators import extract as x
from switchyard.operators import manifests as m
from switchyard.plans.catalog import ALL_DAYS, NOW, PART_IDS, load
from switchyard.session import work_path
from switchyard.sinks.manifests import list_manifests, write_manifests

INDEX_COLUMNS = ["location", "tag", "organization_id", "part", "parts", "id_count", "total_count", "stages"]


def part_location() -> Column:
    """``<tag>/<tenant>.json`` for the first part, a numbered file in ``<tag>/<tenant>/`` for the others."""
    whole = F.concat_ws("/", "tag", "organization_id")
    return F.when(F.col("part") == 1, F.concat(whole, F.lit(".json"))).otherwise(
        F.concat(whole, F.lit("/part-"), F.col("part").cast("string"), F.lit(".json")))


def write_parts(items: DataFrame, flows: list[m.Flow], endpoints: DataFrame, tenants: DataFrame, date: str, root: str,
                part_ids: int = PART_IDS) -> DataFrame:
    """Write the manifests of ``items`` in parts below ``root`` and return their index.

    A manifest that had more parts before leaves no old ids behind: parts
    beyond the new last one are overwritten by documents without ids.
    """
    spark = items.sparkSession
    selected = m.flows_frame(spark, flows)
    fanned = m.fan_out_flows(items, selected)
    split = m.split_servable_tenants(fanned, tenants)
    served = fanned.join(m.dimension(split.where("servable").select("tag", "organization_id")), ["tag", "organization_id"], "left_semi")
    numbered_path, index_path = work_path(spark, "manifest-items"), work_path(spark, "manifest-runs")
    m.number_parts(served, part_ids).write.parquet(numbered_path)
    numbered = spark.read.parquet(numbered_path)
    stages = m.expand_request_stages(split, endpoints, selected)
    m.assemble_manifests(numbered, stages, split, None, date).withColumn("location", part_location()).write.parquet(index_path)
    index = spark.read.parquet(index_path)
    write_manifests(m.manifest_fragments(index, numbered), root, m.FRAGMENT_ORDER)

    place = r"^([^/]+)/([^/]+)/part-(\d+)\.json$"
    stored = spark.createDataFrame([(p,) for p in list_manifests(spark, root, "*/*/part-*.json")], "location string")
    stored = stored.select("location", *[F.regexp_extract("location", place, i + 1).alias(c) for i, c in enumerate(("tag", "organization_id", "part"))])
    outdated = stored.withColumn("part", F.col("part").cast("bigint")).join(
        index.where("part = 1").select("tag", "organization_id", "parts"), ["tag", "organization_id"]).where("part > parts")
    nothing = F.array().cast("array<string>").alias("ids")
    write_manifests(outdated.select("location", F.to_json(F.struct("tag", "organization_id", "part", "parts", nothing)).alias("text")), root)
    return index.select(*INDEX_COLUMNS)


def sharded_manifest_index(spark: SparkSession, data_dir: str, selection="all", days=ALL_DAYS, part_ids: int = PART_IDS) -> DataFrame:
    """Index of the parts that hold all landed conversations' ids, per selected flow and tenant with a server."""
    flows = m.select_flows(load(spark, data_dir, "flows"), selection, feeds=x.CONVERSATION_KINDS)
    kinds = tuple(sorted({f.id_kind for f in flows}))
    items = x.landing_day_ids(load(spark, data_dir, "landing_files"), days, kinds)
    return write_parts(items, flows, load(spark, data_dir, "endpoints"), load(spark, data_dir, "tenants"), date_text(NOW),
                       work_path(spark, "manifests"), part_ids)
