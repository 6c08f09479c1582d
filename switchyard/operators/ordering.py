"""Positions in a global order, computed without sorting rows in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.operators.common import DIMENSION_ROW_LIMIT
from switchyard.session import work_path

# Spark's row ids hold the number of the task above these bits and the row's
# place in the task below them.
_PLACE_BITS = 33


def store_in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Store ``rows`` sorted over all tasks and add their ``position`` from 0.

    Rows are dealt to tasks by range and sorted there; a task's first position
    is the number of rows in the tasks before it.  Only one number per task
    passes through the driver.  Equal rows under ``order`` share a task, so
    end it with a column that tells rows apart.  The result reads the stored
    rows: positions stay the same however often it is evaluated.
    """
    spark = rows.sparkSession
    path = work_path(spark, "ordered")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    task = F.shiftright("_place", _PLACE_BITS)
    sizes = stored.groupBy(task.alias("_task")).count().orderBy("_task").collect()
    if len(sizes) > DIMENSION_ROW_LIMIT:
        raise ValueError(f"{len(sizes)} tasks wrote the rows; use fewer shuffle partitions")
    before = accumulate((s["count"] for s in sizes), initial=0)
    starts = spark.createDataFrame([(s["_task"], b) for s, b in zip(sizes, before)], "_task bigint, _start bigint")
    place = F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return stored.withColumn("_task", task).join(F.broadcast(starts), "_task").select(
        *rows.columns, (F.col("_start") + place).alias("position"))
