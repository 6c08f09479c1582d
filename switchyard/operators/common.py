"""Small shared helpers: dimension broadcasts and typed empty arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Configuration tables (flows, endpoints, tenants, queues) are broadcast
# only while their estimated size stays below this many bytes (or, when no
# estimate exists, this many rows); beyond it the planner chooses.
DIMENSION_BYTE_LIMIT = 64 * 1024 * 1024
DIMENSION_ROW_LIMIT = 1_000_000
_UNKNOWN_SIZE = (1 << 63) - 1

ITEM_TYPE = "struct<id_kind:string,id:string,id2:string>"
PAIR_TYPE = "struct<id:string,id2:string>"


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a DataFrame (file sizes for scans)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def dimension(df: DataFrame, byte_limit: int = DIMENSION_BYTE_LIMIT, row_limit: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Broadcast a configuration table after checking its size.

    The check uses the optimizer's estimate (no job runs); only when no
    estimate exists is a bounded row count taken.  A table that has outgrown
    the limit is joined the ordinary way (sort-merge, or a runtime broadcast
    chosen by adaptive execution when it turns out small).
    """
    size = estimated_bytes(df)
    if size >= _UNKNOWN_SIZE:
        small = df.limit(row_limit + 1).count() <= row_limit
    else:
        small = size <= byte_limit
    return F.broadcast(df) if small else df


def empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")


def or_empty(arr: Column, element_type: str) -> Column:
    return F.coalesce(arr, empty_array(element_type))

