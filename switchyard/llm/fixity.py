"""Merkle audit of replicated archives: find damage without comparing all records.

Records of an archive file are hashed and summed up over ranges of offsets.
The ranges are the leaves of a hash tree per file.  Two replicas agree if
their roots agree; where they don't, only differing branches are followed
down to the ranges, and only records of those ranges are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from switchyard.session import checkpoint_root

RANGE_BYTES = 1 << 20
FANOUT = 16


def record_hashes(records: DataFrame, file: Column, offset: Column, content: list[Column]) -> DataFrame:
    """``(file, offset, digest)`` of each record.

    Binary fields are hashed byte by byte, others as their text; null and
    empty fields differ.
    """
    types = records.select(*content).schema.fields
    fields = [c if f.dataType == BinaryType() else c.cast("string").cast("binary") for c, f in zip(content, types)]
    digests = [F.coalesce(F.sha2(c, 256), F.lit("-")) for c in fields]
    return records.select(file.cast("string").alias("file"), offset.cast("bigint").alias("offset"),
                          F.sha2(F.concat_ws(":", *digests), 256).alias("digest"))


def range_hashes(hashes: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One hash per file and offset range.

    The record hashes, each bound to its offset, are added up as numbers, so
    a range of any number of records needs a few numbers of memory.
    """
    bound = F.sha2(F.concat_ws(":", F.coalesce(F.col("offset").cast("string"), F.lit("-")), "digest"), 256)
    sums = [F.sum(F.conv(F.substr(bound, F.lit(at), F.lit(15)), 16, 10).cast("decimal(20,0)")).cast("string")
            for at in (1, 16, 31, 46)]
    place = F.coalesce(F.floor(F.col("offset") / range_bytes), F.lit(-1)) + 1  # 0: records without an offset
    return hashes.groupBy("file", place.alias("place")).agg(
        F.sha2(F.concat_ws(":", F.count("*"), *sums), 256).alias("digest"))


def tree_level(below: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Hash up to ``fanout`` neighbouring nodes of one level into their parent."""
    children = F.array_sort(F.collect_list(F.struct("place", "digest")))
    return below.groupBy("file", F.floor(F.col("place") / fanout).alias("parent")).agg(
        F.sha2(F.to_json(children), 256).alias("digest")).withColumnRenamed("parent", "place")


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hashes differ, or that only one side has."""
    a, b = left.alias("a"), right.alias("b")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    present = F.coalesce(F.col("a.digest"), F.col("b.digest")).isNotNull()
    return a.join(b, same, "full").where(present & ~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select(
        *[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys], F.col("a.digest").alias("expected"),
        F.col("b.digest").alias("found"))


def audit_replicas(original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """Locate every record in which two replicas differ.

    Both take the form of ``record_hashes``.  Returns ``file``, ``offset``,
    ``status`` (altered, missing or extra in the replica) and the
    ``expected`` and ``found`` hashes.  Equal replicas, empty ones included,
    give no rows.  Records that share a file and offset are compared as a
    whole; null files and offsets are compared like any others.
    """
    checkpoint_root(original.sparkSession)
    hashes = [h.select("file", "offset", "digest").checkpoint() for h in (original, replica)]
    levels = [[range_hashes(h, range_bytes).checkpoint() for h in hashes]]
    last = max((side.agg(F.max("place")).first()[0] or 0) for side in levels[0])
    while last > 0:
        levels.append([tree_level(side, fanout) for side in levels[-1]])
        last //= fanout

    differing = _differing(*levels[-1], ["file", "place"])
    for level in reversed(levels[:-1]):
        parents = differing.select(F.col("file").alias("f"), F.col("place").alias("p")).checkpoint()
        inside = F.col("file").eqNullSafe(F.col("f")) & (F.floor(F.col("place") / fanout) == F.col("p"))
        differing = _differing(*[side.join(parents, inside, "left_semi") for side in level], ["file", "place"])
    ranges = differing.select(F.col("file").alias("f"), F.col("place").alias("p")).checkpoint()
    place = F.coalesce(F.floor(F.col("offset") / range_bytes), F.lit(-1)) + 1
    suspects = [h.join(ranges, F.col("file").eqNullSafe(F.col("f")) & (place == F.col("p")), "left_semi").groupBy(
        "file", "offset").agg(F.when(F.count("*") == 1, F.min("digest")).otherwise(F.sha2(F.concat_ws(
            ":", F.count("*"), F.min("digest"), F.max("digest"), F.bit_xor(F.xxhash64("digest"))), 256)).alias("digest"))
        for h in hashes]
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("altered")
    return _differing(*suspects, ["file", "offset"]).select("file", "offset", status.alias("status"), "expected", "found")
