"""SimHash near-duplicate detection with tiled exact comparison.

Every text gets a 64-bit fingerprint; fingerprints that differ in at most a
few bits are linked, and linked documents form groups.

Two fingerprints within ``max_distance`` bits agree on at least one of
``max_distance + 1`` bands of bits, so distinct fingerprints are compared
only inside such a band's bucket.  A bucket is one tile, or, when it is
large, is cut into tiles by population count; tile pairs whose population
counts differ by more than the radius cannot hold a link and are never
built.  Each tile (pair) is compared whole with numpy, and gives a spanning
forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.components import connected_components
from switchyard.llm.words import lowered_words
from switchyard.session import checkpoint_root

HASH_SEED = 42
HASHES_AT_ONCE = 65_536  # bounds the unpacked bits of one text to 4 MB
TILE_ROWS = 16_384


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included.

    A bit is 1 if it is set in over half of the shingles' XXH64 values.  A
    text of fewer words is one shingle; a null or blank text gives 0.
    """
    words = lowered_words(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        octets = hashes[start:start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def link_tile(left: np.ndarray, right: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links inside one tile, or between two.

    Walks each group from one member, comparing a member with everything
    not reached yet, so a group of n members gives n - 1 links.
    """
    rest = [left, left[:0] if right is None else right]
    links: list[tuple[int, int]] = []
    for side in (0, 1):
        while len(rest[side]):
            reached = [(side, rest[side][0])]
            rest[side] = rest[side][1:]
            while reached:
                at, member = reached.pop()
                other = at if right is None else 1 - at
                if not len(rest[other]):
                    continue
                near = np.bitwise_count(rest[other] ^ member) <= radius
                if near.any():
                    found = rest[other][near]
                    rest[other] = rest[other][~near]
                    links += [(int(member), int(x)) for x in found]
                    reached += [(other, x) for x in found]
    return links


def _linker(radius: int):
    """Link the tiles of a partition that is sorted by tile pair and side."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def batch_of(links):
        both = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], schema=schema)

    def link(pair: np.ndarray, side: np.ndarray, bits: np.ndarray) -> list[tuple[int, int]]:
        cuts = np.flatnonzero(np.diff(pair)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(pair))
        out: list[tuple[int, int]] = []
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            split = start + int(np.searchsorted(side[start:end], 1))
            out += link_tile(bits[start:split], bits[split:end] if split < end else None, radius)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            pair, side, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            kept.append((pair, side, bits.view(np.uint64)))
            if kept[0][0][0] == pair[-1]:
                continue  # still the first tile pair
            pair, side, bits = (np.concatenate(c) for c in zip(*kept))
            last = int(np.searchsorted(pair, pair[-1]))
            yield batch_of(link(pair[:last], side[:last], bits[:last]))
            kept = [(pair[last:], side[last:], bits[last:])]
        if kept:
            yield batch_of(link(*(np.concatenate(c) for c in zip(*kept))))

    return run


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all of ``fingerprints(bits)`` within the radius.

    The fingerprints must be distinct.  The links span every group of
    fingerprints connected by steps of at most ``max_distance`` bits.
    """
    bands = max_distance + 1
    width = -(-64 // bands)
    entries = fingerprints.select("bits", F.bit_count("bits").alias("ones"), F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.shiftrightunsigned("bits", b * width).bitwiseAND((1 << width) - 1)
                 .alias("value")) for b in range(bands)])).alias("bucket"))
    entries = entries.select("bits", "ones", F.xxhash64("bucket.band", "bucket.value").alias("bucket"))

    sizes = entries.groupBy("bucket", "ones").agg(F.count("*").alias("n"))
    large = sizes.groupBy("bucket").agg(F.sum("n").alias("total")).where(F.col("total") > tile_rows)
    tiles = sizes.join(large, "bucket").select(
        "bucket", "ones", F.ceil(F.col("n") / tile_rows).cast("int").alias("cuts"),
        F.explode(F.sequence(F.lit(0), (F.ceil(F.col("n") / tile_rows) - 1).cast("int"))).alias("cut"))
    left, right = (tiles.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("ones", "cut")])
                   for side in ("a", "b"))
    pairs = left.join(right, "bucket").where(
        (F.col("ones_b") - F.col("ones_a")).between(0, max_distance)
        & ((F.col("ones_a") < F.col("ones_b")) | (F.col("cut_a") <= F.col("cut_b"))))
    pairs = pairs.withColumn("pair", F.xxhash64("bucket", "ones_a", "cut_a", "ones_b", "cut_b"))
    same = (F.col("ones_a") == F.col("ones_b")) & (F.col("cut_a") == F.col("cut_b"))
    sides = pairs.select("bucket", F.col("ones_a").alias("ones"), F.col("cut_a").alias("cut"), "pair",
                         F.lit(0).alias("side")).unionByName(pairs.where(~same).select(
                             "bucket", F.col("ones_b").alias("ones"), F.col("cut_b").alias("cut"), "pair",
                             F.lit(1).alias("side")))

    whole = entries.join(large, "bucket", "left_anti").select(F.col("bucket").alias("pair"), F.lit(0).alias("side"), "bits")
    cuts = tiles.select("bucket", "ones", "cuts").distinct()
    cut = entries.join(cuts, ["bucket", "ones"]).withColumn("cut", F.pmod(F.xxhash64("bits"), F.col("cuts")).cast("int"))
    cut = cut.join(sides, ["bucket", "ones", "cut"]).select("pair", "side", "bits")
    rows = whole.unionByName(cut).repartition("pair").sortWithinPartitions("pair", "side")
    return rows.mapInArrow(_linker(max_distance), "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_distance: int = 3, carried: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or by steps.

    Returns ``(id_column, bits, component_id, root)`` and the ``carried``
    columns, with one row per input row: the fingerprint as a signed 64-bit
    number, the smallest id of the group, the document's own included, and
    the fingerprint that stands for the group, which tells groups apart even
    where ids are null or repeated.  Null and blank texts share the
    fingerprint 0 and are grouped like any other; repeated rows stay
    repeated; a null id never names a group unless the group has no other.
    """
    checkpoint_root(documents.sparkSession)

    @F.pandas_udf("bigint")
    def bits_of(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    marked = documents.select(F.col(id_column).alias("id"), bits_of(F.col(text_column)).alias("bits"), *carried).checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(nodes.select("bits"), max_distance))
    nodes = nodes.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "bits"))
    groups = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = nodes.join(groups, "root").select("bits", "component_id", "root")
    return marked.join(named, "bits").select(F.col("id").alias(id_column), "bits", "component_id", "root", *carried)
