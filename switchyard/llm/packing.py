"""Best-fit packing of documents into training sequences, with conflicts.

A sequence (bin) holds a fixed number of tokens.  Two documents of one source
or of one cluster of duplicates must not share a bin, so that a sequence
mixes sources and never repeats itself.  Bins are kept in the order of their
free room; a document goes to the tightest bin that it fits, and the search
moves on to the next roomier bin while the bin's bitmaps show a conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.session import checkpoint_root

# Pieces packed together in one group.  Each group leaves at most a few
# half-empty bins, and its bins fit easily in one task's memory.
GROUP_ROWS = 4_096


def pack(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int, int]]:
    """Bin, position in the bin and offset for each piece, longest pieces first."""
    bits: dict = {}
    masks = [bits.setdefault(("source", s), 1 << len(bits)) | bits.setdefault(("cluster", c), 1 << len(bits))
             for s, c in zip(sources, clusters)]
    rooms: list[tuple[int, int]] = []  # free room and bin, in order
    held: list[int] = []  # bitmap of the sources and clusters in each bin
    counts: list[int] = []
    placed: list[tuple[int, int, int]] = [(0, 0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(rooms, (lengths[i], -1))
        while at < len(rooms) and held[rooms[at][1]] & masks[i]:
            at += 1
        room, to = rooms.pop(at) if at < len(rooms) else (capacity, len(held))
        if to == len(held):
            held.append(0)
            counts.append(0)
        placed[i] = (to, counts[to], capacity - room)
        held[to] |= masks[i]
        counts[to] += 1
        if room > lengths[i]:
            insort(rooms, (room - lengths[i], to))
    return placed


def pack_documents(documents: DataFrame, length: Column, source: Column, cluster: Column, capacity: int = 2_048,
                   id_column: str = "doc_id", group_rows: int = GROUP_ROWS) -> DataFrame:
    """Assign all tokens of all documents to bins of ``capacity`` tokens.

    ``length`` is a document's number of tokens.  Longer documents are cut
    into pieces of ``capacity`` tokens and a rest.  Returns one row per
    piece: ``id_column``, ``piece`` (from 0), ``token_start`` and
    ``n_tokens`` (its part of the document), ``bin_id``, ``position`` and
    ``bin_offset`` (its place in the bin).

    Documents of null or zero length take part with one empty piece; null
    sources (and null clusters) count as one source (cluster); repeated rows
    are packed each.  Groups are drawn by hash, so a frequent source or
    cluster spreads over all of them.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(length.cast("bigint"), F.lit(0)).alias("length"),
                            source.cast("string").alias("source"), cluster.cast("string").alias("cluster"))
    last = F.greatest(F.ceil(F.col("length") / capacity) - 1, F.lit(0))
    pieces = rows.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("piece")).select(
        "id", "piece", "source", "cluster", (F.col("piece") * capacity).alias("token_start"),
        F.least(F.lit(capacity).cast("bigint"), F.col("length") - F.col("piece") * capacity).alias("n_tokens"))
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // group_rows))
    # Equal rows (copies under one id, rows without an id) must spread too.
    spread = F.pmod(F.xxhash64("id", "piece", F.monotonically_increasing_id()), F.lit(groups)).cast("int")

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "piece", "source", "cluster"], kind="stable", ignore_index=True)
        placed = pack(group["n_tokens"].tolist(), group["source"].tolist(), group["cluster"].tolist(), capacity)
        bins, positions, offsets = zip(*placed)
        number = group["group"].astype(str)
        return pd.DataFrame({
            id_column: group["id"], "piece": group["piece"], "token_start": group["token_start"],
            "n_tokens": group["n_tokens"], "bin_id": number + "-" + pd.Series(bins, dtype=str),
            "position": positions, "bin_offset": offsets})

    kind = dict(pieces.dtypes)["id"]
    return pieces.withColumn("group", spread).groupBy("group").applyInPandas(
        pack_group, f"`{id_column}` {kind}, piece bigint, token_start bigint, n_tokens bigint, bin_id string, "
                    "position int, bin_offset bigint")
