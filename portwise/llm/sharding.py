"""Splits a corpus into shards of nearly equal bytes with a histogram sort.

Documents are ordered by a hash of their text and then of their id, so copies stay together but a text
with very many copies can still be split. Each round counts the exact bytes in equal slices of the key
ranges that hold a wanted boundary, over all partitions at once, and keeps the slice that the boundary
lies in. When every boundary is exact enough, one exchange moves each document to its place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portwise.llm.components import stored

SLICE_BITS = 10
KEY_BITS = 62
TOLERANCE = 0.002
PARTS = 32


def _boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin, from columns ``key`` and ``size``."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = [total * k // shards for k in range(1, shards)]
    low, below, width = [0] * len(wanted), [0] * len(wanted), KEY_BITS
    open_ones = set(range(len(wanted))) if total else set()
    while open_ones and width > 0:
        step = max(0, width - SLICE_BITS)
        ranges = sorted({low[k] for k in open_ones})
        key = F.col("key")
        inside = reduce(lambda a, b: a | b, [(key >= at) & (key < at + (1 << width)) for at in ranges])
        rows = keys.where(inside).groupBy(F.shiftright(key, step).alias("slice")).agg(F.sum("size").alias("size")).collect()
        counted = sorted((r["slice"] << step, r["size"]) for r in rows)  # 2^SLICE_BITS slices a boundary
        for k in sorted(open_ones):
            start, end, at = low[k], low[k] + (1 << width), below[k]
            for edge, size in counted:
                if start <= edge < end:
                    if at + size > wanted[k]:
                        low[k], below[k] = edge, at
                        if min(wanted[k] - at, at + size - wanted[k]) <= tolerance * total / shards or not step:
                            if at + size - wanted[k] < wanted[k] - at:
                                low[k], below[k] = edge + (1 << step), at + size
                            open_ones.discard(k)
                        break
                    at += size
        width = step
    return low


def shard_by_bytes(
    docs: DataFrame, size: Column, text_hash: Column, id_col: str = "doc_id", shards: int = 8,
    tolerance: float = TOLERANCE, parts: int = PARTS,
) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the document's place in it, without gaps.

    ``size`` is what to balance and ``text_hash`` an integer that equal texts share. Shards differ by
    ``tolerance`` of a shard or by one document, whichever is more. The columns of ``docs`` are written
    once, so leave texts out when only places are wanted. ``shard`` and ``slot`` are replaced.
    """
    own = [docs[f"`{c}`"] for c in docs.columns if c not in ("shard", "slot")]
    high = F.shiftright(F.xxhash64(text_hash), 33).bitwiseAND(2**31 - 1)
    low = F.shiftright(F.xxhash64(F.col(id_col), F.lit(1)), 33).bitwiseAND(2**31 - 1)
    keys = stored(
        docs.select(
            F.struct(*own).alias("row"), size.cast("long").alias("size"),
            (F.shiftleft(high, 31) + low).alias("key"), F.pmod(F.xxhash64(id_col), F.lit(parts)).alias("part"),
        ),
        "keys",
    )
    shard = sum((F.col("key") >= at).cast("int") for at in _boundaries(keys, shards, tolerance)) if shards > 1 else F.lit(0)
    placed = keys.withColumn("shard", shard)
    counts = placed.groupBy("shard", "part").count()  # shards x parts rows
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    turn = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", f"row.`{id_col}`"))
    return placed.withColumn("turn", turn).join(F.broadcast(starts), ["shard", "part"]).select(
        "row.*", F.col("shard").cast("int"), (F.col("before") + F.col("turn") - 1).alias("slot")
    )
