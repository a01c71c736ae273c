"""Minimax contiguous sharding: equal texts stay together, shards get near-equal bytes.

Texts are ordered by hash and gathered into atomic groups, one for each of a fixed
number of hash ranges, so copies of a text always share a group. The smallest shard
capacity that holds the ordered groups in the given number of shards is found by
binary search with a greedy check, and the order is cut there. A group larger than
an even share (a text copied very often) gets a shard of its own first, so that it
does not set the capacity of all others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.ranking import with_positions

SHARDS = 40
#: Hash ranges: the size table of this many rows is the only thing that reaches the driver.
GROUPS = 65_536
ROW_BYTES = 16


def greedy_cuts(sizes: np.ndarray, capacity: int) -> list[int]:
    """Start of each run of ordered ``sizes`` when every run is filled up to ``capacity``."""
    ends = np.cumsum(sizes)
    cuts, at = [], 0
    while at < len(sizes):
        cuts.append(at)
        before = ends[at - 1] if at else 0
        at = max(at + 1, int(np.searchsorted(ends, before + capacity, "right")))
    return cuts


def even_cuts(sizes: np.ndarray, shards: int, capacity: int) -> list[int]:
    """Start of each of ``shards`` runs within ``capacity``, each cut as near an even share as that allows."""
    ends = np.concatenate(([0], np.cumsum(sizes)))
    earliest = [len(sizes)]  # by k: the first group from which the rest still fits into k shards
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, "left")))
    cuts = [0]
    for left in range(shards - 1, 0, -1):
        start = ends[cuts[-1]]
        even = int(np.abs(ends - (start + (ends[-1] - start) / (left + 1))).argmin())
        fits = int(np.searchsorted(ends, start + capacity, "right")) - 1
        cuts.append(min(max(even, earliest[left]), fits))
    return cuts


def minimax_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each ordered group, for the smallest largest shard of contiguous groups."""
    sizes = np.asarray(sizes, dtype=np.int64)
    shard = np.full(len(sizes), -1)
    used = 0
    while used < shards - 1:  # groups above an even share stand alone
        free = shard < 0
        large = np.flatnonzero(free & (sizes * (shards - used) > sizes[free].sum()))
        if not len(large):
            break
        shard[large[np.argmax(sizes[large])]] = used
        used += 1
    rest = np.flatnonzero(shard < 0)
    if not len(rest):
        return shard
    low, high = int(sizes[rest].max()), int(sizes[rest].sum())
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes[rest], middle)) <= shards - used:
            high = middle
        else:
            low = middle + 1
    shard[rest] = used
    for cut in even_cuts(sizes[rest], shards - used, low)[1:]:
        shard[rest[cut:]] += 1
    return shard


def assign_shards(rows: DataFrame, size: Column, order: Column, shards: int = SHARDS, groups: int = GROUPS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its gap-free place there from 0.

    ``order`` is a hash as a long; rows with equal hashes always share a shard.
    ``size`` is the weight that shards balance. Sizes of shards differ by the
    largest group at most, which is one hash range of the ordinary texts or one very
    frequent text. An empty table gives no rows. Input columns ``shard`` and ``slot`` are replaced.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    bits = 64 - int(np.log2(groups))
    ranged = rows.withColumn("_range", F.shiftrightunsigned(order, bits).cast("int")).withColumn("_order", order).drop("shard", "slot")
    sizes = ranged.groupBy("_range").agg(F.sum(size).alias("size")).orderBy("_range").collect()
    shard = minimax_shards(np.array([r["size"] for r in sizes], dtype=np.int64), shards)
    table = rows.sparkSession.createDataFrame(
        [(r["_range"], int(s)) for r, s in zip(sizes, shard)], "_range int, shard int"
    )
    placed = ranged.join(F.broadcast(table), "_range")
    placed = with_positions(placed, [F.col("shard"), F.col("_order"), F.xxhash64(*names)], "_place")
    # one row for each shard
    starts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(starts), "shard").select(
        *names, "shard", (F.col("_place") - F.col("_first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(docs, F.col("size"), F.col("text_hash")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
