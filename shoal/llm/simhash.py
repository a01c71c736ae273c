"""SimHash near-duplicates: every pair of distinct fingerprints is compared, tile by tile.

A tile holds fingerprints with the same number of set bits. Two fingerprints whose
bit counts differ by more than the radius cannot be near, so such tile pairs are
skipped; all others are compared with exclusive-or and bit counts. A tile pair reports a spanning forest of its
links, never every pair, so a large group of copies costs one link for each
member and tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.components import components
from shoal.llm.words import free_column
from shoal.session import default_partitions, materialize

SHINGLE_WORDS = 4
RADIUS = 4
_FP = "_simhash_fp"
#: Fingerprints in a tile: enough tiles for every core on small input, bounded task memory on large.
TILE_MIN, TILE_MAX, TILES = 2_048, 65_536, 24

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z is lower-cased and words end at ASCII white space. A bit is set if it is set
    in over half of the shingles' XXH64 hashes, repeated shingles included.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[shingle_words - 1 :] or [len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype="<u8")
    per_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048)
    set_bits = (per_byte.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``fp``): the fingerprint of each row as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the labels of linked nodes ``a`` and ``b`` in place."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for x, y in zip(labels[a].tolist(), labels[b].tolist()):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    if parent:
        moved = np.arange(len(labels))
        for x in parent:
            moved[x] = root(x)
        labels[:] = moved[labels]


def near_links(left: np.ndarray, right: np.ndarray | None, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles of fingerprints, or within one if ``right`` is None.

    Returns (member, representative) fingerprints.
    """
    nodes = left if right is None else np.concatenate((left, right))
    other, shift = (left, 0) if right is None else (right, len(left))
    labels = np.arange(len(nodes))
    rows, columns = 64, 4096  # a block that stays in the processor's cache
    for i in range(0, len(left), rows):
        block = left[i : i + rows, None]
        for j in range(0 if right is not None else i, len(other), columns):
            near = np.bitwise_count(block ^ other[None, j : j + columns]) <= radius
            if right is None:  # each pair of a tile once
                near &= np.arange(j, j + near.shape[1])[None, :] > np.arange(i, i + near.shape[0])[:, None]
            if not near.any():
                continue
            a, b = np.nonzero(near)
            a, b = a + i, b + j + shift
            while len(a):  # the first open link of each column; most others close with it
                _, one = np.unique(b, return_index=True)
                _join_labels(labels, a[one], b[one])
                still_open = labels[a] != labels[b]
                a, b = a[still_open], b[still_open]
    linked = np.flatnonzero(labels != np.arange(len(nodes)))
    return nodes[linked], nodes[labels[linked]]


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(``a``, ``b``): links that join exactly the fingerprints within ``radius`` bits of each other.

    ``distinct`` holds each fingerprint once in column ``fp``. A tile has
    fingerprints of one bit count, so tiles further apart than the radius never meet.
    """
    spark = distinct.sparkSession
    sizes = distinct.groupBy(F.bit_count("fp").alias("bits")).count().collect()  # 65 rows at most
    if not sizes:
        return distinct.select(F.col("fp").alias("a"), F.col("fp").alias("b"))
    tile_size = min(TILE_MAX, max(TILE_MIN, sum(r["count"] for r in sizes) // TILES))
    parts = F.create_map(*[F.lit(x) for r in sizes for x in (r["bits"], -(-r["count"] // tile_size))])
    tiles = (
        distinct.withColumn("bits", F.bit_count("fp"))
        .withColumn("part", F.pmod(F.xxhash64("fp"), parts[F.col("bits")]).cast("int"))
        .groupBy("bits", "part")
        .agg(F.collect_list("fp").alias("fps"))
    )
    tiles = materialize(tiles, "simhash-tiles")
    left = tiles.select(F.col("bits").alias("bits_a"), F.col("part").alias("part_a"))
    left = left.withColumn("bits_b", F.explode(F.sequence("bits_a", F.col("bits_a") + radius)))
    right = tiles.select(F.col("bits").alias("bits_b"), F.col("part").alias("part_b"))
    pairs = left.join(right, "bits_b").where("bits_a < bits_b or part_a <= part_b")
    for side in "ab":
        fps = tiles.select(*[F.col(c).alias(f"{c}_{side}") for c in ("bits", "part", "fps")])
        pairs = pairs.join(fps, [f"bits_{side}", f"part_{side}"])
    same = F.expr("bits_a = bits_b and part_a = part_b").alias("same")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = (batch.column(k)[i].values.to_numpy(zero_copy_only=False).view(np.uint64) for k in (1, 2))
                members, roots = near_links(a, None if batch.column(0)[i].as_py() else b, radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(members.view(np.int64)), pa.array(roots.view(np.int64))], names=["a", "b"]
                )

    spread = pairs.repartition(default_partitions(spark), "bits_a", "part_a", "bits_b", "part_b")
    return spread.select(same, "fps_a", "fps_b").mapInArrow(run, "a long, b long")


def _rooted(rows: DataFrame, radius: int) -> DataFrame:
    """(``fp``, ``root``, ``first``) for each fingerprint of rows (``doc_id``, ``fp``); linked ones share a root.

    ``first`` is the smallest (doc_id, fp) of the fingerprint's rows, null ids last.
    """
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "fp")
    distinct = materialize(rows.groupBy("fp").agg(F.min(first).alias("first")), "fingerprints")
    found = components(fingerprint_links(distinct.select("fp"), radius)).withColumnRenamed("node", "fp")
    return distinct.join(found, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def _keepers(rooted: DataFrame) -> DataFrame:
    """(``root``, ``keeper``): the (doc_id, fp) of the row that stands for each component."""
    return rooted.groupBy("root").agg(F.min("first").alias("keeper"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest document id reachable over links, itself
    included. A null or empty text has fingerprint zero and is linked like any
    other. Repeated rows each keep a row; null ids never name a component unless it
    has no other.
    """
    rows = materialize(fingerprints(docs, shingle_words), "document-fingerprints")
    rooted = materialize(_rooted(rows, radius), "rooted-fingerprints")
    classes = rooted.join(_keepers(rooted), "root").select("fp", F.col("keeper.doc_id").alias("component_id"))
    return rows.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the smallest id, of repeated rows the first."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    # fingerprints are computed a second time beside the text, which is cheaper than a copy of all texts
    rows = materialize(fingerprints(docs, shingle_words), "document-fingerprints")
    keepers = _keepers(_rooted(rows, radius))
    marked = docs.withColumn(_FP, hashed("text"))
    keepers = keepers.select(F.col("keeper.doc_id").alias("_keeper_id"), F.col("keeper.fp").alias("_keeper_fp"))
    kept = marked.join(keepers, (marked[_FP] == keepers["_keeper_fp"]) & marked["doc_id"].eqNullSafe(keepers["_keeper_id"]), "left_semi")
    first = F.row_number().over(Window.partitionBy(_FP, "doc_id").orderBy(_FP))
    nth = free_column(docs, "_nth")
    return kept.withColumn(nth, first).where(F.col(nth) == 1).select(*docs.columns)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
