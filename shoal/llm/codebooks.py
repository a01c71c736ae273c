"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's rounds: assign every part to its nearest entry, then
move each entry to the mean of its parts. Two trees save work. Vectors lie in blocks, and in
each block the parts of a position form a tree of boxes; so do the codebook's entries. From
the roots down, a pair of boxes is dropped when its least distance exceeds the largest
distance to another box of entries. A box of parts that is left with one entry is assigned
whole, by its stored sum and count. Only the parts of undecided boxes at the bottom are
compared one by one.

Components are integers, so boxes, sums and distances are exact and the codebooks do not
depend on how the vectors are spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.session import materialize

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: A component is this many times the original one, rounded down.
SCALE = 1024
#: Vectors in a block, and the least number of parts in a box at the bottom of its trees.
BLOCK_VECTORS, BOX_PARTS = 32_768, 64
#: Components stay below this size, so that double precision holds their products exactly.
LARGEST = 2**19


def borders(size: int, depth: int) -> np.ndarray:
    """Where the boxes of a level start and end in tree order: every box of the level above is halved."""
    found = np.array([0, size])
    for _ in range(depth):
        found = np.sort(np.concatenate((found, (found[:-1] + found[1:]) // 2)))
    return found


def levels_below(size: int, least: int) -> int:
    """How often ``size`` points can be halved so that every box keeps ``least`` of them."""
    return (max(1, size // least)).bit_length() - 1


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """An order of the points in which every box is one run; boxes are halved along their widest side."""
    order = np.arange(len(points))
    for level in range(depth):
        ends = borders(len(points), level).tolist()
        for start, end in zip(ends, ends[1:]):
            own = points[order[start:end]]
            widest = own[:, np.argmax(own.max(0) - own.min(0))]
            order[start:end] = order[start:end][np.argpartition(widest, (end - start) // 2)]
    return order


class Boxes:
    """The tree over points that lie in tree order: borders, corners and sums of each level's boxes."""

    def __init__(self, points: np.ndarray, depth: int):
        self.points, self.depth = points, depth
        self.borders = [borders(len(points), level) for level in range(depth + 1)]
        starts = self.borders[-1][:-1]
        level = [f.reduceat(points, starts) for f in (np.minimum, np.maximum, np.add)]
        self.levels = [level]
        for _ in range(depth):
            low, high, total = self.levels[0]
            above = [np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), total[::2] + total[1::2]]
            self.levels.insert(0, above)


def _halve(boxes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of both halves of each of ``boxes`` with the box beside it."""
    return np.concatenate((2 * boxes, 2 * boxes + 1)), np.concatenate((others, others))


def nearest_entries(parts: Boxes, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each part, and each entry's sum and number of parts.

    Of entries equally near, the first one counts.
    """
    order = tree_order(entries, depth := levels_below(len(entries), 1))
    tree = Boxes(entries[order], depth)
    codes = np.full(len(parts.points), -1)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    box = group = np.zeros(1, np.int64)  # pairs: a box of parts, a box of entries
    for level in range(max(parts.depth, tree.depth) + 1):
        at, entry_at = min(level, parts.depth), min(level, tree.depth)
        if level and at == level:
            box, group = _halve(box, group)
        if level and entry_at == level:
            group, box = _halve(group, box)
        (low, high, total), (entry_low, entry_high, _) = parts.levels[at], tree.levels[entry_at]
        gap = np.maximum(np.maximum(low[box] - entry_high[group], entry_low[group] - high[box]), 0)
        reach = np.maximum(high[box] - entry_low[group], entry_high[group] - low[box])
        farthest = np.full(len(low), np.iinfo(np.int64).max)
        np.minimum.at(farthest, box, (reach * reach).sum(1))
        near = (gap * gap).sum(1) <= farthest[box]
        box, group = box[near], group[near]
        if entry_at == tree.depth:  # boxes left with a single entry are assigned whole
            starts = tree.borders[entry_at]
            only = (np.bincount(box, minlength=len(low))[box] == 1) & (np.diff(starts)[group] == 1)
            for b, entry in zip(box[only].tolist(), order[starts[group[only]]].tolist()):
                start, end = parts.borders[at][b : b + 2]
                codes[start:end] = entry
                sums[entry] += total[b]
                counts[entry] += end - start
            box, group = box[~only], group[~only]
    by_box = np.argsort(box, kind="stable")
    box, group = box[by_box], group[by_box]
    starts = np.flatnonzero(np.diff(box, prepend=-1))
    squares = (entries * entries).sum(1)
    for b, groups in zip(box[starts].tolist(), np.split(group, starts[1:])):
        start, end = parts.borders[-1][b : b + 2]
        left = np.sort(np.concatenate([order[slice(*tree.borders[-1][g : g + 2])] for g in groups.tolist()]))
        products = parts.points[start:end].astype(float) @ entries[left].T.astype(float)
        codes[start:end] = found = left[np.argmin(squares[left] - 2 * products, axis=1)]
        np.add.at(sums, found, parts.points[start:end])
        counts += np.bincount(found, minlength=len(entries))
    return codes, sums, counts


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """A row of ``width`` integer components for each vector; shorter ones are filled up with 0."""
    found = np.zeros((len(vectors), width), np.int64)
    inside = np.arange(width) < vectors.value_lengths().to_numpy(zero_copy_only=False)[:, None]
    scaled = np.floor(vectors.flatten().to_numpy().astype(float) * SCALE)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"components of {LARGEST // SCALE} or more are too large for codes")
    found[inside] = scaled
    return found


class _Block:
    """A stored block: its vectors' parts of each position, in tree order."""

    def __init__(self, orders: bytes, points: bytes):
        self.orders = np.frombuffer(orders, "<i4").reshape(PARTS, -1)
        size = self.orders.shape[1]
        depth = levels_below(size, BOX_PARTS)
        self.trees = [Boxes(p, depth) for p in np.frombuffer(points, "<i4").astype(np.int64).reshape(PARTS, size, -1)]


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of ``vectors`` (``vec_id``, ``label``, ``embedding``) with a tree order for each part."""
    label = vectors.schema["label"].dataType.simpleString()

    def stored(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.Table.from_batches(batches).combine_chunks()
        ids, labels, rows = (whole.column(i).combine_chunks() for i in range(3))
        points = _integers(rows, width).reshape(len(ids), PARTS, -1).transpose(1, 0, 2)
        orders = [tree_order(p, levels_below(len(ids), BOX_PARTS)) for p in points]
        ordered = np.stack([p[o] for p, o in zip(points, orders)])
        ends = pa.array([0, len(ids)], pa.int32())
        lists = [pa.ListArray.from_arrays(ends, c) for c in (ids, labels)]
        packed = [pa.array([np.array(x).astype("<i4").tobytes()], pa.binary()) for x in (orders, ordered)]
        return pa.RecordBatch.from_arrays(lists + packed, names=["vec_ids", "labels", "orders", "points"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK_VECTORS:
                yield stored(waiting)
                waiting = []
        if sum(map(len, waiting)):
            yield stored(waiting)

    return vectors.mapInArrow(run, f"vec_ids array<long>, labels array<{label}>, orders binary, points binary")


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) with each entry at the mean of its parts, rounded down."""
    width = books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for orders, points in zip(*(c.to_pylist() for c in batch.columns)):
                for part, tree in enumerate(_Block(orders, points).trees):
                    _, total, number = nearest_entries(tree, books[part])
                    sums[part] += total
                    counts[part] += number
        used = np.flatnonzero(counts.ravel())
        totals = pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64()))
        columns = [pa.array(used, pa.int32()), pa.array(counts.ravel()[used]), totals]
        yield pa.RecordBatch.from_arrays(columns, names=["entry", "parts", "total"])

    found = blocks.select("orders", "points").mapInArrow(run, "entry int, parts long, total array<long>")
    total = F.array(*[F.sum(F.col("total")[i]) for i in range(width)])
    moved = books.copy().reshape(-1, width)
    # one row for each entry of the codebooks
    for entry, parts, sums in found.groupBy("entry").agg(F.sum("parts"), total).collect():
        moved[entry] = np.array(sums) // parts
    return moved.reshape(books.shape)


def _coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """(``vec_id``, ``label``, ``code``, ``error``) of every vector."""
    label = blocks.schema["labels"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, labels = (batch.column(c)[i].values for c in (0, 1))
                block = _Block(batch.column(2)[i].as_py(), batch.column(3)[i].as_py())
                codes, errors = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for part, (order, tree) in enumerate(zip(block.orders, block.trees)):
                    found, _, _ = nearest_entries(tree, books[part])
                    codes[order, part] = found
                    errors[order] += ((tree.points - books[part][found]) ** 2).sum(1)
                digits = codes.tobytes().hex()
                texts = pa.array([digits[j : j + 2 * PARTS] for j in range(0, len(digits), 2 * PARTS)])
                yield pa.RecordBatch.from_arrays([ids, labels, texts, pa.array(errors)], names=["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(run, f"vec_id long, label {label}, code string, error long")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes for ``vectors`` (``vec_id``, ``label``, ``embedding``) from codebooks fitted to all of them.

    Returns ``vec_id``; ``code``, two hexadecimal digits for each part; ``error``, the squared
    distance to the entries in integer components; ``label_error``, the error of all vectors
    with that label, nulls counting as one; and ``codebooks_sha256``, of all entries' components.

    Vectors that are null or hold null or non-finite components are left out. Vectors
    shorter than the longest, or than a multiple of four, are filled up with 0. The codebooks start as the
    vectors with the smallest ids (then by components; null ids last), fewer than 256 if there
    are fewer. Repeated rows each keep a row and count as often. Other columns are ignored.
    A component of 512 or more raises an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where(finite)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return kept.select(
            "vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string"))]
        )
    width = max(1, -(-longest // PARTS)) * PARTS
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").toArrow()
    books = _integers(first["embedding"].combine_chunks(), width)
    books = np.ascontiguousarray(books.reshape(len(books), PARTS, -1).transpose(1, 0, 2))
    blocks = materialize(_blocks(kept, width), "vector-blocks")
    for _ in range(ROUNDS):
        books = _moved(blocks, books)
    coded = materialize(_coded(blocks, books), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
