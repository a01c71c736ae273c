"""Token ids in grammar-compressed files that decode from any position.

Documents lie in ascending id order, range-partitioned into shards. A shard's ids
are kept in blocks; in each block frequent pairs of neighbouring symbols are
replaced by nonterminals again and again (Re-Pair), many pairs in one pass. A block
stores its rules, the length that each rule expands to and the remaining symbols,
so a reader finds the symbols that cover a wanted range without decoding the rest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.tokens import END_ID, encoder, tokenizer_file
from shoal.session import default_partitions, shared_dir

BLOCK_TOKENS = 1_000_000
#: A pair is worth a rule from this count on.
LEAST_COUNT = 8
BLOCK_SCHEMA = (
    "shard int, block int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "first_rule int, rules binary, lengths binary, symbols binary"
)
_SLOT_BITS = 18


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: (rules, symbols) for ids below ``first_rule``.

    Row r of ``rules`` is the pair of symbols that symbol ``first_rule + r`` stands
    for. Symbols stay below 65,536 where the ids allow it.
    """
    symbols = ids.astype(np.uint32)
    limit = 65_536 if first_rule < 65_536 else 1 << 31
    rules = np.zeros((0, 2), dtype=np.uint32)
    while len(symbols) > 1 and (room := limit - first_rule - len(rules)) > 0:
        wide = limit > 65_536
        left = symbols[:-1].astype(np.uint64) << np.uint64(32) if wide else symbols[:-1] << np.uint32(16)
        pairs = left | symbols[1:]
        ordered = np.sort(pairs)
        ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]), len(ordered) - 1)
        counts = np.diff(ends, prepend=-1)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        # half of the free symbols a pass: later passes need room for pairs of nonterminals
        often = often[np.argsort(-counts[often], kind="stable")[: max(1, room // 2)]]
        chosen = ordered[ends[often]]
        # a table slot for each chosen pair; of pairs that meet in a slot the most frequent stays
        slot = _slots(chosen)
        _, keep = np.unique(slot, return_index=True)
        table = np.zeros(1 << _SLOT_BITS, dtype=pairs.dtype)
        table[slot[keep]] = chosen[keep]
        number = np.full(1 << _SLOT_BITS, -1, dtype=np.int64)
        number[slot[keep]] = keep
        at = _slots(pairs)
        hits = np.flatnonzero(table[at] == pairs)
        hits = hits[number[at[hits]] >= 0]  # an empty slot looks like the pair of two zeros
        # of overlapping hits every second one is replaced, from the left
        start = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        run = np.repeat(start, np.diff(np.append(start, len(hits))))
        hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
        which = number[at[hits]]
        uses = np.bincount(which, minlength=len(chosen))
        hits, which = hits[uses[which] >= 3], which[uses[which] >= 3]
        if not len(hits):
            break
        made, new = np.unique(which, return_inverse=True)
        low = np.uint64(0xFFFFFFFF) if wide else np.uint32(0xFFFF)
        found = np.stack((chosen[made] >> pairs.dtype.type(32 if wide else 16), chosen[made] & low), axis=1)
        symbols[hits] = first_rule + len(rules) + new
        rules = np.concatenate((rules, found.astype(np.uint32)))
        stays = np.ones(len(symbols), dtype=bool)
        stays[hits + 1] = False
        symbols = symbols[stays]
    return rules, symbols


def _slots(pairs: np.ndarray) -> np.ndarray:
    if pairs.dtype == np.uint32:
        return (pairs * np.uint32(2654435761)) >> np.uint32(32 - _SLOT_BITS)
    return (pairs * np.uint64(11400714819323198485)) >> np.uint64(64 - _SLOT_BITS)


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids that each rule expands to."""
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((lengths[a - first_rule] if a >= first_rule else 1) + (lengths[b - first_rule] if b >= first_rule else 1))
    return np.array(lengths, dtype=np.uint32)


@lru_cache(maxsize=2)
def _terminals(first_rule: int) -> list[bytes]:
    data = np.arange(first_rule, dtype="<u4").tobytes()
    return [data[i : i + 4] for i in range(0, len(data), 4)]


class Block:
    """One stored block; ``ids`` decodes any range of its token positions."""

    def __init__(self, first_rule: int, rules: bytes, lengths: bytes, symbols: bytes):
        width = "<u2" if first_rule < 65_536 else "<u4"
        self.symbols = np.frombuffer(symbols, width)
        sizes = np.concatenate((np.ones(first_rule, dtype=np.int64), np.frombuffer(lengths, "<u4")))
        self.ends = np.cumsum(sizes[self.symbols])
        self.words = list(_terminals(first_rule))
        for a, b in np.frombuffer(rules, "<u4").reshape(-1, 2).tolist():
            self.words.append(self.words[a] + self.words[b])

    def ids(self, start: int, stop: int) -> bytes:
        """Packed ids of token positions ``start`` to ``stop`` of the block."""
        if start >= stop:
            return b""
        first, last = np.searchsorted(self.ends, (start, stop - 1), "right")
        skip = start - (int(self.ends[first - 1]) if first else 0)
        data = b"".join(map(self.words.__getitem__, self.symbols[first : last + 1].tolist()))
        return data[4 * skip : 4 * (skip + stop - start)]


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every document (``doc_id``, ``text``) with an end id and write the blocks to ``path``.

    Documents are ordered by id, null ids first; rows with equal ids by a hash of
    their text. A null or empty text has the end id alone. No document is split over blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, shard = encoder(tokenizer), TaskContext.get().partitionId()
        block, start, size = 0, 0, 0
        names: list[int | None] = []
        texts: list[bytes] = []

        def stored() -> pa.RecordBatch:
            rules, symbols = compress(np.frombuffer(b"".join(texts), "<u4"), enc.vocab_size)
            width = "<u2" if enc.vocab_size < 65_536 else "<u4"
            row = [
                shard, block, start, size, names, [len(t) // 4 for t in texts], enc.vocab_size,
                rules.astype("<u4").tobytes(), expansion_lengths(rules, enc.vocab_size).astype("<u4").tobytes(),
                symbols.astype(width).tobytes(),
            ]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32()]
            kinds += [pa.binary()] * 3
            columns = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=columns)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = enc.pack(text.as_py()) + END_ID
                if size and size + len(ids) // 4 > BLOCK_TOKENS:
                    yield stored()
                    block, start, size = block + 1, start + size, 0
                    names, texts = [], []
                names.append(doc_id)
                texts.append(ids)
                size += len(ids) // 4
        if size:
            yield stored()

    order = [F.col("doc_id"), F.xxhash64("text")]
    n = default_partitions(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids``) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are packed
    little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["first_rule"], row["rules"], row["lengths"], row["symbols"])
                tokens = np.array(row["doc_tokens"], dtype=np.int64)
                ends = np.cumsum(tokens)
                data = block.ids(0, int(ends[-1]))
                ids = [data[4 * a : 4 * b] for a, b in zip((ends - tokens).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - tokens + row["_first"]), pa.array(tokens),
                     pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.parquet(path)
    # one row for each shard
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    before = totals.select("shard", (F.sum("_n").over(Window.orderBy("shard")) - F.col("_n")).alias("_before"))
    placed = blocks.join(F.broadcast(before), "shard").withColumn("_first", F.col("_before") + F.col("start"))
    return placed.drop("_before").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and check-sum each document's ids."""
    path = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
