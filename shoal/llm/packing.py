"""Hierarchical packing of documents into training sequences of several lengths.

Each document's ids (with an end id behind them) first fill whole sequences of
the longest window. What remains is routed to the tier of the smallest window
that holds it. Tiers are packed from the longest to the shortest: a remainder
opens a window of its tier, and the gap behind it is filled with the largest
whole remainders that fit, taken from the shorter tiers, then with a cut of the
next longer one. Every sequence is therefore exactly as long as its window, save
one for each input partition. Sequences of one window are dealt to step groups so
that the groups carry about equal attention cost (the sum of squared piece lengths).

Packing runs inside the input partitions: no row moves, and a lost task packs its
partition again with the same outcome as long as the input is read from files.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.tokens import END_ID, encoder, tokenizer_file

WINDOWS = (1024, 512, 256, 128)
STEP_TOKENS = 65_536
#: Encoded pieces kept by a Python worker, which also holds the ids of the documents being packed.
CACHED_PIECES = 300_000
PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window int, step_id long"
)
_ROWS_OUT = 20_000


class TierPacker:
    """Packs (length, key, start) remainders into exactly full windows."""

    def __init__(self, windows: tuple[int, ...] = WINDOWS):
        self.windows = tuple(sorted(windows, reverse=True))
        self.pool: list[tuple[int, int, int]] = []  # remainders, shortest first

    def add(self, key: int, tokens: int, sequences: list) -> None:
        """Cut whole longest windows off a document and keep what remains."""
        top = self.windows[0]
        full = tokens - tokens % top
        sequences.extend((top, [(key, start, top)]) for start in range(0, full, top))
        if full < tokens:
            insort(self.pool, (tokens - full, key, full))

    def _fill(self, gap: int, below: int) -> list[tuple[int, int, int]]:
        """Take remainders that fill ``gap``, from those shorter than ``below`` first."""
        pool, taken = self.pool, []
        while gap and pool:
            shorter = bisect_left(pool, (below,))
            fits = bisect_right(pool, (gap + 1,), hi=shorter or len(pool)) - 1
            if fits >= 0 and pool[fits][0] <= gap:
                length, key, start = pool.pop(fits)
            else:  # none fits whole: cut the next longer one
                length, key, start = pool.pop(fits + 1)
                insort(pool, (length - gap, key, start + gap))
                length = gap
            taken.append((key, start, length))
            gap -= length
        return taken

    def pack(self, sequences: list, last: bool) -> None:
        """Pack the pool; what cannot fill a window stays in it, or ends in a short sequence if ``last``."""
        left = sum(r[0] for r in self.pool)
        while self.pool and (left >= self.windows[0] or last):
            length, key, start = self.pool.pop()
            window = min(w for w in self.windows if w >= length)
            pieces = [(key, start, length), *self._fill(window - length, window // 2 + 1)]
            sequences.append((window, pieces))
            left -= sum(p[2] for p in pieces)


def step_groups(sequences: list, step_tokens: int) -> list[tuple[int, int]]:
    """(sequence index, step number) with about equal attention cost in the steps of each window."""
    by_window: dict[int, list[tuple[int, int]]] = {}
    for i, (window, pieces) in enumerate(sequences):
        by_window.setdefault(window, []).append((-sum(p[2] ** 2 for p in pieces), i))
    dealt, first = [], 0
    for window, costs in sorted(by_window.items()):
        steps = -(-len(costs) * window // step_tokens)
        for rank, (_, i) in enumerate(sorted(costs)):
            lap, seat = divmod(rank, steps)
            dealt.append((i, first + (steps - 1 - seat if lap % 2 else seat)))
        first += steps
    return dealt


def pack_documents(
    docs: DataFrame, tokenizer: str, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS
) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into sequences; one row per piece.

    A piece holds ``length`` ids of its document from id ``start`` on, as packed
    little-endian unsigned 32-bit ``ids``, and lies at ``offset`` of sequence
    ``sequence_id``, whose training window is ``window``. ``step_id`` groups
    sequences of one window into balanced steps of about ``step_tokens`` tokens.

    A null or empty text is a document of the end id alone. Each row is a document
    of its own, also when its id is null or repeated. Other columns of ``docs`` are
    ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, packer = encoder(tokenizer, CACHED_PIECES), TierPacker(windows)
        base = TaskContext.get().partitionId() << 33
        ids: dict[int, bytes] = {}
        names: dict[int, int | None] = {}
        next_key, next_sequence, next_step = 0, base, base

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, next_step
            packer.pack(sequences, last)
            out: list[tuple] = []
            steps = step_groups(sequences, step_tokens)
            for i, step in steps:
                window, pieces = sequences[i]
                offset = 0
                for key, start, length in pieces:
                    data = ids[key]
                    out.append(
                        (names[key], start, length, data[4 * start : 4 * (start + length)], len(data) // 4,
                         next_sequence, offset, window, next_step + step)
                    )
                    offset += length
                next_sequence += 1
                if len(out) >= _ROWS_OUT:
                    yield _batch(out)
                    out = []
            next_step += max((s for _, s in steps), default=-1) + 1
            if out:
                yield _batch(out)
            kept = {key for _, key, _ in packer.pool}
            for key in [k for k in ids if k not in kept]:
                del ids[key], names[key]

        for batch in batches:
            sequences: list = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids[next_key] = enc.pack(text.as_py()) + END_ID
                names[next_key] = doc_id
                packer.add(next_key, len(ids[next_key]) // 4, sequences)
                next_key += 1
            yield from rows(last=False)
        sequences = []
        yield from rows(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = [c.split()[0] for c in PIECES_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names=names)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of up to 1024 tokens, with a checksum for each piece's ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_id",
    )
