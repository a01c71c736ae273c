"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text.

Both tokenizers cut the same bytes. A group is the smallest run of bytes that starts and
ends at a border of both; its tokens belong together. Groups are found by pointer jumping:
every token points to the token that reaches farthest to the right among those it overlaps,
and following the pointers of pointers, all tokens at once, leads each token to the last
one of its group in a few steps.

Tokens of one group are linked. How many documents of the corpus hold a link tells which
tokens of the vocabularies correspond. Documents are aligned in blocks, and a block counts
its own links first, so no link is shuffled more than once for each block.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.token_counts import MARK, token_counter
from shoal.llm.tokens import LONGEST_CACHED, encoder, tokenizer_file
from shoal.session import materialize

#: Characters of text whose tokens are aligned at once, and characters of text in a block.
ALIGNED_CHARACTERS, BLOCK_CHARACTERS = 1_000_000, 16_000_000
#: Distinct words kept by one Python worker; beyond it the cache starts anew.
CACHED_WORDS = 500_000
_NEW_WORD = re.compile(r"(?<=[^ ]) ")
_ALIGNED = [
    ("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("slots", pa.list_(pa.int32())),
    ("times", pa.list_(pa.int64())), ("pairs", pa.list_(pa.int64())), ("held", pa.list_(pa.int64())),
]
_ALIGNED_DDL = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "slots array<int>, times array<long>, pairs array<long>, held array<long>"
)
RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


class _WordIds(dict):
    """Packed ids of words, each with the spaces in front of it, from a sentencepiece vocabulary."""

    def __init__(self, library):
        self.library = library

    def __missing__(self, word: str) -> bytes:
        # a space that ends a text stands alone: its mark is one token
        found = self.library.encode(word) if word else [self.library.piece_to_id(MARK)]
        ids = np.array(found, "<u4").tobytes()
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class TokenPair:
    """Tokenizes texts by a byte-level vocabulary (A) and a sentencepiece vocabulary (B)."""

    def __init__(self, byte_level: str, pieces: str):
        self.a = encoder(byte_level, plain=True)
        counter = token_counter(pieces)
        self.by_word, self.words = counter.by_word, _WordIds(counter.library)
        letters = {letter: byte for byte, letter in self.a.letters.items()}
        names = [self.a.tokenizer.id_to_token(i) or "" for i in range(self.a.vocab_size)]
        self.a_bytes = [bytes(letters.get(c, 63) for c in name) for name in names]
        library = counter.library
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(MARK, " ").encode()
            for i, p in enumerate(map(library.id_to_piece, range(library.get_piece_size())))
        ]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))
        # how a token is written where more tokens of its side follow, and where it is the last of them
        self.written = [
            str(i).encode() + end for table, ends in ((self.a_bytes, (b",", b"|")), (self.b_bytes, (b",", b";")))
            for end in ends for i in range(len(table))
        ]

    def ids(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text by A, with a space in front, and by B; none if they don't give its bytes back."""
        none = np.zeros(0, np.int64)
        if not text or MARK in text:
            return none, none
        a = np.frombuffer(self.a.pack(" " + text), "<u4").astype(np.int64)
        # a space behind another character starts a new word, with all spaces that follow it
        words = _NEW_WORD.split(text) if self.by_word else [text]
        b = np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4").astype(np.int64)
        whole = b" " + text.encode()
        for table, found in ((self.a_bytes, a), (self.b_bytes, b)):
            if b"".join(map(table.__getitem__, found.tolist())) != whole:
                return none, none
        return a, b


@lru_cache(maxsize=1)
def token_pair(byte_level: str, pieces: str) -> TokenPair:
    """The two tokenizers, loaded once per Python worker."""
    return TokenPair(byte_level, pieces)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B, the last B token of its group.

    Both sides cut the same bytes; ``a_ends`` and ``b_ends`` are where their tokens end.
    Of two tokens that end together, the one of B counts as farther to the right.
    """
    n = len(a_ends)
    a_starts, b_starts = (np.concatenate(([0], ends[:-1])) for ends in (a_ends, b_ends))
    farthest_a = np.searchsorted(a_starts, b_ends) - 1
    own = np.arange(len(b_ends)) + n
    pointers = np.concatenate(
        (np.searchsorted(b_starts, a_ends) - 1 + n, np.where(a_ends[farthest_a] > b_ends, farthest_a, own))
    )
    while not np.array_equal(following := pointers[pointers], pointers):
        pointers = following
    return pointers[:n] - n, pointers[n:] - n


def _distinct_tokens(group: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and count of the distinct ids in each group."""
    found, counts = np.unique(group * size + ids, return_counts=True)
    return found // size, found % size, counts


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the runs of ``values`` that end at ``ends``; a run may be empty."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], ends))])


class _Block:
    """Aligned documents and their links, until the block is written."""

    def __init__(self, tokens: TokenPair):
        self.tokens = tokens
        self.size = 0
        self.rows: list[tuple] = []
        self.links: list[tuple[np.ndarray, np.ndarray]] = []  # pair keys and how often they occur, for each row

    def align(self, doc_ids: list[int | None], texts: list[str | None]) -> None:
        """Add the documents, whose tokens are aligned in one go."""
        pair = self.tokens
        ids = [pair.ids(text) for text in texts]
        a, b = (np.concatenate([x[side] for x in ids]) for side in (0, 1))
        n_a, n_b = (np.array([len(x[side]) for x in ids]) for side in (0, 1))
        if not len(a):
            self.rows += [(i, 0, 0, 0, 0, "") for i in doc_ids]
            self.links += [(a, a)] * len(doc_ids)
            return
        last_a, last_b = last_of_group(np.cumsum(pair.a_lengths[a]), np.cumsum(pair.b_lengths[b]))
        ends = last_b == np.arange(len(b))
        number = np.cumsum(ends) - 1  # groups in text order
        group_a, group_b = number[last_a], number[last_b]
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        groups = _sums(ends, np.cumsum(n_b))
        links = _sums(in_a * in_b, np.cumsum(groups))
        # each group's tokens of A, then those of B
        ordered = np.zeros(len(a) + len(b), np.int64)
        before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        last = np.append(group_a[1:] != group_a[:-1], True)
        ordered[np.arange(len(a)) + before_b[group_a]] = a + last * len(pair.a_bytes)
        ordered[np.arange(len(b)) + (before_a + in_a)[group_b]] = b + 2 * len(pair.a_bytes) + ends * len(pair.b_bytes)
        written = list(map(pair.written.__getitem__, ordered.tolist()))
        stops = np.cumsum(n_a + n_b).tolist()
        for i, doc_id in enumerate(doc_ids):
            text = b"".join(written[stops[i] - int(n_a[i] + n_b[i]) : stops[i]])[:-1]
            digest = hashlib.sha256(text).hexdigest() if text else ""
            self.rows.append((doc_id, int(n_a[i]), int(n_b[i]), int(groups[i]), int(links[i]), digest))
        self._link(a, b, group_a, group_b, np.repeat(np.arange(len(ids)), groups), len(ids))

    def _link(self, a, b, group_a, group_b, document, n: int) -> None:
        """Keep the distinct links of each document with the number of their occurrences."""
        size = len(self.tokens.b_bytes)
        ga, ids_a, times_a = _distinct_tokens(group_a, a, len(self.tokens.a_bytes))
        gb, ids_b, times_b = _distinct_tokens(group_b, b, size)
        partners = np.bincount(gb)
        first = np.cumsum(partners) - partners
        left = np.repeat(np.arange(len(ga)), partners[ga])
        nth = np.arange(len(left)) - np.repeat(np.cumsum(partners[ga]) - partners[ga], partners[ga])
        right = first[ga[left]] + nth
        keys = (document[ga[left]] << 32) | (ids_a[left] * size + ids_b[right])
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], (times_a[left] * times_b[right])[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, times = keys[starts], np.add.reduceat(times, starts)
        cuts = np.searchsorted(keys >> 32, np.arange(1, n))
        self.links += list(zip(np.split(keys & 0xFFFFFFFF, cuts), np.split(times, cuts)))

    def stored(self, block: int) -> pa.RecordBatch:
        """A row for each document, then one with the block's links and how many of its documents hold each."""
        sizes = np.array([len(keys) for keys, _ in self.links])
        offsets = np.concatenate(([0], np.cumsum(sizes), [sizes.sum()])).astype(np.int32)
        pairs, slots, held = np.unique(np.concatenate([k for k, _ in self.links]), return_inverse=True, return_counts=True)
        n = len(self.rows)
        columns = [list(c) + [None] for c in zip(*self.rows)]

        def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))

        arrays = [
            pa.array([block] * (n + 1)), *columns, lists(slots, pa.int32()),
            lists(np.concatenate([t for _, t in self.links]), pa.int64()),
            *[pa.array([None] * n + [values]) for values in (pairs, held)],
        ]
        return pa.RecordBatch.from_arrays(
            [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, (_, kind) in zip(arrays, _ALIGNED)],
            names=[name for name, _ in _ALIGNED],
        )


def _align_blocks(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The documents of each block, aligned, and one row with the links of the block (``pairs``, ``held``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = token_pair(byte_level, pieces), TaskContext.get().partitionId() << 32
        block, waiting, size = _Block(tokens), [], 0

        def align() -> None:
            nonlocal waiting, size
            if waiting:
                block.align(*map(list, zip(*waiting)))
            block.size, waiting, size = block.size + size, [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.append((doc_id, text.as_py()))
                size += len(waiting[-1][1] or "") + 1
                if size >= ALIGNED_CHARACTERS:
                    align()
                if block.size >= BLOCK_CHARACTERS:
                    yield block.stored(number)
                    block, number = _Block(tokens), number + 1
        align()
        if block.rows:
            yield block.stored(number)

    return docs.select("doc_id", "text").mapInArrow(run, _ALIGNED_DDL)


def _add_counts(docs: pa.Table, links: pa.Table) -> pa.Table:
    """The documents of a block with sums over their links, each with its count in the corpus."""
    order = np.argsort(links["slot"].to_numpy())
    documents, best = links["documents"].to_numpy()[order], links["best"].to_numpy()[order]
    slots, times = (docs[c].combine_chunks() for c in ("slots", "times"))
    ends = np.cumsum(slots.value_lengths().to_numpy())
    slots, times = slots.flatten().to_numpy(), times.flatten().to_numpy()
    sums = {"n_best": _sums(times * best[slots], ends), "count_sum": _sums(times * documents[slots], ends)}
    names = [c.split()[0] for c in RESULT.split(", ")]
    return pa.table([pa.array(sums[c]) if c in sums else docs[c] for c in names], names=names)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Groups and links between the tokens of two vocabularies, for every document (``doc_id``, ``text``).

    ``byte_level`` and ``pieces`` are the vocabulary files of A (tokenizers) and B
    (sentencepiece). Returns ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``,
    every A token with every B token of its group; ``n_best``, the links whose pair of ids is
    in as many documents as any pair of that A id; ``count_sum``, over all links the number of
    documents that hold the pair; and ``groups_sha256``, of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one whose bytes the tokens don't give back, has no tokens: its
    numbers are 0 and its digest is empty. Rows with a null or repeated id each keep a row and
    count as documents of their own. Other columns are ignored.
    """
    aligned = materialize(_align_blocks(docs, byte_level, pieces), "aligned-blocks")
    links = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("slot", "link"))
    links = links.select("block", "slot", F.col("link.pairs").alias("pair"), F.col("link.held").alias("held"))
    counts = links.groupBy("pair").agg(F.sum("held").alias("documents"))
    counts = materialize(counts.withColumn("a", F.floor(F.col("pair") / _b_size(pieces))), "link-counts")
    # at most one row for each id of A
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    counts = counts.join(F.broadcast(highest), "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    scored = links.join(counts, "pair").select(F.col("block").alias("of_block"), "slot", "documents", "best")
    rows = aligned.where("pairs is null").drop("pairs", "held")
    return rows.groupBy("block").cogroup(scored.groupBy("of_block")).applyInArrow(_add_counts, RESULT)


def _b_size(pieces: str) -> int:
    return token_counter(pieces).library.get_piece_size()


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
