"""Token counts of whole texts, with a shortcut for words that are one token.

The vocabulary proves the shortcut before any text is read: no piece has a word
mark behind another character, so no merge crosses the border in front of a
space, and a word that the library gives back as a single piece counts one.
Only words outside that set go through the library's merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.tokens import tokenizer_file

MARK = "▁"
LIMIT = 4096
#: Merged words kept by one Python worker; beyond it that part of the cache starts anew.
CACHED_WORDS = 500_000
_BREAK = re.compile(r"(?<=[^ ]) ")


class _Words(dict):
    """Token counts of words that follow a space: proven single tokens, then merged ones."""

    def __init__(self, counter: TokenCounter, single: list[str]):
        super().__init__(dict.fromkeys(single, 1))
        self.counter, self.single = counter, single

    def __missing__(self, word: str) -> int:
        count = self.counter.merge(word)
        if len(self) >= CACHED_WORDS + len(self.single):
            self.clear()
            self.update(dict.fromkeys(self.single, 1))
        self[word] = count
        return count


class TokenCounter:
    """Counts tokens as the sentencepiece library does, without begin and end tokens."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        # proof that words are independent: marks only lead a piece, and spaces are kept as they are
        self.by_word = (
            not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
            and self.library.encode("a  b ", out_type=str) == ["▁a", "▁", "▁b", "▁"]
        )
        words = [p[1:] for p in pieces if re.fullmatch(f"{MARK}[^{MARK}]+", p)]
        single = [w for w, ids in zip(words, self.library.encode(words, num_threads=1)) if len(ids) == 1]
        # a space that ends a text stands alone: the mark is one token
        self.words = _Words(self, ["", *single])

    def merge(self, text: str) -> int:
        return len(self.library.encode(text))

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a null or empty text has none."""
        if not text:
            return 0
        if MARK in text or not self.by_word:  # a mark in the text itself reads as a space
            return self.merge(text)
        parts = text.split(" ")
        if "" in parts:  # spaces in a row belong to the word behind them
            parts = _BREAK.split(text)
        return sum(map(self.words.__getitem__, parts))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, loaded once per Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """(``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``) of every document.

    A null or empty text has 0 bytes and 0 tokens. Rows with a null or repeated id
    each keep a row. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, and whether they exceed the context limit."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
