"""Which files of a stored table may hold a key: a Bloom filter for each file.

A table grows by batches. To judge a new batch, only stored rows that share a key with it
matter, and new lines mostly bring new keys. So every file has a filter of the first parts of
its keys, such as its fish: rows of 64-bit words, at most ``WORDS`` for a file however many
keys it has. A key sets a few bits of one word. A file may hold the key if its word has all of
these bits; no other file is read.

The filters of a batch are written once, before the next batch is judged. So an append costs
as much as the files it may clash with, not as much as the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import plain_path
from shoal.operators.acceptance import KEY, key_entries
from shoal.session import complete_folders

#: Words of a file's filter at most, and bits that a key sets in its word.
WORDS, BITS = 65_536, 4


def _word_and_bits(bits: str) -> list[Column]:
    """The word of a key's first part, and the bits it sets there."""
    hashed = "shiftrightunsigned(xxhash64(1, key_id, key_a), {})"
    places = [f"shiftleft(1L, cast({hashed.format(6 * i)} & 63 as int))" for i in range(BITS)]
    word = F.expr(f"cast(pmod(xxhash64(2, key_id, key_a), {WORDS}) as int)")
    return [word.alias("word"), F.expr(" | ".join(places)).alias(bits)]


class KeyFilters:
    """The filters of a table with the given ``keys``, kept in ``folder``: one subfolder for each batch."""

    def __init__(self, spark: SparkSession, folder: str, keys: tuple[tuple[str, ...], ...]):
        self.spark, self.folder, self.keys = spark, folder, keys

    def _entries(self, files: list[str]) -> DataFrame:
        """The key values of stored rows, each with its file as ``file_name``."""
        place = {"file_name": F.col("_metadata.file_path"), "line_no": F.lit(0), "received_at": F.lit(None).cast("timestamp")}
        return key_entries(self.spark.read.parquet(*files).withColumns(place), self.keys)

    def _written(self, batches: list[str]) -> list[str]:
        """Folders of the batches' filters; those that are missing are written."""
        names = [batch.rsplit("/", 1)[-1] for batch in batches]
        done = {path.rsplit("/", 1)[-1] for path in complete_folders(self.spark, f"{self.folder}/*")}
        for name, batch in zip(names, batches):
            if name not in done:
                words = self._entries([batch]).select("file_name", *_word_and_bits("bits")).groupBy("file_name", "word")
                words.agg(F.bit_or("bits").alias("bits")).write.mode("overwrite").parquet(f"{self.folder}/{name}")
        return [f"{self.folder}/{name}" for name in names]

    def files(self, batches: list[str], entries: DataFrame) -> list[str]:
        """Files of the ``batches`` that may hold a key of ``entries``."""
        if not batches:
            return []
        asked = entries.select("key_id", "key_a").distinct().select(*_word_and_bits("asked")).distinct()
        stored = self.spark.read.parquet(*self._written(batches))
        hits = stored.join(asked, "word").where(F.col("bits").bitwiseAND(F.col("asked")) == F.col("asked"))
        # at most one row for each file of the table
        return sorted(r["file"] for r in hits.select(plain_path(F.col("file_name")).alias("file")).distinct().collect())

    def stored_keys(self, batches: list[str], entries: DataFrame) -> DataFrame | None:
        """The keys of ``entries`` that the ``batches`` hold; None if no file has to be read for that."""
        files = self.files(batches, entries)
        if not files:
            return None
        return self._entries(files).select(*KEY).join(entries.select(*KEY).distinct(), KEY)
