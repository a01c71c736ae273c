"""Mixing document sources to target weights by a low-discrepancy schedule.

Each source gives as many words as its target says, from its shuffled stream, which
starts anew when the source is used up. A row of slots orders them: slot t takes the
source under the golden-ratio point frac(t * phi) of the cumulative target weights, so
every stretch of the mix holds the sources close to their weights. A source's stream is
cut into as many equal blocks as it has slots, and the n-th block joins the n-th slot.
A source too small for a point of its own shares a slot with another.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.words import words
from shoal.session import materialize

WEIGHTS = (3, 1, 2)
SHARE, MOST_REPEATS = 1.5, 2
#: Slots of the schedule: a fixed number, so its table stays small at any corpus size.
SLOTS = 65_536
#: Hash ranges of a source's shuffled order, for running totals without one task for a source.
RANGES = 4_096
GOLDEN = (5**0.5 - 1) / 2


def target_sizes(sizes: list[int], weights: list[float], total: float, most: float = MOST_REPEATS) -> np.ndarray:
    """Share ``total`` by weight, no source above ``most`` times its size, the excess shared anew."""
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    target, free = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while free.any():
        target[free] = (total - target[~free].sum()) * weights[free] / weights[free].sum()
        over = free & (target > most * sizes)
        if not over.any():
            break
        target[over] = most * sizes[over]
        free &= ~over
    return target


def schedule(targets: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """The source of each slot: golden-ratio points mapped through the cumulative targets."""
    points = np.modf(np.arange(1, slots + 1) * GOLDEN)[0]
    ends = np.cumsum(targets) / targets.sum()
    return np.minimum(np.searchsorted(ends, points, "right"), np.flatnonzero(targets)[-1])


def slot_table(targets: np.ndarray, slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """(source, slot) of the schedule in order; every source with a target has one slot at least."""
    plan = schedule(targets, slots)
    missed = np.setdiff1d(np.flatnonzero(targets), plan)
    shared = (np.modf((missed + 1) * GOLDEN)[0] * slots).astype(int)
    source, slot = np.concatenate((plan, missed)), np.concatenate((np.arange(slots), shared))
    order = np.lexsort((slot, source))
    return source[order], slot[order]


def _slots(uses: DataFrame, schedule_rows: DataFrame, position: Column) -> DataFrame:
    """Add ``slot``: where the mix holds word ``position`` of the source's stream."""
    nth = F.floor(position / F.col("_stream") * F.col("_blocks")).cast("int")
    rows = uses.withColumn("_nth", F.least(nth, F.col("_blocks") - 1))
    return rows.join(F.broadcast(schedule_rows), ["_source", "_nth"], "left").drop("_nth")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS,
    slots: int = SLOTS, per_use: bool = False,
) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) with what the mix takes of each document.

    Sources take ``weights`` in turn, in code point order with the null source last,
    and share ``share`` times all words. Added columns: ``size`` (words of the text; 0
    for null), ``source_size``, ``target``, ``taken`` (words taken, repeats counted, at
    most ``most`` times the size) and ``slot`` (where the mix first uses the document,
    null if it does not). With ``per_use``, a document instead has one row for each
    time that the mix takes at least half of it, with the slot of that use; the first
    document of a source's stream has one if the mix takes any of it.

    Rows with repeated or null ids each keep a row; an empty table gives no rows.
    Other columns are kept; one with an added name is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "taken", "slot")
    sized = docs.withColumns(
        {
            "size": F.size(words("text")).cast("long"),
            "_name": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
            "_key": F.xxhash64("doc_id", F.coalesce("text", F.lit(""))),
        }
    ).withColumn("_range", F.shiftrightunsigned("_key", 64 - int(np.log2(RANGES))).cast("int"))
    ranges = materialize(sized.groupBy("_name", "_range").agg(F.sum("size").alias("_words")), "source-ranges")
    # one row for each source
    sources = ranges.groupBy("_name").agg(F.sum("_words").alias("size")).collect()
    sources.sort(key=lambda r: (r["_name"] == "", r["_name"].encode()))
    sizes = [r["size"] for r in sources]
    total = share * sum(sizes)
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))], total, most)
    plan, places = slot_table(targets, slots) if total else np.zeros((2, 0), dtype=int)
    blocks = np.bincount(plan, minlength=len(sizes))
    streams = np.maximum(np.rint(targets), targets > 0).astype(int)
    table = spark.createDataFrame(
        [(r["_name"], i, r["size"], float(targets[i]), int(streams[i]), int(blocks[i])) for i, r in enumerate(sources)],
        "_name string, _source int, source_size long, target double, _stream long, _blocks int",
    )
    nth = np.arange(len(plan)) - np.searchsorted(plan, plan)
    schedule_rows = spark.createDataFrame(
        list(zip(plan.tolist(), nth.tolist(), places.tolist())), "_source int, _nth int, slot int"
    )
    up_to = Window.partitionBy("_name").orderBy("_range")
    starts = ranges.withColumn("_start", F.sum("_words").over(up_to) - F.col("_words")).drop("_words")
    within = Window.partitionBy("_name", "_range").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    at = F.col("_start") + F.sum("size").over(within) - F.col("size")
    placed = sized.join(starts, ["_name", "_range"]).withColumn("_at", at).join(F.broadcast(table), "_name")

    def taken(turn: Column) -> Column:
        """Words of the document inside the stream's turn-th pass over the source."""
        return F.greatest(F.lit(0), F.least("size", F.col("_stream") - turn * F.col("source_size") - F.col("_at")))

    turns = int(np.ceil(most))
    placed = placed.withColumn("taken", sum((taken(F.lit(i)) for i in range(1, turns)), taken(F.lit(0))))
    if per_use:
        placed = placed.withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
        used, first = taken(F.col("_turn")), (F.col("_at") == 0) & (F.col("_turn") == 0)
        placed = placed.where((used > 0) & ((2 * used >= F.col("size")) | first))
        placed = _slots(placed, schedule_rows, F.col("_at") + F.col("_turn") * F.col("source_size"))
    else:
        placed = _slots(placed, schedule_rows, F.col("_at"))
        placed = placed.withColumn("slot", F.when(F.col("taken") > 0, F.col("slot")))
    return placed.select(*docs.columns, "size", "source_size", "target", "taken", "slot")


def mixture(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix uses them, in files that follow its schedule."""
    names = [f"_in_{c}" for c in docs.columns]
    plain = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)], "doc_id", "text", "source")
    uses = mix_sources(plain, per_use=True).repartitionByRange("slot", F.xxhash64("doc_id")).sortWithinPartitions("slot")
    return uses.select(*[F.col(f"`{n}`").alias(c) for c, n in zip(docs.columns, names)])


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of 1.5 times the corpus takes of every document, by source weights 3, 1, 2."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "slot")
