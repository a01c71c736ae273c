"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models read words letter by letter. Each class has its own counts of letters after
the three before them; both back off to the same continuation counts, so what neither
class has seen often tells nothing. A word's log-likelihood ratio is kept where it
clearly exceeds what two samples of the same language differ by, and a text's ratio is
the sum over its words divided by their number. A threshold on it is set on labelled
rows that the counts have not seen.

All labelled rows are counted, on Spark, and every letter group counted is in the model,
however rare. The driver and the workers hold it as two sorted arrays, 12 bytes a group.
A group that no labelled row has tells nothing: both classes back off for it, and their
weights for that differ by how much of each class was counted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoal.llm.words import free_column
from shoal.session import materialize

LETTERS = 4
DISCOUNT = 0.75
#: Log-likelihood ratio from which a word counts.
MARGIN = 2.0
#: Longer words are read in parts of this length.
WORD_PART = 64
#: Rows whose fold is 0 are held out; the last fold sets the threshold, the others are counted.
FOLDS = 5
CACHED_WORDS = 200_000
_BINS = 20.0  # threshold candidates for each factor e


def fold(doc_id: str = "doc_id") -> Column:
    """The fold of a row, from its id alone; null ids are held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS, F.lit(0))


def letter_groups(labelled: DataFrame) -> DataFrame:
    """(``gram``, ``ordinary``, ``toxic``): letter groups of the words of rows (``text``, ``toxic``)."""
    parts = F.regexp_extract_all(F.lower("text"), F.lit(f"[^ \\t-\\r]{{1,{WORD_PART}}}"), 0)
    toxic = F.col("toxic").cast("long")
    counted = (
        labelled.select(toxic.alias("toxic"), F.explode(parts).alias("word"))
        .groupBy("word").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))
        .withColumn("word", F.concat(F.lit(" "), "word", F.lit(" ")))
    )
    ends = F.sequence(F.lit(2), F.length("word"))
    grams = F.transform(
        ends, lambda e: F.substring("word", F.greatest(e - LETTERS + 1, F.lit(1)), F.least(e, F.lit(LETTERS)))
    )
    return (
        counted.select("ordinary", "toxic", F.explode(grams).alias("gram"))
        .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )


def log_ratios(grams: DataFrame) -> DataFrame:
    """(``gram``, ``ratio``): log P(letter | toxic) / P(letter | ordinary) after the letters before it."""
    size = F.length("gram")
    keyed = grams.withColumns(
        {
            "before": F.substring("gram", F.lit(1), size - 1),
            "tail": F.substring("gram", F.lit(2), size - 1),
            "middle": F.substring("gram", F.lit(2), size - 2),
            "letter": F.substring("gram", size, F.lit(1)),
        }
    )
    # one row for each letter of the alphabets used
    letters = keyed.groupBy("letter").agg(F.count("*").alias("seen"))
    share = F.col("seen") / F.sum("seen").over(Window.partitionBy())
    keyed = keyed.join(F.broadcast(letters.select("letter", share.alias("share"))), "letter")
    tails, middles = (F.count("*").over(Window.partitionBy(c)) for c in ("tail", "middle"))
    shared = (tails + 2 * F.col("share")) / (middles + 2)
    after = Window.partitionBy("before")

    def likelihood(label: str) -> Column:
        total = F.sum(label).over(after)
        kinds = F.sum((F.col(label) > 0).cast("long")).over(after)
        own = F.greatest(F.col(label) - DISCOUNT, F.lit(0.0))
        return F.when(total > 0, (own + DISCOUNT * kinds * F.col("shared")) / total).otherwise(F.col("shared"))

    ratio = F.log(likelihood("toxic") / likelihood("ordinary"))
    return keyed.withColumn("shared", shared).select("gram", ratio.alias("ratio"))


def _keys(text: str) -> np.ndarray:
    """A 64-bit key for each group of 4 letters in a row of the text."""
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    keys = np.zeros(max(0, len(letters) - LETTERS + 1), np.uint64)
    for i in range(LETTERS):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + letters[i : i + len(keys)]
    return keys.view(np.int64)


@F.pandas_udf(LongType())
def _group_key(grams: pd.Series) -> pd.Series:
    """The key of a letter group; shorter ones, at the start of a word, are filled up with NUL."""
    return pd.Series(_keys("".join(g.rjust(LETTERS, "\0") for g in grams))[::LETTERS])


class WordRatios(dict):
    """Log-likelihood ratios of words (bytes), 0 where they are below the margin."""

    def __init__(self, keys: np.ndarray, ratios: np.ndarray):
        order = np.argsort(keys)
        self.groups, self.ratios = keys[order], ratios[order]

    def learn(self, words: set[bytes]) -> None:
        """Make sure that all of ``words`` have their ratio."""
        new = [w for w in words if w not in self]
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = list(words)
        if not new:
            return
        texts = [w.decode() for w in new]
        parts = [(w, t[i : i + WORD_PART]) for w, t in zip(new, texts) for i in range(0, len(t), WORD_PART)]
        ends = np.cumsum([len(p) + LETTERS for _, p in parts])
        keys = _keys("".join(f"\0\0 {p} " for _, p in parts))
        at = np.minimum(np.searchsorted(self.groups, keys), len(self.groups) - 1)
        found = np.zeros(ends[-1])
        found[: len(keys)] = np.where(self.groups[at] == keys, self.ratios[at], 0.0)
        for i in range(1, LETTERS):
            found[ends - i] = 0.0  # groups that reach into the next part
        totals = np.add.reduceat(found, np.concatenate(([0], ends[:-1])))
        for (word, _), total in zip(parts, totals.tolist()):
            self[word] = max(self.get(word, 0.0), total if total > MARGIN else 0.0)


def _evidence(ratios) -> Column:
    """The text's ratio for each word; ``ratios`` is a broadcast WordRatios, whose cache outlives a task."""

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        found, known = [], ratios.value
        for text in texts:
            parts = (text or "").encode().split()
            known.learn(set(parts))
            found.append(sum(map(known.__getitem__, parts)) / max(1, len(parts)))
        return pd.Series(found, dtype=float)

    return evidence(F.lower("text"))


def best_threshold(bins: list[tuple[int, int, int]]) -> float:
    """The evidence that best parts (bin, ordinary rows, toxic rows): the middle of the best range."""
    bins = sorted(bins)
    ordinary, toxic = (np.array([b[i] for b in bins]) for i in (1, 2))
    wrong = np.concatenate(([ordinary.sum()], ordinary[::-1].cumsum()[::-1][1:], [0])) + np.concatenate(([0], toxic.cumsum()))
    cut = int(np.flatnonzero(wrong == wrong.min())[0])
    low = bins[cut - 1][0] if cut else bins[0][0] - 1
    high = bins[cut][0] if cut < len(bins) else low + 2
    return float(np.exp((low + high) / 2 / _BINS))


def with_scores(docs: DataFrame, labels: DataFrame, score: str = "score") -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with a toxicity ``score`` from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; nulls are ignored, a repeated id
    counts as toxic if one row says so). Labels of held-out rows are never read. The
    score is 0 without evidence, one half at the threshold and nears 1 with more; a null
    or empty text scores 0. Without labels of both classes every text scores 0.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isNotNull() & (fold() > 0)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # labels grow with the documents: both sides are dealt by id at every size
    labelled = docs.where(fold() > 0).select("doc_id", "text").join(known.hint("merge"), "doc_id")
    last = fold() == FOLDS - 1
    grams = materialize(letter_groups(labelled.where(~last)), "letter-groups")
    ordinary, toxic = grams.agg(F.sum("ordinary"), F.sum("toxic")).first()
    if not ordinary or not toxic:
        return docs.withColumn(score, F.lit(0.0))
    model = log_ratios(grams).select(_group_key("gram").alias("key"), F.col("ratio").cast("float")).toArrow()
    ratios = spark.sparkContext.broadcast(WordRatios(model["key"].to_numpy(), model["ratio"].to_numpy()))
    place = F.floor(F.log(F.col("evidence") + 1e-3) * _BINS).cast("int")
    seen = labelled.where(last).select("toxic", _evidence(ratios).alias("evidence"))
    # a few hundred bins at most
    bins = seen.groupBy(place.alias("bin")).agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).collect()
    threshold = best_threshold([tuple(b) for b in bins]) if bins else 1.0
    scored = docs.withColumn(score, _evidence(ratios))
    return scored.withColumn(score, F.col(score) / (F.col(score) + threshold))


def drop_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score one half or more."""
    score = free_column(docs, "_toxicity")
    return with_scores(docs, labels, score).where(F.col(score) < 0.5).drop(score)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from the labels outside the held-out fold."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return with_scores(docs.select("doc_id", "text"), labels).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
