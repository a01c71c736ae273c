"""Quality scores learnt from trusted documents and the unlabelled corpus alone.

Only documents known to be good teach the model; no document has to be marked as bad. All
others are unlabelled: a mixture of good and bad, in which the good ones have some share,
the class prior. With that share, the risk of a classifier over both classes follows from
the trusted and the unlabelled documents. The part of it that stands for the bad ones
cannot be negative; a step of the fit that would make it so goes too far and is shortened.

A document is described by how often one kind of character follows another and by how its
words repeat. The model is linear in these features. Each step of the fit is one pass over
the features of all documents, which Spark adds up; the driver gets sums of fixed size.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.toxicity import fold
from shoal.session import materialize

#: Kinds of characters, by the bytes of UTF-8: all bytes beyond ASCII belong to letters.
KINDS = (
    string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n\r\t\v\f", ".,;:?'\"()-", "!", "#$%&*+/<=>@[\\]^_`{|}~",
)
WORD_FEATURES = 4
FEATURES = len(KINDS) ** 2 + WORD_FEATURES + 1
#: Steps of the fit at most, and the gain in risk below which it ends.
STEPS, LEAST_GAIN = 15, 1e-4
#: Weight of the squared model in the risk.
PENALTY = 1e-3
#: Halvings of a step that are tried in one pass.
LENGTHS = (1.0, 0.5, 0.25, 0.125, 0.0625)
#: Share of good documents that the first fit assumes; a low one keeps it cautious. The second fit uses the estimate.
FIRST_PRIOR = 0.5
#: Share of the trusted documents that must lie beyond a point for it to tell the class prior.
LEAST_TRUSTED = 0.2
#: Score from which a document counts as good.
GOOD_FROM = 0.3
#: Bins of the log-odds from which the class prior is read, and their range to both sides of 0.
BINS, FARTHEST = 1000, 20.0


def _kind_of_byte() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for kind, characters in enumerate(KINDS):
        table[list(characters.encode())] = kind
    return table


_KINDS = _kind_of_byte()


def features(text: str | None) -> np.ndarray:
    """The features of a text; all but the constant are 0 for a null or empty one."""
    found = np.zeros(FEATURES, np.float32)
    found[-1] = 1
    if not text:
        return found
    kinds = _KINDS[np.frombuffer(text.encode(), np.uint8)]
    pairs = np.bincount(kinds[:-1] * np.uint8(len(KINDS)) + kinds[1:], minlength=len(KINDS) ** 2)
    found[: len(pairs)] = np.sqrt(pairs / max(1, len(kinds) - 1))
    if words := text.split():
        repeats = sum(map(eq, words[1:], words))
        distinct = len(set(words))
        found[len(pairs) : -1] = (
            np.sqrt(repeats / len(words)), np.log(distinct) / np.log(len(words) + 1), np.log(len(words)) / 10,
            np.log(len(text) / len(words)),
        )
    return found


def _described(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``doc_id``, ``features``, ``trusted``) of every document, written once.

    Trusted are documents outside the held-out fold whose labels all say that they are good.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()) for text in batch.column(1)]
            values = pa.array(np.concatenate(found) if found else [], pa.float32())
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * FEATURES)
            lists = pa.ListArray.from_arrays(offsets, values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "features"])

    described = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<float>")
    good = labels.where(fold() > 0).groupBy("doc_id").agg((F.min("quality") == 1).alias("trusted"))
    # labels grow with the documents: both sides are dealt by id at every size
    joined = described.join(good.where("trusted").hint("merge"), "doc_id", "left")
    return materialize(joined.fillna(False, ["trusted"]), "text-features")


def _total(described: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The numbers ``sums(features, trusted)`` added up over all documents, first in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, FEATURES).astype(float)
            found = sums(x, batch.column(1).to_numpy(zero_copy_only=False))
            total = found if total is None else total + found
        if total is not None:
            places = np.arange(len(total), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total)], names=["place", "value"])

    parts = described.select("features", "trusted").mapInArrow(run, "place int, value double")
    return parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow()["value"].to_numpy()


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


class Fit:
    """The model ``weights``, for features less their ``mean`` and divided by ``spread``."""

    def __init__(self, described: DataFrame):
        self.described = described
        moments = _total(described, lambda x, t: np.concatenate(([len(x), t.sum()], x.sum(0), (x * x).sum(0), x[t].sum(0))))
        self.documents, self.trusted = moments[:2]
        total, squares, trusted = moments[2:].reshape(3, FEATURES)
        self.mean = total / self.documents
        # a feature that hardly varies is not blown up
        self.spread = np.sqrt(np.maximum(squares / self.documents - self.mean**2, 0)) + 1e-3
        self.mean[-1], self.spread[-1] = 0, 1  # the constant
        self.trusted_mean = (trusted / max(1, self.trusted) - self.mean) / self.spread
        self.weights = np.zeros(FEATURES)
        self.penalty = np.append(np.full(FEATURES - 1, PENALTY), 1e-9)

    def _sums(self, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        mean, spread = self.mean, self.spread
        return _total(self.described, lambda x, t: sums((x - mean) / spread, t))

    def _step(self, prior: float) -> np.ndarray:
        """The Newton step of the risk; its curve depends on the unlabelled documents alone."""
        weights = self.weights

        def slopes(x: np.ndarray, _: np.ndarray) -> np.ndarray:
            good = 1 / (1 + np.exp(-x @ weights))
            return np.concatenate((good @ x, ((x * (good * (1 - good))[:, None]).T @ x).ravel()))

        found = self._sums(slopes) / self.documents
        slope = found[:FEATURES] - prior * self.trusted_mean + self.penalty * weights
        return np.linalg.solve(found[FEATURES:].reshape(FEATURES, FEATURES) + np.diag(self.penalty), slope)

    def _risks(self, models: np.ndarray, prior: float) -> list[tuple[float, float]]:
        """For each model, the risk and the part of it that the bad documents have."""

        def losses(x: np.ndarray, t: np.ndarray) -> np.ndarray:
            odds = x @ models.T
            return np.concatenate((_softplus(odds).sum(0), _softplus(odds[t]).sum(0), _softplus(-odds[t]).sum(0)))

        unlabelled, as_bad, as_good = self._sums(losses).reshape(3, -1)
        bad = unlabelled / self.documents - prior * as_bad / self.trusted
        size = (models**2 * self.penalty).sum(1) / 2
        return list(zip((prior * as_good / self.trusted + np.maximum(bad, 0) + size).tolist(), bad.tolist()))

    def improve(self, prior: float) -> None:
        """Newton steps, each as long as the bad documents' part of the risk stays above 0."""
        ((risk, _),) = self._risks(self.weights[None], prior)
        for _ in range(STEPS):
            models = self.weights - np.outer(LENGTHS, self._step(prior))
            better = [(r, m) for (r, bad), m in zip(self._risks(models, prior), models) if bad >= 0 and r < risk]
            if not better:
                return
            found, self.weights = min(better, key=lambda b: b[0])
            if risk - found < LEAST_GAIN:
                return
            risk = found

    def class_prior(self) -> float:
        """The share of good documents: beyond a point that only good ones reach, all shares fall alike."""
        weights = self.weights

        def histograms(x: np.ndarray, t: np.ndarray) -> np.ndarray:
            place = np.clip((x @ weights / FARTHEST + 1) / 2 * BINS, 0, BINS - 1).astype(int)
            return np.concatenate([np.bincount(p, minlength=BINS) for p in (place, place[t])]).astype(float)

        everyone, trusted = (h[::-1].cumsum() / h.sum() for h in self._sums(histograms).reshape(2, BINS))
        return float(min(1.0, (everyone / np.maximum(trusted, 1e-9))[trusted >= LEAST_TRUSTED].min()))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``doc_id``, ``score``) of every document (``doc_id``, ``text``): how likely it is good, from 0 to 1.

    ``labels`` has ``doc_id`` and ``quality``; only rows of good documents (1) outside the
    held-out fold are used, and an id with several labels is trusted if all say so. A null
    text counts as empty, and an empty one is scored by its lack of words. Rows with a null or
    repeated id each keep a row. Without trusted documents every score is one half. Other
    columns are ignored.
    """
    described = _described(docs, labels)
    if described.where("trusted").isEmpty():
        return described.select("doc_id", F.lit(0.5).alias("score"))
    fit = Fit(described)
    fit.improve(FIRST_PRIOR)
    fit.improve(fit.class_prior())
    weights = fit.weights / fit.spread
    constant = float(fit.mean @ weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = batch.column(1).flatten().to_numpy().reshape(-1, FEATURES) @ weights - constant
            scores = pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    return described.select("doc_id", "features").mapInArrow(run, "doc_id long, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the good ones outside the held-out fold."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_documents(docs, labels).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
