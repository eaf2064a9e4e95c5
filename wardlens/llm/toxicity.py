"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Only some toxic documents are confirmed; all other text is unlabelled, neither
toxic nor clean.  The classifier minimises the risk of positive-unlabelled
learning: the unlabelled text's risk as clean text, less the part that toxic
documents have in it by their known share.  That difference cannot be below zero
in truth, so steps that push it there are turned back (the non-negative estimator).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.textbytes import LOWER, SPACE, lists, raw, slices, span_hashes, words

SIGNAL = 3.0  # a word must be so many standard errors more frequent in toxic texts
BREAKS = SPACE.copy()
BREAKS[[ord(c) for c in string.punctuation]] = True


PREFIXES = (4, 5, 6)  # bytes; words of one stem share these features


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and word beginnings, and where each text's begin."""
    found = words(texts, space=BREAKS)
    data = LOWER[raw(texts)[0]]
    kinds = [found.hashes]
    for size in PREFIXES:
        ends = np.minimum(found.ends, found.starts + size)
        kinds.append(span_hashes(data, found.starts, ends) ^ np.uint64(size))
    return np.stack(kinds, axis=1).ravel(), found.first * len(kinds)


@dataclass(frozen=True)
class Model:
    """A weight for each known feature hash (sorted), and the score without any of them."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is toxic, 0 to 1."""
        total = np.full(len(texts), self.bias)
        if len(self.known):
            hashes, first = features(texts)
            low = np.zeros(1 << 16, bool)  # most features are none of the known ones
            low[self.known & np.uint64(0xFFFF)] = True
            hit = np.flatnonzero(low[hashes & np.uint64(0xFFFF)])
            place = np.minimum(np.searchsorted(self.known, hashes[hit]), len(self.known) - 1)
            good = self.known[place] == hashes[hit]
            hit, place = hit[good], place[good]
            text = np.searchsorted(first, hit, side="right") - 1
            once = np.unique(text * len(self.known) + place)
            total += np.bincount(once // len(self.known), self.weights[once % len(self.known)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def train(known: np.ndarray, x: np.ndarray, u: np.ndarray, share: float, *, steps: int = 300, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """Fit a linear classifier over the features ``known``.

    x, u: which of them each toxic and each unlabelled text has (1 or 0).  ``share``: part of the unlabelled texts that is toxic.
    """
    w = np.zeros(len(known) + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)

    def slope(rows: np.ndarray, sign: int) -> tuple[float, np.ndarray]:
        """Mean sigmoid loss if all rows were of this sign, and its gradient."""
        loss = 1 / (1 + np.exp(np.clip(sign * (rows @ w[:-1] + w[-1]), -40, 40)))
        pull = -sign * loss * (1 - loss) / len(rows)
        return loss.mean(), np.append(pull @ rows, pull.sum())

    for step in range(1, steps + 1):
        _, as_toxic = slope(x, 1)
        toxic_risk, toxic_pull = slope(x, -1)
        rest_risk, rest_pull = slope(u, -1)
        clean_pull = rest_pull - share * toxic_pull
        grad = share * as_toxic + clean_pull if rest_risk >= share * toxic_risk else -clean_pull
        grad = grad + decay * np.append(w[:-1], 0.0) / len(known)
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad * grad
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Model(known, w[:-1], float(w[-1]))


def _telling(texts: DataFrame, toxic: int, unlabelled: int, most: int) -> np.ndarray:
    """The features that are most clearly more frequent in toxic texts.  ``texts``: toxic (1 or 0), text; and how many of each."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = features(part.column("text"))
                sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
                flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("toxic"), lists(flat, np.cumsum([0, *map(len, sets)]), pa.int64())], ["toxic", "features"])

    inside, elsewhere = F.col("inside") / F.lit(toxic), F.col("elsewhere") / F.lit(unlabelled)
    signal = (inside - elsewhere) / F.sqrt((inside + elsewhere) / F.lit(toxic))
    best = (texts.mapInArrow(find, "toxic int, features array<long>").select("toxic", F.explode("features").alias("feature"))
            .groupBy("feature").agg(F.sum("toxic").alias("inside"), F.sum(1 - F.col("toxic")).alias("elsewhere"))
            .where("inside > 0").select("feature", signal.alias("signal")).where(F.col("signal") > SIGNAL)
            .orderBy(F.desc("signal"), F.col("feature").bitwiseXOR(F.lit(-1 << 63))).limit(most))
    return np.sort(np.array([row.feature for row in best.collect()], np.int64).view(np.uint64))


def _presence(texts: DataFrame, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the features ``known`` each toxic and each unlabelled text has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = features(part.column("text"))
                rows = [np.packbits(np.isin(known, hashes[a:b])).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(rows, pa.binary())], ["toxic", "has"])

    found = texts.mapInArrow(find, "toxic int, has binary").collect()
    x, u = (np.frombuffer(b"".join(row.has for row in found if row.toxic == kind), np.uint8).reshape(-1, -(-len(known) // 8)) for kind in (1, 0))
    return tuple(np.unpackbits(bits, axis=1, count=len(known)).astype(np.float32) for bits in (x, u))


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None, *,
        most_toxic: int = 3000, most_unlabelled: int = 6000, most_features: int = 1024, share: float | None = None) -> Model:
    """Learn from the documents that ``labels`` (doc_id, toxic) confirms as toxic, and other text.

    ``usable``: condition on doc_id for the rows to learn from, all by default.  At most
    ``most_toxic`` and ``most_unlabelled`` documents are used, chosen by a hash of their id.
    The driver receives which of the ``most_features`` most telling features each of them has.  ``share``: toxic part of all text, by
    default that of the labelled rows.  Null ids, labels and texts are ignored.  Without
    confirmed documents, every score is 0.
    """
    usable = F.lit(True) if usable is None else usable
    labels = labels.select("doc_id", "toxic").where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    if share is None:
        share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    texts = documents.select("doc_id", "text").where(usable & F.col("text").isNotNull())

    def sample(ids: DataFrame, most: int, toxic: int) -> DataFrame:
        chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        return texts.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.lit(toxic).alias("toxic"), "text")

    learned = (sample(labels.where("toxic = 1"), most_toxic, 1)
               .union(sample(documents.where(usable & F.col("doc_id").isNotNull()), most_unlabelled, 0)))
    count = {row.toxic: row["count"] for row in learned.groupBy("toxic").count().collect()}
    known = _telling(learned, count[1], count[0], most_features) if len(count) == 2 else np.zeros(0, np.uint64)
    if not len(known):
        return Model(known, np.zeros(0), -40.0)
    return train(known, *_presence(learned, known), share)


def toxicity(text: Column, documents: DataFrame, model: Model) -> Column:
    """The score of a text column of ``documents``; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch], ["text"])
            yield pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(p.column(0)) for p in slices(texts, "text"))]))

    return of(text)
