"""Text quality by logistic regression on hashed word n-grams.

Words, signs and pairs of neighbours are hashed into a fixed number of
features. The weights are learned with follow-the-regularised-leader updates,
which keep rare features at exactly zero, and a score is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from txrisk.llm.common import per_text, text_bytes

FEATURE_BITS = 20
BIAS, REPEAT, REPEATS = 0, 1, 2
WORDS = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")
CACHED_WORDS = 1_000_000
# Training reads at most this many labelled documents, chosen by a hash of their ids.
TRAINING_ROWS = 6000
EPOCHS = 3


class Features(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxh32_intdigest(word)
        return value

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(feature numbers, values) of a text; values are log counts of unit length.

        A word that repeats the one or the two before it is a feature of its
        own, whatever the word. An empty text has the constant feature only.
        """
        if len(self) > CACHED_WORDS:
            self.clear()
        found = WORDS.findall(text.lower())
        words = np.fromiter(map(self.__getitem__, found), np.uint32, len(found))
        pairs = (words[:-1] * np.uint32(0x85EBCA6B)) ^ (words[1:] * np.uint32(0xC2B2AE35)) if len(words) else words
        numbers = np.concatenate([words, pairs]) >> np.uint32(32 - FEATURE_BITS)
        same = words[:-1] == words[1:]
        numbers[len(words):][same] = REPEAT
        numbers[len(words) + 1:][same[:-1] & same[1:]] = REPEATS
        numbers, counts = np.unique(numbers, return_counts=True)
        values = np.log1p(counts)
        values /= np.sqrt(values @ values) or 1
        return np.append(numbers, BIAS).astype(np.int64), np.append(values, 1.0)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = 0.5,
                      smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights after per-coordinate FTRL-proximal updates over the rows in order."""
    sums, squares = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((smoothing + np.sqrt(n)) / rate + l2), 0)

    for _ in range(epochs):
        for numbers, values, label in rows:
            z, n = sums[numbers], squares[numbers]
            current = weights(z, n)
            gradient = (1 / (1 + np.exp(-(current @ values))) - label) * values
            grown = n + gradient * gradient
            sums[numbers] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * current
            squares[numbers] = grown
    return weights(sums, squares)


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on the documents that ``labels`` (doc_id, quality 0 or 1) marks and ``usable`` admits.

    At most ``rows`` of them are read, those with the lowest hash of doc_id, in
    one task. Null labels are skipped; with no labelled document all weights
    are zero and every score is one half.
    """
    chosen = labels.where(usable & F.col("quality").isin(0, 1)).select(
        "doc_id", "quality", F.xxhash64("doc_id").alias("draw")).orderBy("draw", "doc_id").limit(rows)
    sample = docs.select("doc_id", text_bytes().alias("_text")).join(F.broadcast(chosen), "doc_id")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, found = Features(), []
        for batch in batches:
            draws, labels, texts = batch.columns
            found += [(draw, *features.of(text.as_py()), label)
                      for draw, label, text in zip(draws.to_pylist(), labels.to_pylist(), texts)]
        weights = follow_the_leader([row[1:] for row in sorted(found, key=lambda row: row[0])])
        numbers = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"feature": numbers.astype(np.int32), "weight": weights[numbers]})

    learned = sample.select("draw", F.col("quality").cast("int"), "_text").coalesce(1).mapInArrow(
        train, "feature int, weight double").toPandas()
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[learned["feature"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def quality_scores(docs: DataFrame, weights: np.ndarray, keep: str = "doc_id") -> DataFrame:
    """(``keep``, score) for every row; a higher score from 0 to 1 means better text.

    Null and empty texts get the score of the constant feature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        features, known = Features(), shared.value

        def score(text: bytes) -> tuple[float]:
            numbers, values = features.of(text)
            return (float(1 / (1 + np.exp(-(known[numbers] @ values)))),)

        return score

    return per_text(docs, [keep], make, "score double")
