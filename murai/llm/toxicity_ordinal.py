"""Grade toxicity by cumulative-link ordinal regression on sparse word features.

One set of word weights gives a text its score; ordered thresholds cut the score into grades, so the chance of a grade
above k is the logistic function of "score - threshold k". The result is the expected grade.

The model is fitted on a bounded sample of labelled texts. The labels only say toxic or not; toxic texts are graded by
how many of their words are typical of toxic texts: below the median 1, else 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murai.llm.flat_text import RangeHash, Texts, texts_of

#: Labelled texts that the driver gets, and words that may have a weight.
SAMPLE_TEXTS, FEATURES = 10_000, 400
LEAST_TEXTS = 5
#: Expected grade from which a text counts as toxic.
TOXIC = 0.25
GRADES = 3
STEPS, RATE, PENALTY = 600, 0.05, 2e-4
IS_LETTER = (np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122))


def letter_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of letters in lower-cased texts."""
    edges = np.flatnonzero(np.diff(IS_LETTER[texts.data], prepend=False))
    return RangeHash(texts.data)(edges[::2], edges[1::2]), np.searchsorted(texts.starts, edges[::2], "right") - 1


@dataclass
class Model:
    """Sorted word hashes with their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
        """Expected grade of each of ``size`` texts; 0 for one without words."""
        if not len(self.words):
            return np.zeros(size)
        grade = sigmoid((features(self.words, words, text, size) @ self.weights)[:, None] - self.thresholds).sum(1)
        return np.where(np.bincount(text, minlength=size) > 0, grade, 0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(known: np.ndarray, words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """For each text and known word the logarithm of one more than its count."""
    place = np.searchsorted(known, words).clip(max=len(known) - 1)
    hit = known[place] == words
    counts = np.bincount(text[hit] * len(known) + place[hit], minlength=size * len(known))
    return np.log1p(counts.reshape(size, -1)).astype(np.float32)


def typical_words(words: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words whose use differs most between toxic and other texts, with how far it does, in standard errors."""
    pairs = np.unique(np.stack([words, text.astype(np.uint64)], 1), axis=0)
    keys, index = np.unique(pairs[:, 0], return_inverse=True)
    hit = toxic[pairs[:, 1].astype(np.int64)]
    inside = np.bincount(index[hit], minlength=len(keys))
    outside = np.bincount(index[~hit], minlength=len(keys))
    share = (inside + outside) / len(toxic)
    gap = inside / max(toxic.sum(), 1) - outside / max((~toxic).sum(), 1)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / max(toxic.sum(), 1) + 1 / max((~toxic).sum(), 1)))
    z = np.where(inside + outside >= LEAST_TEXTS, gap / error, 0)
    best = np.sort(np.argsort(-np.abs(z), kind="stable")[:FEATURES])
    return keys[best], z[best]


def fit(words: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> Model:
    """Weights by accelerated gradient steps with an absolute-value penalty, which leaves most words at zero."""
    if not toxic.any() or toxic.all():
        return Model(np.zeros(0, np.uint64), np.zeros(0), np.zeros(GRADES - 1))
    known, z = typical_words(words, text, toxic)
    x = features(known, words, text, len(toxic))
    harm = x[:, z > 5].sum(1)
    grade = np.where(toxic, 1 + (harm >= np.median(harm[toxic])), 0)
    above = (grade[:, None] > np.arange(GRADES - 1)).astype(np.float32)
    weights, thresholds = np.zeros(len(known)), np.array([2.0, 4.0])
    speed, speed_t, size = np.zeros(len(known)), np.zeros(GRADES - 1), np.ones(len(known)) * 1e-8
    for _ in range(STEPS):
        miss = (sigmoid((x @ weights)[:, None] - thresholds) - above) / len(toxic)
        slope = x.T @ miss.sum(1)
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        pace = RATE / (np.sqrt(size) + 1e-4)
        weights = weights - pace * speed
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * PENALTY, 0)
        speed_t = 0.9 * speed_t + miss.sum(0)
        thresholds = np.sort(thresholds + RATE * 2 * speed_t)
    return Model(known[weights != 0], weights[weights != 0], thresholds)


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Fit on the ``sample_texts`` labelled texts whose ids hash lowest."""
    spread = F.xxhash64("doc_id", F.lit("sample"))
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(spread, "doc_id").limit(sample_texts))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts_of(batch.column("text"), lower=True):
                words, text = letter_words(part)
                ends = np.searchsorted(text, np.arange(part.size + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.first:part.last], batch.column("toxic")[part.first:part.last].cast(pa.int32()),
                     pa.array([words[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], ["doc_id", "toxic", "words"])

    rows = texts.mapInArrow(hashed, f"doc_id {dict(docs.dtypes)['doc_id']}, toxic int, words binary").toArrow().sort_by("doc_id")
    words = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
    text = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return fit(np.concatenate([np.zeros(0, np.uint64), *words]), text, rows["toxic"].to_numpy() == 1)


def grade_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Expected severity (0 to 2) and ``toxic`` for every row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and toxic (0 or 1). Texts without words, and null ones, have severity 0.
    Without both toxic and other labelled texts there is no model, and every severity is 0.
    """
    model = train(docs, labels)

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts_of(batch.column("text"), lower=True):
                severity = model.expected(*letter_words(part), part.size)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part.first:part.last], pa.array(severity),
                                                  pa.array(severity >= TOXIC)], ["doc_id", "severity", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(
        graded, f"doc_id {dict(docs.dtypes)['doc_id']}, severity double, toxic boolean")
