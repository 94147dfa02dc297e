"""Language identification with a string kernel.

Two texts are alike as far as they hold the same short letter sequences, whatever their number: the kernel counts the
sequences of one to three letters that both hold, over the geometric mean of how many each holds. Ridge regression of one
language against the rest needs the kernel between all texts it learns from; the Nyström method makes do with the values
between those and a few landmark texts. As the kernel is a scalar product of presence marks, the landmarks and their
coefficients melt into one weight for each sequence and language, and texts are scored in batches by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murai.llm.scratch import stored

LENGTHS = 3
#: Sequences are told apart by a hash of so many bits.
BITS = 16
#: Different texts of each language to learn from, and landmarks among those of all languages. They bound what the driver
#: holds: one number for each pair of a learned text and a landmark.
TEXTS_PER_LANGUAGE = 500
LANDMARKS = 200
RIDGE = 1e-4
UNKNOWN = "und"

PIECE = 1 << 20
BATCH_TEXTS = 128


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def mark_sequences(text: str, marks: np.ndarray) -> bool:
    """Set ``marks`` (zeros) where ``text`` holds a sequence; whether it has a letter at all."""
    text, found = text.lower(), False
    for first in range(0, len(text), PIECE):
        chars = np.frombuffer(text[first:first + PIECE + LENGTHS - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        real = letters()[chars]
        found |= bool(real.any())
        chars = np.where(real, chars, np.uint32(32))
        rolled = chars
        for length in range(1, LENGTHS + 1):
            if length > 1:
                rolled = rolled[:-1] * np.uint32(0x01000193) + chars[length - 1:]
            marks[(rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = 1
    return found


def marked(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Presence marks of each text, scaled to length one, and whether it has a letter; those without have no marks."""
    marks = np.zeros((len(texts), 1 << BITS), np.float32)
    found = np.array([mark_sequences(text or "", row) for text, row in zip(texts, marks)], bool)
    marks *= (found / np.sqrt(np.maximum(marks.sum(1), 1)))[:, None].astype(np.float32)
    return marks, found


def text_sample(labelled: DataFrame) -> DataFrame:
    """Up to ``TEXTS_PER_LANGUAGE`` different texts of each ``lang``, in an order that only their hashes decide."""
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("key")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    part = F.pmod("key", F.lit(256))  # so that few rows of a frequent language are left for one task
    chosen = labelled.select("lang", "key").distinct()
    for group in (["lang", part], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("key"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    return labelled.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "place").agg(F.first("text").alias("text"))


def unpacked(bits: list[bytes]) -> np.ndarray:
    """Presence marks from one bit each, scaled to length one."""
    marks = np.unpackbits(np.frombuffer(b"".join(bits), np.uint8)).reshape(len(bits), -1).astype(np.float32)
    return marks / np.sqrt(marks.sum(1, keepdims=True))


def kernel_values(texts: DataFrame, landmarks: list[bytes]) -> DataFrame:
    """``lang``, ``place`` and the kernel between each text and the landmarks, as a row of floats."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others = unpacked(landmarks).T
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(first, BATCH_TEXTS)
                values = marked(part.column("text").to_pylist())[0] @ others
                rows = pa.array([v.tobytes() for v in values], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("place"), rows], ["lang", "place", "row"])

    return texts.select("lang", "place", "text").mapInArrow(products, "lang string, place int, row binary")


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (text, lang), sorted, and a weight for each sequence and language."""
    sample = stored(text_sample(labelled), "language-sample")
    languages = [r.lang for r in sample.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return [], np.zeros((1 << BITS, 0), np.float32)
    each = max(1, LANDMARKS // len(languages))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([np.packbits(marked([text])[0][0] > 0).tobytes()])], ["marks"])

    first = sample.where(F.col("place") <= each).orderBy("lang", "place").select("text")
    bits = [bytes(r.marks) for r in first.mapInArrow(packed, "marks binary").collect()]
    rows = kernel_values(sample, bits).orderBy("lang", "place").collect()
    kernel = np.frombuffer(b"".join(r.row for r in rows), np.float32).reshape(len(rows), -1).astype(float)
    landmarks = unpacked(bits)
    targets = np.where(np.array([r.lang for r in rows])[:, None] == np.array(languages), 1.0, -1.0)
    among = (landmarks @ landmarks.T).astype(float)
    ridge = kernel.T @ kernel / len(rows) + RIDGE * (among + 1e-6 * np.eye(len(among)))
    return languages, (landmarks.T @ np.linalg.solve(ridge, kernel.T @ targets / len(rows))).astype(np.float32)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every text of ``docs`` (doc_id, text).

    Learns from ``labelled`` (text, lang): from up to ``TEXTS_PER_LANGUAGE`` different texts of each language; rows without
    a text, a letter or a language are not used. Whole texts are judged, and equal ones alike. A text that is null or has no
    letter is ``und`` with score 0, as is every text if nothing could be learned. Other columns are dropped.
    """
    languages, weights = learn_languages(labelled)
    names = pa.array([*languages, UNKNOWN])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(first, BATCH_TEXTS)
                marks, found = marked(part.column("text").to_pylist())
                scores = np.c_[marks @ weights, np.full(len(marks), -np.inf)]
                scores[~found] = -np.inf
                best = np.where(found & bool(languages), scores.argmax(1), len(languages))
                sure = np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1).astype(float)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), names.take(pa.array(best)), pa.array(sure)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")
