"""Quality rules: length and repetition limits, then the distance of a text's profile from its language's.

A profile is two histograms: characters by class and the language's commonest words (with one bin for all others).
The reference profile of a language is the mean profile of the corpus's own texts in it. A text is kept if, for
some language, the mean Jensen-Shannon distance of the two histograms is small enough; texts of fewer than
``MIN_WORDS`` words are too short to compare and pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murai.llm.flat_text import IS_SPACE, RangeHash, Texts, texts_of, windows

#: Very common words of each language, in alphabetical order.
COMMON_WORDS = {
    "de": "auch auf aus bei das dem den der des die ein eine er es für hat ich im in ist mit nicht sich sie so "
          "und von war werden wie wird zu zum",
    "en": "a and are as at be but by for from had have he his i in is it not of on or she that the their they this "
          "to was were which with you",
    "es": "al como con de del el en es esta este la las lo los más no o para pero por que se ser si sobre su sus un "
          "una y ya",
    "fr": "au aux avec ce dans de des du elle en est et il ils je la le les mais ne nous on ou par pas plus pour qu "
          "que qui se son sur un une vous",
}
SYMBOLS = b"#*$%&|<>"
#: Lower-case, capital, digit, white space, punctuation, symbol, beyond ASCII; continuation bytes (7) don't count.
CLASS = np.full(256, 4)
CLASS[97:123], CLASS[65:91], CLASS[48:58], CLASS[IS_SPACE] = 0, 1, 2, 3
CLASS[list(SYMBOLS)] = 5
CLASS[128:], CLASS[128:192] = 6, 7
CLASSES = 7

MIN_WORDS = 50
MAX_DISTANCE = 0.22
REPEAT_WINDOW = 8

_VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
_COLUMNS = {lang: np.array([_VOCABULARY.index(w) for w in sorted(words.split())])
            for lang, words in COMMON_WORDS.items()}

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _word_hashes(texts: Texts) -> np.ndarray:
    return RangeHash(texts.data)(*texts.word_bounds)


def _duplicates(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, whether an equal one stands before it, and whether there is any equal one."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, twin = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    twin[order[1:]] = same
    twin[order[:-1]] |= same
    return later, twin


def measure(texts: Texts, words: np.ndarray) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    starts, ends = texts.word_bounds
    characters = (texts.data & 0xC0) != 0x80
    spaces = IS_SPACE[texts.data]
    closing = np.flatnonzero(texts.data == 10)
    opening = np.concatenate([[0], closing[:-1] + 1])
    owner = np.searchsorted(texts.starts, opening, "right") - 1
    worded = np.searchsorted(starts, closing) > np.searchsorted(starts, opening)
    lines = RangeHash(texts.data)(opening[worded], closing[worded])
    repeated, _ = _duplicates(lines + owner[worded].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    hashes, at = windows(words, texts.word_text, REPEAT_WINDOW)
    _, twin = _duplicates(hashes + texts.word_text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at[twin], 1)
    np.add.at(cover, at[twin] + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover)[:-1] > 0
    return [np.diff(texts.word_index), texts.per_text(characters & ~spaces), texts.per_text(CLASS[texts.data] == 5),
            np.bincount(owner[worded][repeated], minlength=texts.size),
            np.bincount(texts.word_text[covered], minlength=texts.size)]


def base_failed(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """Too short, or more than 30% of the words stand in repeated passages."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def profile(texts: Texts, lowered: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Counts of characters by class, and of each vocabulary word in lower case, for each text."""
    owner = np.repeat(np.arange(texts.size), np.diff(texts.starts))
    classes = np.bincount(owner * 8 + CLASS[texts.data], minlength=texts.size * 8).reshape(-1, 8)[:, :CLASSES]
    classes[:, 3] -= 1  # the newline that closes each text
    known = np.frombuffer(b"".join(w.encode() + b"\n" for w in _VOCABULARY), np.uint8)
    ends = np.flatnonzero(known == 10)
    keys = RangeHash(known)(np.concatenate([[0], ends[:-1] + 1]), ends)
    order, words = np.argsort(keys), _word_hashes(lowered)
    place = np.searchsorted(keys[order], words).clip(max=len(keys) - 1)
    hit = keys[order][place] == words
    counts = np.bincount(texts.word_text[hit] * len(keys) + order[place[hit]], minlength=texts.size * len(keys))
    return classes, counts.reshape(-1, len(keys))


def shares(classes: np.ndarray, counts: np.ndarray, n_words: np.ndarray, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Both histograms of each text as shares, with the words of one language."""
    common = counts[:, _COLUMNS[lang]]
    words = np.column_stack([common, n_words - common.sum(1)])
    return classes / np.maximum(classes.sum(1, keepdims=True), 1), words / np.maximum(n_words, 1)[:, None]


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance of each row of ``p`` from ``q``: the root of the divergence in bits, from 0 to 1."""
    def relative_entropy(a, b):
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(b > 0, b, 1)), 0).sum(-1)

    middle = (p + q) / 2
    return np.sqrt(np.maximum((relative_entropy(p, middle) + relative_entropy(np.broadcast_to(q, p.shape), middle)) / 2, 0))


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean class and word histograms of each language of ``COMMON_WORDS``, over all of its long enough texts.

    Each task adds up its texts; the driver gets one row per language. A language without texts has no reference.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {lang: [0, np.zeros(CLASSES), np.zeros(len(_COLUMNS[lang]) + 1)] for lang in COMMON_WORDS}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for texts, lowered in zip(texts_of(batch.column("text")), texts_of(batch.column("text"), lower=True)):
                n_words = np.diff(texts.word_index)
                classes, counts = profile(texts, lowered)
                for lang, row in total.items():
                    own = (langs[texts.first:texts.last] == lang) & (n_words >= MIN_WORDS)
                    by_class, by_word = shares(classes[own], counts[own], n_words[own], lang)
                    row[0] += int(own.sum())
                    row[1] += by_class.sum(0)
                    row[2] += by_word.sum(0)
        yield pa.RecordBatch.from_pylist(
            [{"lang": lang, "n": n, "place": i, "value": float(v)} for lang, (n, c, w) in total.items()
             for i, v in enumerate([*c, *w])], pa.schema({"lang": pa.string(), "n": pa.int64(), "place": pa.int32(),
                                                        "value": pa.float64()}))

    rows = (docs.select("lang", "text").mapInArrow(sums, "lang string, n long, place int, value double")
            .groupBy("lang", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
            .where("n > 0").orderBy("lang", "place").collect())
    means: dict[str, list[float]] = {}
    for row in rows:
        means.setdefault(row.lang, []).append(row.value / row.n)
    return {lang: (np.array(v[:CLASSES]), np.array(v[CLASSES:])) for lang, v in means.items()}


def distance(classes: np.ndarray, counts: np.ndarray, n_words: np.ndarray, references: dict) -> np.ndarray:
    """For each text the mean distance of both histograms from the language that fits best; 0 without references."""
    own = [sum(map(jensen_shannon, shares(classes, counts, n_words, lang), reference)) / 2
           for lang, reference in references.items()]
    return np.min(own, 0) if own else np.zeros(len(n_words))


def verdict(texts: Texts, lowered: Texts, references: dict) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """For each text its measures, whether the base rules reject it, whether it is kept, and its distance."""
    measures = measure(texts, _word_hashes(texts))
    n_words, failed = measures[0], base_failed(measures[0], measures[4])
    far = distance(*profile(texts, lowered), n_words, references)
    return measures, failed, ~failed & ((far <= MAX_DISTANCE) | (n_words < MIN_WORDS)), far


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures, distance and the verdict ``kept`` for every row of ``docs`` (doc_id, text, lang).

    A null or empty text has no words and fails. Repeated rows are judged alike. Other columns are ignored. With no
    text in a known language there is nothing to compare with, and only the base rules count.
    """
    references = language_references(docs)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, lowered in zip(texts_of(batch.column("text")), texts_of(batch.column("text"), lower=True)):
                measures, failed, kept, far = verdict(texts, lowered, references)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[texts.first:texts.last], *map(pa.array, (*measures, failed, kept, far))],
                    ["doc_id", *(m.split()[0] for m in MEASURES.split(", ")), "base_failed", "kept", "distance"])

    return docs.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {dict(docs.dtypes)['doc_id']}, {MEASURES}, base_failed boolean, kept boolean, distance double")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    references = language_references(docs)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [verdict(texts, lowered, references)[2] for texts, lowered in
                    zip(texts_of(batch.column("text")), texts_of(batch.column("text"), lower=True))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *kept])))

    return docs.mapInArrow(filtered, docs.schema)
