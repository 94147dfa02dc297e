"""Topics learned from texts, with the weights of all words spread over the cluster.

Online variational Bayes for latent Dirichlet allocation (Hoffman, Blei and Bach, 2010). Words are held in parts, texts in
blocks. Each step looks at one draw of the texts: the parts send each of its blocks the factors of the block's own words,
and the blocks answer with what these words gain. The driver gets a few sums per part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

#: Texts that one learning step looks at, texts of one block, and words of one part.
STEP_TEXTS, BLOCK_TEXTS, PART_WORDS = 50_000, 4_000, 50_000
#: A text's topics are settled when they change by less than this; later steps change the words' weights less and less.
SETTLED, DECAY = 1e-3, 0.51


def digamma(x: np.ndarray) -> np.ndarray:
    """Slope of the logarithm of the gamma function, for x above 0."""
    y = x + 6
    r = 1 / (y * y)
    return np.log(y) - 0.5 / y - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r / 240))) - sum(1 / (x + i) for i in range(6))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Slope of ``digamma``, for x above 0."""
    y = x + 6
    r = 1 / (y * y)
    return 1 / y + r / 2 + r / y * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r / 30))) + sum(1 / (x + i) ** 2 for i in range(6))


def log_shares(weights: np.ndarray) -> np.ndarray:
    """Expected logarithm of the shares that rows of Dirichlet ``weights`` stand for."""
    return digamma(weights) - digamma(weights.sum(axis=-1, keepdims=True))


def text_topics(words: np.ndarray, lengths: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Weight of every topic in every text; ``words`` has a row of topic factors per word, text after text, none empty."""
    found = np.ones((len(lengths), len(prior)))
    moving = np.arange(len(lengths))
    while len(moving):
        shares = np.exp(log_shares(found[moving]))
        parts = words / (np.einsum("ij,ij->i", words, np.repeat(shares, lengths, axis=0)) + 1e-100)[:, None]
        now = prior + shares * np.add.reduceat(parts, np.cumsum(lengths) - lengths, axis=0)
        moves = np.abs(now - found[moving]).mean(axis=1) > SETTLED
        found[moving] = now
        words, lengths, moving = words[np.repeat(moves, lengths)], lengths[moves], moving[moves]
    return found


def word_slices(words: np.ndarray, rows: np.ndarray, parts: int) -> list[np.ndarray]:
    """Cut ``rows``, one for each of the sorted ``words``, into those of every part."""
    return np.split(rows, np.searchsorted(words >> 32, np.arange(1, parts)))


def packed(row: Row) -> tuple[int, tuple[np.ndarray, ...]]:
    """A block's distinct words, the place of every word among them, and the lengths of its texts."""
    words, places = np.unique(np.concatenate(row["texts"]).astype("int64"), return_inverse=True)
    return row["block"], (words, places, np.array([len(text) for text in row["texts"]]))


def word_factors(totals: np.ndarray, wanted: range) -> Callable[[tuple], Iterator[tuple]]:
    """Send the ``wanted`` blocks the topic factors of their words."""

    def send(item: tuple) -> Iterator[tuple]:
        part, (weights, asked, _) = item
        factors = np.exp(digamma(weights) - digamma(totals))
        return ((block, (part, factors[places])) for block, places in asked.items() if block in wanted)

    return send


def word_gains(prior: np.ndarray, parts: int) -> Callable[[tuple], Iterator[tuple]]:
    """How often a block's words stand for each topic, beside the sum of its texts' log shares and their number."""

    def answer(item: tuple) -> Iterator[tuple]:
        block, (texts, sent) = item
        (words, places, lengths), = texts
        factors = np.concatenate([rows for _, rows in sorted(sent, key=lambda x: x[0])])
        logs = log_shares(text_topics(factors[places], lengths, prior))
        shares = np.repeat(np.exp(logs), lengths, axis=0)
        shares /= np.einsum("ij,ij->i", factors[places], shares)[:, None] + 1e-100
        gains = np.stack([np.bincount(places, column, len(words)) for column in shares.T], axis=1) * factors
        found = np.append(logs.sum(axis=0), len(lengths))
        return ((part, (block, rows, found)) for part, rows in enumerate(word_slices(words, gains, parts)) if len(rows))

    return answer


def moved(rate: float, scale: float) -> Callable[[tuple[Iterable, Iterable]], tuple]:
    """Move a part's weights towards what one draw of the texts says, ``scale`` times as large as the draw."""

    def move(item: tuple[Iterable, Iterable]) -> tuple:
        (weights, asked, _), = item[0]
        gained, found = np.zeros_like(weights), {}
        for block, rows, texts in sorted(item[1], key=lambda x: x[0]):
            gained[asked[block]] += rows
            found[block] = texts
        return (1 - rate) * weights + rate * (gained * scale + 1 / weights.shape[1]), asked, found

    return move


def first_weights(topics: int, seed: int) -> Callable[[tuple], tuple]:
    """Random weights near 1 for the words of a part, beside the places of every block's words in it."""

    def start(item: tuple) -> tuple:
        part, (sizes, asked) = item
        return part, (np.random.default_rng([seed, part]).gamma(100, 0.01, (sum(sizes), topics)), dict(asked), {})

    return start


def learn_weights(blocks: RDD, model: RDD, prior: np.ndarray, steps: int, draws: int,
                  width: int) -> tuple[RDD, np.ndarray, np.ndarray]:
    """Take all learning steps; returns the parts' weights, their totals and the texts' prior. A draw has ``width`` blocks."""
    parts, last, rate = model.getNumPartitions(), None, 0.0
    for step in range(steps + 1):
        sums = sorted(model.map(lambda item: (item[0], item[1][0].sum(axis=0), item[1][2])).collect(), key=lambda x: x[0])
        totals = sum(weights for _, weights, _ in sums)
        found = {block: texts for _, _, texts in sums for block, texts in texts.items()}
        if found:
            texts = sum(found[block] for block in sorted(found))
            prior = next_prior(prior, texts[:-1] / texts[-1], rate)
        if last:
            last.unpersist()
        if step == steps:
            return model, totals, prior
        first, rate = step % draws * width, (step + 2) ** -DECAY
        wanted = range(first, first + width)
        sent = model.flatMap(word_factors(totals, wanted)).partitionBy(width)
        drawn = blocks.filter(lambda item, wanted=wanted: item[0] in wanted)
        gains = drawn.cogroup(sent, width).flatMap(word_gains(prior, parts)).partitionBy(parts)
        last, model = model, model.cogroup(gains, parts).mapValues(moved(rate, draws)).persist()
        model.localCheckpoint()  # else every step would carry the plans of all steps before it


def block_shares(totals: np.ndarray, prior: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Share of each topic in a block's texts; zeros for a text without known words."""

    def shares(texts: pa.Table, weights: pa.Table) -> pa.Table:
        lists = texts["words"].combine_chunks()
        places = pc.index_in(lists.flatten(), value_set=weights["word"].combine_chunks())
        known = places.is_valid().to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[known]
        places, lengths = places.drop_null().to_numpy(), np.bincount(text, minlength=len(lists))
        matrix = weights["weights"].combine_chunks().flatten().to_numpy().reshape(-1, len(prior))
        found = np.zeros((len(lists), len(prior)))
        if len(places):
            topics = text_topics(np.exp(digamma(matrix) - digamma(totals))[places], lengths[lengths > 0], prior)
            found[lengths > 0] = topics / topics.sum(axis=1, keepdims=True)
        ends = pa.array(np.arange(len(lists) + 1) * len(prior), pa.int32())
        return pa.table({"id": texts["id"], "shares": pa.ListArray.from_arrays(ends, pa.array(found.ravel()))})

    return shares


def next_prior(prior: np.ndarray, mean: np.ndarray, rate: float) -> np.ndarray:
    """Move the texts' prior towards the one that fits the ``mean`` of their log shares best (a Newton step)."""
    slope, bend = mean - log_shares(prior), -trigamma(prior)
    shift = (slope / bend).sum() / (1 / trigamma(prior.sum()) + (1 / bend).sum())
    moved = prior - rate * (slope - shift) / bend
    return moved if (moved > 0).all() else prior


def learn(texts: DataFrame, vocabulary: DataFrame, topics: int, steps: int, seed: int,
          prior: float = 0.1) -> tuple[DataFrame, DataFrame, list[float]] | None:
    """Learn ``topics`` from ``texts`` (id, words) over the words of ``vocabulary`` (word).

    Returns each word's weights (word, weights), each text's share per topic (id, shares) and the texts' prior weight per
    topic, or None without words. Each step draws about ``STEP_TEXTS`` texts, all of them if there are fewer, so that
    learning takes as long for large tables as for small ones. A seed gives the same topics again.
    """
    size, known = texts.count(), vocabulary.count()
    if not known:
        return None
    draws, parts = max(1, round(size / STEP_TEXTS)), -(-known // PART_WORDS)
    width = -(-size // (draws * BLOCK_TEXTS))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "words", F.lit(seed)), F.lit(draws * width)))
    place = F.row_number().over(Window.partitionBy("part").orderBy("word")) - 1
    numbers = (vocabulary.select("word", F.pmod(F.xxhash64("word"), F.lit(parts)).alias("part"))
               .select("word", "part", (F.shiftleft("part", 32) + place).alias("number")).persist())
    # Never broadcast: that would send all words through the driver.
    blocks = (texts.filter(F.col("block") < steps * width).withColumn("text", F.monotonically_increasing_id())
              .select("block", "text", F.explode("words").alias("word"))
              .join(numbers.hint("merge"), "word").groupBy("block", "text").agg(F.sort_array(F.collect_list("number")).alias("words"))
              .groupBy("block").agg(F.sort_array(F.collect_list("words")).alias("texts"))
              .rdd.map(packed).partitionBy(width).persist())
    asked = blocks.flatMap(lambda item: (
        (part, (item[0], words & 0xFFFFFFFF)) for part, words in enumerate(word_slices(item[1][0], item[1][0], parts)) if len(words)))
    sizes = numbers.groupBy("part").count().rdd.map(tuple)
    first = sizes.cogroup(asked, parts).map(first_weights(topics, seed), preservesPartitioning=True).persist()
    model, totals, alpha = learn_weights(blocks, first, np.full(topics, prior), steps, draws, width)
    rows = model.flatMap(lambda item: (((item[0] << 32) + i, row) for i, row in enumerate(item[1][0].tolist())))
    weights = (texts.sparkSession.createDataFrame(rows, "number long, weights array<double>")
               .join(numbers.hint("merge"), "number").select("word", "weights").localCheckpoint())
    for used in (blocks, model, numbers):
        used.unpersist()
    held = texts.select(F.col("block").alias("user"), F.explode("words").alias("word")).distinct()
    found = held.join(weights.hint("merge"), "word").select("user", "word", "weights")
    kind = texts.schema["id"].dataType.simpleString()
    shares = texts.groupBy("block").cogroup(found.groupBy("user")).applyInArrow(
        block_shares(totals, alpha), f"id {kind}, shares array<double>")
    return weights, shares, alpha.tolist()
