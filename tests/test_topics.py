import pickle

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murai.functions.text import tokens
from murai.operators import topic_model
from murai.plans import topics as tp
from murai.sources.tables import read_table


def test_topics_explain_words_better_than_their_shares(spark, tables_dir, tmp_path):
    rows = tp.discover_topics(spark, tables_dir, str(tmp_path)).toPandas()
    weights = rows.pivot(index="topic", columns="word", values="weight")
    assert list(weights.index) == list(range(10)) and not weights.isna().any().any()
    assert (weights > 0).all().all() and np.allclose(weights.sum(axis=1), 1, atol=1e-3)
    posts = read_table(spark, tables_dir, "post_feed").filter("id IS NOT NULL AND text IS NOT NULL")
    posts = posts.groupBy("id").agg(F.min("text").alias("text"))
    place = {word: i for i, word in enumerate(weights.columns)}
    counts = np.zeros((posts.count(), len(place)))
    for i, row in enumerate(posts.select(tokens("text").alias("words")).collect()):
        for word in row.words:
            if word in place:
                counts[i, place[word]] += 1
    counts = counts[counts.sum(axis=1) > 0]
    topics, mix = weights.to_numpy(), np.full((len(counts), 10), 0.1)
    for _ in range(100):  # the mix of topics that makes each text's words most probable
        mix *= (counts / (mix @ topics)) @ topics.T
        mix /= mix.sum(axis=1, keepdims=True)
    overall = counts.sum(axis=0) / counts.sum()
    gain = ((counts * np.log(mix @ topics)).sum(axis=1) - (counts * np.log(overall)).sum(axis=1)) / counts.sum(axis=1)
    assert gain.mean() >= 0.2, gain.mean()
    shares = spark.read.parquet(tp.TopicPaths(str(tmp_path)).shares)
    assert shares.count() == posts.count() and shares.filter(F.size("shares") != 10).count() == 0


def test_no_words_give_no_topics(spark, tmp_path):
    assert tp.learn_topics(spark.createDataFrame([(1, "once")], "id long, text string"), tp.TopicPaths(str(tmp_path))).count() == 0


def themes(spark, texts, words):
    """Made-up texts of four words each: those with even ids use words a0, a1, ..., the others b0, b1, ..."""
    word = [F.concat(F.when(F.col("id") % 2 == 0, "a").otherwise("b"), F.pmod(F.xxhash64("id", F.lit(k)), F.lit(words // 2)))
            for k in range(4)]
    return spark.range(texts).select("id", F.array(*word).alias("words"))


def learned(texts, steps):
    vocabulary = texts.select(F.explode("words").alias("word")).distinct()
    return topic_model.learn(texts, vocabulary, 2, steps, 1)


def test_topics_from_many_draws_blocks_and_parts(spark, monkeypatch):
    for name, size in (("STEP_TEXTS", 500), ("BLOCK_TEXTS", 100), ("PART_WORDS", 10)):
        monkeypatch.setattr(topic_model, name, size)
    texts = themes(spark, 2000, 40)
    words, shares, prior = learned(texts, 12)
    found = {r["word"]: r["weights"] for r in words.collect()}
    assert len(found) == 40 and len(prior) == 2
    first = {word: int(np.argmax(weights)) for word, weights in found.items()}
    assert len({first[w] for w in found if w[0] == "a"}) == len({first[w] for w in found if w[0] == "b"}) == 1
    assert first["a0"] != first["b0"]
    rows = shares.collect()
    assert sorted(r["id"] for r in rows) == list(range(2000))
    assert all(np.argmax(r["shares"]) == first["ab"[r["id"] % 2] + "0"] and abs(sum(r["shares"]) - 1) < 1e-9 for r in rows)
    assert {r["word"]: r["weights"] for r in learned(texts, 12)[0].collect()} == found


def test_learning_sends_no_words_to_the_driver(spark, monkeypatch, tmp_path):
    sent = []
    for kind in (RDD, type(spark.range(1)), DataFrame):
        def collect(self, old=kind.collect):
            rows = old(self)
            sent.append(len(pickle.dumps(rows)))
            return rows

        monkeypatch.setattr(kind, "collect", collect)
    monkeypatch.setattr(tp, "STEPS", 2)
    sizes = []
    for words in (20, 2000):
        sent.clear()
        texts = themes(spark, 4000, words).select("id", F.array_join("words", " ").alias("text"))
        tp.learn_topics(texts, tp.TopicPaths(f"{tmp_path}/{words}"), least_texts=1)
        sizes.append(sum(sent))
    assert sizes[1] < sizes[0] + 1000, sizes
