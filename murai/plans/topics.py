"""What people talk about: topics learned from the words of all posts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.functions.text import tokens
from murai.operators import topic_model
from murai.plans.inputs import table
from murai.session import work_dir

TOPICS, LEAST_TEXTS, SEED, STEPS = 10, 5, 10, 60


@dataclass(frozen=True)
class TopicPaths:
    """Folders that one topic run writes."""

    root: str

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def words(self) -> str:
        return f"{self.root}/words"

    @property
    def shares(self) -> str:
        return f"{self.root}/shares"


def learn_topics(texts: DataFrame, paths: TopicPaths, topics: int = TOPICS, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Learn topics from ``texts`` (id, text); save the model, its words and each text's share per topic.

    Returns each word's probability in each topic. Words in fewer than ``least_texts`` texts, mostly links, are left out.
    The saved model has each topic's prior weight in a text, the words have their weight in every topic. Without words
    there are no topics.
    """
    spark = texts.sparkSession
    split = texts.select("id", F.array_remove(tokens("text"), "").alias("words")).persist()
    counts = split.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    learned = topic_model.learn(split, counts.filter(F.col("count") >= least_texts), topics, STEPS, SEED)
    if not learned:
        split.unpersist()
        return spark.createDataFrame([], "topic int, word string, weight double")
    words, shares, prior = learned
    spark.createDataFrame(list(enumerate(prior)), "topic int, prior double").write.parquet(paths.model)
    words.write.parquet(paths.words)
    shares.write.parquet(paths.shares)
    split.unpersist()
    return topic_words(spark, paths)


def topic_words(spark: SparkSession, paths: TopicPaths) -> DataFrame:
    """The probability of every word in every topic of a saved model."""
    weights = spark.read.parquet(paths.words).select("word", F.posexplode("weights").alias("topic", "weight"))
    totals = weights.groupBy("topic").agg(F.sum("weight").alias("total"))
    return weights.join(F.broadcast(totals), "topic").select("topic", "word", (F.col("weight") / F.col("total")).alias("weight"))


def discover_topics(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ten topics of the staged posts, each as its words' probabilities. A post counts once, however often delivered."""
    posts = table(spark, tables_dir, "post_feed").filter("id IS NOT NULL AND text IS NOT NULL")
    return learn_topics(posts.groupBy("id").agg(F.min("text").alias("text")), TopicPaths(root or work_dir(spark, "topics")))
