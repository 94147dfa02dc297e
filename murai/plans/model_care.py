"""Keeping the sentiment model fit: words that its lexicons lack, and features that drift away from the training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murai.functions.text import tokens
from murai.operators.documents import with_time_keys
from murai.operators.features import extract_features
from murai.plans import sql_parts as q
from murai.plans.inputs import lexicon_sets, lexicon_table, table
from murai.schemas import FEATURE_NAMES, LABEL


def suggest_lexicon_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the labeled texts that no lexicon lists, and how strongly it points to positive texts.

    ``ratio`` compares the word's share of positive texts with its share of negative ones, each with one text more than
    counted, so that rare words stay near 1.
    """
    texts = table(spark, tables_dir, "labeled_corpus").filter(F.col(LABEL).isin(0, 1) & F.col("text").isNotNull())
    sides = [F.count_if(F.col(LABEL) == 1).alias("positive"), F.count_if(F.col(LABEL) == 0).alias("negative")]
    all_texts = texts.agg(*sides).first()
    words = texts.select(LABEL, F.explode(F.array_distinct(tokens("text"))).alias("word")).filter("word <> ''")
    listed = lexicon_table(spark, tables_dir).select("word").distinct()
    counts = words.groupBy("word").agg(*sides).join(listed, "word", "left_anti")
    ratio = (((F.col("positive") + 1) / F.lit(all_texts["positive"] + 2))
             / ((F.col("negative") + 1) / F.lit(all_texts["negative"] + 2)))
    return counts.select("word", "positive", "negative", ratio.alias("ratio"))


SUGGEST_LEXICON_WORDS_SQL = f"""
WITH {q.LEXICON_CTE},
t AS (SELECT sentiment, list_distinct({q.tokens('text')}) AS words FROM labeled_corpus
      WHERE sentiment IN (0, 1) AND text IS NOT NULL),
n AS (SELECT count(*) FILTER (WHERE sentiment = 1) AS p, count(*) FILTER (WHERE sentiment = 0) AS n FROM t),
w AS (SELECT word, count(*) FILTER (WHERE sentiment = 1) AS positive, count(*) FILTER (WHERE sentiment = 0) AS negative
      FROM (SELECT sentiment, unnest(words) AS word FROM t) GROUP BY word)
SELECT word, positive, negative, ((positive + 1) / (n.p + 2)) / ((negative + 1) / (n.n + 2)) AS ratio
FROM w, n WHERE word <> '' AND word NOT IN (SELECT word FROM lexicon)
"""


def _value_counts(features: DataFrame, keys: list[str]) -> DataFrame:
    """How often each feature has each value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in FEATURE_NAMES]))
    return (features.select(*keys, pairs.alias("_p")).select(*keys, "_p.*")
            .groupBy(*keys, "feature", "value").agg(F.count("*").alias("rows")))


def feature_drift(live: DataFrame, training: DataFrame) -> DataFrame:
    """How far each feature of ``live`` (date_id and features) has moved from ``training`` on each date.

    ``distance`` is the two-sample Kolmogorov-Smirnov distance over all values. Only value counts are shuffled and sorted,
    and as features are counts of characters, words or marks, they have few different values. Between two live values only
    the training share changes, and it only grows, so the greatest difference lies at a live value or just below one.
    Without training rows the training mean and the distance are NULL.
    """
    known, seen = _value_counts(training, []), _value_counts(live, ["date_id"])
    # The training shares at and below every value that occurs on any side.
    either = (known.withColumnRenamed("rows", "known")
              .unionByName(seen.select("feature", "value", F.lit(0).cast("bigint").alias("known")))
              .groupBy("feature", "value").agg(F.sum("known").alias("known")))
    upto = Window.partitionBy("feature").orderBy("value")
    whole = Window.partitionBy("feature")
    shares = either.select(
        "feature", "value", (F.sum("known").over(upto) / F.nullif(F.sum("known").over(whole), F.lit(0))).alias("at"),
        ((F.sum("known").over(upto) - F.col("known")) / F.nullif(F.sum("known").over(whole), F.lit(0))).alias("below"),
        (F.sum(F.col("value") * F.col("known")).over(whole) / F.nullif(F.sum("known").over(whole), F.lit(0))).alias("training_mean"))
    day = Window.partitionBy("date_id", "feature")
    placed = seen.join(shares, ["feature", "value"]).select(
        "*", F.sum("rows").over(day.orderBy("value")).alias("upto"), F.sum("rows").over(day).alias("posts"))
    gap = F.greatest(F.abs(F.col("at") - F.col("upto") / F.col("posts")),
                     F.abs(F.col("below") - (F.col("upto") - F.col("rows")) / F.col("posts")))
    return placed.groupBy("date_id", "feature").agg(
        F.sum("rows").alias("posts"), (F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("live_mean"),
        F.first("training_mean").alias("training_mean"), F.max(gap).alias("distance"))


def monitor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date and model feature: its mean and its distance from the training corpus."""
    lexicon = lexicon_sets(spark, tables_dir)
    posts = with_time_keys(table(spark, tables_dir, "post_feed").select("created_at", "text"))
    corpus = table(spark, tables_dir, "labeled_corpus").filter(F.col(LABEL).isNotNull() & F.col("text").isNotNull())
    live = extract_features(posts.filter("text IS NOT NULL AND date_id IS NOT NULL").select("date_id", "text"), lexicon)
    return feature_drift(live, extract_features(corpus.select("text"), lexicon))
