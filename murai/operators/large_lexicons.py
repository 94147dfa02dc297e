"""Lexicon scores by a join, for word lists that are too large to be looked up as sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murai.functions.text import tokens


def joined_scores(df: DataFrame, lexicon: DataFrame, key: str = "id", text: str = "text") -> DataFrame:
    """Per row of ``df`` and lexicon: positive and negative totals over all tokens, and the mean of the non-zero scores.

    ``lexicon`` (lexicon, word, score) may have any number of words; it gives the same results as the lookup in sets. Only
    the different tokens of a text and their counts are shuffled, never the text. Equal texts, such as reposts, are scored
    once. A text without a scored token has totals of 0 and no mean; so has a null text.
    """
    scored = lexicon.filter("score <> 0")
    names = sorted(r["lexicon"] for r in scored.select("lexicon").distinct().collect())
    # The digest stands for the text, so that equal texts meet without being moved.
    rows = df.select(F.col(key), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("_text"), F.col(text).alias("_words"))
    words = (rows.select("_text", "_words").filter("_words IS NOT NULL").select("_text", F.explode(tokens("_words")).alias("word"))
             .groupBy("_text", "word").agg(F.count("*").alias("times")))
    copies = rows.groupBy("_text").agg(F.count("*").alias("copies"))
    times, score = F.col("times") / F.col("copies"), F.col("score")
    totals = words.join(scored, "word").join(copies, "_text").groupBy("_text", "lexicon").agg(
        F.sum(times * F.greatest(score, F.lit(0))).alias("positive"), F.sum(times * F.least(score, F.lit(0))).alias("negative"),
        (F.sum(times * score) / F.sum(times)).alias("mean_score"))
    every = rows.select(key, "_text", F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("lexicon"))
    return every.join(totals, ["_text", "lexicon"], "left").select(
        key, "lexicon", F.coalesce("positive", F.lit(0.0)).alias("positive"), F.coalesce("negative", F.lit(0.0)).alias("negative"),
        "mean_score")
