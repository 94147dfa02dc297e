"""Sentiment word lists: raw ``word,score`` lines to a word table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_lexicon(lines: DataFrame) -> DataFrame:
    """One row per (lexicon, word) with the score of its last line.

    Each line is trimmed of surrounding white space and split on every comma:
    field 1 is the word, field 2 the score when it is an optionally signed
    integer. Words keep case, inner spaces and hyphens; lines without a word or
    an integer score are dropped.
    """
    parts = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), ",", -1)
    parsed = (lines
              .select("lexicon", "line_no", parts.getItem(0).alias("word"), F.get(parts, 1).alias("score_text"))
              .filter((F.col("word") != "") & F.col("score_text").rlike(r"^[+-]?[0-9]+$"))
              .withColumn("score", F.col("score_text").cast("int")))
    return (parsed.groupBy("lexicon", "word")
            .agg(F.max_by("score", "line_no").alias("score"), F.max("line_no").alias("line_no")))


def read_lexicon_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Raw lines of lexicon text files, one lexicon per path, numbered from 1.

    A word list is a small file, so each is read whole and split into lines
    with their positions.
    """
    frames = []
    for name, path in paths.items():
        frames.append(spark.read.text(path, wholetext=True)
                      .select(F.posexplode(F.split("value", "\n")).alias("pos", "line"))
                      .filter(F.col("line") != "")
                      .select(F.lit(name).alias("lexicon"), (F.col("pos") + 1).alias("line_no"), "line"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
