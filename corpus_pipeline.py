"""From raw documents to token ids: filter, deduplicate, mask secrets, mix sources, encode.

Each stage is a function of (session, documents, folder of tables) and works on all that the one before it kept. Its
result is stored before the next one starts, so a lost executor never costs more than one stage.

Documents need doc_id, text, lang and source; further columns, whatever their names, stay as they are up to the last stage.
Any value may be null, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.llm import bpe_stream, lsh_forest, quality_divergence, secret_entropy, source_schedule
from murai.llm.scratch import stored
from murai.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return quality_divergence.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id, and that once. Documents without an id stay,
    as nothing tells which of them are the same."""
    named = docs.where("doc_id IS NOT NULL")
    kept = lsh_forest.near_duplicates(named.select("doc_id", "text")).where("kept").select("doc_id").distinct()
    chosen = named.join(kept.hint("merge"), "doc_id").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return chosen.unionByName(docs.where("doc_id IS NULL"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by a mark; the documents stay."""
    masked = secret_entropy.mask_secrets(secret_entropy.find_secrets(docs.select("text", F.struct(*docs.columns).alias("row"))))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return masked.select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents as the mixture of sources takes them. Of the few that it takes in part, more than half
    counts as whole."""
    key = F.xxhash64("doc_id", "text")
    taken = source_schedule.mix_sources(docs.select(key.alias("doc_id"), "text", "source"))
    copies = (taken.where("size > 0").withColumn("copies", F.round(F.col("taken") / F.col("size")).cast("int"))
              .where("copies > 0").select(F.col("doc_id").alias("mix_key"), "copies"))
    chosen = docs.select(key.alias("mix_key"), F.struct(*docs.columns).alias("row")).join(copies.hint("merge"), "mix_key")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe_stream.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("source mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
