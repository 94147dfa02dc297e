"""The package's jobs over whole tables, as functions of (session, folder of tables)."""

from __future__ import annotations

import os
import struct

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.llm import (bpe_stream, byte_tokens, cross_polytope, lsh_forest, quality_divergence, secret_entropy,
                       shard_order, source_schedule, string_kernel, suffix_repeats, token_alignment, toxicity_ordinal,
                       url_templates, whitening)
from murai.llm.scratch import stored
from murai.session import work_dir
from murai.sources.tables import read_table


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_templates.judge_urls(read_table(spark, tables_dir, "pages"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by named kind, all spans, and a digest of the named ones."""
    found = secret_entropy.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    named = F.filter("secrets", lambda s: s["rank"] < len(secret_entropy.KINDS))

    def count(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate([*secret_entropy.KINDS, secret_entropy.ENTROPY])]
    return found.select("doc_id", *counts, F.sha2(secret_entropy.span_list(named), 256).alias("base_sha256"),
                        secret_entropy.span_list(F.col("secrets")).alias("spans"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    return quality_divergence.judge_quality(read_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token counts, and digests of the ids and of the decoded text."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe_stream.encode_texts(read_table(spark, tables_dir, "documents"), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture with 5 : 2 : 1 weights takes of each document."""
    return source_schedule.mix_sources(read_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the token ids of all documents in training order and return the index of the records, read from the shards.

    Ids are little-endian integers of two bytes; the vocabulary's ``<|endoftext|>`` ends a text. Texts are encoded twice, to
    count their tokens and to write them, which takes less than to store the ids in between. An empty table has no records.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = struct.pack("<H", byte_tokens.vocabulary(path).special["<|endoftext|>"])
    folder = work_dir(spark, "shards")
    tokens = byte_tokens.encode_bytes(read_table(spark, tables_dir, "documents"), path)
    shard_order.write_training_order(tokens, folder, end, key=20)
    records = shard_order.read_records(spark, folder, shard_order.SEQUENCE_TOKENS, len(end))
    return records.select("slot", "shard", "offset", (F.octet_length("record") / len(end)).cast("int").alias("n_tokens"),
                          F.crc32("record").alias("checksum"))


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxic severity of every document."""
    return toxicity_ordinal.grade_toxicity(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "labels"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return cross_polytope.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def dedupe_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the one of each that stays."""
    return lsh_forest.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)


def trim_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every string of 100 bytes that occurred before; sizes, and a digest of what is left."""
    left = suffix_repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", lengths.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 white components of every vector, one row for each component.

    Entries are taken in steps of 1/64 and moved to around a million, as whole numbers. Vectors that are null or hold a
    null or an entry that is not finite (or too large for a whole number of 64 bits) are left out.
    """
    def step(entry: Column) -> Column:
        entry = entry.cast("double")
        return F.when(F.abs(entry) < 2.0 ** 56, F.floor(entry * 64) + 1_000_000)

    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.transform("embedding", step).alias("vector"))
    white = whitening.whiten_vectors(vectors)
    return (white.select("*", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                    F.col("explained")[F.col("at")].alias("explained"), "identity_error"))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others, held out, show how good it is.

    A hash of doc_id decides which are held out; a document without an id is not.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents")
    found = string_kernel.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def align_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two tokenizers over every document: sizes, a digest of the groups, and how usual the linked ids are."""
    paths = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), *paths)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.select("*", digest.alias("groups_sha256"), F.monotonically_increasing_id().alias("row")).drop("groups"),
                     "alignment")
    weighed = aligned.drop("links").join(token_alignment.weigh_links(aligned), "row", "left")
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
                          F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
