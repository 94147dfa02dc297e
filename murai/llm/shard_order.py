"""Write token sequences in training order.

Tokens are packed into sequences of one length. A keyed Feistel network permutes the sequences' numbers; numbers that
leave the range walk on through the network until they are back in it. So every sequence has its own slot in the
training order, without a sort key or a table of slots. Shards hold runs of successive slots as records of one size:
slot s begins at byte ``(s % shard_records) * stride`` of shard ``s // shard_records``, where a reader can resume.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.llm.flat_text import mix

SEQUENCE_TOKENS = 2048
SHARD_RECORDS = 8192
ROUNDS = 6


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed one-to-one map of 0..total-1 onto itself."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key) * np.uint64(ROUNDS))
    slots = numbers.astype(np.uint64)
    walking = np.ones(len(slots), bool)
    while walking.any():
        left, right = slots[walking] >> shift, slots[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        slots[walking] = left << shift | right
        walking = slots >= total
    return slots.astype(np.int64)


def pack_sequences(batches: Iterator[pa.RecordBatch], size: int, end: bytes) -> Iterator[bytes]:
    """Texts' tokens one after another, ``end`` after each, cut into records of ``size`` bytes; the last is padded."""
    rest = bytearray()
    for batch in batches:
        for tokens in batch.column("tokens"):
            rest += (tokens.as_buffer() or b"") if tokens.is_valid else b""
            rest += end
            whole = len(rest) // size * size
            for at in range(0, whole, size):
                yield bytes(rest[at:at + size])
            del rest[:whole]
    if rest:
        yield bytes(rest) + end * ((size - len(rest)) // len(end))


def write_training_order(docs: DataFrame, folder: str, end: bytes, key: int, tokens: int = SEQUENCE_TOKENS,
                         shard_records: int = SHARD_RECORDS) -> int:
    """Write the tokens of ``docs`` as shards under ``folder``; returns the number of sequences.

    ``docs`` has one binary column ``tokens``: ids of ``len(end)`` bytes each. ``end`` is the id that closes a text and
    pads the last sequence of each input partition. A null counts as an empty text. Each record is followed by one
    newline byte. ``docs`` must come in the same partitions when read again, as tables on disk do; a task that finds
    another number of sequences than were counted stops the job.
    """
    size = tokens * len(end)
    docs = docs.select("tokens")
    length = F.sum(F.coalesce(F.octet_length("tokens"), F.lit(0)) + len(end))
    counts = {r.part: -(-r.bytes // size) for r in docs.withColumn("part", F.spark_partition_id())
              .groupBy("part").agg(length.alias("bytes")).collect()}
    offsets, total = {}, 0
    for part in sorted(counts):
        offsets[part] = total
        total += counts[part]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, held = TaskContext.get().partitionId(), 0, []

        def batch_of(records: list[bytes]) -> pa.RecordBatch:
            slots = permute(np.arange(len(records)) + offsets[part] + done, total, key)
            return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(records, pa.binary())], ["slot", "record"])

        for record in pack_sequences(batches, size, end):
            held.append(record)
            if len(held) == 1024:
                yield batch_of(held)
                done, held = done + len(held), []
        if held:
            yield batch_of(held)
        if done + len(held) != counts.get(part, 0):
            raise RuntimeError("the input's partitions changed between two reads; store it as a table first")

    shards = -(-total // shard_records)
    shuffled = (docs.mapInArrow(placed, "slot long, record binary")
                .withColumn("shard", F.floor(F.col("slot") / shard_records))
                .repartition(max(1, min(shards, 4096)), "shard").sortWithinPartitions("shard", "slot"))
    shuffled.select("shard", F.col("record").cast("string")).write.partitionBy("shard").text(folder)
    return total


def read_records(spark: SparkSession, folder: str, tokens: int, width: int,
                 shard_records: int = SHARD_RECORDS, first: int = 0) -> DataFrame:
    """Records from slot ``first`` on: slot, shard, offset of its first byte, and the record. Earlier shards stay unread."""
    size = tokens * width
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder)
    if "shard" not in files.columns:  # no sequence was written
        return spark.createDataFrame([], "slot long, shard long, offset long, record binary")
    files = files.where(F.col("shard") >= first // shard_records).select(F.col("shard").cast("long"), "content")
    places = files.select("*", F.explode(F.sequence(F.lit(0), F.expr(f"octet_length(content) div {size + 1} - 1").cast("int"))).alias("at"))
    records = places.select((F.col("shard") * shard_records + F.col("at")).alias("slot"), "shard",
                            (F.col("at").cast("long") * (size + 1)).alias("offset"),
                            F.substring("content", F.col("at") * (size + 1) + 1, size).alias("record"))
    return records.where(F.col("slot") >= first)
