"""Keyed document collections kept as appended versions.

A write appends its documents under a fresh attempt of its batch with a
version number, then commits the attempt; a reader keeps, per key, the
document with the highest version among committed attempts. A replayed
batch commits a new attempt, so it adds nothing, and resolving the latest
version is a partial aggregation that a hot key cannot overload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.sinks.commits import CommitLog, attempt_value, new_attempt

VERSION = "_version_"
BATCH = "write_id"


def latest_per_key(df: DataFrame, key: str = "id", version: str = VERSION,
                   prefer: list[Column] | None = None) -> DataFrame:
    """One row per key: the one with the highest version, whole.

    Ties on the version are broken by ``prefer`` and then by a hash of the
    row, so the survivor does not depend on partitioning.
    """
    cols = [c for c in df.columns]
    rest = [c for c in cols if c != key]
    order = F.struct(F.col(version).alias("v"), *[p.alias(f"p{i}") for i, p in enumerate(prefer or [])],
                     F.xxhash64(*cols).alias("h"))
    best = df.groupBy(key).agg(F.max_by(F.struct(*rest), order).alias("_doc"))
    return best.select(key, *[F.col(f"_doc.{c}").alias(c) for c in rest]).select(*cols)


def append_versions(docs: DataFrame, path: str, batch_id, version: Column | None = None,
                    keys: list[int] | None = None) -> str:
    """Append a batch of documents and commit it; writing the same batch again replaces it.

    ``batch_id`` is a number or a column (several batches written together,
    listed in ``keys``); the version defaults to the batch id.
    """
    b = (batch_id if isinstance(batch_id, Column) else F.lit(int(batch_id))).cast("bigint")
    v = version if version is not None else b
    attempt = new_attempt()
    out = docs.withColumn(VERSION, v).withColumn(BATCH, attempt_value(b, attempt))
    out.write.mode("append").partitionBy(BATCH).parquet(path)
    committed = keys if keys is not None else ([] if isinstance(batch_id, Column) else [int(batch_id)])
    CommitLog(docs.sparkSession, path).commit(committed, attempt, schema=out.schema)
    return attempt


def _snapshot_log(spark: SparkSession, path: str) -> CommitLog:
    return CommitLog(spark, f"{path.rstrip('/')}/_snapshots")


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every committed version not yet folded into a snapshot, plus the latest snapshot."""
    log = CommitLog(spark, path)
    snap = _snapshot_log(spark, path).current().orderBy(F.desc("key")).limit(1).collect()
    stored = log.stored()
    if not snap:
        return log.visible(stored, BATCH).drop(BATCH)
    through, attempt = int(snap[0]["key"]), snap[0]["attempt"]
    newer = log.current().filter(F.col("key") > through).select(F.col("attempt").alias(BATCH))
    recent = stored.join(F.broadcast(newer), BATCH, "left_semi").drop(BATCH)
    folded = spark.read.parquet(f"{path.rstrip('/')}/_snapshots/{attempt}")
    return folded.unionByName(recent)


def read_latest(spark: SparkSession, path: str, key: str = "id", prefer: list[Column] | None = None) -> DataFrame:
    """The collection as readers see it: the latest version of each document."""
    return latest_per_key(read_versions(spark, path), key, VERSION, prefer)


def compact(spark: SparkSession, path: str, key: str = "id", prefer: list[Column] | None = None) -> int | None:
    """Fold every committed batch into one resolved snapshot; returns the last batch it covers.

    The snapshot holds the latest version of each key and is committed with
    the highest batch it includes, so readers then resolve only the snapshot
    and newer batches. Older batch files stay where they are, unread.
    """
    through = CommitLog(spark, path).current().agg(F.max("key")).first()[0]
    if through is None:
        return None
    attempt = new_attempt()
    latest = latest_per_key(read_versions(spark, path), key, VERSION, prefer)
    latest.write.parquet(f"{path.rstrip('/')}/_snapshots/{int(through):012d}.{attempt}")
    _snapshot_log(spark, path).commit([int(through)], attempt)
    return int(through)
