"""The message topic as a stream source and sink.

In production the topic is a Kafka topic read from the earliest offsets. A
folder of Parquet record files with the same columns serves as the topic
where no broker is reachable; both give
``(topic_partition, record_offset, record_ts, value)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murai.sinks.commits import COMMIT_SCHEMA, CommitLog, attempt_value, new_attempt

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
RECORD_COLUMNS = ["topic_partition", "record_offset", "record_ts", "value"]
ROW_BITS = 33


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The topic from its earliest offsets, keeping each record's value and dropping the key."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("record_offset"),
                      F.col("timestamp").alias("record_ts"), "value")


def read_record_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records stored as Parquet files in ``folder``, read as a stream, key dropped."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*RECORD_COLUMNS)


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish ``value`` (and a NULL key) to a Kafka topic."""
    (df.select(F.lit(None).cast("binary").alias("key"), "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def write_records(df: DataFrame, folder: str, publish_id: int) -> None:
    """Publish ``value`` rows to a record folder; an id that is already published is left as it is.

    Each writing task is a topic partition, and the offsets go on from one
    publish id to the next.
    """
    log = CommitLog(df.sparkSession, folder, folds=False)  # read_publish_stream follows its files
    if log.has(publish_id):
        return
    extra = [c for c in df.columns if c != "value"]
    attempt = new_attempt()
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    out = df.select(F.spark_partition_id().alias("topic_partition"),
                    (F.lit(int(publish_id) << ROW_BITS) + row_in_task).alias("record_offset"),
                    F.current_timestamp().alias("record_ts"), F.lit(None).cast("binary").alias("key"), "value", *extra,
                    attempt_value(publish_id, attempt).alias("write_id"))
    out.write.mode("append").partitionBy("write_id").parquet(folder)
    log.commit([publish_id], attempt, schema=out.schema)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The committed records of a record folder."""
    log = CommitLog(spark, folder)
    return log.visible(log.stored(), "write_id")


def read_publish_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The publishes of a record folder as a stream of commits, for ``with_published_records``."""
    return spark.readStream.schema(COMMIT_SCHEMA).parquet(f"{folder.rstrip('/')}/_commits")


def with_published_records(folder: str, handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A micro-batch function that gives ``handle`` the records of the publishes committed since the last batch.

    Records of a publish that failed half-way are never read.
    """
    def run(commits: DataFrame, batch_id: int) -> None:
        folders = [f"{folder.rstrip('/')}/write_id={r['attempt']}" for r in commits.select("attempt").collect()]
        if folders:
            handle(commits.sparkSession.read.schema(TOPIC_SCHEMA).parquet(*folders).select(*RECORD_COLUMNS), batch_id)

    return run
