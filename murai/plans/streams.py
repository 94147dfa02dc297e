"""Streaming jobs over the topic: reading, landing, publishing and real-time scoring.

The topic table of a folder is read as a file stream (``topic_records``, one
file or a folder of parts); with a broker the same jobs read Kafka through
``murai.streaming.topic.read_kafka_stream``. Each job runs until the backlog
is processed and keeps its progress in a checkpoint, so running it again
resumes without repeating a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.functions.payload import scrub_newlines
from murai.operators.filters import filter_feed
from murai.operators.forest import load_forest
from murai.plans.inputs import lexicon_sets, table
from murai.plans.load import LoadPaths, run_load
from murai.plans.training import trained_model
from murai.schemas import POST_SCHEMA, SENTIMENT_COLUMNS
from murai.session import work_dir
from murai.sinks.collection import read_latest
from murai.sinks.warehouse import append_committed, read_committed, read_fact
from murai.sources.landing import read_landing_files
from murai.streaming import landing as ln
from murai.streaming import topic as tp
from murai.streaming.runner import run_stream
from murai.streaming.scoring import DOCUMENTS, score_batch, scored_table


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's topic records as a stream from the earliest record."""
    # A file source wants a folder or a pattern; this one fits the table whether it is one file or a folder of parts.
    return tp.read_record_stream(spark, f"{tables_dir}/topic_records.parque[t]")


def read_post_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every topic record read through the stream, key dropped, as stored by the micro-batches."""
    base = root or work_dir(spark, "topic-copy")

    def keep(batch: DataFrame, batch_id: int) -> None:
        append_committed(batch, f"{base}/records", batch_id, partition_col="write_id")

    run_stream(topic_stream(spark, tables_dir), keep, f"{base}/checkpoint")
    return read_committed(spark, f"{base}/records", "write_id").select(*tp.RECORD_COLUMNS)


def score_stream(spark: SparkSession, tables_dir: str, root: str | None = None, sender=None,
                 available_now: bool = True, compact_every: int | None = 500):
    """Score the topic in micro-batches and return the sentiment collection (one document per id).

    Documents are sent in requests of 100 by ``sender``, or left as requests in the job's outbox table.
    """
    base = root or work_dir(spark, "scoring")
    forest = load_forest(spark, trained_model(spark, tables_dir).path)
    lexicon = lexicon_sets(spark, tables_dir)
    scored = f"{base}/scored"

    def handle(batch: DataFrame, batch_id: int) -> None:
        score_batch(batch, batch_id, lexicon, forest, scored, sender, compact_every=compact_every)

    query = run_stream(topic_stream(spark, tables_dir), handle, f"{base}/checkpoint", available_now)
    if not available_now:
        return query
    return read_latest(spark, scored_table(scored, DOCUMENTS)).select(*SENTIMENT_COLUMNS)


def land_raw(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the topic's messages as rolled files and read the landed lines back."""
    base = root or work_dir(spark, "landing")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ln.land_batch(batch, batch_id, f"{base}/files")

    run_stream(topic_stream(spark, tables_dir), handle, f"{base}/checkpoint")
    return read_landing_files(spark, f"{base}/files").select("file_name", "line_no", "line")


def publish_posts(spark: SparkSession, tables_dir: str, root: str | None = None, publish_id: int = 1) -> DataFrame:
    """Publish every non-empty landed line, newline escapes scrubbed, and read the topic back."""
    folder = f"{root or work_dir(spark, 'topic')}/records"
    lines = table(spark, tables_dir, "feed_lines").filter(F.col("line") != "")
    scrubbed = lines.select(F.encode(scrub_newlines("line"), "UTF-8").alias("value"))
    tp.write_records(scrubbed, folder, publish_id)
    return tp.read_records(spark, folder).select("value")


def collect_feed(spark: SparkSession, tables_dir: str, root: str | None = None, publish_id: int = 1) -> DataFrame:
    """Keep feed posts on the track terms or in the box, serialize, scrub and publish them."""
    folder = f"{root or work_dir(spark, 'collector')}/records"
    publish_feed(spark, tables_dir, folder, publish_id)
    return tp.read_records(spark, folder).select("id", F.decode("value", "UTF-8").alias("value"))


def publish_feed(spark: SparkSession, tables_dir: str, folder: str, publish_id: int) -> None:
    """Publish the feed's kept posts to a record folder, once per publish id."""
    posts = table(spark, tables_dir, "post_feed").filter(F.col("id").isNotNull())
    kept = filter_feed(posts).select(*[f.name for f in POST_SCHEMA.fields])
    messages = kept.select("id", scrub_newlines(F.to_json(F.struct(*[F.col(f.name) for f in POST_SCHEMA.fields])))
                           .alias("message"))
    tp.write_records(messages.select(F.encode("message", "UTF-8").alias("value"), "id"), folder, publish_id)


def feed_to_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None, publish_id: int = 1) -> DataFrame:
    """From the feed to the fact table: publish the kept posts, land the topic, load the landed files.

    Each step keeps its own progress under ``root``, so running the job again
    after a stop at any point completes it without repeats, and a new
    ``publish_id`` carries later posts through the same steps.
    """
    base = root or work_dir(spark, "feed")
    topic, files = f"{base}/topic", f"{base}/landing/files"
    publish_feed(spark, tables_dir, topic, publish_id)
    land = tp.with_published_records(topic, lambda batch, batch_id: ln.land_batch(batch, batch_id, files))
    run_stream(tp.read_publish_stream(spark, topic), land, f"{base}/landing/checkpoint")
    paths = LoadPaths(base)
    run_load(spark, read_landing_files(spark, files), paths)
    return read_fact(spark, paths.fact)
