"""The sentiment collection: upserted documents and the reports read from it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.operators.documents import document_json
from murai.operators.search import search_fields
from murai.plans.inputs import table
from murai.schemas import SENTIMENT_COLUMNS
from murai.session import work_dir
from murai.sinks.collection import VERSION, append_versions, latest_per_key, read_latest
from murai.sinks.json_batches import send_documents
from murai.sinks.warehouse import read_committed


def _doc_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "sentiment_doc_log")


def upsert_documents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the written versions in a collection and read back the latest per id.

    Each write of the history keeps its own version number, so storing it
    again as the same batch leaves the collection unchanged.
    """
    target = path or work_dir(spark, "sentiment-collection")
    log = _doc_log(spark, tables_dir)
    append_versions(log, target, batch_id=0, version=F.col(VERSION))
    return read_latest(spark, target).select(*SENTIMENT_COLUMNS, VERSION)


def latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents readers of the collection see: the latest version of each id."""
    return latest_per_key(_doc_log(spark, tables_dir))


UPSERT_DOCUMENTS_SQL = """
SELECT id, created_at AT TIME ZONE 'UTC' AS created_at, date_id, hour_id, text, sentiment, _version_
FROM sentiment_doc_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY _version_ DESC) = 1
"""


def hourly_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date and hour: documents, positives, negatives and the positive share."""
    docs = latest_documents(spark, tables_dir).filter(F.col("date_id").isNotNull() & F.col("hour_id").isNotNull())
    counts = docs.groupBy("date_id", "hour_id").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.col("sentiment") == 1).alias("positive"),
        F.count_if(F.col("sentiment") == 0).alias("negative"))
    return counts.withColumn("positive_share", F.col("positive") / F.col("docs"))


HOURLY_SENTIMENT_COUNTS_SQL = f"""
WITH d AS ({UPSERT_DOCUMENTS_SQL})
SELECT date_id, hour_id, count(*) AS docs, count(*) FILTER (WHERE sentiment = 1) AS positive,
       count(*) FILTER (WHERE sentiment = 0) AS negative,
       (count(*) FILTER (WHERE sentiment = 1)) / count(*) AS positive_share
FROM d WHERE date_id IS NOT NULL AND hour_id IS NOT NULL GROUP BY 1, 2
"""


def search_sentiment_docs(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """The newest positive evening documents (local hours 18 to 23)."""
    docs = latest_documents(spark, tables_dir)
    cond = (F.col("sentiment") == 1) & F.col("hour_id").between(18, 23)
    order = [F.desc_nulls_last("created_at"), F.asc("id")]
    return search_fields(docs, cond, order, limit).select("rank", "id", "created_at", "date_id", "hour_id")


SEARCH_SENTIMENT_DOCS_SQL = f"""
WITH d AS ({UPSERT_DOCUMENTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, created_at, date_id, hour_id
FROM d WHERE sentiment = 1 AND hour_id BETWEEN 18 AND 23
ORDER BY created_at DESC NULLS LAST, id LIMIT 50
"""


def write_json_batches(spark: SparkSession, tables_dir: str, batch_size: int = 100,
                       sender: Callable[[str], None] | None = None) -> DataFrame:
    """Send the collection in requests of ``batch_size`` documents and return the requests that were sent."""
    docs = latest_documents(spark, tables_dir).select(*SENTIMENT_COLUMNS)
    outbox = f"{work_dir(spark, 'requests')}/outbox"
    send_documents(docs, document_json(docs), outbox, 1, batch_size, sender)
    return read_committed(spark, outbox, "write_id").select("request_no", "docs", "body")
