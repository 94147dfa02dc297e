"""Standing searches over the stored search index: each document is reported once, when a search first finds it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.operators.search import analyze_query
from murai.plans.inputs import table
from murai.plans.load import index_landed
from murai.session import work_dir
from murai.sinks.collection import VERSION, read_versions
from murai.sinks.commits import CommitLog
from murai.sinks.warehouse import append_committed, read_committed
from murai.storage import file_names

#: Name, and the field, query and mode (any or all of its terms) of each standing search.
SEARCHES = {
    "flood": ("text", "banjir flood", "any"),
    "traffic": ("text", "jem KL", "all"),
    "capital": ("user_location", "Kuala Lumpur", "all"),
}


def _wanted(spark: SparkSession, searches: dict[str, tuple[str, str, str]]) -> DataFrame:
    """The terms of every search and how many of them a document needs."""
    rows = []
    for name, (field, query, mode) in searches.items():
        terms = analyze_query(spark, field, query)
        rows += [(name, field, term, len(terms) if mode == "all" else 1) for term in terms]
    return spark.createDataFrame(rows, "search string, field string, term string, needed int")


def report_matches(spark: SparkSession, index: str, alerts: str, searches: dict[str, tuple[str, str, str]] | None = None) -> None:
    """Store an alert for each document that a search finds for the first time in the index's new batches.

    A document's version is current after its own batch, so the first batch that finds it is that of its first matching
    version, and a backlog of batches is searched at once: all from the newest one that was there at the last alert, as
    that may have grown. A run's alerts are committed together with the batch that it reached.
    """
    known = read_committed(spark, alerts) if "_commits" in file_names(spark, alerts) else None
    runs = CommitLog(spark, alerts).current().agg(F.max("key")).first()[0] or 0
    reached = 0 if known is None else known.agg(F.max("reached")).first()[0] or 0
    newest = CommitLog(spark, f"{index}/documents").current().agg(F.max("key")).first()[0] or 0
    terms = read_versions(spark, f"{index}/terms").filter(F.col(VERSION) >= reached)
    wanted = F.broadcast(_wanted(spark, SEARCHES if searches is None else searches))  # a few terms, given as parameters
    found = (terms.join(wanted, ["field", "term"]).groupBy("search", "id", VERSION, "needed")
             .agg(F.countDistinct("term").alias("held")).filter("held >= needed")
             .groupBy("search", "id").agg(F.min(VERSION).cast("int").alias("batch")))
    if known is not None:
        found = found.join(known.select("search", "id"), ["search", "id"], "left_anti")
    append_committed(found.withColumn("reached", F.lit(newest)), alerts, runs + 1)


def watch_searches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Index each day's landed posts and return every alert so far: search, document id and the day it was first found."""
    base = root or work_dir(spark, "alerts")
    index_landed(spark, table(spark, tables_dir, "feed_lines"), f"{base}/index")
    report_matches(spark, f"{base}/index", f"{base}/found")
    return read_committed(spark, f"{base}/found").select("search", "id", "batch")
