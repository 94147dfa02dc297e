"""Real-time sentiment scoring of topic records.

Per record: decode the bytes, cut out the braced JSON, read id, created_at
and text. Records without a value, braces, valid JSON, id or text are
quarantined with a reason. The rest get the 15 features and the forest's
hard vote, become sentiment documents and are upserted by id with the
micro-batch id as version, so a replayed batch replaces itself and a later
batch wins. The documents are also sent as JSON arrays of 100.

One pass over the records and one write yield all three: documents, rejects
and requests are tables of one folder and become visible with one commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murai.functions.payload import decode_payload, extract_json
from murai.operators.documents import document_json, sentiment_documents
from murai.operators.features import extract_features
from murai.operators.forest import Forest, vote
from murai.operators.lexicon_sets import LexiconSets
from murai.schemas import SENTIMENT_COLUMNS, STREAM_POST_SCHEMA
from murai.sources.posts import parse_object
from murai.sinks.collection import BATCH, VERSION, compact
from murai.sinks.commits import CommitLog, attempt_value, new_attempt
from murai.sinks.json_batches import add_requests
from murai.storage import ensure_folder

DOCUMENTS, REJECTS, REQUESTS = "sentiment", "quarantine", "outbox"


def scored_table(root: str, name: str) -> str:
    """The folder of one of the scorer's tables."""
    return f"{root.rstrip('/')}/table={name}"


def parse_records(records: DataFrame) -> DataFrame:
    """Add json, id, created_at, text and a quarantine ``reason`` (NULL when the record is usable)."""
    decoded = records.withColumn("json", extract_json(decode_payload("value")))
    parsed = decoded.withColumn("_p", parse_object("json", STREAM_POST_SCHEMA))
    reason = (F.when(F.col("value").isNull(), F.lit("no value"))
              .when(F.col("json").isNull(), F.lit("no braces"))
              .when(F.col("_p").isNull(), F.lit("corrupt json"))
              .when(F.col("_p.id").isNull(), F.lit("no id"))
              .when(F.col("_p.text").isNull(), F.lit("no text")))
    return parsed.select(*decoded.columns, "_p.id", "_p.created_at", "_p.text", reason.alias("reason"))


def score_posts(posts: DataFrame, lexicon: LexiconSets, forest: Forest, keep: list[str] | None = None) -> DataFrame:
    """Sentiment documents for parsed posts (after the ``keep`` columns): features, hard vote, document fields."""
    voted = vote(extract_features(posts, lexicon), forest).withColumn("sentiment", F.col("prediction"))
    return sentiment_documents(voted, keep=keep)


def score_batch(batch: DataFrame, batch_id: int, lexicon: LexiconSets, forest: Forest, root: str,
                sender: Callable[[str], None] | None = None, batch_size: int = 100,
                compact_every: int | None = None) -> None:
    """Write one micro-batch: upsert documents, quarantine rejects, send requests; now and then compact the documents."""
    spark, attempt = batch.sparkSession, new_attempt()
    usable, record = F.col("reason").isNull(), ["topic_partition", "record_offset", "record_ts", "value"]
    scored = score_posts(parse_records(batch), lexicon, forest, keep=[*record, "reason"])
    rows = scored.select(*[F.when(~usable, F.col(c)).alias(c) for c in record], "reason",
                         *[F.when(usable, F.col(c)).alias(c) for c in SENTIMENT_COLUMNS],
                         F.when(usable, document_json(scored)).alias("doc"))
    table = (F.when(F.col("body").isNotNull(), F.lit(REQUESTS)).when(F.col("reason").isNotNull(), F.lit(REJECTS))
             .otherwise(F.lit(DOCUMENTS)))
    out = add_requests(rows, "doc", batch_size, sender).select(
        "*", F.lit(int(batch_id)).cast("bigint").alias(VERSION), table.alias("table"), attempt_value(batch_id, attempt).alias(BATCH))
    out.write.mode("append").partitionBy("table", BATCH).parquet(root)
    for name in (DOCUMENTS, REJECTS, REQUESTS):
        ensure_folder(spark, scored_table(root, name))
    CommitLog(spark, root).commit([batch_id], attempt, schema=out.drop("table").schema)
    if compact_every and (int(batch_id) + 1) % compact_every == 0:
        compact(spark, scored_table(root, DOCUMENTS))
