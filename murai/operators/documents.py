"""Projections of staged posts into fact rows, search documents and sentiment documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murai.functions.payload import decode_payload, extract_json
from murai.functions.text import default_count, document_key, fold_ascii, join_entities, strip_html
from murai.functions.time import LOCAL_OFFSET_HOURS, local_time, parse_created_at, time_keys
from murai.schemas import (
    FACT_COLUMNS, PLACE_FIELDS, SEARCH_COLUMNS, SENTIMENT_COLUMNS, STREAM_POST_SCHEMA, USER_FIELDS,
)
from murai.sources.posts import parse_object


def with_time_keys(df: DataFrame, created_at: str = "created_at",
                   offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Add created_utc, tweet_timestamp (local wall clock) and the hour, month and date keys."""
    staged = df.withColumn("created_utc", parse_created_at(created_at))
    staged = staged.withColumn("tweet_timestamp", local_time("created_utc", offset_hours))
    return staged.withColumns(time_keys("tweet_timestamp"))


def flatten_posts(posts: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS, keep: list[str] | None = None) -> DataFrame:
    """Staged nested posts to the 31 flat fact columns, partition keys last (then ``keep``)."""
    keyed = with_time_keys(posts, offset_hours=offset_hours)
    cols: list[Column] = [
        F.col("id"), F.col("created_at"), F.col("tweet_timestamp"), F.col("source"), F.col("favorited"),
        F.col("retweet_count"),
        F.col("entities.hashtags").alias("entities_hashtags"),
        F.col("entities.user_mentions").alias("entities_user_mentions"),
        F.col("entities.urls").alias("entities_urls"),
        F.col("text"),
    ]
    cols += [F.col(f"user.{f}").alias(f"user_{f}") for f in USER_FIELDS]
    cols += [F.col(f"place.{f}").alias(f"place_{f}") for f in PLACE_FIELDS]
    cols += [F.col("place.bounding_box.type").alias("place_bounding_box_type"),
             F.col("place.bounding_box.coordinates").alias("place_bounding_box_coordinates"),
             F.col("in_reply_to_screen_name"), F.col("hour_id"), F.col("month_id"), F.col("date_id")]
    out = keyed.select(*cols, *(keep or []))
    assert out.columns[:len(FACT_COLUMNS)] == FACT_COLUMNS
    return out


def search_documents(posts: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS, keep: list[str] | None = None) -> DataFrame:
    """Staged posts to the 15 fields of the search collection, keyed ``<id>-<date_id>`` (then ``keep``)."""
    keyed = with_time_keys(posts, offset_hours=offset_hours)
    return keyed.select(
        document_key("id", "date_id").alias("id"),
        F.col("created_at"),
        strip_html("source").alias("source"),
        F.col("favorited"),
        default_count("retweet_count").alias("retweet_count"),
        join_entities("entities.hashtags", "text").alias("hashtags"),
        join_entities("entities.user_mentions", "screen_name").alias("user_mentions_screen_name"),
        join_entities("entities.user_mentions", "name").alias("user_mentions_name"),
        F.col("text"),
        F.col("user.screen_name").alias("user_screen_name"),
        F.col("user.name").alias("user_name"),
        F.col("user.location").alias("user_location"),
        F.col("month_id").cast("bigint").alias("month_id"),
        F.col("date_id").cast("bigint").alias("date_id"),
        F.col("hour_id").cast("bigint").alias("hour_id"),
        *[F.col(c) for c in (keep or [])],
    ).select(*SEARCH_COLUMNS, *(keep or []))


def split_invalid(df: DataFrame, required: list[str]) -> DataFrame:
    """Add ``valid`` and ``reason`` (the comma-joined NULL required fields, in order)."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (df.withColumn("reason", F.nullif(missing, F.lit("")))
            .withColumn("valid", F.col("reason").isNull())
            .select(*df.columns, "valid", "reason"))


def project_posts(records: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Topic records to (id, created_at, text) of the JSON object inside each value.

    Records whose value has no braces or is not a JSON object give no row.
    """
    keep = keep or []
    extracted = records.select(*keep, extract_json(decode_payload(value)).alias("json"))
    parsed = extracted.select(*keep, parse_object("json", STREAM_POST_SCHEMA).alias("_p"))
    return parsed.filter(F.col("_p").isNotNull()).select(*keep, "_p.id", "_p.created_at", "_p.text")


def sentiment_documents(scored: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS,
                        keep: list[str] | None = None) -> DataFrame:
    """Scored posts to sentiment documents: text id, UTC instant, local keys, ASCII text, class."""
    keep = keep or []
    keyed = with_time_keys(scored, offset_hours=offset_hours)
    return keyed.select(
        *keep,
        F.col("id").cast("string").alias("id"),
        F.col("created_utc").alias("created_at"),
        F.col("date_id").cast("bigint").alias("date_id"),
        F.col("hour_id").cast("bigint").alias("hour_id"),
        fold_ascii("text").alias("text"),
        F.col("sentiment").cast("int").alias("sentiment"),
    )


def document_json(docs: DataFrame, columns: list[str] = SENTIMENT_COLUMNS) -> Column:
    """One escaped JSON object per document with typed values; NULL fields are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"})
