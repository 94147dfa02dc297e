"""Column jobs over staged posts, and the fact-table reports built on flattened posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murai.functions import text as tx
from murai.functions.time import iso_utc as iso_expr
from murai.functions.time import local_time as local_expr
from murai.functions.time import parse_created_at as parse_expr
from murai.functions.time import time_keys
from murai.operators import documents as docs
from murai.operators.filters import filter_feed as filter_feed_op
from murai.plans import sql_parts as q
from murai.plans.inputs import table
from murai.schemas import SEARCH_REQUIRED


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "post_feed")


def parse_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's creation text and its UTC instant."""
    return _posts(spark, tables_dir).select("id", "created_at", parse_expr("created_at").alias("created_utc"))


PARSE_CREATED_AT_SQL = (f"SELECT id, created_at, ({q.created_utc('created_at')}) AT TIME ZONE 'UTC' AS created_utc "
                        "FROM post_feed")


def local_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local (UTC+8) wall-clock time and hour, month and date keys of each post."""
    local = _posts(spark, tables_dir).select("id", local_expr(parse_expr("created_at")).alias("tweet_timestamp"))
    return local.select("id", "tweet_timestamp", *[c.alias(n) for n, c in time_keys("tweet_timestamp").items()])


_KEYS_SQL = """CAST(hour(local_ts) AS INTEGER) AS hour_id, CAST(strftime(local_ts, '%Y%m') AS INTEGER) AS month_id,
       CAST(strftime(local_ts, '%Y%m%d') AS INTEGER) AS date_id"""

LOCAL_TIME_KEYS_SQL = f"""
SELECT id, local_ts AS tweet_timestamp, {_KEYS_SQL}
FROM (SELECT id, {q.local_time('created_at')} AS local_ts FROM post_feed)
"""


def iso_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's creation instant as UTC text with six fraction digits and a Z."""
    return _posts(spark, tables_dir).select("id", iso_expr(parse_expr("created_at")).alias("created_iso"))


ISO_UTC_SQL = f"""
SELECT id, strftime(({q.created_utc('created_at')}) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS created_iso
FROM post_feed
"""


def strip_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client name of each post's source link, tags removed."""
    return _posts(spark, tables_dir).select("id", tx.strip_html("source").alias("source_name"))


STRIP_HTML_SQL = "SELECT id, regexp_replace(source, '</?[^>]*>', '', 'g') AS source_name FROM post_feed"


def default_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's retweet count, zero when missing."""
    return _posts(spark, tables_dir).select("id", tx.default_count("retweet_count").alias("retweet_count"))


DEFAULT_COUNT_SQL = "SELECT id, CAST(coalesce(retweet_count, 0) AS BIGINT) AS retweet_count FROM post_feed"


def join_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags, mention handles and mention names of each post as comma-joined text."""
    return _posts(spark, tables_dir).select(
        "id",
        tx.join_entities("entities.hashtags", "text").alias("hashtags"),
        tx.join_entities("entities.user_mentions", "screen_name").alias("mention_screen_names"),
        tx.join_entities("entities.user_mentions", "name").alias("mention_names"))


def _sql_join(arr: str, field: str) -> str:
    return f"coalesce(array_to_string([x.{field} FOR x IN {arr} IF x.{field} IS NOT NULL], ','), '')"


JOIN_ENTITIES_SQL = f"""
SELECT id, {_sql_join('entities.hashtags', 'text')} AS hashtags,
       {_sql_join('entities.user_mentions', 'screen_name')} AS mention_screen_names,
       {_sql_join('entities.user_mentions', 'name')} AS mention_names
FROM post_feed
"""


def document_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's local date and its search key ``<id>-<date_id>``."""
    keyed = docs.with_time_keys(_posts(spark, tables_dir))
    return keyed.select("id", "date_id", tx.document_key("id", "date_id").alias("doc_key"))


DOCUMENT_KEY_SQL = f"""
SELECT id, date_id, CAST(id AS VARCHAR) || '-' || CAST(date_id AS VARCHAR) AS doc_key
FROM (SELECT id, CAST(strftime({q.local_time('created_at')}, '%Y%m%d') AS INTEGER) AS date_id FROM post_feed)
"""


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged post as the 31 flat fact columns."""
    return docs.flatten_posts(_posts(spark, tables_dir))


_USER = ["screen_name", "name", "description", "friends_count", "followers_count", "statuses_count",
         "verified", "utc_offset", "time_zone", "location"]
_PLACE = ["full_name", "name", "country", "country_code", "place_type"]

FACT_ROWS_SQL = f"""
SELECT id, created_at, local_ts AS tweet_timestamp, source, favorited, retweet_count,
       entities.hashtags AS entities_hashtags, entities.user_mentions AS entities_user_mentions,
       entities.urls AS entities_urls, text,
       {', '.join(f'"user".{f} AS user_{f}' for f in _USER)},
       {', '.join(f'place.{f} AS place_{f}' for f in _PLACE)},
       place.bounding_box.type AS place_bounding_box_type,
       place.bounding_box.coordinates AS place_bounding_box_coordinates,
       in_reply_to_screen_name, {_KEYS_SQL}
FROM (SELECT *, {q.local_time('created_at')} AS local_ts FROM post_feed)
"""

FLATTEN_POSTS_SQL = FACT_ROWS_SQL


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged post as the 15 fields of the search collection."""
    return docs.search_documents(_posts(spark, tables_dir))


SEARCH_DOCUMENTS_SQL = f"""
SELECT CAST(id AS VARCHAR) || '-' || CAST(date_id AS VARCHAR) AS id, created_at,
       regexp_replace(source, '</?[^>]*>', '', 'g') AS source, favorited,
       CAST(coalesce(retweet_count, 0) AS BIGINT) AS retweet_count,
       {_sql_join('entities.hashtags', 'text')} AS hashtags,
       {_sql_join('entities.user_mentions', 'screen_name')} AS user_mentions_screen_name,
       {_sql_join('entities.user_mentions', 'name')} AS user_mentions_name,
       text, "user".screen_name AS user_screen_name, "user".name AS user_name, "user".location AS user_location,
       CAST(month_id AS BIGINT) AS month_id, CAST(date_id AS BIGINT) AS date_id, CAST(hour_id AS BIGINT) AS hour_id
FROM (SELECT *, {_KEYS_SQL} FROM (SELECT *, {q.local_time('created_at')} AS local_ts FROM post_feed))
"""


def split_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents with a validity flag and the names of missing required fields."""
    return docs.split_invalid(docs.search_documents(_posts(spark, tables_dir)), SEARCH_REQUIRED)


_REASON = " || ".join(f"CASE WHEN {c} IS NULL THEN ',{c}' ELSE '' END" for c in SEARCH_REQUIRED)

SPLIT_INVALID_SQL = f"""
WITH d AS ({SEARCH_DOCUMENTS_SQL}), r AS (SELECT *, {_REASON} AS missing FROM d)
SELECT {', '.join(docs.SEARCH_COLUMNS)}, missing = '' AS valid,
       CASE WHEN missing = '' THEN NULL ELSE substr(missing, 2) END AS reason
FROM r
"""


def filter_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with a track term or a place in the location box, with both flags."""
    return filter_feed_op(_posts(spark, tables_dir)).select("id", "term", "box")


def daily_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date and hashtag, the fact rows carrying it (case kept).

    Tags are de-duplicated inside each row and counted by a partial
    aggregation, so a hot tag is summed map-side before its one shuffle row.
    """
    fact = docs.flatten_posts(_posts(spark, tables_dir)).filter(F.col("date_id").isNotNull())
    tags = F.array_distinct(F.filter(F.col("entities_hashtags.text"), lambda t: t.isNotNull()))
    return (fact.select("date_id", F.explode(tags).alias("hashtag"))
            .groupBy("date_id", "hashtag").agg(F.count(F.lit(1)).alias("posts")))


DAILY_HASHTAG_COUNTS_SQL = f"""
WITH f AS ({FACT_ROWS_SQL}),
t AS (SELECT date_id, unnest(list_distinct([h.text FOR h IN entities_hashtags])) AS hashtag
      FROM f WHERE date_id IS NOT NULL)
SELECT date_id, hashtag, count(*) AS posts FROM t WHERE hashtag IS NOT NULL GROUP BY 1, 2
"""


def top_mentioned_accounts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned handles, ranked by mentions, then handle."""
    fact = docs.flatten_posts(_posts(spark, tables_dir))
    counts = (fact.select(F.explode("entities_user_mentions.screen_name").alias("screen_name"))
              .filter(F.col("screen_name").isNotNull())
              .groupBy("screen_name").agg(F.count(F.lit(1)).alias("mentions")))
    top = counts.orderBy(F.desc("mentions"), F.asc("screen_name")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mentions"), F.asc("screen_name"))))
    return ranked.select(F.col("rank").cast("int"), "screen_name", "mentions")


TOP_MENTIONED_ACCOUNTS_SQL = f"""
WITH f AS ({FACT_ROWS_SQL}),
m AS (SELECT unnest([u.screen_name FOR u IN entities_user_mentions]) AS screen_name FROM f),
c AS (SELECT screen_name, count(*) AS mentions FROM m WHERE screen_name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, screen_name) AS INTEGER) AS rank, screen_name, mentions
FROM c ORDER BY mentions DESC, screen_name LIMIT 20
"""


def posts_by_place_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local month and place country code: fact rows and distinct posting accounts."""
    fact = docs.flatten_posts(_posts(spark, tables_dir)).filter(F.col("month_id").isNotNull())
    return (fact.groupBy("month_id", "place_country_code")
            .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("user_screen_name").alias("accounts")))


POSTS_BY_PLACE_COUNTRY_SQL = f"""
WITH f AS ({FACT_ROWS_SQL})
SELECT month_id, place_country_code, count(*) AS posts, count(DISTINCT user_screen_name) AS accounts
FROM f WHERE month_id IS NOT NULL GROUP BY 1, 2
"""


FILTER_FEED_SQL = """
WITH p AS (
  SELECT id, text,
         flatten(CAST(try_cast(place.bounding_box.coordinates AS JSON) AS DOUBLE[][][])) AS pts
  FROM post_feed),
f AS (
  SELECT id,
         list_has_any(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]+'), ['malaysia', 'msia']) AS term,
         CASE WHEN len(pts) > 0 THEN
           list_min([x[1] FOR x IN pts]) <= 104.53 AND list_max([x[1] FOR x IN pts]) >= 99.64
           AND list_min([x[2] FOR x IN pts]) <= 6.72 AND list_max([x[2] FOR x IN pts]) >= 1.27 END AS box
  FROM p)
SELECT id, term, box FROM f WHERE coalesce(term, false) OR coalesce(box, false)
"""
