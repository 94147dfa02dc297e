"""Further reports over the staged posts, the model's scores and the load's rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murai.operators.documents import flatten_posts
from murai.operators.features import extract_features
from murai.operators.forest import load_forest, vote
from murai.operators import influence
from murai.plans import sql_parts as q
from murai.plans.collections import UPSERT_DOCUMENTS_SQL
from murai.plans.inputs import lexicon_sets, table
from murai.plans.posts import FACT_ROWS_SQL
from murai.plans.training import trained_model
from murai.sources.posts import parse_posts
from murai.sources.landing import FINISHED_FILE
from murai.sinks.collection import VERSION, latest_per_key
from murai.streaming.scoring import parse_records


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting account and local date: posts, retweets received and distinct hashtags used.

    A hot account is split over its dates and summed map-side, and distinct
    tags are de-duplicated per (account, date, tag) before counting.
    """
    fact = flatten_posts(table(spark, tables_dir, "post_feed"))
    rows = fact.filter(F.col("user_screen_name").isNotNull() & F.col("date_id").isNotNull())
    tags = F.filter(F.col("entities_hashtags.text"), lambda t: t.isNotNull())
    per_post = rows.select("user_screen_name", "date_id", "retweet_count", tags.alias("tags"))
    counts = per_post.groupBy("user_screen_name", "date_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.coalesce(F.col("retweet_count"), F.lit(0)).cast("bigint")).alias("retweets"))
    distinct_tags = (per_post.select("user_screen_name", "date_id", F.explode("tags").alias("tag")).distinct()
                     .groupBy("user_screen_name", "date_id").agg(F.count(F.lit(1)).alias("hashtags")))
    out = counts.join(distinct_tags, ["user_screen_name", "date_id"], "left")
    return out.select("user_screen_name", "date_id", "posts", "retweets",
                      F.coalesce(F.col("hashtags"), F.lit(0)).cast("bigint").alias("hashtags"))


ACCOUNT_ACTIVITY_SQL = f"""
WITH f AS (SELECT "user".screen_name AS user_screen_name,
                  CAST(strftime({q.local_time('created_at')}, '%Y%m%d') AS INTEGER) AS date_id,
                  retweet_count, [h.text FOR h IN entities.hashtags IF h.text IS NOT NULL] AS tags
           FROM post_feed),
r AS (SELECT * FROM f WHERE user_screen_name IS NOT NULL AND date_id IS NOT NULL),
t AS (SELECT user_screen_name, date_id, count(DISTINCT tag) AS hashtags
      FROM (SELECT user_screen_name, date_id, unnest(tags) AS tag FROM r) GROUP BY 1, 2)
SELECT r.user_screen_name, r.date_id, count(*) AS posts, CAST(sum(coalesce(retweet_count, 0)) AS BIGINT) AS retweets,
       CAST(coalesce(any_value(t.hashtags), 0) AS BIGINT) AS hashtags
FROM r LEFT JOIN t ON t.user_screen_name = r.user_screen_name AND t.date_id = r.date_id
GROUP BY 1, 2
"""


def hashtag_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date and hashtag: scored posts and the share the forest calls positive."""
    forest = load_forest(spark, trained_model(spark, tables_dir).path)
    lex = lexicon_sets(spark, tables_dir)
    posts = table(spark, tables_dir, "post_feed").filter(F.col("text").isNotNull())
    fact = flatten_posts(posts).filter(F.col("date_id").isNotNull())
    scored = vote(extract_features(fact.select("date_id", "entities_hashtags", "text"), lex), forest)
    tags = F.array_distinct(F.filter(F.col("entities_hashtags.text"), lambda t: t.isNotNull()))
    per_tag = scored.select("date_id", "prediction", F.explode(tags).alias("hashtag"))
    out = per_tag.groupBy("date_id", "hashtag").agg(F.count(F.lit(1)).alias("posts"),
                                                    F.count_if(F.col("prediction") == 1).alias("positive"))
    return out.withColumn("positive_share", F.col("positive") / F.col("posts"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landed lines and topic records are quarantined, per source and reason."""
    lines = table(spark, tables_dir, "feed_lines").filter(F.col("file_name").rlike(FINISHED_FILE))
    _, rejects = parse_posts(lines, keep=["file_name", "line_no"])
    landing = rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit("landing"))
    topic = (parse_records(table(spark, tables_dir, "topic_records")).filter(F.col("reason").isNotNull())
             .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit("topic")))
    return landing.unionByName(topic).select("source", "reason", "rows")


def account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account of the feed with how many accounts mention it and its influence (PageRank) score."""
    posts = table(spark, tables_dir, "post_feed")
    pairs = posts.select(F.col("user.screen_name").alias("author"),
                         F.explode_outer("entities.user_mentions.screen_name").alias("mentioned")).distinct().persist()
    accounts = (pairs.select(F.explode(F.array("author", "mentioned")).alias("screen_name"))
                .filter(F.col("screen_name").isNotNull()).distinct())
    links = pairs.filter(F.col("author") != F.col("mentioned"))
    return influence.account_influence(links, accounts)


def sentiment_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local month and country of the post's place: documents and the share that is positive."""
    log = table(spark, tables_dir, "sentiment_doc_log").select("id", VERSION, "date_id", "sentiment")
    docs = latest_per_key(log).filter(F.col("date_id").isNotNull())
    places = (table(spark, tables_dir, "recent_posts")
              .select(F.col("id").cast("string").alias("id"), F.col("place.country_code").alias("place_country_code"))
              .filter(F.col("place_country_code").isNotNull()).distinct())
    month = F.floor(F.col("date_id") / 100).cast("int").alias("month_id")
    counts = docs.join(places, "id", "left").groupBy(month, "place_country_code").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(F.col("sentiment") == 1).alias("positive"))
    return counts.withColumn("positive_share", F.col("positive") / F.col("docs"))


SENTIMENT_BY_PLACE_SQL = f"""
WITH d AS ({UPSERT_DOCUMENTS_SQL}),
p AS (SELECT CAST(id AS VARCHAR) AS id, any_value(place.country_code) AS place_country_code FROM recent_posts GROUP BY 1)
SELECT CAST(date_id // 100 AS INTEGER) AS month_id, place_country_code, count(*) AS docs,
       count(*) FILTER (WHERE sentiment = 1) AS positive,
       (count(*) FILTER (WHERE sentiment = 1)) / count(*) AS positive_share
FROM d LEFT JOIN p ON p.id = d.id WHERE date_id IS NOT NULL GROUP BY 1, 2
"""


def trending_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per local date, the ``k`` hashtags that rose most above their daily average of the seven days before.

    A post counts once per date and tag, however often it was delivered. Only daily totals are sorted, and each task passes
    on no more than ``k`` of them per date. The first seven dates have no full week before them and give no rows.
    """
    fact = flatten_posts(table(spark, tables_dir, "post_feed")).filter(F.col("id").isNotNull() & F.col("date_id").isNotNull())
    dated = fact.select("id", "date_id", F.unix_date(F.to_date("tweet_timestamp")).alias("day"), "entities_hashtags.text")
    start = dated.agg(F.min("day")).first()[0]
    tagged = dated.select("id", "date_id", "day", F.explode("text").alias("hashtag")).filter("hashtag IS NOT NULL").distinct()
    daily = tagged.groupBy("date_id", "day", "hashtag").agg(F.count("*").alias("posts"))
    week = Window.partitionBy("hashtag").orderBy("day").rangeBetween(-7, -1)
    risen = (daily.withColumn("week_before", F.coalesce(F.sum("posts").over(week), F.lit(0)))
             .withColumn("rise", 7 * F.col("posts") - F.col("week_before"))
             .filter((F.col("rise") > 0) & (F.col("day") >= (start or 0) + 7)))
    rank = F.row_number().over(Window.partitionBy("date_id").orderBy(F.desc("rise"), "hashtag"))
    return risen.withColumn("rank", rank).filter(F.col("rank") <= k).select("date_id", "rank", "hashtag", "posts", "week_before")


TRENDING_HASHTAGS_SQL = f"""
WITH f AS (SELECT id, date_id, CAST(tweet_timestamp AS DATE) AS day, [h.text FOR h IN entities_hashtags] AS tags
           FROM ({FACT_ROWS_SQL}) WHERE id IS NOT NULL AND date_id IS NOT NULL),
d AS (SELECT date_id, day, hashtag, count(DISTINCT id) AS posts
      FROM (SELECT id, date_id, day, unnest(tags) AS hashtag FROM f) WHERE hashtag IS NOT NULL GROUP BY ALL),
w AS (SELECT a.date_id, a.day, a.hashtag, a.posts, CAST(coalesce(sum(b.posts), 0) AS BIGINT) AS week_before
      FROM d a LEFT JOIN d b ON b.hashtag = a.hashtag AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL)
SELECT date_id, CAST(row_number() OVER (PARTITION BY date_id ORDER BY 7 * posts - week_before DESC, hashtag) AS INTEGER) AS rank,
       hashtag, posts, week_before
FROM w WHERE 7 * posts > week_before AND day >= (SELECT min(day) FROM f) + 7 QUALIFY rank <= 10
"""
