"""Declared schemas of posts, fact rows, documents and features."""

from __future__ import annotations

from pyspark.sql import types as T

ENTITIES_TYPE = T.StructType([
    T.StructField("urls", T.ArrayType(T.StructType([T.StructField("expanded_url", T.StringType())]))),
    T.StructField("user_mentions", T.ArrayType(T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
    ]))),
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
])

USER_TYPE = T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("friends_count", T.IntegerType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("statuses_count", T.IntegerType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("utc_offset", T.IntegerType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("location", T.StringType()),
])

PLACE_TYPE = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("bounding_box", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])

# The ten top-level fields a staged post declares; other keys are ignored.
POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("favorited", T.BooleanType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("entities", ENTITIES_TYPE),
    T.StructField("text", T.StringType()),
    T.StructField("user", USER_TYPE),
    T.StructField("place", PLACE_TYPE),
    T.StructField("in_reply_to_screen_name", T.StringType()),
])

# The three fields the real-time scorer reads from a topic message.
STREAM_POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
])

USER_FIELDS = ["screen_name", "name", "description", "friends_count", "followers_count",
               "statuses_count", "verified", "utc_offset", "time_zone", "location"]
PLACE_FIELDS = ["full_name", "name", "country", "country_code", "place_type"]

FACT_COLUMNS = (
    ["id", "created_at", "tweet_timestamp", "source", "favorited", "retweet_count",
     "entities_hashtags", "entities_user_mentions", "entities_urls", "text"]
    + [f"user_{f}" for f in USER_FIELDS]
    + [f"place_{f}" for f in PLACE_FIELDS]
    + ["place_bounding_box_type", "place_bounding_box_coordinates", "in_reply_to_screen_name",
       "hour_id", "month_id", "date_id"]
)

FACT_PARTITIONS = ["month_id", "date_id"]

SEARCH_COLUMNS = ["id", "created_at", "source", "favorited", "retweet_count", "hashtags",
                  "user_mentions_screen_name", "user_mentions_name", "text", "user_screen_name",
                  "user_name", "user_location", "month_id", "date_id", "hour_id"]

# Fields a search document must carry (an empty string counts as present).
SEARCH_REQUIRED = ["id", "user_mentions_name", "text", "user_screen_name", "user_name"]

SENTIMENT_COLUMNS = ["id", "created_at", "date_id", "hour_id", "text", "sentiment"]
SENTIMENT_REQUIRED = ["id", "text", "sentiment"]

# The model's 15 inputs, in the fixed order the forest is trained and scored with.
FEATURE_NAMES = ["char_length", "letters", "numbers", "spaces", "questions", "exclamations", "others",
                 "number_of_words", "positive_score", "negative_score", "hashtags", "name_mentions",
                 "urls", "emoji_positive", "emoji_negative"]

LABEL = "sentiment"

LABELED_CORPUS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

FEATURE_TABLE_SCHEMA = T.StructType([T.StructField(n, T.DoubleType()) for n in [LABEL] + FEATURE_NAMES])
