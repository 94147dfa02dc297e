"""Per-post text features and the hourly sentiment report built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.functions.text import clean_text as clean_expr
from murai.functions.text import fold_ascii as fold_expr
from murai.operators import features as feat
from murai.operators.documents import with_time_keys
from murai.plans import sql_parts as q
from murai.plans.inputs import lexicon_sets, lexicon_table, table
from murai.schemas import FEATURE_NAMES


def _texts(spark: SparkSession, tables_dir: str, name: str = "post_feed") -> DataFrame:
    return table(spark, tables_dir, name).filter(F.col("text").isNotNull())


def hourly_sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date and hour: posts, and sums of distinct-word counts and lexicon totals.

    Features are column expressions over the scan and the hourly totals are a
    partial (map-side) aggregation, so the only shuffle carries one small row
    per hour and task, however hot an account or an hour is.
    """
    lex = lexicon_sets(spark, tables_dir)
    posts = table(spark, tables_dir, "post_feed").filter(F.col("text").isNotNull()).select("created_at", "text")
    keyed = with_time_keys(posts).filter(F.col("date_id").isNotNull()).select("date_id", "hour_id", "text")
    scored = feat.language_features(keyed, lex)
    return (scored.groupBy("date_id", "hour_id")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.sum("number_of_words").alias("words"),
                 F.sum("positive_score").alias("positive"),
                 F.sum("negative_score").alias("negative")))


_POST_WORDS = f"""
posts AS (
  SELECT row_number() OVER () AS rid, id, created_at, {q.tokens('text')} AS toks
  FROM post_feed WHERE text IS NOT NULL),
post_words AS (SELECT rid, id, created_at, toks, list_distinct(toks) AS words FROM posts),
word_scores AS (
  SELECT w.rid,
         sum(CASE WHEN l.score > 0 THEN l.score ELSE 0 END) AS pos,
         sum(CASE WHEN l.score < 0 THEN l.score ELSE 0 END) AS neg
  FROM (SELECT rid, unnest(words) AS w FROM post_words) w JOIN lexicon l ON l.word = w.w
  GROUP BY w.rid),
language AS (
  SELECT p.rid, p.id, p.created_at, CAST(len(p.words) AS DOUBLE) AS number_of_words,
         CAST(coalesce(s.pos, 0) AS DOUBLE) AS positive_score,
         CAST(coalesce(s.neg, 0) AS DOUBLE) AS negative_score
  FROM post_words p LEFT JOIN word_scores s ON s.rid = p.rid)
"""

HOURLY_SENTIMENT_TOTALS_SQL = f"""
WITH {q.LEXICON_CTE}, {_POST_WORDS},
keyed AS (SELECT *, {q.local_time('created_at')} AS local_ts FROM language)
SELECT CAST(strftime(local_ts, '%Y%m%d') AS INTEGER) AS date_id, CAST(hour(local_ts) AS INTEGER) AS hour_id,
       count(*) AS posts, sum(number_of_words) AS words, sum(positive_score) AS positive,
       sum(negative_score) AS negative
FROM keyed WHERE local_ts IS NOT NULL
GROUP BY 1, 2
"""


def language_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned words of each post and their English plus Malay lexicon totals."""
    lex = lexicon_sets(spark, tables_dir)
    posts = _texts(spark, tables_dir).select("id", "text")
    return feat.language_features(posts, lex).select("id", "number_of_words", "positive_score", "negative_score")


LANGUAGE_FEATURES_SQL = f"""
WITH {q.LEXICON_CTE}, {_POST_WORDS}
SELECT id, number_of_words, positive_score, negative_score FROM language
"""


def char_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and six exclusive character classes of each post's ASCII text."""
    posts = _texts(spark, tables_dir).select("id", "text")
    return feat.char_counts(posts).drop("text")


def _char_sql(e: str) -> str:
    return (f"{q.strip_class(e, '[^A-Za-z]')} AS letters, {q.strip_class(e, '[^0-9]')} AS numbers, "
            f"{q.strip_class(e, '[^ \\t\\n\\r\\x0B\\f]')} AS spaces, {q.strip_class(e, '[^?]')} AS questions, "
            f"{q.strip_class(e, '[^!]')} AS exclamations")


CHAR_COUNTS_SQL = f"""
WITH f AS (SELECT id, {q.fold('text')} AS t FROM post_feed WHERE text IS NOT NULL),
c AS (SELECT id, CAST(length(t) AS DOUBLE) AS char_length, {_char_sql('t')} FROM f)
SELECT id, char_length, letters, numbers, spaces, questions, exclamations,
       char_length - letters - numbers - spaces - questions - exclamations AS others
FROM c
"""


def social_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags, mentions and plain-http links in each post."""
    posts = _texts(spark, tables_dir).select("id", "text")
    return feat.social_counts(posts).drop("text")


def _social_sql(e: str) -> str:
    return (f"{q.count_matches(e, '#[A-Za-z0-9_]+')} AS hashtags, "
            f"{q.count_matches(e, '@[A-Za-z0-9_]+')} AS name_mentions, "
            f"{q.count_matches(e, 'http://[A-Za-z0-9_]+')} AS urls")


SOCIAL_COUNTS_SQL = f"""
SELECT id, {_social_sql(q.fold('text'))} FROM post_feed WHERE text IS NOT NULL
"""


def emoticon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Happy and unhappy ASCII emoticons in each post."""
    posts = _texts(spark, tables_dir).select("id", "text")
    return feat.emoticon_counts(posts).drop("text")


def _emoticon_sql(e: str) -> str:
    def c(p: str) -> str:
        return q.count_matches(e, p.replace("'", "''"))
    neg = " + ".join(c(p) for p in (feat.SAD, feat.ANGRY, feat.HORROR, feat.EMBARRASSED))
    return f"{c(feat.HAPPY)} AS emoji_positive, {neg} AS emoji_negative"


EMOTICON_COUNTS_SQL = f"""
SELECT id, {_emoticon_sql(q.fold('text'))} FROM post_feed WHERE text IS NOT NULL
"""


def extract_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 model features, in fixed order, of every labeled text."""
    lex = lexicon_sets(spark, tables_dir)
    corpus = _texts(spark, tables_dir, "labeled_corpus").select("id", "text")
    return feat.extract_features(corpus, lex).select("id", *FEATURE_NAMES)


EXTRACT_FEATURES_SQL = f"""
WITH {q.LEXICON_CTE},
posts AS (
  SELECT row_number() OVER () AS rid, id, {q.fold('text')} AS t, list_distinct({q.tokens('text')}) AS words
  FROM labeled_corpus WHERE text IS NOT NULL),
word_scores AS (
  SELECT w.rid,
         sum(CASE WHEN l.score > 0 THEN l.score ELSE 0 END) AS pos,
         sum(CASE WHEN l.score < 0 THEN l.score ELSE 0 END) AS neg
  FROM (SELECT rid, unnest(words) AS w FROM posts) w JOIN lexicon l ON l.word = w.w
  GROUP BY w.rid),
c AS (
  SELECT p.rid, p.id, CAST(length(p.t) AS DOUBLE) AS char_length, {_char_sql('p.t')},
         CAST(len(p.words) AS DOUBLE) AS number_of_words,
         CAST(coalesce(s.pos, 0) AS DOUBLE) AS positive_score, CAST(coalesce(s.neg, 0) AS DOUBLE) AS negative_score,
         {_social_sql('p.t')}, {_emoticon_sql('p.t')}
  FROM posts p LEFT JOIN word_scores s ON s.rid = p.rid)
SELECT id, char_length, letters, numbers, spaces, questions, exclamations,
       char_length - letters - numbers - spaces - questions - exclamations AS others,
       number_of_words, positive_score, negative_score, hashtags, name_mentions, urls,
       emoji_positive, emoji_negative
FROM c
"""


def fold_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's text with every non-ASCII character deleted."""
    return table(spark, tables_dir, "post_feed").select("id", fold_expr("text").alias("folded"))


FOLD_ASCII_SQL = f"SELECT id, {q.fold('text')} AS folded FROM post_feed"


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's ASCII text after the seven cleaning rewrites, case kept."""
    posts = _texts(spark, tables_dir).select("id", "text")
    return posts.select("id", clean_expr(fold_expr("text")).alias("cleaned"))


CLEAN_TEXT_SQL = f"SELECT id, {q.clean(q.fold('text'))} AS cleaned FROM post_feed WHERE text IS NOT NULL"


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post, each distinct cleaned lower-case word and how often it occurs."""
    posts = _texts(spark, tables_dir).select("id", "text")
    return feat.ngram_counts(posts, 1)


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post, each distinct pair of adjacent words and how often it occurs."""
    posts = _texts(spark, tables_dir).select("id", "text")
    return feat.ngram_counts(posts, 2)


_TOKENS = f"""
toks AS (SELECT row_number() OVER () AS rid, id, {q.tokens('text')} AS t FROM post_feed WHERE text IS NOT NULL)
"""

WORD_COUNTS_SQL = f"""
WITH {_TOKENS}
SELECT id, gram, count(*) AS count FROM (SELECT rid, id, unnest(t) AS gram FROM toks) GROUP BY rid, id, gram
"""

BIGRAM_COUNTS_SQL = f"""
WITH {_TOKENS},
idx AS (SELECT rid, id, t, unnest(range(1, len(t))) AS i FROM toks),
grams AS (SELECT rid, id, t[i] || ' ' || t[i + 1] AS gram FROM idx)
SELECT id, gram, count(*) AS count FROM grams GROUP BY rid, id, gram
"""


def polarity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post and lexicon: positive and negative totals over all tokens, repeats counted."""
    lex = lexicon_sets(spark, tables_dir)
    return feat.polarity_scores(_texts(spark, tables_dir).select("id", "text"), lex)


def mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post and lexicon: the mean non-zero score of its tokens, NULL without one."""
    lex = lexicon_sets(spark, tables_dir)
    return feat.mean_score(_texts(spark, tables_dir).select("id", "text"), lex)


_TOKEN_SCORES = f"""
{_TOKENS},
lexs AS (SELECT DISTINCT lexicon FROM lexicon),
tok AS (SELECT rid, id, unnest(t) AS w FROM toks),
hits AS (
  SELECT t.rid, l.lexicon,
         sum(CASE WHEN l.score > 0 THEN l.score ELSE 0 END) AS pos,
         sum(CASE WHEN l.score < 0 THEN l.score ELSE 0 END) AS neg,
         sum(l.score) AS total, count(*) FILTER (WHERE l.score <> 0) AS n
  FROM tok t JOIN lexicon l ON l.word = t.w GROUP BY t.rid, l.lexicon)
"""

POLARITY_SCORES_SQL = f"""
WITH {q.LEXICON_CTE}, {_TOKEN_SCORES}
SELECT t.id, x.lexicon, CAST(coalesce(h.pos, 0) AS DOUBLE) AS positive, CAST(coalesce(h.neg, 0) AS DOUBLE) AS negative
FROM toks t CROSS JOIN lexs x LEFT JOIN hits h ON h.rid = t.rid AND h.lexicon = x.lexicon
"""

MEAN_SCORE_SQL = f"""
WITH {q.LEXICON_CTE}, {_TOKEN_SCORES}
SELECT t.id, x.lexicon, CASE WHEN coalesce(h.n, 0) = 0 THEN NULL ELSE CAST(h.total AS DOUBLE) / h.n END AS mean_score
FROM toks t CROSS JOIN lexs x LEFT JOIN hits h ON h.rid = t.rid AND h.lexicon = x.lexicon
"""


def load_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-to-score table per lexicon; the last line for a repeated word wins."""
    return lexicon_table(spark, tables_dir)


LOAD_LEXICON_SQL = f"WITH {q.LEXICON_CTE} SELECT lexicon, word, score, line_no FROM lexicon"
