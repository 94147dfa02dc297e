from pyspark.sql import functions as F

from murai.operators.features import mean_score, polarity_scores
from murai.operators.large_lexicons import joined_scores
from murai.operators.lexicon_sets import MAX_LEXICON_WORDS
from murai.plans.inputs import lexicon_sets, lexicon_table
from murai.sources.tables import read_table
from tests.conftest import rows_of


def test_joined_scores_equal_the_lookup_in_sets(spark, odd_dir):
    posts, sets = read_table(spark, odd_dir, "post_feed").filter("text IS NOT NULL").select("id", "text"), lexicon_sets(spark, odd_dir)
    got = joined_scores(posts, lexicon_table(spark, odd_dir))
    assert rows_of(got.drop("mean_score")) == rows_of(polarity_scores(posts, sets))
    assert rows_of(got.drop("positive", "negative")) == rows_of(mean_score(posts, sets))


def test_lexicons_may_exceed_the_limit_of_sets(spark):
    words = spark.range(MAX_LEXICON_WORDS + 5).select(
        F.lit("made-up").alias("lexicon"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij").alias("word"),
        F.when(F.col("id") % 2 == 0, 1).otherwise(-2).alias("score"))
    texts = spark.createDataFrame([(1, "b c c none"), (2, ""), (3, None), (1, "b c c none")], "id long, text string")
    rows = sorted((r.id, r.positive, r.negative, r.mean_score) for r in joined_scores(texts, words).collect())
    assert rows == [(1, 2.0, -2.0, 0.0), (1, 2.0, -2.0, 0.0), (2, 0.0, 0.0, None), (3, 0.0, 0.0, None)]
