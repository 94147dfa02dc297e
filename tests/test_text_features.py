import pytest

from murai.plans import text_features as tf

CASES = [
    (tf.hourly_sentiment_totals, tf.HOURLY_SENTIMENT_TOTALS_SQL),
    (tf.language_features, tf.LANGUAGE_FEATURES_SQL),
    (tf.char_counts, tf.CHAR_COUNTS_SQL),
    (tf.social_counts, tf.SOCIAL_COUNTS_SQL),
    (tf.emoticon_counts, tf.EMOTICON_COUNTS_SQL),
    (tf.extract_features, tf.EXTRACT_FEATURES_SQL),
    (tf.fold_ascii, tf.FOLD_ASCII_SQL),
    (tf.clean_text, tf.CLEAN_TEXT_SQL),
    (tf.word_counts, tf.WORD_COUNTS_SQL),
    (tf.bigram_counts, tf.BIGRAM_COUNTS_SQL),
    (tf.polarity_scores, tf.POLARITY_SCORES_SQL),
    (tf.mean_score, tf.MEAN_SCORE_SQL),
    (tf.load_lexicon, tf.LOAD_LEXICON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    from tests.conftest import assert_same_as_sql
    assert_same_as_sql(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    from tests.conftest import assert_same_as_sql
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)
