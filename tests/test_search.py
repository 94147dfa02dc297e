import pytest


def test_case_rules(spark):
    from murai.operators import search as se
    df = spark.createDataFrame([("1", "KL,msia", "Ali Bin Abu,Siti", "Kuala Lumpur", "Can't stop 東京 at s.example 3.5!")],
                               "id string, hashtags string, user_mentions_name string, user_location string, text string")
    df = df.withColumn("user_mentions_screen_name", df.hashtags).withColumn("user_name", df.user_location)
    terms = se.term_table(df)
    assert se.search_terms(spark, df, terms, "hashtags", "kl", "any").count() == 0
    assert se.search_terms(spark, df, terms, "hashtags", "KL", "any").count() == 1
    assert se.search_terms(spark, df, terms, "user_mentions_name", "ALI BIN ABU", "any").count() == 1
    assert se.search_terms(spark, df, terms, "user_location", "KUALA lumpur", "any").count() == 1
    text = [r.term for r in terms.filter("field = 'text'").orderBy("pos").collect()]
    assert text == ["can't", "stop", "東", "京", "at", "s.example", "3.5"]


def test_very_long_words_are_one_term(spark):
    from pyspark.sql import functions as F

    from murai.functions import payload, text
    from murai.operators import search as se
    df = spark.createDataFrame([("ab." * 130_000 + "ab end",), ("a'" * 200_000,), ("\\" * 400_001 + "n",)], "t string")
    terms = df.select(F.transform(se.text_terms(F.col("t")), F.length).alias("n"), F.length(text.clean_text(F.lower("t"))).alias("c"),
                      F.length(payload.scrub_newlines("t")).alias("s"), F.length(payload.decode_payload("t")).alias("d")).collect()
    assert [r.n for r in terms] == [[390_002, 3], [399_999], [1]]
    assert [r.s for r in terms] == [390_006, 400_000, 400_001] and [r.d for r in terms] == [390_006, 400_000, 400_002]
