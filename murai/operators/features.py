"""Text features of posts: character classes, social marks, emoticons and lexicon scores.

Every feature is a column expression over the text, so the 15 model inputs
come out of one projection with no shuffle and no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murai.functions.text import fold_ascii, tokens
from murai.operators.lexicon_sets import LexiconSets
from murai.schemas import FEATURE_NAMES

# Loose ASCII emoticon patterns; '.' matches anything but a line feed.
HAPPY = r"[:;8xX=]'?.?[\)D\}\]3]|\^.?\^|#.?\)"
SAD = r"[:;]'?.?[\(D\{\[<Cc#]"
ANGRY = r":.?[\|@]|>:.?\("
HORROR = r"D'?:?[<8;:X]|v.?v"
EMBARRASSED = r":'?.?\$"

# Social marks in the uncleaned text; https links are not counted.
HASHTAG = r"#[A-Za-z0-9_]+"
MENTION = r"@[A-Za-z0-9_]+"
HTTP_URL = r"http://[A-Za-z0-9_]+"


def _count(col: Column, pattern: str) -> Column:
    return F.regexp_count(col, F.lit(pattern)).cast("double")


def _count_dotline(col: Column, pattern: str) -> Column:
    return F.regexp_count(col, F.lit("(?d)" + pattern)).cast("double")


def _class_count(col: Column, keep_class: str) -> Column:
    return F.length(F.regexp_replace(col, keep_class, "")).cast("double")


def char_count_columns(folded: Column) -> dict[str, Column]:
    length = F.length(folded).cast("double")
    letters = _class_count(folded, "[^A-Za-z]")
    numbers = _class_count(folded, "[^0-9]")
    spaces = _class_count(folded, "[^ \t\n\r\u000b\f]")
    questions = _class_count(folded, "[^?]")
    exclamations = _class_count(folded, "[^!]")
    return {
        "char_length": length, "letters": letters, "numbers": numbers, "spaces": spaces,
        "questions": questions, "exclamations": exclamations,
        "others": length - letters - numbers - spaces - questions - exclamations,
    }


def social_count_columns(folded: Column) -> dict[str, Column]:
    return {"hashtags": _count(folded, HASHTAG), "name_mentions": _count(folded, MENTION),
            "urls": _count(folded, HTTP_URL)}


def emoticon_count_columns(folded: Column) -> dict[str, Column]:
    negative = sum((_count_dotline(folded, p) for p in (SAD, ANGRY, HORROR, EMBARRASSED)), F.lit(0.0))
    return {"emoji_positive": _count_dotline(folded, HAPPY), "emoji_negative": negative}


WORDS = "_words"
TOKENS = "_tokens"


def with_words(df: DataFrame, text: str = "text") -> DataFrame:
    """Stage the distinct cleaned lower-case tokens of ``text`` as a column."""
    return df.withColumn(WORDS, F.array_distinct(tokens(text)))


def language_columns(lexicon: LexiconSets) -> dict[str, Column]:
    """Word count and lexicon totals over the staged distinct words."""
    return {
        "number_of_words": F.size(WORDS).cast("double"),
        "positive_score": lexicon.total(WORDS, None, 1).cast("double"),
        "negative_score": lexicon.total(WORDS, None, -1).cast("double"),
    }


def char_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Length and six exclusive character classes of the ASCII-folded text."""
    cols = char_count_columns(fold_ascii(text))
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def social_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Hashtags, mentions and plain-http links."""
    cols = social_count_columns(fold_ascii(text))
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def emoticon_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Happy matches, and sad + angry + horror + embarrassed matches."""
    cols = emoticon_count_columns(fold_ascii(text))
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def language_features(df: DataFrame, lexicon: LexiconSets, text: str = "text") -> DataFrame:
    """Distinct cleaned words and their positive and negative totals over all lexicons."""
    cols = language_columns(lexicon)
    return with_words(df, text).select(*df.columns, *[c.alias(n) for n, c in cols.items()])


def extract_features(df: DataFrame, lexicon: LexiconSets, text: str = "text") -> DataFrame:
    """Append the 15 model features, as doubles, in fixed order."""
    folded = fold_ascii(F.col(text))
    cols = {**char_count_columns(folded), **language_columns(lexicon),
            **social_count_columns(folded), **emoticon_count_columns(folded)}
    return with_words(df, text).select(*df.columns, *[cols[n].alias(n) for n in FEATURE_NAMES])


def polarity_scores(df: DataFrame, lexicon: LexiconSets, key: str = "id", text: str = "text") -> DataFrame:
    """Per row and lexicon: positive and negative totals over all tokens, repeats counted."""
    per_lexicon = F.array(*[
        F.struct(F.lit(lex).alias("lexicon"),
                 lexicon.total(TOKENS, [lex], 1).cast("double").alias("positive"),
                 lexicon.total(TOKENS, [lex], -1).cast("double").alias("negative"))
        for lex in lexicon.names])
    staged = df.select(key, tokens(text).alias(TOKENS))
    return staged.select(key, F.explode(per_lexicon).alias("_s")).select(key, "_s.*")


def mean_score(df: DataFrame, lexicon: LexiconSets, key: str = "id", text: str = "text") -> DataFrame:
    """Per row and lexicon: mean of the non-zero scores of its tokens; NULL without one."""
    per_lexicon = F.array(*[
        F.struct(F.lit(lex).alias("lexicon"),
                 F.try_divide(lexicon.total(TOKENS, [lex], 0).cast("double"),
                              lexicon.matches(TOKENS, lex)).alias("mean_score"))
        for lex in lexicon.names])
    staged = df.select(key, tokens(text).alias(TOKENS))
    return staged.select(key, F.explode(per_lexicon).alias("_s")).select(key, "_s.*")


def _gram_counts(grams: Column) -> Column:
    """Distinct grams with their counts, by one pass over the sorted array.

    The lambdas only see their own arguments, so the token expression is
    evaluated once per row rather than once per element.
    """
    entry = "struct<gram:string,count:bigint>"
    start = F.struct(F.array().cast(f"array<{entry}>").alias("done"),
                     F.lit(None).cast("string").alias("cur"), F.lit(0).cast("bigint").alias("n"))

    def flush(acc):
        return F.when(acc["n"] > 0, F.concat(acc["done"], F.array(
            F.struct(acc["cur"].alias("gram"), acc["n"].alias("count"))))).otherwise(acc["done"])

    def step(acc, g):
        same = F.coalesce(acc["cur"] == g, F.lit(False)) & (acc["n"] > 0)
        return F.when(same, F.struct(acc["done"].alias("done"), acc["cur"].alias("cur"),
                                     (acc["n"] + 1).alias("n"))
                      ).otherwise(F.struct(flush(acc).alias("done"), g.alias("cur"),
                                           F.lit(1).cast("bigint").alias("n")))

    return F.aggregate(F.array_sort(grams), start, step, flush)


def word_grams(toks: Column, n: int) -> Column:
    """Adjacent n-token windows of ``toks`` joined by one space; empty when shorter than n."""
    grams = toks
    size = F.size(toks)
    for j in range(1, n):
        grams = F.zip_with(F.slice(grams, 1, size - j), F.slice(toks, j + 1, size - j),
                           lambda a, b: F.concat(a, F.lit(" "), b))
    if n == 1:
        return grams
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_counts(df: DataFrame, n: int = 1, key: str = "id", text: str = "text") -> DataFrame:
    """Per row, each distinct word n-gram of the cleaned lower-case text and its count.

    Counting happens inside the row, so rows never meet in a shuffle; a text
    with fewer than ``n`` tokens gives no rows.
    """
    staged = df.select(key, tokens(text).alias("_toks"))
    counted = staged.select(key, F.explode(_gram_counts(word_grams(F.col("_toks"), n))).alias("_g"))
    return counted.select(key, "_g.gram", "_g.count")
