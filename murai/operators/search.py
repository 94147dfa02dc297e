"""Field analysis and term search over keyed search documents.

Every document field is analysed into rows of a term table
``(id, field, term, pos)``. A query is analysed the same way as the field it
targets and matched by filtering the term table, so a search touches only
the terms it asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_CJK = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_WORD = rf"[\p{{L}}\p{{M}}\p{{Nd}}_&&[^{_CJK}]]"
# A word: runs of letters, marks, digits or underscores, joined by single apostrophes or periods;
# each Han, Hiragana or Katakana character is a word by itself. The possessive repeats keep the depth of the match
# independent of the word's length.
TEXT_TERM = rf"{_WORD}++(?:['.]{_WORD}++)*+|[{_CJK}]"

TEXT_FIELDS = ["text"]
LIST_FIELDS = {"hashtags": False, "user_mentions_screen_name": False, "user_mentions_name": True}
KEYWORD_FIELDS = ["user_name", "user_location"]


def text_terms(col: Column) -> Column:
    return F.regexp_extract_all(F.lower(col), F.lit(TEXT_TERM), 0)


def list_terms(col: Column, lowercase: bool) -> Column:
    value = F.lower(col) if lowercase else col
    return F.filter(F.split(value, ",", -1), lambda t: t != "")


def keyword_terms(col: Column) -> Column:
    value = F.lower(col)
    return F.when(value.isNotNull() & (value != ""), F.array(value)).otherwise(F.array().cast("array<string>"))


def field_terms(field: str, col: Column) -> Column:
    """The analyser of a field, as an array of terms."""
    if field in TEXT_FIELDS:
        return text_terms(col)
    if field in LIST_FIELDS:
        return list_terms(col, LIST_FIELDS[field])
    if field in KEYWORD_FIELDS:
        return keyword_terms(col)
    raise ValueError(f"field {field!r} is not analysed")


def _analyze(docs: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    per_field = F.array(*[F.struct(F.lit(f).alias("field"), field_terms(f, F.col(f)).alias("terms")) for f in fields])
    exploded = docs.select("id", *keep, F.explode(per_field).alias("_f"))
    return (exploded.select("id", *keep, F.col("_f.field").alias("field"), F.posexplode("_f.terms").alias("pos", "term"))
            .select("id", "field", "term", F.col("pos").cast("int").alias("pos"), *keep))


def analyze_text(docs: DataFrame) -> DataFrame:
    """Lower-case word terms of ``text`` with 0-based positions."""
    return _analyze(docs, TEXT_FIELDS)


def analyze_list(docs: DataFrame) -> DataFrame:
    """Comma-split pieces of the entity fields; only mention names are lower-cased."""
    return _analyze(docs, list(LIST_FIELDS))


def analyze_keyword(docs: DataFrame) -> DataFrame:
    """Whole lower-cased values of ``user_name`` and ``user_location`` as single terms."""
    return _analyze(docs, KEYWORD_FIELDS)


def term_table(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """All analysed fields of the documents as one term table (plus ``keep`` columns)."""
    return _analyze(docs, TEXT_FIELDS + list(LIST_FIELDS) + KEYWORD_FIELDS, keep)


def analyze_query(spark: SparkSession, field: str, query: str) -> list[str]:
    """The distinct terms of a query string, analysed like ``field``."""
    row = spark.createDataFrame([(query,)], "q string").select(F.array_distinct(field_terms(field, F.col("q"))).alias("t"))
    return list(row.first()["t"] or [])


def search_terms(spark: SparkSession, docs: DataFrame, terms: DataFrame, field: str, query: str,
                 mode: str = "all", key: list[str] | None = None) -> DataFrame:
    """Documents whose ``field`` holds all (or any) of the query's terms: (id, value).

    ``key`` holds the columns that tie terms to a document, its id alone by default.
    """
    key = key or ["id"]
    wanted = analyze_query(spark, field, query)
    if not wanted:
        return docs.select("id", F.col(field).alias("value")).filter(F.lit(False))
    hits = (terms.filter((F.col("field") == field) & F.col("term").isin(*wanted))
            .groupBy(*key).agg(F.countDistinct("term").alias("n")))
    if mode == "all":
        hits = hits.filter(F.col("n") == len(wanted))
    elif mode != "any":
        raise ValueError("mode is 'all' or 'any'")
    return docs.join(hits.select(*key), key, "left_semi").select("id", F.col(field).alias("value"))


def search_fields(docs: DataFrame, condition: Column, order: list[Column], limit: int) -> DataFrame:
    """Filter on indexed fields, sort, keep the first ``limit`` rows and number them from 1."""
    top = docs.filter(condition).orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
