"""The inputs most jobs share: posts, lexicons and the labeled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murai.operators.lexicon_sets import LexiconSets
from murai.session import prepare_session
from murai.sources.lexicon import load_lexicon
from murai.sources.tables import read_table, table_state


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, name)


def lexicon_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_lexicon(table(spark, tables_dir, "lexicon_lines"))


_LEXICONS: dict[tuple[str, ...], LexiconSets] = {}


def lexicon_sets(spark: SparkSession, tables_dir: str) -> LexiconSets:
    """The folder's word lists as lookup sets, built again only when the lists change."""
    key = (spark.sparkContext.applicationId, tables_dir, table_state(spark, tables_dir, "lexicon_lines"))
    if key not in _LEXICONS:
        _LEXICONS[key] = LexiconSets.from_table(lexicon_table(spark, tables_dir))
    return _LEXICONS[key]
