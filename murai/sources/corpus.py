"""Readers of the labeled corpus and of the feature files written from it."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.schemas import FEATURE_NAMES
from murai.sinks.feature_files import CSV_COLUMNS, CSV_HEADER


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Feature CSV files read by position; every line equal to the header is dropped."""
    lines = spark.read.text(path).filter(F.col("value") != CSV_HEADER)
    fields = F.split("value", ",", -1)
    return lines.select(*[F.get(fields, i).cast("double").alias(c) for i, c in enumerate(CSV_COLUMNS)])


def read_libsvm(spark: SparkSession, path: str, num_features: int = len(FEATURE_NAMES)) -> DataFrame:
    """LibSVM lines as label and a dense array of ``num_features`` doubles."""
    df = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return df.select("label", vector_to_array("features").alias("features"))


# Stands for a quoted empty field while reading, so it is not mistaken for a missing one.
_QUOTED_EMPTY = "\u0001"


def read_labeled_corpus(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Quoted CSV with positional id, label and text; fields may span lines.

    An unquoted empty field reads as NULL and a quoted empty one as an empty
    string. With ``header`` the first line of each file is skipped.
    """
    raw = (spark.read.schema("id string, sentiment string, text string").option("header", header)
           .option("multiLine", True).option("escape", '"').option("quote", '"')
           .option("emptyValue", _QUOTED_EMPTY).csv(path))

    def field(c: str):
        return F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c))

    return raw.select(field("id").alias("id"),
                      F.when(F.col("sentiment") == _QUOTED_EMPTY, F.lit(None))
                      .otherwise(F.col("sentiment")).try_cast("int").alias("sentiment"),
                      field("text").alias("text"))
