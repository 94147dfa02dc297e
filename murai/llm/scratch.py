"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from murai.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared one and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
