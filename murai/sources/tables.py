"""Access to the Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_files(spark: SparkSession, tables_dir: str, name: str) -> dict[str, tuple]:
    """The files of a table by path, each with its size and time. They are listed, not read."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
              .load(f"{tables_dir.rstrip('/')}/{name}.parquet"))
    return {r.path: (r.length, r.modificationTime) for r in listed.select("path", "length", "modificationTime").collect()}


def table_state(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A value that changes when the files behind a table do: their names, sizes and times."""
    return str(hash(frozenset(table_files(spark, tables_dir, name).items())))
