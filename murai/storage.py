"""Folders and files on any storage that Spark reaches: names, new folders and renaming."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, name: str):
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(context._jsc.hadoopConfiguration())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    path, store = _located(spark, folder)
    return [status.getPath().getName() for status in store.listStatus(path)] if store.exists(path) else []


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Make a folder unless it is there, so that a table without rows can be read."""
    path, store = _located(spark, folder)
    store.mkdirs(path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Give a file a new name on the same storage. A target that exists is an error, not replaced."""
    (path, store), (goal, _) = _located(spark, source), _located(spark, target)
    if store.exists(goal) or not store.rename(path, goal):
        raise FileExistsError(f"cannot move {source} to {target}")
