"""Column jobs over raw feed lines and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murai.functions import payload as pl
from murai.operators.documents import project_posts as project_posts_op
from murai.plans.inputs import table
from murai.sources.posts import parse_posts


def scrub_newlines(spark: SparkSession, tables_dir: str, replacement: str = " ") -> DataFrame:
    """Each landed line with its JSON escapes \\n and \\r replaced."""
    lines = table(spark, tables_dir, "feed_lines")
    return lines.select("file_name", "line_no", pl.scrub_newlines("line", replacement).alias("scrubbed"))


def normalize_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line re-serialized compactly on one line; NULL when it is not JSON."""
    lines = table(spark, tables_dir, "feed_lines")
    return lines.select("file_name", "line_no", pl.normalize_json("line").alias("json"))


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic value decoded as UTF-8 with invalid bytes dropped."""
    records = table(spark, tables_dir, "topic_records")
    return records.select("topic_partition", "record_offset", pl.decode_payload("value").alias("text"))


def extract_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The braced JSON span of each decoded topic value, framing bytes removed."""
    records = table(spark, tables_dir, "topic_records")
    return records.select("topic_partition", "record_offset",
                          pl.extract_json(pl.decode_payload("value")).alias("json"))


def project_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post id, creation text and text of every topic record holding a JSON object."""
    records = table(spark, tables_dir, "topic_records")
    return project_posts_op(records, keep=["topic_partition", "record_offset"])


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines read as posts with the declared nested schema."""
    lines = table(spark, tables_dir, "feed_lines")
    posts, _ = parse_posts(lines, keep=["file_name", "line_no"])
    return posts


def read_posts_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that are empty or not a JSON object, with their position and reason."""
    lines = table(spark, tables_dir, "feed_lines")
    _, rejects = parse_posts(lines, keep=["file_name", "line_no"])
    return rejects


def _read_posts_sql() -> str:
    from murai.plans.load import _POST_STRUCTURE
    return f"""
SELECT file_name, line_no, p.* FROM (
  SELECT file_name, line_no, json_transform(line, '{_POST_STRUCTURE}') AS p FROM feed_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT')
"""


READ_POSTS_SQL = _read_posts_sql()
