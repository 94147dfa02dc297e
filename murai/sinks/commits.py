"""Exactly-once writes without deleting anything: attempt folders and a commit log.

A write appends its rows under a fresh attempt value of a partition column
(``<key>.<attempt id>``) and then appends one commit row per key it covers
to the table's ``_commits`` log. Readers keep, per key, only the last
committed attempt. A write that is retried after a failure lands in a new
attempt and commits it, so the earlier partial output is never seen and
never has to be removed. Each commit keeps the schema of what was written, so
a table without any row can be read too. Folders starting with ``_`` are ignored by Parquet
readers, so the log can sit inside the table folder.

Tables written by one job (``<root>/table=<name>``) share the log of their
root, so one commit covers them all.

The log stays short to read: after every ``FOLD_AFTER`` commits its entries
are folded into one file of a new folder, where the next commits go. Readers
open the newest folder only.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murai.storage import file_names

COMMIT_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("attempt", T.StringType()),
    T.StructField("committed_at", T.TimestampType()), T.StructField("schema", T.StringType()),
])

#: Commits after which the log is folded.
FOLD_AFTER = 100
_FOLDED = re.compile(r"_folded_(\d+)")


def new_attempt() -> str:
    return uuid.uuid4().hex[:16]


def attempt_value(key, attempt: str, width: int = 12) -> Column:
    """The partition value ``<zero-padded key>.<attempt>`` of a key (a number or a column)."""
    k = key if isinstance(key, Column) else F.lit(int(key))
    return F.concat(F.lpad(k.cast("string"), width, "0"), F.lit("." + attempt))


class Together:
    """Writes of one job that are counted and become visible after a check of their counts."""

    def __init__(self):
        self._seen: dict[str, Observation] = {}
        self._commits: list[Callable[[], None]] = []

    def counted(self, name: str, out: DataFrame) -> DataFrame:
        """Count the rows of ``out`` as they are written, after its last shuffle, so that repeated tasks count once."""
        self._seen[name] = Observation(name)
        return out.observe(self._seen[name], F.count(F.lit(1)).alias("rows"))

    def rows(self, name: str) -> int:
        return self._seen[name].get["rows"]

    def later(self, commit: Callable[[], None]) -> None:
        self._commits.append(commit)

    def commit(self) -> None:
        for commit in self._commits:
            commit()


class CommitLog:
    """The append-only record of committed attempts of one table.

    ``folds`` is off where a stream follows the log's files.
    """

    def __init__(self, spark: SparkSession, table_path: str, folds: bool = True):
        self.spark, self.folds = spark, folds
        self.table = table_path.rstrip("/")
        self.path = f"{re.sub('/table=[^/]*$', '', self.table)}/_commits"

    def commit(self, keys: list[int], attempt: str, width: int = 12, schema: T.StructType | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        written = schema.json() if schema else None
        self._write([(int(k), f"{int(k):0{width}d}.{attempt}", now, written) for k in keys])

    def _newest(self) -> tuple[int, str, list[str]]:
        """The number, path and files of the newest folder whose folded entries are complete."""
        names = file_names(self.spark, self.path)
        for number in sorted((int(m[1]) for m in map(_FOLDED.fullmatch, names) if m), reverse=True):
            folder = f"{self.path}/_folded_{number}"
            inside = file_names(self.spark, folder)
            if "_SUCCESS" in inside:
                return number, folder, inside
        return 0, self.path, names

    def _write(self, rows: list[tuple]) -> None:
        """Append entries to the newest folder, and again if another writer has folded it meanwhile."""
        number = -1
        while rows and number != (newest := self._newest())[0]:
            number, folder, files = newest
            self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        if rows and self.folds and sum(name.endswith(".parquet") for name in files) >= FOLD_AFTER:
            self.fold()

    def fold(self) -> None:
        """Write the last attempt of every key into a new folder. Entries that arrive in the old one meanwhile are added."""
        number, folder, _ = self._newest()
        entries = self.spark.read.schema(COMMIT_SCHEMA).parquet(folder)
        last = F.max_by(F.struct("attempt", "committed_at", "schema"), F.struct("committed_at", "attempt")).alias("last")
        target = f"{self.path}/_folded_{number + 1}"
        entries.groupBy("key").agg(last).select("key", "last.*").coalesce(1).write.mode("append").parquet(target)
        late = self.spark.read.schema(COMMIT_SCHEMA).parquet(folder).join(
            self.spark.read.schema(COMMIT_SCHEMA).parquet(target).groupBy("key").agg(F.max("committed_at").alias("known")), "key", "left")
        late = late.where("known IS NULL OR committed_at > known").select(*COMMIT_SCHEMA.names)
        if not late.isEmpty():
            late.write.mode("append").parquet(target)

    def _entries(self) -> DataFrame:
        _, folder, files = self._newest()
        if not any(name.endswith(".parquet") for name in files):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(folder)

    def has(self, key: int) -> bool:
        """True when a write of this key has been committed."""
        return not self._entries().filter(F.col("key") == int(key)).isEmpty()

    def attempt(self, key: int) -> str | None:
        """The last committed attempt of a key."""
        last = self.current().filter(F.col("key") == int(key)).first()
        return last["attempt"] if last else None

    def stored(self) -> DataFrame:
        """Everything in the table's folder, with the schema of the last commit."""
        last = self._entries().agg(F.max_by("schema", "committed_at")).first()[0]
        reader = self.spark.read
        if last:
            reader = reader.schema(T.StructType.fromJson(json.loads(last)))
        return reader.parquet(self.table)

    def current(self) -> DataFrame:
        """(key, attempt): the last committed attempt of every key."""
        return self._entries().groupBy("key").agg(F.max_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))

    def visible(self, df: DataFrame, column: str) -> DataFrame:
        """Rows of ``df`` whose attempt column holds a committed attempt.

        All rows of one write share one attempt value, so the filter must
        not shuffle by it: the log, one short row per committed key, is
        broadcast, which also lets Spark prune the attempt partitions.
        """
        committed = self.current().select(F.col("attempt").alias(column))
        return df.join(F.broadcast(committed), column, "left_semi")
