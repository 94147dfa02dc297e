"""Changes to what was loaded: deleted posts leave every table, and the fact table is rebuilt from the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murai.operators.documents import flatten_posts
from murai.plans.inputs import table
from murai.plans.load import LOADED_POSTS_SQL, LoadPaths, fact_rows_sql, run_load
from murai.schemas import FACT_COLUMNS, FACT_PARTITIONS, POST_SCHEMA
from murai.session import work_dir
from murai.sinks import warehouse as wh
from murai.sinks.collection import BATCH
from murai.sinks.commits import CommitLog, attempt_value, new_attempt
from murai.sources.posts import parse_object
from murai.storage import file_names


#: Up to so many deleted keys are sent to every task, which saves shuffling the tables that they leave.
FEW_KEYS = 500_000


def _nested(*names: str) -> T.StructType:
    """The schema of a JSON object that holds a number below the given keys."""
    kind: T.DataType = T.LongType()
    for name in reversed(names):
        kind = T.StructType([T.StructField(name, kind)])
    return kind


def delete_notices(spark: SparkSession, archive: str) -> DataFrame:
    """The ids of posts that archived lines report as deleted."""
    notice = parse_object("line", _nested("delete", "status", "id"))
    lines = wh.read_archive(spark, archive).filter(F.col("line").contains("delete"))
    return lines.select(notice["delete"]["status"]["id"].alias("id")).filter("id IS NOT NULL").distinct()


def _sent_if_few(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def drop_rows(rows: DataFrame, path: str, folders: list[str], width: int, key: Column, gone: DataFrame) -> list[int]:
    """Write every load of a table that has a row with a ``gone`` key again, without these rows; returns the loads.

    ``rows`` are the table's committed rows, and ``folders`` the columns that it is partitioned by, the load last. Readers
    see a load's old rows until its new ones are committed, and other loads are not touched, so repeating this after a stop
    only does what is left.
    """
    load, gone = F.substring_index(folders[-1], ".", 1).cast("bigint"), gone.toDF("_gone")
    keyed = rows.withColumn("_key", key)
    found = keyed.select("_key", load.alias("load")).join(gone, F.col("_key") == F.col("_gone"), "left_semi")
    loads = sorted(r["load"] for r in found.select("load").distinct().collect())
    if loads:
        attempt = new_attempt()
        kept = (keyed.filter(load.isin(loads)).join(gone, F.col("_key") == F.col("_gone"), "left_anti")
                .select(rows.columns).withColumn(folders[-1], attempt_value(load, attempt, width)))
        wh.merge_small_files(kept, folders).write.mode("append").partitionBy(*folders).parquet(path)
        CommitLog(rows.sparkSession, path).commit(loads, attempt, width, rows.schema)
    return loads


def apply_deletions(spark: SparkSession, paths: LoadPaths, notices: DataFrame | None = None) -> DataFrame:
    """Take deleted posts out of the fact table, the search index and the archive, and keep them out of later loads.

    Posts are named by notices among the archived lines, by ``notices`` (id) and by earlier calls. Their ids are
    remembered first and the archive comes last, so the next call completes one that was stopped. Files with old rows are
    no longer read; removing them is left to the storage's retention rule. Returns the fact table.
    """
    named = delete_notices(spark, paths.archive)
    if notices is not None:
        named = named.unionByName(notices.select(F.col("id").cast("bigint")).filter("id IS NOT NULL"))
    wh.remember_deleted(named.distinct(), paths.deleted)
    ids = _sent_if_few(wh.deleted_posts(spark, paths.deleted))
    archive = wh.read_archive(spark, paths.archive, with_load=True)
    # The archived lines are parsed once, to find those of deleted posts; from then on their places name them.
    line_id, place, line_key = parse_object("line", _nested("id"))["id"], ("file_name", "line_no"), F.xxhash64("line")
    lines = (archive.withColumn("id", line_id).join(ids, "id", "left_semi")
             .select(*place, line_key.alias("hash")).distinct().persist())
    lines = _sent_if_few(lines)
    document_post = F.regexp_extract("id", r"^(-?\d+)-", 1).try_cast("bigint")
    by_date = [*FACT_PARTITIONS, wh.LOAD]
    drop_rows(wh.read_fact(spark, paths.fact, with_load=True), paths.fact, by_date, wh.KEY_WIDTH, F.col("id"), ids)
    if "_commits" in file_names(spark, paths.history):
        drop_rows(_rebuilt(spark, paths.history), paths.history, by_date, wh.KEY_WIDTH, F.col("id"), ids)
    for name in ("terms", "documents"):
        stored = f"{paths.search}/{name}"
        drop_rows(wh.read_committed(spark, stored, BATCH), stored, [BATCH], 12, document_post, ids)
    rejects = f"{paths.search}/rejects"  # their ids may be missing, so they are found by their lines
    drop_rows(wh.read_committed(spark, rejects), rejects, [wh.LOAD], wh.KEY_WIDTH, F.struct(*place), lines.select(F.struct(*place)))
    drop_rows(archive, paths.archive, ["archive_date", wh.LOAD], wh.KEY_WIDTH, F.struct(*place, line_key.alias("hash")),
              lines.select(F.struct(*place, "hash")))
    lines.unpersist()
    return wh.read_fact(spark, paths.fact)


def _rebuilt(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the last complete rebuild, with their load."""
    log = CommitLog(spark, path)
    last = log.current().agg(F.max_by("attempt", "key")).first()[0]
    return log.stored().filter(F.col(wh.LOAD) == last)


def rebuild_history(spark: SparkSession, paths: LoadPaths) -> DataFrame:
    """Build the fact table anew from all archived lines: each post once, in its latest delivery, with its ``lang``.

    The latest delivery is on the last line of the file with the highest number. The new table becomes visible by one
    commit; until then, and after a stop, readers have the one before. Lines without a post id are left out.
    """
    lines = wh.read_archive(spark, paths.archive)
    through = CommitLog(spark, paths.archive).current().agg(F.max("key")).first()[0] or 0
    with_lang = T.StructType([*POST_SCHEMA.fields, T.StructField("lang", T.StringType())])
    number = F.regexp_extract("file_name", r"0*(\d*)$", 1)  # of any length, so compared as text of equal length
    delivery = F.struct(F.length(number), number, "file_name", "line_no")
    posts = lines.select(parse_object("line", with_lang).alias("post"), delivery.alias("delivery")).filter("post.id IS NOT NULL")
    latest = posts.groupBy("post.id").agg(F.max_by("post", "delivery").alias("post")).select("post.*")
    attempt = new_attempt()
    rows = flatten_posts(latest, keep=["lang"]).withColumn(wh.LOAD, attempt_value(through, attempt, wh.KEY_WIDTH))
    (wh.merge_small_files(rows, FACT_PARTITIONS).write.mode("append").partitionBy(*FACT_PARTITIONS, wh.LOAD)
     .parquet(paths.history))
    CommitLog(spark, paths.history).commit([through], attempt, wh.KEY_WIDTH, rows.schema)
    return _rebuilt(spark, paths.history).select(*FACT_COLUMNS, "lang")


def rebuild_fact(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed files, then rebuild the fact table from the archive that the load leaves."""
    paths = LoadPaths(root or work_dir(spark, "rebuild"))
    run_load(spark, table(spark, tables_dir, "feed_lines"), paths)
    return rebuild_history(spark, paths)


REBUILD_FACT_SQL = f"""
WITH landed AS ({LOADED_POSTS_SQL}),
post_feed AS (SELECT p.*, lang FROM landed WHERE p.id IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY CAST(substr(file_name, 11) AS HUGEINT) DESC,
                                                                    file_name DESC, line_no DESC) = 1)
{fact_rows_sql("lang")}
"""
