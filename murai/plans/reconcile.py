"""A check that no post gets lost between the batch and the streaming branch, which read the same topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.plans.load import LoadPaths, run_load
from murai.plans.streams import land_raw, score_stream
from murai.session import work_dir
from murai.sinks.commits import new_attempt
from murai.sinks.warehouse import read_fact
from murai.sources.landing import read_landing_files


def match_posts(facts: DataFrame, documents: DataFrame) -> DataFrame:
    """Every post id of either branch: its date_id, its fact rows, and whether it was ``loaded`` and ``scored``.

    The date is the smallest of its fact rows, or its document's where it has none. Rows without an id are left out.
    """
    loaded = facts.filter("id IS NOT NULL").groupBy(F.col("id").cast("string").alias("id")).agg(
        F.min("date_id").alias("fact_date"), F.count("*").alias("fact_rows"))
    scored = documents.filter("id IS NOT NULL").select("id", F.col("date_id").cast("int").alias("doc_date"), F.lit(True).alias("scored"))
    is_loaded = F.col("fact_rows").isNotNull()
    return loaded.join(scored, "id", "full").select(
        "id", F.when(is_loaded, F.col("fact_date")).otherwise(F.col("doc_date")).alias("date_id"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), is_loaded.alias("loaded"), F.coalesce("scored", F.lit(False)).alias("scored"))


def reconcile_branches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the topic through both branches; per local date, how many posts there are, were loaded and were scored.

    The posts that one branch lacks are listed below ``lacking``, in a folder for each run. Both branches keep their
    progress under ``root``, so a run after a stop goes on where they were.
    """
    base = root or work_dir(spark, "reconcile")
    land_raw(spark, tables_dir, f"{base}/landing")
    paths = LoadPaths(f"{base}/load")
    run_load(spark, read_landing_files(spark, f"{base}/landing/files"), paths)
    documents = score_stream(spark, tables_dir, f"{base}/scoring")
    posts = match_posts(read_fact(spark, paths.fact), documents)
    posts.filter("NOT (loaded AND scored)").write.parquet(f"{base}/lacking/{new_attempt()}")
    return posts.groupBy("date_id").agg(
        F.count("*").alias("posts"), F.sum("fact_rows").alias("fact_rows"), F.count_if("loaded").alias("loaded"),
        F.count_if("scored").alias("scored"))
