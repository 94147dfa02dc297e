import pytest
from pyspark.sql import functions as F

from murai.plans import corrections as co
from murai.operators.search import search_terms


def _numbers(df, column="id"):
    return {r[0] for r in df.select(F.regexp_extract(column, r"^(-?\d+)", 1).cast("bigint")).distinct().collect()}


def test_tables_are_not_shuffled_to_drop_a_few_rows(spark, monkeypatch):
    rows = spark.range(1000).withColumnRenamed("id", "key")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for few, join in ((3, "BroadcastHashJoin"), (2, "SortMergeJoin")):
            monkeypatch.setattr(co, "FEW_KEYS", few)
            left = rows.join(co._sent_if_few(spark.range(3).toDF("key")), "key", "left_anti")
            assert join in left._jdf.queryExecution().executedPlan().toString() and left.count() == 997
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
