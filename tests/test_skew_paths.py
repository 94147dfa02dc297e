"""Paths that only large or skewed inputs reach, exercised on small rows built here."""

from pyspark.sql import functions as F

from murai.operators.ranking import global_rank
from murai.operators.sampling import COPY, number_copies
from murai.sinks.collection import latest_per_key


def test_huge_copy_groups_are_numbered_in_chunks(spark):
    rows = [("hot", 1)] * 35 + [("cold", 2)] * 3 + [(None, None)] * 2
    df = spark.createDataFrame(rows, "k string, v int").repartition(4)
    got = number_copies(df, chunk=10).groupBy("k").agg(F.sort_array(F.collect_list(COPY)).alias("c")).collect()
    by_key = {r.k: r.c for r in got}
    assert by_key["hot"] == list(range(35))
    assert by_key["cold"] == [0, 1, 2]
    assert by_key[None] == [0, 1]


def test_global_rank_over_many_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5000).alias("x"))
    ranked = global_rank(df, [F.col("x")], "r").collect()
    assert sorted(r.r for r in ranked) == list(range(1, 5001))
    assert all(r.r == r.x + 1 for r in ranked)


def test_latest_per_key_with_a_hot_key(spark):
    hot = [("h", v, f"t{v}") for v in range(3000)]
    cold = [(f"c{i}", 1, "x") for i in range(6000)]
    df = spark.createDataFrame(hot + cold, "id string, _version_ long, text string").repartition(8)
    out = {r.id: (r._version_, r.text) for r in latest_per_key(df).collect()}
    assert out["h"] == (2999, "t2999")
    assert len(out) == 6001
