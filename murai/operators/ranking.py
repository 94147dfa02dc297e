"""Exact global row numbers without ordering everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murai.session import shared_root

ROW_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` (which must be total).

    Rows are range-partitioned and sorted by the order, partition sizes are
    counted (one small row per partition), and each row's number is its
    partition's offset plus its place inside the partition. The sorted rows
    are checkpointed to the shared folder, so the counts and the numbers see
    the same partitions even if executors are lost in between.
    """
    shared_root(df.sparkSession)
    staged = (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True))
    sizes = sorted((r["_pid"], r["count"]) for r in staged.groupBy("_pid").count().collect())
    offsets, total = {}, 0
    for pid, n in sizes:
        offsets[pid] = total
        total += n
    top = max(offsets) + 1 if offsets else 1
    table = F.array(*[F.lit(offsets.get(i, 0)).cast("bigint") for i in range(top)])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), ROW_BITS)
    ranked = staged.withColumn(name, F.element_at(table, F.col("_pid") + 1) + local + 1)
    return ranked.drop("_pid", "_mid")
