"""Account influence: PageRank over who mentions whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murai.session import shared_root

DAMPING = 0.85
TOLERANCE = 5e-4
STEPS_PER_CHECK = 6


def account_influence(links: DataFrame, accounts: DataFrame, damping: float = DAMPING,
                      tolerance: float = TOLERANCE) -> DataFrame:
    """Score accounts by the attention they get: (screen_name, mentioned_by, score).

    ``links`` holds distinct (author, mentioned) pairs without self-mentions,
    ``accounts`` every distinct screen_name. Each account starts with one
    unit of attention, and each step passes a share on along the links;
    scores are the sums, scaled to add up to 1, which also spreads what
    accounts without links would pass on evenly over all accounts.

    Steps end when no score can change by more than its ``tolerance`` share.
    If no account receives more than r times what it received a step before,
    the same holds for all later steps, so r / (1 - r) times the last step
    bounds what is to come; all that is still under way bounds it too.
    """
    spark = links.sparkSession
    shared_root(spark)
    # Steps know accounts by number, which is quicker to send, sort and compare than names. Kept, as a second run could number anew.
    numbered = accounts.select("screen_name", F.monotonically_increasing_id().alias("account")).checkpoint()
    authors = numbered.select(F.col("screen_name").alias("author"), F.col("account").alias("from"))
    mentioned = numbered.select(F.col("screen_name").alias("mentioned"), F.col("account").alias("to"))
    pairs = links.join(authors, "author").join(mentioned, "mentioned").select("from", "to").persist()
    degree = pairs.groupBy("from").agg(F.count(F.lit(1)).alias("n"))
    passes = pairs.join(degree, "from").select(F.col("from").alias("account"), "to", (F.lit(damping) / F.col("n")).alias("share"))
    # A link of each account to itself carries its sum so far, so every step is one join and one sum.
    keeps = numbered.select("account", F.col("account").alias("to"), F.lit(None).cast("double").alias("share"))
    # Sorted and parted once as the joins need it, so that a step only sends and sorts what moves.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    graph = passes.unionByName(keeps).repartition(parts, "account").sortWithinPartitions("account").persist()
    state = numbered.select("account", F.lit(1.0).alias("moving"), F.lit(1.0).alias("total"), F.lit(1.0).alias("before"))
    while True:
        for _ in range(STEPS_PER_CHECK):
            moved = F.col("share") * F.col("moving")
            state = (graph.join(state, "account").groupBy(F.col("to").alias("account"))
                     .agg(F.coalesce(F.sum(moved), F.lit(0.0)).alias("moving"),
                          F.sum(F.coalesce(moved, F.col("total"))).alias("total"),
                          F.sum(F.when(F.col("share").isNull(), F.col("moving"))).alias("before")))
        state = state.checkpoint(eager=True)
        growth = F.when(F.col("moving") > 0, F.coalesce(F.try_divide("moving", "before"), F.lit(float("inf"))))
        sums = state.agg(F.sum("moving").alias("moving"), F.sum("total").alias("total"), F.max(growth).alias("growth"),
                         F.max(F.col("moving") / F.col("total")).alias("change")).first()
        r = sums["growth"] or 0.0
        if (sums["moving"] or 0.0) * damping / (1 - damping) <= tolerance or (
                r < 1 and sums["change"] * r / (1 - r) <= tolerance):
            break
    fans = pairs.groupBy(F.col("to").alias("account")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    graph.unpersist()
    return numbered.join(state, "account").join(fans, "account", "left").select(
        "screen_name", F.coalesce("mentioned_by", F.lit(0)).cast("bigint").alias("mentioned_by"),
        (F.col("total") / F.lit(sums["total"] or 1.0)).alias("score"))
