"""Mix sources to target weights along a low-discrepancy schedule.

Each source's documents are laid end to end in a shuffled order and cut into blocks of equal length. The points of the
van der Corput sequence fall on the sources' cumulative shares, so that every stretch of the schedule has nearly the
right mixture; the n-th slot of a source takes its n-th block, and starts over after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murai.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Words of the mixture for each word of the corpus, and the most that a source may repeat.
SHARE, MOST_REPEATS = 1.5, 2
BLOCK_WORDS = 1024
#: Shuffled documents of a source are summed up in so many runs, slots in runs of so many.
LINE_RUNS, SLOT_RUN = 4096, 1 << 16
#: The shares are looked up through a grid of so many cells.
CELLS = 4096
BITS = 40


def with_sizes(docs: DataFrame) -> DataFrame:
    """Each row's key, source and size in words (0 for a null text)."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                       .alias("size"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"))


def source_targets(sized: DataFrame) -> DataFrame:
    """One row per source: its size, and its target in words.

    Sources in order of their names, null last, have the weights in turn. A source whose share passes its cap gets
    the cap, and the others share the rest: with the sources in order of cap by weight, the level that all reach is the
    highest of "what is left" over "the weights that are left".
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    sums = (sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1))
            .withColumn("cap", MOST_REPEATS * F.col("source_size")))
    everywhere = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    left = SHARE * F.sum("source_size").over(Window.partitionBy()) - F.sum("cap").over(everywhere) + F.col("cap")
    weight_left = F.sum("weight").over(everywhere.rowsBetween(0, Window.unboundedFollowing))
    return (sums.withColumn("level", left / weight_left)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .select("key", "source_size", "target"))


def block_plan(targets: DataFrame) -> DataFrame:
    """Per source: words to take, blocks on its line, slots it needs, and its span of the unit interval."""
    size, words = F.col("source_size"), F.col("words")
    per_pass = F.ceil(size / BLOCK_WORDS)
    order = Window.orderBy("key")
    plan = (targets.where("source_size > 0").withColumn("words", F.round("target").cast("long"))
            .withColumn("blocks", per_pass)
            .withColumn("slots", F.floor(words / size) * per_pass + F.ceil(words % size / BLOCK_WORDS))
            .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
            .withColumn("high", F.sum("slots").over(order) / F.col("all_slots")))
    return plan.withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))


def schedule(targets: DataFrame) -> DataFrame:
    """The mixture in order: slot, source key, block, pass, and how many words from the block's start it takes.

    A source that is still short of blocks when the points end gets them at the end.
    """
    spark, plan = targets.sparkSession, stored(block_plan(targets), "plan")
    total = plan.agg(F.max("all_slots")).first()[0] or 0
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), BITS, "0")), 2, 10).cast("double") / 2**BITS
    points = spark.range(total).select(F.col("id").alias("slot")).withColumn("point", point)
    spans = plan.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    drawn = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(spans, "cell")
             .where("point >= low AND point < high")
             .select("slot", "key", F.floor(F.col("slot") / SLOT_RUN).alias("run")))
    runs = drawn.groupBy("key", "run").count()
    before = runs.withColumn("before", F.sum("count").over(Window.partitionBy("key").orderBy("run")) - F.col("count"))
    turn = F.row_number().over(Window.partitionBy("key", "run").orderBy("slot")) - 1
    ranked = (drawn.withColumn("turn", turn).join(before, ["key", "run"])
              .select("slot", "key", (F.col("turn") + F.col("before")).alias("rank")))
    short = (plan.join(runs.groupBy("key").agg(F.sum("count").alias("drawn")), "key", "left")
             .withColumn("drawn", F.coalesce("drawn", F.lit(0))).where("drawn < slots")
             .withColumn("rank", F.explode(F.sequence(F.col("drawn"), F.col("slots") - 1)))
             .select((total + F.col("rank")).alias("slot"), "key", "rank"))
    in_pass = F.col("words") - F.col("pass") * F.col("source_size") - F.col("block") * BLOCK_WORDS
    return (ranked.unionByName(short).join(plan, "key").where("rank < slots")
            .withColumn("pass", F.floor(F.col("rank") / F.col("blocks"))).withColumn("block", F.col("rank") % F.col("blocks"))
            .select("slot", "key", "block", "pass", F.least(F.lit(BLOCK_WORDS), in_pass).alias("upto")))


def mix_sources(docs: DataFrame) -> DataFrame:
    """What the mixture takes of every row of ``docs`` (doc_id, text, source).

    Adds up, for each row, the overlap of its place on the source's line with the blocks in the schedule: ``taken``
    words, at most ``MOST_REPEATS`` times its ``size``. Rows without words are kept with 0 taken. Repeated rows count
    each on their own. The shuffle depends on doc_id only, so reruns agree.
    """
    sized = stored(with_sizes(docs), "sizes")
    targets = stored(source_targets(sized), "targets")
    shuffled = sized.withColumn("hash", F.xxhash64("doc_id", F.lit("mix"))).withColumn("run", F.pmod("hash", F.lit(LINE_RUNS)))
    runs = shuffled.groupBy("key", "run").agg(F.sum("size").alias("run_size"))
    before = runs.select("key", "run", (F.sum("run_size").over(Window.partitionBy("key").orderBy("run"))
                                        - F.col("run_size")).alias("before"))
    in_run = Window.partitionBy("key", "run").orderBy("hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    lines = (shuffled.withColumn("end", F.sum("size").over(in_run)).withColumn("place", F.count("*").over(in_run))
             .join(before, ["key", "run"]).withColumn("end", F.col("end") + F.col("before"))
             .withColumn("begin", F.col("end") - F.col("size")))
    first, last = F.floor(F.col("begin") / BLOCK_WORDS), F.floor(F.greatest("begin", F.col("end") - 1) / BLOCK_WORDS)
    parts = lines.withColumn("block", F.explode(F.sequence(first, last)))
    start = F.greatest(F.col("begin") - F.col("block") * BLOCK_WORDS, F.lit(0))
    end = F.least(F.col("end") - F.col("block") * BLOCK_WORDS, F.coalesce("upto", F.lit(0)))
    taken = (parts.join(schedule(targets).select("key", "block", "upto"), ["key", "block"], "left")
             .groupBy("key", "run", "place").agg(
                 F.first("doc_id").alias("doc_id"), F.first("source").alias("source"), F.first("size").alias("size"),
                 F.sum(F.greatest(end - start, F.lit(0))).cast("long").alias("taken")))
    return taken.join(targets, "key").select("doc_id", "source", "size", "source_size", "target", "taken")
