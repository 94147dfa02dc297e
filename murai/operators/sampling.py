"""Seeded splits and samples that do not depend on partitioning.

Every row gets a random key from a hash of its content, the seed and its
copy number among identical rows, so exact repeats are drawn independently
and any partitioning gives the same result. Exact-size cuts find the k-th
smallest key from per-bucket counts, then order only the one bucket where
the cut falls.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murai.session import shared_root

COPY = "copy_no"
KEY1 = "_r1"
KEY2 = "_r2"
# Groups of identical rows larger than this are numbered in spread-out chunks.
COPY_CHUNK = 100_000


def number_copies(df: DataFrame, cols: list[str] | None = None, chunk: int = COPY_CHUNK) -> DataFrame:
    """Give each of ``n`` identical rows a distinct ``copy_no`` from 0 to n - 1.

    Identical rows are counted by a partial aggregation, then re-expanded.
    A huge group of copies is first cut into chunks that are spread over the
    cluster, so no task expands more than ``COPY_CHUNK`` rows of one group.
    """
    cols = cols or df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    small = counted.filter(F.col("_n") <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1)).alias(COPY))
    chunks = counted.filter(F.col("_n") > chunk).select(
        *cols, "_n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk))).alias("_c"))
    spread = chunks.repartition(F.xxhash64(*cols, "_c"))
    large = spread.select(*cols, F.explode(F.sequence(
        F.col("_c") * chunk, F.least(F.col("_n"), (F.col("_c") + 1) * chunk) - 1)).alias(COPY))
    return small.unionByName(large)


def _materialize(df: DataFrame) -> DataFrame:
    """Write the keyed rows to the shared checkpoint folder so every pass reads the same rows."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_random_keys(df: DataFrame, seed: int, cols: list[str] | None = None) -> DataFrame:
    """Add two independent 64-bit random keys per row (copies get different keys)."""
    cols = cols or df.columns
    numbered = number_copies(df, cols)
    parts = [F.col(c) for c in cols] + [F.col(COPY)]
    return numbered.withColumns({KEY1: F.xxhash64(F.lit(int(seed)), *parts),
                                 KEY2: F.xxhash64(F.lit(int(seed) + 7919), *parts)})


def uniform(key: Column) -> Column:
    """A 64-bit hash as a double in [0, 1)."""
    return key.cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)


def random_split(df: DataFrame, weights=(0.7, 0.3), seed: int = 42, names=("train", "test")) -> DataFrame:
    """Each row goes to part ``names[i]`` independently with probability ``weights[i]`` (normalised)."""
    total = float(sum(weights))
    bounds = [sum(weights[: i + 1]) / total for i in range(len(weights))]
    keyed = with_random_keys(df, seed)
    u = uniform(F.col(KEY1))
    part = None
    for bound, name in zip(bounds[:-1], names[:-1]):
        part = F.when(u < bound, F.lit(name)) if part is None else part.when(u < bound, F.lit(name))
    part = part.otherwise(F.lit(names[-1])) if part is not None else F.lit(names[-1])
    return keyed.withColumn("part", part).drop(KEY1, KEY2)


def _bucket_count(n: int) -> int:
    return max(1024, min(1 << 20, 1 << max(0, math.ceil(math.log2(max(1, n // 50_000))))))


def kth_keys(keyed: DataFrame, ks: list[int]) -> list[tuple | None]:
    """The (KEY1, KEY2) of the k-th smallest row for each k (None for k = 0).

    Rows are counted per key bucket (a small aggregate), the bucket holding
    the cut is located, and only that bucket's rows are ordered.
    """
    n = keyed.count()
    buckets = _bucket_count(n)
    with_b = keyed.withColumn("_b", F.least(F.floor(uniform(F.col(KEY1)) * buckets).cast("int"), F.lit(buckets - 1)))
    counts = sorted((r["_b"], r["count"]) for r in with_b.groupBy("_b").count().collect())
    out: list[tuple | None] = []
    for k in ks:
        k = min(k, n)
        if k <= 0:
            out.append(None)
            continue
        seen = 0
        for b, c in counts:
            if seen + c >= k:
                need = k - seen
                row = (with_b.filter(F.col("_b") == b).select(KEY1, KEY2).orderBy(KEY1, KEY2)
                       .limit(need).agg(F.max(F.struct(KEY1, KEY2)).alias("m")).first()["m"])
                out.append((row[0], row[1]))
                break
            seen += c
    return out


def _at_most(t: tuple | None) -> Column:
    if t is None:
        return F.lit(False)
    return F.struct(F.col(KEY1), F.col(KEY2)) <= F.struct(F.lit(t[0]).cast("bigint"), F.lit(t[1]).cast("bigint"))


def exact_split(df: DataFrame, train_pct: float = 80, seed: int = 1234, names=("train", "test")) -> DataFrame:
    """Exactly floor(n * pct / 100) rows, drawn uniformly, for training; the rest for test."""
    keyed = _materialize(with_random_keys(df, seed))
    n = keyed.count()
    k = math.floor(n * train_pct / 100)
    (cut,) = kth_keys(keyed, [k])
    out = keyed.withColumn("part", F.when(_at_most(cut), F.lit(names[0])).otherwise(F.lit(names[1])))
    return out.drop(KEY1, KEY2)


def disjoint_samples(df: DataFrame, sizes=(10_000, 2_500), seed: int = 42, names=("a", "b")) -> DataFrame:
    """Disjoint uniform samples without replacement of the given sizes (capped by what is left).

    Rows are drawn by two hashes of their content; only the rows that were
    drawn are then looked up, so the others are neither shuffled nor stored.
    """
    content = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    hashes = {"_h1": F.xxhash64(*content), "_h2": F.xxhash64(F.lit(7919), *content)}
    keyed = _materialize(with_random_keys(df.select(*[h.alias(n) for n, h in hashes.items()]), seed))
    cuts = kth_keys(keyed, [sum(sizes[: i + 1]) for i in range(len(sizes))])
    sample = None
    for cut, name in zip(cuts, names):
        cond = _at_most(cut)
        sample = F.when(cond, F.lit(name)) if sample is None else sample.when(cond, F.lit(name))
    drawn = keyed.withColumn("sample", sample).filter(F.col("sample").isNotNull()).select(*hashes, COPY, "sample")
    rows = (df.withColumns(hashes).join(drawn.select(*hashes).distinct(), list(hashes), "left_semi")
            .groupBy(*hashes).agg(F.first(F.struct(*df.columns)).alias("_row")))
    return drawn.join(rows, list(hashes)).select("_row.*", COPY, "sample")


def combine_corpora(*samples: DataFrame) -> DataFrame:
    """Append samples by column name, keeping repeats."""
    out = samples[0]
    for s in samples[1:]:
        out = out.unionByName(s)
    return out
