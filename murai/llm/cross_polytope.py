"""Approximate nearest neighbours by largest inner product with cross-polytope hashing.

Vectors are scaled into the unit ball and lifted onto the sphere by one more coordinate, so that the largest inner
product becomes the smallest angle. A pseudo-rotation (random signs and a Hadamard transform, three times) turns a
vector; its bucket is the nearest signed axis. Each table has its own rotations. A query also probes the buckets of its
next nearest axes, and all vectors there are ranked by their exact inner products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murai.llm.scratch import stored

NEIGHBOURS = 20
#: Tables with one rotation each, and how many times as many every further rotation takes: a neighbour must be near in
#: all rotations of a table, which holds in only a third to a quarter as many tables.
TABLES, MORE_TABLES = 12, 4
#: Nearest axes that a query tries for each rotation of a table.
PROBES = 20
#: Vectors wanted in a bucket, which sets the rotations per table, and the most that one task compares at once.
BUCKET, BLOCK = 400, 4096
ROUNDS = 3
RESULT = "query_id long, rank int, vec_id long, score double"


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the length is a power of two."""
    width = 1
    while width < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
        width *= 2
    return x / math.sqrt(width)


def nearest_axes(x: np.ndarray, table: int, turn: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row the ``count`` nearest signed axes after a pseudo-rotation, and how much further each one is."""
    rng = np.random.default_rng([table, turn])
    for _ in range(ROUNDS):
        x = hadamard(x * rng.choice([-1.0, 1.0], x.shape[1]))
    both = np.concatenate([x, -x], 1)
    best = np.argsort(-both, axis=1, kind="stable")[:, :count]
    height = np.take_along_axis(both, best, 1)
    return best, height[:, :1] - height


def buckets(x: np.ndarray, table: int, turns: int, probes: int) -> np.ndarray:
    """Bucket numbers of each row, nearest first: combinations of axes with the least total loss."""
    axes, losses = zip(*(nearest_axes(x, table, turn, probes) for turn in range(turns)))
    picks = np.array([p for p in product(range(axes[0].shape[1]), repeat=turns)])
    loss = sum(losses[t][:, picks[:, t]] for t in range(turns))
    order = np.argsort(loss, axis=1, kind="stable")[:, :probes ** turns]
    number = np.zeros(order.shape, np.int64)
    for t in range(turns):
        number = number * (2 * x.shape[1]) + np.take_along_axis(axes[t][:, picks[:, t]], order, 1)
    return number


def lift(x: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Rows padded to a power of two; stored vectors get the coordinate that makes them unit length."""
    width = 1 << x.shape[1].bit_length()
    out = np.zeros((len(x), width))
    out[:, :x.shape[1]] = x / (np.linalg.norm(x, axis=1, keepdims=True) if query else longest)
    if not query:
        out[:, x.shape[1]] = np.sqrt(np.maximum(1 - (out[:, :x.shape[1]] ** 2).sum(1), 0))
    return out


def layout(count: int, size: int, tables: int = TABLES) -> tuple[int, int]:
    """Rotations per table, and tables, for ``count`` vectors of ``size`` components."""
    turns = max(1, round(math.log(max(count / BUCKET, 1)) / math.log(4 * size)))
    return turns, tables * MORE_TABLES ** (turns - 1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with finite components that are not all zero, as (vec_id, embedding) with the vector's length."""
    finite = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), "embedding", norm.alias("norm"))
            .where("norm > 0"))


def compared(queries: DataFrame, vectors: DataFrame, key: list[str], neighbours: int) -> DataFrame:
    """The best ``neighbours`` of each query among the vectors with the same key, by exact inner products."""
    def ranked(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        others = others.drop_duplicates("vec_id").sort_values("vec_id")
        own = own.drop_duplicates("vec_id")
        ids, vectors = others.vec_id.to_numpy(), np.stack(others.embedding).astype(float).T
        found = []
        for first in range(0, len(own), 1000):
            part = own.iloc[first:first + 1000]
            asked = part.vec_id.to_numpy()
            scores = np.stack(part.embedding).astype(float) @ vectors
            scores[asked[:, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :neighbours]
            found.append(pd.DataFrame({"query_id": np.repeat(asked, best.shape[1]), "vec_id": ids[best].ravel(),
                                       "score": np.take_along_axis(scores, best, 1).ravel()}))
        found = pd.concat(found)
        return found[found.score > -np.inf]

    return (queries.groupBy(*key).cogroup(vectors.groupBy(*key))
            .applyInPandas(ranked, "query_id long, vec_id long, score double"))


def search_all(queries: DataFrame, vectors: DataFrame, neighbours: int) -> DataFrame:
    """Compare every query with every vector, in blocks of both."""
    parts, blocks = (max(1, -(-df.count() // BLOCK)) for df in (queries, vectors))

    def dealt(df: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        # New names for the columns: both sides may come from one table, and cogroup could not tell them apart.
        return df.select(F.col("vec_id").alias("vec_id"), F.col("embedding").alias("embedding"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    return compared(dealt(queries, "part", parts, "block", blocks), dealt(vectors, "block", blocks, "part", parts),
                    ["part", "block"], neighbours)


def search_buckets(queries: DataFrame, vectors: DataFrame, count: int, longest: float, size: int, neighbours: int,
                   tables: int, probes: int) -> DataFrame:
    """Compare every query with the vectors in the buckets that it probes; ``longest`` is the length that scales them."""
    turns, tables = layout(count, size, tables)

    def hashed(query: bool):
        step = max(1, 1000 // probes ** (turns - 1)) if query else 1000

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, step):
                    part = batch.slice(first, step)
                    x = np.stack(part.column("embedding").to_numpy(zero_copy_only=False)).astype(float)
                    for table in range(tables):
                        numbers = buckets(lift(x, longest, query), table, turns, probes if query else 1)
                        rows = np.repeat(np.arange(len(x)), numbers.shape[1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), table, np.int32)), pa.array(numbers.ravel()),
                             part.column("vec_id").take(pa.array(rows)), part.column("embedding").take(pa.array(rows))],
                            ["table", "bucket", "vec_id", "embedding"])
        return run

    def columns(df: DataFrame) -> str:
        return f"table int, bucket long, vec_id long, embedding {dict(df.dtypes)['embedding']}"

    members = stored(vectors.select("vec_id", "embedding").mapInArrow(hashed(False), columns(vectors)), "buckets")
    sizes = (members.groupBy("table", "bucket").count()
             .select("table", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    members = members.join(sizes, ["table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).drop("blocks")
    probing = (queries.select("vec_id", "embedding").mapInArrow(hashed(True), columns(queries)).join(sizes, ["table", "bucket"])
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    return compared(probing, members, ["table", "bucket", "block"], neighbours)


def best_of(found: DataFrame, neighbours: int) -> DataFrame:
    """The best ``neighbours`` of each query, with ranks. A vector found in several places counts once."""
    nearest = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id"))), 1, neighbours)
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .groupBy("query_id").agg(nearest.alias("found")).select("query_id", F.posexplode("found").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.away")).alias("score")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner products for each query, but not the query's own row.

    ``vectors`` and ``queries`` have vec_id and embedding, all of one length. Ties go to the smaller id. Vectors that
    are null, zero or hold null or non-finite components take no part. Repeated rows count once. A bucket with more
    than ``BLOCK`` vectors is split into blocks, each searched by all of its queries.

    Vectors are hashed in bands whose lengths differ by less than a factor of two, as much shorter ones would all lie in
    nearly the same bucket. Bands of up to ``BLOCK`` vectors are searched whole. Queries that then have fewer than
    ``neighbours`` results are compared with all vectors.
    """
    vectors, queries = usable(vectors), usable(queries)
    longest, size = vectors.agg(F.max("norm"), F.max(F.size("embedding"))).first()
    if not longest:
        return vectors.sparkSession.createDataFrame([], RESULT)
    vectors = vectors.withColumn("band", F.floor(F.log2(F.lit(longest) / F.col("norm"))).cast("int"))
    bands = vectors.groupBy("band").agg(F.count("*").alias("vectors"), F.max("norm").alias("longest")).collect()
    large = [b for b in bands if b.vectors > BLOCK]
    found = [search_buckets(queries, vectors.where(F.col("band") == b.band), b.vectors, b.longest, size, neighbours,
                            tables, probes) for b in large]
    if len(large) < len(bands):
        small = [b.band for b in bands if b.vectors <= BLOCK]
        found.append(search_all(queries, vectors.where(F.col("band").isin(small)), neighbours))
    best = best_of(reduce(DataFrame.union, found), neighbours)
    if not large:
        return best
    best = stored(best, "neighbours")
    served = best.where(F.col("rank") == neighbours).select(F.col("query_id").alias("vec_id"))
    short = queries.join(served, "vec_id", "left_anti")
    if short.isEmpty():
        return best
    return best_of(best.select("query_id", "vec_id", "score").union(search_all(short, vectors, neighbours)), neighbours)
