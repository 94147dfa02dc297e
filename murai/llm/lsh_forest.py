"""Near-duplicate documents with an LSH forest over MinHash signatures.

A text's signature is cut into trees. Texts that share a tree's first ``DEPTH`` values are neighbours, or its first
``DENSE_DEPTH`` values where more than ``DENSE`` different texts share the shorter prefix, as unrelated texts meet
there. Two texts with a similarity of 0.8 miss each other in all trees with a chance of 3e-6 (7e-4 in dense regions),
with 0.85 of 2e-8 (1e-5). Neighbours only propose groups: within a group, links are
decided on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murai.llm.components import connected_components
from murai.llm.flat_text import RangeHash, mix, texts_of, windows
from murai.llm.scratch import stored

WORDS, PERCENT = 5, 80
TREES, DEPTH, DENSE_DEPTH = 24, 4, 6
DENSE = 1000
#: Shingle sets that are compared at once; larger groups are compared block against block.
BLOCK_SETS = 2048

_rng = np.random.default_rng(8)
_FACTORS = _rng.integers(1, 2**62, (TREES, DENSE_DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, (TREES, DENSE_DEPTH), dtype=np.uint64)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column: first row, all distinct shingle hashes text by text, and where each text's begin."""
    for texts in texts_of(column, lower=True):
        hashes = RangeHash(texts.data)(*texts.word_bounds)
        found, at = windows(hashes, texts.word_text, words)
        owner = texts.word_text[at]
        counts = np.diff(texts.word_index)
        for width in range(1, words):  # texts with fewer words are one shingle
            short = np.flatnonzero(counts == width)
            if len(short):
                whole = sum(mix(hashes[texts.word_index[short] + i] + np.uint64(i + 1)) for i in range(width))
                found, owner = np.concatenate([found, mix(whole + np.uint64(width))]), np.concatenate([owner, short])
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        yield texts.first, found[new], np.searchsorted(owner[new], np.arange(texts.size + 1))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, set size, a 128-bit key of the set, and for each tree the hashes of both prefix lengths."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets, begins in shingle_sets(batch.column("text"), words):
                sizes = np.diff(begins)
                full = np.flatnonzero(sizes)
                keys = np.zeros((len(sizes), 2), np.uint64)
                prefixes = np.zeros((len(sizes), 2 * TREES), np.uint64)
                if len(full):
                    starts = begins[:-1][full]
                    keys[full, 0] = np.add.reduceat(mix(sets), starts)
                    keys[full, 1] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), starts)
                    for tree in range(TREES):
                        prefix = np.full(len(full), tree + 1, np.uint64)
                        for level in range(DENSE_DEPTH):
                            least = np.minimum.reduceat(sets * _FACTORS[tree, level] + _SHIFTS[tree, level], starts)
                            prefix = mix(prefix * np.uint64(31) + least)
                            if level == DEPTH - 1:
                                prefixes[full, tree] = prefix
                        prefixes[full, TREES + tree] = prefix
                flat = pa.array(prefixes.ravel().view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * 2 * TREES, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:first + len(sizes)].cast(pa.int64()), pa.array(sizes),
                     pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)), lists],
                    ["doc_id", "n_shingles", "key_a", "key_b", "prefixes"])

    return docs.select("doc_id", "text").mapInArrow(
        signed, "doc_id long, n_shingles long, key_a long, key_b long, prefixes array<long>")


def candidate_links(distinct: DataFrame) -> DataFrame:
    """A link from each text to the first of every region that it shares with others."""
    trees = distinct.select("doc_id", F.posexplode(F.slice("prefixes", 1, TREES)).alias("tree", "region"),
                            F.slice("prefixes", TREES + 1, TREES).alias("deep"))
    trees = trees.select("doc_id", "region", F.get("deep", F.col("tree")).alias("deep"))
    regions = trees.groupBy("region").agg(F.min("doc_id").alias("first"), F.count("*").alias("texts")).where("texts > 1")
    shared = trees.join(regions, "region")
    dense = shared.where(F.col("texts") > DENSE)
    firsts = dense.groupBy("deep").agg(F.min("doc_id").alias("first"))
    return (shared.where(F.col("texts") <= DENSE).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
            .unionByName(dense.select("doc_id", "deep").join(firsts, "deep")
                         .select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int, other: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets with ``100 * common >= percent * union``, directly or through others.

    From each set reached, every set not reached yet is compared: by size, then by all of its shingles. ``other`` gives
    each set's side; sets of one side are compared elsewhere unless all are on one.
    """
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    one_side, indexed = (other == other[0]).all(), len(sets)
    links, open_ = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        if not open_[root]:
            continue
        open_[root], waiting = False, [root]
        while waiting and open_.any():
            at = waiting.pop()
            if 2 * open_.sum() < indexed:  # forget the shingles of sets that were reached
                left = open_[owner]
                flat, owner, indexed = flat[left], owner[left], open_.sum()
            begin, end = np.searchsorted(flat, sets[at], "left"), np.searchsorted(flat, sets[at], "right")
            spread = np.repeat(begin - np.concatenate([[0], np.cumsum(end - begin)[:-1]]), end - begin)
            common = np.bincount(owner[spread + np.arange(len(spread))], minlength=len(sets))
            near = open_ & (100 * common >= percent * (sizes + sizes[at] - common))
            if not one_side:
                near &= other != other[at]
            for found in np.flatnonzero(near):
                links.append((int(ids[at]), int(ids[found])))
                waiting.append(found)
            open_ &= ~near
    return links


def confirmed_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirm links inside each proposed group on the texts' whole sets."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    wanted = groups.join(sizes, "component").withColumnRenamed("node", "doc_id")
    # The candidates grow with the corpus, so the texts always meet them by a merge, never by a broadcast.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id")
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(
        F.least(i, "own").alias("x"), F.greatest(i, "own").alias("y")))
    spread = (texts.withColumn("own", own).withColumn("pair", F.explode(pairs))
              .select("component", "pair.x", "pair.y", "own", "doc_id", "text"))

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sides, sets = table["doc_id"].to_numpy(), table["own"].to_numpy(), []
        for chunk in table["text"].chunks:
            for _, found, begins in shingle_sets(chunk, words):
                sets += [found[a:b] for a, b in zip(begins, begins[1:])]
        links = links_within(ids, sets, percent, sides)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return spread.groupBy("component", "x", "y").applyInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Set size, component and ``kept`` for every row of ``docs`` (doc_id, text).

    Texts are linked if their sets of ``words``-word shingles overlap in ``percent`` of their union; a text with fewer
    words is one shingle, and one without words, or null, is linked with nothing. The component is the smallest doc_id
    that links lead to, and only that document is kept. Ids should be unique: rows that repeat one count as one document
    if their texts have equal sets.
    """
    signed = stored(signatures(docs, words), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first")), "classes")
    distinct = signed.join(classes.withColumnRenamed("first", "doc_id"), ["doc_id", "key_a", "key_b"]).dropDuplicates(
        ["doc_id", "key_a", "key_b"])
    groups = connected_components(candidate_links(distinct))
    components = connected_components(confirmed_links(docs, groups, words, percent))
    labelled = classes.join(components, classes["first"] == components["node"], "left").select(
        "key_a", "key_b", F.coalesce("component", "first").alias("component_id"))
    return (signed.join(labelled, ["key_a", "key_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
