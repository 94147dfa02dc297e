"""Remove repeated byte strings from a corpus, found by sorted suffixes.

Sorting every suffix of a corpus in one place is out of the question, so strings first meet by content. Every string of
``length`` bytes has an anchor: the one of its ``GRAM``-byte pieces that hashes lowest. Equal strings have equal anchors
in the same place, and successive strings mostly share theirs, so each anchor stands for a short block of text. Blocks
whose anchor occurs once hold nothing repeated. Of equal blocks all but the first are repeats. The different blocks that
share an anchor are sorted: a suffix array, built by two-stage sorting, brings equal strings next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murai.llm.flat_text import RangeHash, mix, texts_of
from murai.llm.scratch import stored

LENGTH, GRAM = 100, 24
#: Bytes of blocks that are sorted at once; the blocks of one anchor stay together.
SORTED_BYTES = 1 << 20


def anchors(data: np.ndarray, hashes: RangeHash, length: int) -> np.ndarray:
    """For each start of a string of ``length`` bytes the place of its anchor: the leftmost piece with the lowest hash."""
    places = np.arange(len(data) - GRAM + 1)
    lowest = hashes(places, places + GRAM) & np.uint64(0xFFFFFFFF00000000) | places.astype(np.uint64)
    width, covered = length - GRAM + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def blocks(docs: DataFrame, length: int) -> DataFrame:
    """One row per anchor: its hash, the block's hash, and the first and last start (doc_id, first, last) it stands for.

    A block that already repeats one of the same slice of texts is marked ``known``, and gets a number of its own
    instead of the anchor's hash, so that the copies of a common passage don't all meet in one task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                if len(texts.data) <= length:
                    continue
                hashes = RangeHash(texts.data)
                anchor = anchors(texts.data, hashes, length)
                owner = np.repeat(np.arange(texts.size), np.diff(texts.starts))
                starts = np.flatnonzero(owner[:-length] == owner[length:])  # a text's closing newline may follow
                if not len(starts):
                    continue
                new = np.flatnonzero((np.diff(anchor[starts], prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
                first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
                at, text = anchor[first], owner[first]
                block = hashes(first, last + length) + (at - first).astype(np.uint64)
                key, doc = hashes(at, at + GRAM), batch.column("doc_id").take(pa.array(text + texts.first))
                order = np.lexsort((first, doc.to_numpy(zero_copy_only=False), block, key))
                known = np.zeros(len(order), bool)
                known[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (block[order[1:]] == block[order[:-1]])
                key = np.where(known, mix(key + text.astype(np.uint64) + first.astype(np.uint64)), key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(block.view(np.int64)), doc,
                     pa.array((first - texts.starts[text]).astype(np.int32)),
                     pa.array((last - texts.starts[text]).astype(np.int32)), pa.array(known)],
                    ["anchor", "block", "doc_id", "first", "last", "known"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"anchor long, block long, doc_id {dict(docs.dtypes)['doc_id']}, first int, last int, known boolean")


def shared_blocks(docs: DataFrame, length: int) -> DataFrame:
    """Blocks that repeat an earlier one (``repeats``), and the first of each where an anchor has different ones."""
    together = Window.partitionBy("anchor")
    ordered = together.orderBy("block", "doc_id", "first")
    return (blocks(docs, length)
            .withColumn("repeats", F.col("known") | F.coalesce(F.lag("block").over(ordered) == F.col("block"), F.lit(False)))
            .withColumn("differs", F.min("block").over(together) != F.max("block").over(together))
            .where("repeats OR differs").drop("block", "differs", "known"))


def sort_by_prefix(words: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Suffixes in order of their first ``length`` bytes; ``words`` has the eight bytes at every place as a number."""
    suffixes = suffixes[np.argsort(words[suffixes], kind="stable")]
    tied = np.arange(len(suffixes))
    group = np.cumsum(np.diff(words[suffixes], prepend=words[suffixes[:1]]) != 0)
    for depth in range(8, length, 8):
        again = np.zeros(len(tied), bool)
        same = group[1:] == group[:-1]
        again[1:] = same
        again[:-1] |= same
        tied, group = tied[again], group[again]
        if not len(tied):
            break
        key = words[suffixes[tied] + min(depth, length - 8)]
        order = np.lexsort((key, group))
        suffixes[tied] = suffixes[tied[order]]
        key, group = key[order], group[order]
        group = np.cumsum((np.diff(key, prepend=key[:1]) != 0) | (np.diff(group, prepend=group[:1]) != 0))
    return suffixes


def sort_suffixes(data: np.ndarray, words: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """The suffixes that start in the given ranges, in order of at least their first ``length`` bytes.

    Only suffixes that are smaller than their successors are sorted directly. Each other one follows from its successor:
    a scan through the buckets of first bytes, from the lowest, finds every suffix after the one it depends on.
    """
    places = np.arange(len(data))
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), len(data) - 1)
    change = change[np.searchsorted(change, places)]  # where the run of equal bytes ends
    small = data[change] < data[np.minimum(change + 1, len(data) - 1)]
    next_small = np.minimum.accumulate(np.where(small, places, len(data))[::-1])[::-1]
    cover = np.zeros(len(data) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, next_small[last] + 1, -1)
    wanted = np.cumsum(cover)[:-1] > 0
    direct = sort_by_prefix(words, np.flatnonzero(wanted & small), length)
    induced = wanted & ~small
    direct_ends = np.searchsorted(data[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    result = []

    def before(suffixes: np.ndarray) -> np.ndarray:
        previous = suffixes[suffixes > 0] - 1
        return previous[induced[previous]]

    for byte in range(256):
        parts = [np.concatenate(buckets[byte])] if buckets[byte] else []
        while parts and len(parts[-1]):  # runs of this byte depend on each other
            previous = before(parts[-1])
            parts.append(previous[data[previous] == byte])
        visited = np.concatenate([*parts, direct[direct_ends[byte]:direct_ends[byte + 1]]])
        if len(visited):
            result.append(visited)
            previous = before(visited)
            previous = previous[data[previous] > byte]
            for higher in np.unique(data[previous]):
                buckets[higher].append(previous[data[previous] == higher])
    return np.concatenate(result)


def repeated_starts(texts: list[bytes], age: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Runs of starts (block, first, last) whose string of ``length`` bytes also starts in an older block."""
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    # A byte below the next one closes the text, so that its last suffixes have a smaller-than-successor one to follow.
    data = np.frombuffer(b"".join([*texts, b"\x00" + b"\xff" * (length + 8)]), np.uint8)
    words = np.zeros(len(data) - 7, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | data[i:len(data) - 7 + i]
    last = begins[1:] - length
    order = sort_suffixes(data, words, begins[:-1], last, length)
    block = np.searchsorted(begins, order, "right") - 1
    real = block < len(texts)
    order, block = order[real], block[real]
    real = order <= last[block]
    order, block = order[real], block[real]
    common = np.ones(len(order), bool)  # whether the common prefix with the one before has the full length
    common[0] = False
    for depth in range(0, length, 8):
        word = words[order + min(depth, length - 8)]
        common[1:] &= word[1:] == word[:-1]
    groups = np.flatnonzero(~common)
    oldest = np.repeat(np.minimum.reduceat(age[block], groups), np.diff(np.append(groups, len(order))))
    starts = np.sort(order[age[block] > oldest])
    if not len(starts):
        return []
    block = np.searchsorted(begins, starts, "right") - 1
    new = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(block, prepend=-1) != 0))
    ends = np.append(new[1:], len(starts)) - 1
    return list(zip(block[new].tolist(), (starts[new] - begins[block[new]]).tolist(), (starts[ends] - begins[block[new]]).tolist()))


def sorted_repeats(docs: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Repeats (doc_id, first, last) among the different blocks of each anchor."""
    id_type = dict(docs.dtypes)["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, own in zip(batch.column("doc_id"), batch.column("text").to_pylist(), batch.column("blocks").to_pylist()):
                data = text.encode()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b["anchor"] for b in own], pa.int64()), pa.array([doc.as_py()] * len(own), doc.type),
                     pa.array([b["first"] for b in own], pa.int32()),
                     pa.array([data[b["first"]:b["last"] + length] for b in own], pa.binary())], ["anchor", "doc_id", "first", "bytes"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            docs_, firsts = table["doc_id"].to_numpy(), table["first"].to_numpy()
            age = np.empty(len(docs_), np.int64)
            age[np.lexsort((firsts, docs_))] = np.arange(len(docs_))
            runs = np.array(repeated_starts(table["bytes"].to_pylist(), age, length), np.int64).reshape(-1, 3)
            return pa.RecordBatch.from_arrays(
                [pa.array(docs_[runs[:, 0]]), pa.array((firsts[runs[:, 0]] + runs[:, 1]).astype(np.int32)),
                 pa.array((firsts[runs[:, 0]] + runs[:, 2]).astype(np.int32))], ["doc_id", "first", "last"])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("bytes").nbytes
            if size >= SORTED_BYTES:
                table = pa.Table.from_batches(held)
                anchor = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if whole:
                    yield found(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
                size = sum(b.column("bytes").nbytes for b in held)
        if held:
            yield found(pa.Table.from_batches(held))

    own = shared.where("NOT repeats").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("blocks"))
    pieces = (docs.select("doc_id", "text").join(own, "doc_id")
              .mapInArrow(cut, f"anchor long, doc_id {id_type}, first int, bytes binary"))
    return (pieces.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compared, f"doc_id {id_type}, first int, last int"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every row of ``docs`` (doc_id, text) without its repeated strings.

    A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a smaller doc_id, or further
    ahead in the same text. Returns the text's size, the removed spans (start, end) and the bytes kept. Null texts count
    as empty. Ids should be unique.
    """
    shared = stored(shared_blocks(docs, length), "blocks")
    runs = (shared.where("repeats").select("doc_id", "first", "last").unionByName(sorted_repeats(docs, shared, length))
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs")))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, sizes = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data, own_spans = (text or "").encode(), []
                for run in sorted(own or [], key=lambda r: r["first"]):
                    if own_spans and run["first"] <= own_spans[-1]["end"]:
                        own_spans[-1]["end"] = max(own_spans[-1]["end"], run["last"] + length)
                    else:
                        own_spans.append({"start": run["first"], "end": run["last"] + length})
                edges = [0, *(e for s in own_spans for e in (s["start"], s["end"])), len(data)]
                spans.append(own_spans)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    return docs.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(
        removed, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
