"""Alignment of two tokenizers' tokens over the same texts.

Byte offsets where a token of both ends cut a text into groups. To find them, every token points to the token furthest to
the right that it overlaps, and all pointers jump to where their goals point until none moves: then each token points to
the last token of its group, after as many jumps as the logarithm of the longest chain.

No token of either vocabulary reaches from a visible character over a space, so texts are cut there (see ``byte_tokens``),
and a batch's distinct pieces are encoded and aligned once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murai.llm import byte_tokens
from murai.llm.byte_tokens import bytes_of, cut, ranges, slices
from murai.llm.scratch import stored

#: Bytes of text that are encoded together, or one text if it is longer.
SLICE_BYTES = 1 << 20
#: Pairs of ids, the most frequent ones, that every executor may hold; the others are joined.
HELD_PAIRS = 1_000_000


def join_groups(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, from two rising lists of end offsets that close with the same one."""
    own = np.arange(len(b_end)) + len(a_end)
    over_a, over_b = np.searchsorted(b_end, a_end) + len(a_end), np.searchsorted(a_end, b_end)
    last = a_end[over_b] == b_end
    points = np.concatenate([over_a, np.where(last, own, over_b)])
    while not np.array_equal(points, further := points[points]):
        points = further
    group = (np.cumsum(last) - 1)[points - len(a_end)]
    return group[:len(a_end)], group[len(a_end):]


class Tokenizers:
    """A byte-level vocabulary (JSON) and a SentencePiece model, with the bytes behind each of their ids."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a = byte_tokens.vocabulary(byte_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [self._bytes(i) for i in range(self.b.get_piece_size())]
        self.b_sizes, self.b_bytes = np.array(list(map(len, pieces))), pa.array(pieces, pa.binary())
        marks = [(f"{i},", f"{i}{end}") for sizes, end in ((self.a.sizes, "|"), (self.b_sizes, ";")) for i in range(len(sizes))]
        self.marks = pa.array(list(chain.from_iterable(marks)), pa.string())

    def _bytes(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[3:-1], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else self.b.id_to_piece(i).replace("▁", " ").encode()

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids by both vocabularies and their number for each piece: none where a piece's bytes don't come back."""
        texts = pieces.to_pylist()
        a_ids, a_count = self.a.encode(pieces)
        b = self.b.encode([text[1:] for text in texts], num_threads=1)
        b_count = np.fromiter(map(len, b), np.int64, len(b))
        b_ids = np.fromiter(chain.from_iterable(b), np.int64)
        owner, size = np.repeat(np.arange(len(texts)), b_count), pc.binary_length(pieces).to_numpy()
        good = np.bincount(owner, self.b_sizes[b_ids], len(texts)) == size
        kept = np.repeat(good, size)
        back = np.frombuffer(self.b_bytes.take(pa.array(b_ids[good[owner]])).buffers()[2] or b"", np.uint8)[:kept.sum()]
        differs = back != bytes_of(pieces)[0][kept]
        good[np.repeat(np.arange(len(texts)), size)[kept][differs]] = False
        return (a_ids[np.repeat(good, a_count)], b_ids[np.repeat(good, b_count)], a_count * good, b_count * good)


@lru_cache(maxsize=1)
def tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    """One pair for each Python worker."""
    return Tokenizers(byte_path, piece_path)


def align_slice(words: Tokenizers, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Tokens, groups and links of a few texts; see ``align_tokens``."""
    filled = (pc.binary_length(texts).fill_null(0)).to_numpy() > 0
    space, nothing = (pa.scalar(s, pa.large_string()) for s in (" ", ""))
    pieces, per_text = cut(pc.binary_join_element_wise(space, texts.cast(pa.large_string()).fill_null(""), nothing))
    coded = pieces.dictionary_encode()
    a, b, a_count, b_count = words.encode(coded.dictionary)
    a_group, b_group = join_groups(np.cumsum(words.a.sizes[a]), np.cumsum(words.b_sizes[b])) if len(a) else (a, b)
    a_in, b_in = np.bincount(a_group), np.bincount(b_group)

    # The groups as text: within a group the ids of one vocabulary come first, each followed by its mark.
    a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
    marks = np.empty(len(a) + len(b), np.int64)
    marks[np.arange(len(a)) + (np.cumsum(b_in) - b_in)[a_group]] = 2 * a + a_last
    marks[np.arange(len(b)) + np.cumsum(a_in)[b_group]] = 2 * (len(words.a.sizes) + b) + b_last
    text, bounds = bytes_of(words.marks.take(pa.array(marks)))
    bounds = bounds[np.append(0, np.cumsum(a_count + b_count))]

    # Links of each distinct piece: every token of one vocabulary with those of the other in its group.
    a_links = b_in[a_group]
    linked_a, linked_b = np.repeat(a, a_links), b[ranges((np.cumsum(b_in) - b_in)[a_group], a_links)]
    piece_of_a = np.repeat(np.arange(len(a_count)), a_count)
    links = np.bincount(piece_of_a, a_links, len(a_count)).astype(np.int64)
    groups = np.bincount(piece_of_a, a_last, len(a_count)).astype(np.int64)

    piece, doc = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), per_text)
    filled[doc[a_count[piece] == 0]] = False
    piece, doc = piece[filled[doc]], doc[filled[doc]]
    total = lambda values: np.bincount(doc, values[piece], len(texts)).astype(np.int64)
    spans = np.diff(bounds)
    whole = text[ranges(bounds[piece], spans[piece])]
    ends = pa.py_buffer(np.append(0, np.cumsum(total(spans))))
    written = pa.LargeStringArray.from_buffers(len(texts), ends, pa.py_buffer(whole))

    width = len(words.b_sizes)
    at = ranges((np.cumsum(links) - links)[piece], links[piece])
    key = (np.repeat(doc, links[piece]) * len(words.a.sizes) + linked_a[at]) * width + linked_b[at]
    key, times = np.unique(key, return_counts=True)
    owner, pair = np.divmod(key, width * len(words.a.sizes))
    pairs = pa.StructArray.from_arrays([pa.array((pair // width).astype(np.int32)), pa.array((pair % width).astype(np.int32)),
                                        pa.array(times.astype(np.int32))], ["a", "b", "times"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [doc_ids, *map(pa.array, map(total, (a_count, b_count, groups, links))),
         pc.binary_slice(written.cast(pa.large_binary()), 0, -1).cast(pa.string()), pa.ListArray.from_arrays(pa.array(offsets), pairs)],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (a) with those of a SentencePiece model (b) in ``docs`` (doc_id, text).

    Both encode a space and the text, without special tokens. Returns for each row doc_id, the numbers of tokens, groups
    and links (n_a, n_b, n_groups, n_links), the groups as text (``a1,a2|b1;a3|b2,b3``: ids in order) and the links: each
    pair of ids that share a group, and how many times. A text that is null or empty, or that the model doesn't give back
    as it was, has no tokens. Equal rows are aligned alike; other columns are dropped. Every machine must have the files.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizers(byte_path, piece_path)
        for batch in batches:
            for first, size in slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(first, size)
                yield align_slice(words, part.column("doc_id"), part.column("text"))

    return docs.select("doc_id", "text").mapInArrow(
        aligned, f"doc_id {dict(docs.dtypes)['doc_id']}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                 "links array<struct<a: int, b: int, times: int>>")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """How usual the links of each row are among all rows of ``aligned`` (row: a unique long, links).

    The count of a pair of ids is the number of rows that hold it. Returns row, count_sum (over the row's links) and n_best
    (links whose count is the highest that their id ``a`` reaches); rows without links are left out.

    The most frequent pairs, up to ``HELD_PAIRS``, are looked up where the rows are; what is left is joined by a shuffle.
    """
    links = aligned.select("row", F.inline("links"))
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("rows")), "link-counts")
    top = counts.groupBy("a").agg(F.max("rows").alias("top"))  # no more rows than the vocabulary has
    counts = counts.join(F.broadcast(top), "a").select("a", "b", "rows", (F.col("rows") == F.col("top")).alias("best"))
    sizes = counts.groupBy(F.floor(F.log2("rows")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, held = 1 << 62, 0
    for size in sizes:
        held += size["count"]
        if held > HELD_PAIRS:
            break
        least = 1 << size["power"]
    often = F.broadcast(counts.where(F.col("rows") >= least))
    found = links.join(often, ["a", "b"])
    if held > HELD_PAIRS:
        others = links.join(often, ["a", "b"], "left_anti")
        found = found.unionByName(others.join(counts.where(F.col("rows") < least).hint("merge"), ["a", "b"]))
    return found.groupBy("row").agg(F.sum(F.col("times") * F.col("rows")).alias("count_sum"),
                                    F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))
