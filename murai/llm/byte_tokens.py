"""Byte-level tokens of many texts at once.

No token reaches from a visible character over a space. So texts are cut there into pieces, a batch's distinct pieces are
encoded once, and most of them as one long text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from murai.llm.bpe_stream import byte_letters

#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes with which the white space beyond ASCII begins and ends. Some letters share them and are treated alike.
WIDE_FIRST = (0xC2, 0xE1, 0xE2, 0xE3)
WIDE_LAST = (*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)
#: Bytes of text that are encoded together, or one text if it is longer.
SLICE_BYTES = 1 << 22


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of strings, and where each begins and the last ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """First row and number of rows of successive parts with up to ``limit`` bytes, or one longer text."""
    ends, first = bytes_of(texts.fill_null(""))[1], 0
    while first < len(texts):
        size = max(1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1 - first)
        yield first, size
        first += size


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of texts, and the number of pieces in each text.

    A piece begins with a text or at a space that follows a visible character. (After a few punctuation marks none begins,
    as their first bytes are those of wide spaces.)
    """
    data, offsets = bytes_of(texts)
    back = [np.concatenate([np.zeros(i, np.uint8), data])[:len(data)] for i in (1, 2, 3)]
    wide = (back[1] == 0xC2) & np.isin(back[0], (0x85, 0xA0)) | (back[2] == 0xE1) & (back[1] == 0x9A)
    wide |= (back[2] == 0xE2) & np.isin(back[1], (0x80, 0x81)) | (back[2] == 0xE3) & (back[1] == 0x80)
    begins = (data == 0x20) & (back[0] > 0x20) & ~wide
    filled = np.diff(offsets) > 0
    begins[offsets[1:][filled] - 1] = False  # a lone space at the end stays with what it follows
    begins[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    return (pa.LargeStringArray.from_buffers(len(starts), bounds, pa.py_buffer(data)),
            np.diff(np.searchsorted(starts, offsets)))


class ByteVocabulary:
    """A byte-level vocabulary (JSON): its encoder, the size in bytes of each token, and the special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        byte_of = {letter: i for i, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after another, and their number for each piece. Special tokens are plain text.

        Pieces with one space in front and none at the end keep their tokens in a row of such pieces.
        """
        data, bounds = bytes_of(pieces)
        start, size = bounds[:-1], np.diff(bounds)
        second, last = data[start + (size > 1)], data[start + size - 1]
        usual = (data[start] == 0x20) & (second > 0x20) & ~np.isin(second, WIDE_FIRST) & (last > 0x20) & ~np.isin(last, WIDE_LAST)
        row = data[np.repeat(usual, size)].tobytes().decode()
        together = self.encoding.encode_to_numpy(row).astype(np.int64)
        others = list(map(self.encoding.encode_ordinary, pieces.filter(pa.array(~usual)).to_pylist()))
        ends = np.cumsum(size[usual])
        counts = np.empty(len(pieces), np.int64)
        counts[usual] = np.diff(np.searchsorted(np.cumsum(self.sizes[together]), ends, "right"), prepend=0)
        counts[~usual] = list(map(len, others))
        ids = np.concatenate([together, np.fromiter(chain.from_iterable(others), np.int64)])
        order = np.concatenate([np.flatnonzero(usual), np.flatnonzero(~usual)])
        starts = np.empty(len(pieces), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return ids[ranges(starts, counts)], counts


@lru_cache(maxsize=1)
def vocabulary(path: str) -> ByteVocabulary:
    """One vocabulary for each Python worker."""
    return ByteVocabulary(path)


def encode_bytes(docs: DataFrame, path: str) -> DataFrame:
    """The ids of every ``text`` of ``docs`` as one binary column ``tokens``: unsigned integers of two bytes each.

    ``path`` is a byte-level vocabulary of up to 65,536 tokens that every machine can read. A null text has no ids.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            for part in slices(batch.column("text"), SLICE_BYTES):
                pieces, per_text = cut(batch.column("text").slice(*part).fill_null(""))
                coded = pieces.dictionary_encode()
                ids, counts = words.encode(coded.dictionary)
                piece = coded.indices.to_numpy()
                tokens = ids.astype(np.uint16)[ranges((np.cumsum(counts) - counts)[piece], counts[piece])]
                ends = np.append(0, np.cumsum(counts[piece]))[np.append(0, np.cumsum(per_text))] * 2
                yield pa.RecordBatch.from_arrays([pa.BinaryArray.from_buffers(
                    pa.binary(), len(per_text), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(tokens)])], ["tokens"])

    return docs.select("text").mapInArrow(encoded, "tokens binary")
