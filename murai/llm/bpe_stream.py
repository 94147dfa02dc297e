"""Byte-pair encoding as a left-to-right transducer with bounded look-ahead, and the matching decoder.

Applying merges in order of rank needs the whole piece at once. A sequence of tokens is what the merges would give
exactly if every two neighbours in it are what the merges give for those two alone. So the last token of every prefix
follows from shorter prefixes, read from left to right. No later token can start further back than the longest
token reaches: once the prefixes within that look-ahead agree on a token, it is stable and leaves the buffer.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Words, and as many pieces, remembered per Python worker before the older half of them is forgotten.
CACHED_WORDS = 500_000
ASCII_SPACED = regex.compile(r"[^ \t-\r]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """A tokenizer file (JSON) whose words end with a suffix: its tokens, merges, split pattern and special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = model["vocab"]
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.rank = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.letters = byte_letters()
        products = {*self.letters, *(c + self.suffix for c in self.letters), *map("".join, self.rank)}
        self.lookahead = max(len(p.removesuffix(self.suffix)) for p in products)
        #: For each token, which left neighbours fit; None for what is only the end of some token.
        self.fits = dict.fromkeys((p[i:] for p in products for i in range(1, len(p)))) | {p: {} for p in products}
        splits = spec["pre_tokenizer"]["pretokenizers"]
        self.pieces = regex.compile(next(s["pattern"]["Regex"] for s in splits if s["type"] == "Split"))
        self.marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def merged(self, symbols: list[str]) -> list[str]:
        """Merge by rank, lowest first; used on two tokens at a time."""
        while len(symbols) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            at = ranks.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def follows(self, left: str, right: str) -> bool:
        """Whether the merges give exactly these two neighbours (or ``right`` alone, after an empty ``left``)."""
        body = right.removesuffix(self.suffix) if len(right) > len(self.suffix) else right
        symbols = [*left, *body[:-1], body[-1] + right[len(body):]]
        return self.merged(symbols) == ([left, right] if left else [right])

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one piece, each as soon as it is stable. The buffer holds a few look-aheads of symbols."""
        text, begins, lasts = "", [0], [""]
        symbols = iter(symbols)
        ahead = "".join(islice(symbols, 3 * self.lookahead))
        while ahead:
            text += ahead
            ahead = "".join(islice(symbols, 3 * self.lookahead))
            self._read(text, begins, lasts, closes=not ahead)
            stable = len(text)
            if ahead:
                live = set(range(stable - self.lookahead + 1, stable + 1))
                while len(live) > 1:
                    furthest = max(live)
                    live.remove(furthest)
                    live.add(begins[furthest])
                stable = live.pop()
            yield from self._path(begins, lasts, stable)
            text, lasts, begins = text[stable:], lasts[stable:], [max(b - stable, 0) for b in begins[stable:]]

    def _read(self, text: str, begins: list[int], lasts: list[str], closes: bool) -> None:
        """Find the last token of every further prefix: the only one that follows what stands before it."""
        last = len(text)
        for end in range(len(begins), last + 1):
            token, begin = self.suffix if closes and end == last else "", end
            while True:
                begin -= 1
                token = text[begin] + token
                lefts = self.fits[token]
                if lefts is not None:
                    left = lasts[begin]
                    fits = lefts.get(left)
                    if fits is None:
                        fits = lefts[left] = self.follows(left, token)
                    if fits:
                        break
            begins.append(begin)
            lasts.append(token)

    @staticmethod
    def _path(begins: list[int], lasts: list[str], end: int) -> list[str]:
        """The tokens that lead to a position, without what was emitted before."""
        path = []
        while end:
            path.append(lasts[end])
            end = begins[end]
        return path[::-1]

    def split(self, word: str) -> list[str]:
        """Pieces of a text without special tokens: composed, lower-cased letter by letter, then split."""
        return self.pieces.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())

    def encode_piece(self, piece: str) -> list[int]:
        plain = piece.isascii() and piece.isprintable()
        return [self.ids[token] for token in self.stream(
            piece if plain else map(self.letters.__getitem__, piece.encode()))]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens as written in the vocabulary, parted by blanks."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def restore(self, ids: Iterable[int]) -> Iterator[str]:
        """The text behind the ids, piece by piece: bytes wait until they form whole characters."""
        byte_of = {letter: i for i, letter in enumerate(self.letters)}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for token in map(self.tokens.__getitem__, ids):
            if token in self.special:
                yield state.decode(b"", True) + token
                continue
            ends = bool(self.suffix) and token.endswith(self.suffix) and token != self.suffix
            body = token.removesuffix(self.suffix) if ends else token
            yield state.decode(bytes(map(byte_of.__getitem__, body)), ends) + " " * ends
        yield state.decode(b"", True)


Entry = tuple[bytes, str]


class Remembered(dict):
    """Results of a function by its argument; two generations keep the size constant."""

    def __init__(self, function: Callable[[str], Entry]):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, key: str) -> Entry:
        entry = self.older.get(key) or self.function(key)
        if len(self) >= CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        if len(key) < 100:
            self[key] = entry
        return entry


class Encoder:
    """Encodes texts to entries: int32 ids as bytes, and the text that they decode to."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces, self.words = Remembered(self._piece), Remembered(self._word)

    def _piece(self, piece: str) -> Entry:
        ids = self.vocabulary.encode_piece(piece)
        return pack(f"{len(ids)}i", *ids), self.vocabulary.decode(ids)

    def _word(self, word: str) -> Entry:
        entries = [self.pieces[piece] for piece in self.vocabulary.split(word)]
        return entries[0] if len(entries) == 1 else (b"".join([e[0] for e in entries]), " ".join([e[1] for e in entries]))

    def text(self, text: str) -> list[Entry]:
        """Entries of a whole text: special tokens first, then words, which no token spans."""
        if "<" in text and self.vocabulary.marks.search(text):
            parts, at = [], 0
            for mark in self.vocabulary.marks.finditer(text):
                special = self.vocabulary.special[mark[0]]
                parts += [*self.text(text[at:mark.start()]), (pack("i", special), mark[0])]
                at = mark.end()
            return parts + self.text(text[at:])
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")  # Python takes these for blanks, the vocabulary doesn't
        return [entry for word in (ASCII_SPACED.findall(text) if odd else text.split()) if (entry := self.words[word])[0]]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file."""
    return Encoder(Vocabulary(path))


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """Token ids (array<int>) of every text of ``docs`` (doc_id, text), and the text they decode to.

    ``path`` is a tokenizer file that every machine can read. A null text counts as empty and has no ids; repeated
    rows are encoded alike; other columns are dropped.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = [words.text(text or "") for text in part.column("text").to_pylist()]
                values = [b"".join([ids for ids, _ in row]) for row in rows]
                offsets = np.cumsum([0, *map(len, values)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(values), np.int32)))
                decoded = pa.array([" ".join([text for _, text in row]) for row in rows], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>, decoded string")

