"""Alignment of two tokenizers against a plain walk over both token lists, with odd texts among the rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from murai.llm import jobs, token_alignment
from murai.llm.bpe_stream import byte_letters

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def texts():
    r = random.Random(6)
    odd = [None, "", " ", "  a", "a  b \n c", "x\n y\r\n\tz", "naïve “quoted” …  wide　space\xa0and\x85next 中文 😀 text", "a▁b", "▁",
           "<|endoftext|> <s> </s> <0x41> <unk>", "zzzz" * 3000, "1234567890" * 20, "don't we'll 'tis", "tail   ", "  line", "\0 nul \x7f",
           "\x1c a\x1d b\x1e c\x1f d", "ก็ ภาษาไทย", "é combining ́ mark"]
    signs = [chr(c) for c in (*range(32, 127), 0xE9, 0xA0, 0x85, 0x2019, 0x2003, 0x4E2D, 0x1F600, 9, 10, 13)] + [" "] * 60
    odd += ["".join(r.choices(signs, k=r.randint(1, 120))) for _ in range(300)]
    return odd + odd[-3:]


def by_hand(text, a_words, b_words, a_bytes, b_bytes):
    """Groups of ids, or none."""
    if not text:
        return []
    a, b = a_words.encode(" " + text, add_special_tokens=False).ids, b_words.encode(text)
    whole = (" " + text).encode()
    if b"".join(map(a_bytes, a)) != whole or b"".join(map(b_bytes, b)) != whole:
        return []
    ends = [np.cumsum([len(size(i)) for i in ids]).tolist() for ids, size in ((a, a_bytes), (b, b_bytes))]
    groups, i, j = [], 0, 0
    for end in sorted({*ends[0]} & {*ends[1]}):
        k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


@pytest.mark.parametrize("held", [10 ** 6, 40])
def test_alignment_matches_a_plain_walk(spark, tmp_path, monkeypatch, held):
    sentencepiece, tokenizers = pytest.importorskip("sentencepiece"), pytest.importorskip("tokenizers")
    monkeypatch.setattr(token_alignment, "HELD_PAIRS", held)
    folder = os.environ["TOKENIZER_DIR"]
    a_words = tokenizers.Tokenizer.from_file(os.path.join(folder, BYTES))
    a_words.encode_special_tokens = True
    b_words = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    of_letter = {letter: i for i, letter in enumerate(byte_letters())}
    a_bytes = lambda i: bytes(of_letter[c] for c in a_words.id_to_token(i))
    b_bytes = lambda i: bytes([i - 3]) if b_words.is_byte(i) else b_words.id_to_piece(i).replace("▁", " ").encode()
    rows = texts()
    groups = [by_hand(text, a_words, b_words, a_bytes, b_bytes) for text in rows]
    links = [Counter((x, y) for a, b in own for x in a for y in b) for own in groups]
    count = Counter(pair for own in links for pair in own)
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, links int")
    df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.align_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert len(got) == len(rows) and sum(not own for own in groups) < 12
    for text, own, pairs, row in zip(rows, groups, links, got):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        want = (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), pairs.total(),
                sum(n for pair, n in pairs.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in pairs.items()),
                hashlib.sha256(written.encode()).hexdigest() if own else "")
        assert tuple(row)[1:] == want, text


def test_pointers_jump_over_long_chains():
    a, b = np.array([*range(2, 4001, 2), 4001]), np.array([*range(1, 4001, 2), 4001])
    groups = token_alignment.join_groups(np.append(a, [4002, 4005]), np.append(b, [4002, 4003, 4005]))
    assert [g.tolist() for g in groups] == [[0] * len(a) + [1, 2], [0] * len(b) + [1, 2, 2]]


def test_empty_tables_have_no_alignment(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.align_documents(spark, str(tmp_path)).collect() == []
