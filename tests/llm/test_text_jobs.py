"""Deduplication, search, mixing, encoding and shards against brute force or a round trip, on small odd tables."""

import os
import random
import zlib

import numpy as np
import pytest

from murai.llm import bpe_stream, cross_polytope, jobs, lsh_forest, shard_order, source_schedule, suffix_repeats
from murai.llm.components import connected_components

DOCS = "doc_id long, text string, source string"


def _texts(seed=4, copies=60):
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 7))) for _ in range(300)]
    base = [[r.choice(words) for _ in range(r.randint(1, 150))] for _ in range(40)]
    texts = [None, "", " \n", "one", "One ", "two words", "x" * 3000]
    for _ in range(copies):
        words_ = list(r.choice(base))
        for _ in range(r.choice([0, 0, 1, 3, 8])):
            words_[r.randrange(len(words_))] = r.choice(words)
        texts.append(" ".join(words_))
    return texts + texts[-5:]


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (301, 300), (300, 301)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100} | {200 + i: 100 for i in range(50)} | {300: 300, 301: 300}


@pytest.mark.parametrize("block", [2048, 4])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lsh_forest, "BLOCK_SETS", block)
    texts = _texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    rows = lsh_forest.near_duplicates(df, words=3, percent=85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, label))]
    assert lsh_forest.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("length", [30, 100])
def test_repeats_match_a_scan_of_all_strings(spark, length):
    texts = [*_texts(), "ab" * 400, "a" * 130]
    seen, want = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        want.append((len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = suffix_repeats.remove_repeats(df, length).orderBy("doc_id").collect()
    assert [(r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in rows] == want


@pytest.mark.parametrize("block", [4096, 300])
def test_neighbours_are_mostly_the_true_ones(spark, monkeypatch, block):
    monkeypatch.setattr(cross_polytope, "BLOCK", block)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    x[700:800] = x[700]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = cross_polytope.nearest_neighbours(df, df.where("vec_id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 1500, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert len(own) == 20 and all(s == pytest.approx(scores[v]) for _, v, s in own)
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & {v for _, v, _ in own})
    assert len(found) == 75 * 20 and hits >= 0.9 * len(found)


@pytest.mark.parametrize("count, rotations", [(10 ** 5, 1), (10 ** 7, 2)])
def test_true_neighbours_share_a_bucket_at_every_table_size(count, rotations):
    x = np.random.default_rng(3).normal(size=(2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = np.argsort(-(x[:40] @ x.T), axis=1)[:, 1:21]
    turns, tables = cross_polytope.layout(count, 64)
    met = np.zeros(near.shape, bool)
    for table in range(tables):
        own = cross_polytope.buckets(cross_polytope.lift(x, 1, False), table, turns, 1)[:, 0]
        probed = cross_polytope.buckets(cross_polytope.lift(x[:40], 1, True), table, turns, cross_polytope.PROBES)
        met |= (own[near][:, :, None] == probed[:, None]).any(2)
    assert turns == rotations and met.mean() >= 0.9, met.mean()


@pytest.mark.parametrize("count, block, stretch", [(12, 4096, 1), (12, 5, 1), (1500, 300, 100)])
def test_no_query_lacks_neighbours(spark, monkeypatch, count, block, stretch):
    monkeypatch.setattr(cross_polytope, "BLOCK", block)
    x = np.random.default_rng(5).normal(size=(count, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[1] *= stretch
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    asked = range(0, count, max(1, count // 50))
    found = cross_polytope.nearest_neighbours(df, df.where(df.vec_id.isin(*asked))).collect()
    hits = 0
    for q in asked:
        scores = x @ x[q]
        scores[q] = -np.inf
        own = {r.vec_id for r in found if r.query_id == q}
        assert len(own) == min(20, count - 1)
        hits += len(own & set(np.argsort(-scores)[:len(own)]))
    assert hits >= 0.9 * len(found)


def test_mixture_reaches_its_targets(spark):
    r = random.Random(1)
    rows = [(i, "w " * r.choice([0, 1, 30, 900, 4000]), r.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(300)]
    df = spark.createDataFrame([*rows, rows[5], (999, None, "b")], DOCS)
    got = source_schedule.mix_sources(df).collect()
    assert len(got) == 302 and all(0 <= g.taken <= 2 * g["size"] for g in got)
    targets = {g.source: (g.target, g.source_size) for g in got}
    for source, (target, size) in targets.items():
        assert sum(g.taken for g in got if g.source == source) == pytest.approx(target, abs=1) and target <= 2 * size + 1e-6
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    assert sorted(map(str, got)) == sorted(map(str, source_schedule.mix_sources(df.repartition(5)).collect()))


def test_encoding_equals_the_tokenizer_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*_texts(), "It'S 12 <|endoftext|> ΣΑΣ İ 中文😀 </w>", "a\x1cb\x85c\xa0d", "the" * 3000, "!?" * 2000]
    rows = bpe_stream.encode_texts(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS), path).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    vocabulary = bpe_stream.Vocabulary(path)
    assert "".join(vocabulary.restore(library.encode("naïve 中文 x", add_special_tokens=False).ids)) == "naïve 中文 x "


def test_shards_hold_every_sequence_once_and_can_be_resumed(spark, tmp_path):
    texts = [None, "", "é\n" * 50, *("t%d " % i * (i % 40) for i in range(200))]
    table = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("CAST(text AS BINARY) AS tokens").repartition(3)
    table.write.parquet(f"{tmp_path}/tokens")
    stored = spark.read.parquet(f"{tmp_path}/tokens")
    total = shard_order.write_training_order(stored, f"{tmp_path}/shards", b"\xff", key=3, tokens=64, shard_records=50)
    records = shard_order.read_records(spark, f"{tmp_path}/shards", 64, 1, 50).orderBy("slot").collect()
    assert [r.slot for r in records] == list(range(total)) and {len(r.record) for r in records} == {64}
    assert sum(r.record.count(b) for r in records for b in b"\n") == sum((t or "").count("\n") for t in texts)
    later = shard_order.read_records(spark, f"{tmp_path}/shards", 64, 1, 50, first=70).collect()
    assert sorted(r.slot for r in later) == list(range(70, total))
    for n in (1, 2, 5, 1000):
        assert sorted(shard_order.permute(np.arange(n), n, 9)) == list(range(n))


def test_shards_hold_the_ids_of_the_vocabulary(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    texts = [" The first text,  naïve.\n", None, "", "and another one " * 20, "<|endoftext|> \xa0中文\u2003 x  ", *(t or "" for t in _texts())]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, tokens int").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    end = library.token_to_id("<|endoftext|>")
    library.encode_special_tokens = True
    ids = [i for text in texts for i in [*library.encode(text or "", add_special_tokens=False).ids, end]]
    size = shard_order.SEQUENCE_TOKENS
    ids += [end] * (-len(ids) % size)
    want = {zlib.crc32(np.array(ids[at:at + size], "<u2").tobytes()) for at in range(0, len(ids), size)}
    records = jobs.shard_documents(spark, str(tmp_path)).collect()
    assert len(records) == len(want) > 1 and {r.checksum for r in records} == want and {r.n_tokens for r in records} == {size}


def test_empty_tables_have_no_shards(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.shard_documents(spark, str(tmp_path)).collect() == []
