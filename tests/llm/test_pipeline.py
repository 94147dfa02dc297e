"""The stages from documents to tokens, one after another, on a small table with odd rows and clashing column names."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, secrets int, copies int, row string"


def documents():
    r = random.Random(8)
    words = ["".join(r.choices("aeiou", k=1) + r.choices("bcdfglmnrst", k=2) + r.choices("aeiou", k=2)) for _ in range(400)]
    texts = [" ".join(r.choices(words, k=80)) for _ in range(60)]
    texts[1] = "password=abc123xyz " + texts[1]  # made up for the test
    rows = [(i, t, "xx", "ab"[i % 2], len(t), i, None, "r") for i, t in enumerate(texts)]
    copies = [(100 + i, texts[5] + " end" * (i % 2), "xx", "a", None, 1, 1, None) for i in range(20)]
    odd = [rows[7], (None, texts[9], None, None, None, None, None, None), (200, None, "xx", "a", 0, 1, 1, ""), (201, "", "xx", "a", 0, 1, 1, ""),
           (202, "too short", "xx", None, 9, 1, 1, "")]
    return rows + copies + odd


def test_every_stage_works_on_what_the_one_before_kept(spark):
    docs, rows = spark.createDataFrame(documents(), COLUMNS), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test")
        assert docs.schema.simpleString() == spark.createDataFrame([], COLUMNS).schema.simpleString(), name
        rows[name] = docs.collect()
    good, unique, masked, mixed = (rows[name] for name, _ in corpus_pipeline.STAGES[:-1])
    assert {r.doc_id for r in good} == {None, *range(60), *range(100, 120)} and len(good) == 82
    assert sorted(r.doc_id for r in unique if r.doc_id is not None) == list(range(60)) and len(unique) == 61
    assert {r.doc_id: r.text for r in masked if r.doc_id != 1} == {r.doc_id: r.text for r in unique if r.doc_id != 1}
    [secret] = [r for r in masked if r.doc_id == 1]
    assert secret.text.startswith("[secret] ") and secret.n_chars == len(secret.text) and secret.secrets == 1
    words = sum(len(r.text.split()) for r in masked)
    assert sum(len(r.text.split()) for r in mixed) == pytest.approx(1.5 * words, rel=0.05)
    assert {(r.doc_id, r.text) for r in mixed} <= {(r.doc_id, r.text) for r in masked}
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert len(encoded) == len(mixed) and all(r.ids for r in encoded)


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
