"""Language identification: the kernel against counted sequences, predictions on texts that were held out."""

import random

import numpy as np
import pytest

from murai.llm import jobs, string_kernel

#: Made-up languages: syllables, some of which they share.
LANGUAGES = {"aa": "ka ti mo re su na".split(), "bb": "ka ti lö gräl vent os".split(), "cc": "мо ре на ти".split()}


def sentence(r, lang, words):
    return " ".join("".join(r.choices(LANGUAGES[lang], k=r.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_kernel_counts_shared_sequences():
    texts = ["Anna ran.", "an Ännchen, 12 anna", "x" * 40, "long " * 1000]
    padded = ["".join(c if c.isalpha() else " " for c in t.lower()) for t in texts]
    sets = [{t[i:i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in padded]
    marks, found = string_kernel.marked([*texts, None, "", "12 !"])
    want = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets] for a in sets]
    assert (marks[:4] @ marks[:4].T).tolist() == [pytest.approx(row, abs=0.02) for row in want]  # few sequences share a hash
    assert found.tolist() == [True] * 4 + [False] * 3 and not marks[4:].any()


def test_long_texts_are_marked_whole(monkeypatch):
    text = "the quick brown fox jumps over the lazy dog"
    want = string_kernel.marked([text])[0]
    monkeypatch.setattr(string_kernel, "PIECE", 5)
    assert np.array_equal(string_kernel.marked([text])[0], want)


def test_held_out_texts_get_their_language(spark, tmp_path):
    r = random.Random(3)
    rows = [(i, sentence(r, lang, r.randint(2, 60)), lang, 0.5) for i, lang in enumerate(r.choices(list(LANGUAGES), k=300))]
    rows += [(300 + i, rows[0][1], rows[0][2], None) for i in range(100)]  # copies of one text
    odd = [(1000, None, "aa", None), (1001, "", None, None), (1002, "12 %", "bb", None), (None, rows[5][1], None, None)]
    df = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, score double")
    df.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = {g.doc_id: g for g in jobs.identify_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) + 4 and [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[None].lang_pred == rows[5][2] and not got[None].held_out and all(0 <= g.score <= 1 for g in got.values())
    held_out = [row for row in rows if got[row[0]].held_out]
    assert 50 < len(held_out) < 150 and sum(got[i].lang_pred == lang for i, _, lang, _ in held_out) >= 0.97 * len(held_out)


def test_nothing_learned_means_no_language(spark):
    df = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(g) for g in string_kernel.identify_languages(df, df).collect()] == [(1, "und", 0.0)]
    assert string_kernel.identify_languages(df.limit(0), df.limit(0)).collect() == []
