"""Hand-worked feature vectors and edge cases on small rows built here."""

import pytest
from pyspark.sql import functions as F

from murai.functions import payload as pl
from murai.functions import text as tx
from murai.functions import time as tm
from murai.operators.features import extract_features, ngram_counts
from murai.operators.lexicon_sets import LexiconSets
from murai.schemas import FEATURE_NAMES
from murai.sources.lexicon import load_lexicon

ENGLISH = ["bad,-3", "good,3", "haha,3", "lol,3", "not good,-2"]
MALAY = ["hina,-3", "buruk,-3", "suka,-2", "baik,3", "haha,3", "baik,2", "lol,3", "suka,3"]

EXAMPLES = [
    ("Hello!! bad day :(", [18, 11, 0, 3, 0, 2, 2, 3, 0, -3, 0, 0, 0, 0, 1]),
    ("", [0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0]),
    ("good good GOOD", [14, 12, 0, 2, 0, 0, 0, 1, 3, 0, 0, 0, 0, 0, 0]),
    ("haha lol", [8, 7, 0, 1, 0, 0, 0, 2, 12, 0, 0, 0, 0, 0, 0]),
    ("not good", [8, 7, 0, 1, 0, 0, 0, 2, 3, 0, 0, 0, 0, 0, 0]),
    ("suka baik", [9, 8, 0, 1, 0, 0, 0, 2, 5, 0, 0, 0, 0, 0, 0]),
    ("suka\nbaik vivid?", [16, 13, 0, 2, 1, 0, 0, 2, 0, 0, 0, 0, 0, 0, 1]),
    ("#a @b http://x.co https://y.co :D", [33, 18, 0, 4, 0, 0, 11, 5, 0, 0, 1, 1, 1, 1, 1]),
    ("I can't wait, it's 2day_ok we'll `go`", [37, 23, 1, 6, 0, 0, 7, 9, 0, 0, 0, 0, 0, 0, 0]),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    lines = [("english", i + 1, w) for i, w in enumerate(ENGLISH)] + [("malay", i + 1, w) for i, w in enumerate(MALAY)]
    return LexiconSets.from_table(load_lexicon(spark.createDataFrame(lines, "lexicon string, line_no int, line string")))


def test_feature_vectors(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EXAMPLES)], "id int, text string")
    got = {r.id: [r[n] for n in FEATURE_NAMES] for r in extract_features(df, lexicon).collect()}
    for i, (_, want) in enumerate(EXAMPLES):
        assert got[i] == [float(v) for v in want], EXAMPLES[i][0]


def test_cleaner_example(spark):
    df = spark.createDataFrame([("I can't wait, it's 2day_ok we'll `go`",), ("'stop n00b 12 34x",)], "t string")
    out = [r.c for r in df.select(tx.clean_text(F.lower("t")).alias("c")).collect()]
    assert out == ["i can't wait it's day ok we ll go", "'stop n00b x"]


def test_lexicon_rules(spark):
    # made-up lexicon lines with the awkward shapes real lists carry
    lines = [("malay", 1, "suka,-2"), ("malay", 2, '"sangat, baik",x'), ("malay", 3, " kereta,2\r"),
             ("malay", 4, "suka,3"), ("malay", 5, "kosong,0"), ("malay", 6, "noscore"), ("malay", 7, "Jem,-2")]
    table = load_lexicon(spark.createDataFrame(lines, "lexicon string, line_no int, line string"))
    got = {r.word: (r.score, r.line_no) for r in table.collect()}
    assert got == {"suka": (3, 4), "kereta": (2, 3), "kosong": (0, 5), "Jem": (-2, 7)}


def test_time_keys_edges(spark):
    rows = [(42, "Sat Apr 30 16:00:00 +0000 2016"), (1, "Sat Apr 30 15:59:59 +0000 2016"),
            (2, "Sun May 01 00:00:00 +0800 2016"), (3, "2016-04-30T16:00:00Z"), (4, None)]
    df = spark.createDataFrame(rows, "id long, c string").withColumn("u", tm.parse_created_at("c"))
    df = df.withColumn("l", tm.local_time("u")).withColumns(tm.time_keys("l"))
    got = {r.id: r for r in df.select("id", "hour_id", "month_id", "date_id", tm.iso_utc("u").alias("iso"),
                                      tx.document_key("id", "date_id").alias("k")).collect()}
    assert (got[42].hour_id, got[42].month_id, got[42].date_id, got[42].k) == (0, 201605, 20160501, "42-20160501")
    assert (got[1].hour_id, got[1].month_id, got[1].date_id) == (23, 201604, 20160430)
    assert got[42].iso == got[2].iso == "2016-04-30T16:00:00.000000Z"
    assert got[3].iso is None and got[4].k is None


def test_string_and_payload_edges(spark):
    df = spark.createDataFrame([('<a href="x">Web &amp; App</a>', "café", bytearray(b"a\xffb"), 'xx{"a":{"b":1}}yy'),
                                (None, None, None, "none")], "s string, t string, b binary, j string")
    got = df.select(tx.strip_html("s").alias("s"), tx.fold_ascii("t").alias("t"), pl.decode_payload("b").alias("b"),
                    pl.extract_json("j").alias("j")).collect()
    assert tuple(got[0]) == ("Web &amp; App", "caf", "ab", '{"a":{"b":1}}')
    assert tuple(got[1]) == (None, None, None, None)


def test_entity_joining(spark):
    df = spark.createDataFrame([([("KL",), ("msia",)],), ([],), (None,)], "tags array<struct<text:string>>")
    assert [r.j for r in df.select(tx.join_entities("tags", "text").alias("j")).collect()] == ["KL,msia", "", ""]


def test_bigrams(spark):
    df = spark.createDataFrame([(1, "a b a b"), (2, "a")], "id int, text string")
    got = sorted((r["id"], r["gram"], r["count"]) for r in ngram_counts(df, 2).collect())
    assert got == [(1, "a b", 2), (1, "b a", 1)]


def test_feature_plan_has_no_python_and_no_exchange(spark, lexicon):
    df = spark.createDataFrame([(1, "x")], "id int, text string")
    plan = extract_features(df, lexicon)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_feed_filter_terms_and_box(spark):
    from murai.operators.filters import box_match, term_match
    rows = [("#msia today", None), ("MSIA!", None), ("Malaysia's best", None), ("malaysian food", None),
            ("nothing", "[[[104.53,6.72],[105,6.72],[105,7],[104.53,7]]]"),
            ("nothing", "[[[2.2,48.8],[2.4,48.8],[2.4,48.9],[2.2,48.9]]]"), (None, "not json")]
    df = spark.createDataFrame(rows, "text string, coords string")
    got = [(r.t, r.b) for r in df.select(term_match(F.col("text")).alias("t"), box_match(F.col("coords")).alias("b")).collect()]
    assert [t for t, _ in got] == [True, True, True, False, False, False, None]
    assert [b for _, b in got] == [None, None, None, None, True, False, None]


def test_split_invalid_reasons(spark):
    from murai.operators.documents import split_invalid
    df = spark.createDataFrame([(None, "", None), ("1", "a", "b")], "id string, user_mentions_name string, text string")
    got = [(r.valid, r.reason) for r in split_invalid(df, ["id", "user_mentions_name", "text"]).collect()]
    assert got == [(False, "id,text"), (True, None)]


def test_read_lexicon_files(spark, tmp_path):
    from murai.sources.lexicon import read_lexicon_files
    (tmp_path / "en.txt").write_text("good,3\r\nbad,-3\r\ngood,2\r\n")
    (tmp_path / "ms.txt").write_text("baik,3\nburuk,-3\n")
    lines = read_lexicon_files(spark, {"english": str(tmp_path / "en.txt"), "malay": str(tmp_path / "ms.txt")})
    got = sorted((r.lexicon, r.word, r.score, r.line_no) for r in load_lexicon(lines).collect())
    assert got == [("english", "bad", -3, 2), ("english", "good", 2, 3), ("malay", "baik", 3, 1), ("malay", "buruk", -3, 2)]


def test_work_folders_are_fresh_and_under_the_shared_root(spark):
    from murai.session import shared_root, work_dir
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b
    root = shared_root(spark).replace("file:", "")
    assert a.replace("file:", "").startswith(root) and b.replace("file:", "").startswith(root)
