import pytest

from murai.operators.influence import account_influence
from murai.plans import posts as pp
from murai.plans import reports as rp
from tests.conftest import assert_same_as_sql


def test_account_activity_matches_sql(spark, tables_dir, odd_dir):
    for d in (tables_dir, odd_dir):
        assert_same_as_sql(rp.account_activity(spark, d), rp.ACCOUNT_ACTIVITY_SQL, d)


def test_hashtag_sentiment_counts_scored_posts(spark, tables_dir):
    out = rp.hashtag_sentiment_daily(spark, tables_dir)
    assert out.filter("positive > posts OR positive_share < 0 OR positive_share > 1").count() == 0
    tags = pp.daily_hashtag_counts(spark, tables_dir)
    over = out.join(tags.withColumnRenamed("posts", "all_posts"), ["date_id", "hashtag"], "left") \
        .filter("all_posts IS NULL OR posts > all_posts")
    assert over.count() == 0


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_sentiment_by_place_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_as_sql(rp.sentiment_by_place(spark, d), rp.SENTIMENT_BY_PLACE_SQL, d)


def test_influence_equals_the_exact_solution(spark, tmp_path):
    import numpy as np
    from murai.schemas import POST_SCHEMA
    # made-up posts: a chain, a pair that mentions each other, a self-mention, a repeat and an account nobody links to
    mentions = [("a", ["b"]), ("b", ["c", "d"]), ("d", ["b"]), ("e", ["e", "b"]), ("a", ["b"]), ("f", []), (None, ["g"])]
    posts = [(i, None, None, None, None, ([], [(m, m) for m in ms], []), "t", (who, *[None] * 9), None, None)
             for i, (who, ms) in enumerate(mentions)]
    spark.createDataFrame(posts, POST_SCHEMA).write.parquet(str(tmp_path / "post_feed.parquet"))
    got = {r.screen_name: r for r in rp.account_influence(spark, str(tmp_path)).collect()}
    names = sorted("abcdefg")
    links = {(w, m) for w, ms in mentions for m in ms if w and w != m}
    step = np.full((7, 7), 1 / 7)
    for j, who in enumerate(names):
        out = [m for w, m in links if w == who]
        if out:
            step[:, j] = [(n in out) / len(out) for n in names]
    exact = np.linalg.solve(np.eye(7) - 0.85 * step, np.full(7, 0.15 / 7))
    assert sorted(got) == names
    assert all(abs(got[n].score / s - 1) < 1e-3 for n, s in zip(names, exact))
    assert got["b"].mentioned_by == 3 and got["g"].mentioned_by == 0


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_trending_hashtags_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_as_sql(rp.trending_hashtags(spark, d), rp.TRENDING_HASHTAGS_SQL, d)


def test_influence_passes_numbers_along_the_links(spark, monkeypatch):
    kept, checkpoint = [], type(spark.range(1)).checkpoint

    def keep(df, *args, **kwargs):
        kept.append(dict(df.dtypes))
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", keep)
    links = spark.createDataFrame([("a", "b"), ("c", "b")], "author string, mentioned string")
    scores = account_influence(links, spark.createDataFrame([("a",), ("b",), ("c",)], "screen_name string"))
    assert {r.screen_name: r.mentioned_by for r in scores.collect()} == {"a": 0, "b": 2, "c": 0}
    steps = [columns for columns in kept if "moving" in columns]
    assert steps and all("string" not in columns.values() for columns in steps)
