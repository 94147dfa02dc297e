import math

from pyspark.sql import functions as F

from murai.operators import forest as fo
from murai.operators import sampling as sa
from murai.plans import training as tr
from murai.schemas import FEATURE_NAMES
from murai.sources.tables import read_table
from tests.conftest import rows_of


def test_model_jobs(spark, tables_dir):
    summary = tr.train_sentiment_model(spark, tables_dir).first()
    corpus = read_table(spark, tables_dir, "labeled_corpus").filter("sentiment IS NOT NULL AND text IS NOT NULL")
    assert summary.train_rows + summary.test_rows == corpus.count()
    assert math.isclose(summary.test_error, summary.errors / summary.test_rows)

    trees = tr.train_forest(spark, tables_dir).collect()
    assert len(trees) == 100
    assert all(t.depth <= 4 and t.nodes == 2 * t.leaves - 1 and t.num_classes == 2 for t in trees)

    pred = tr.predict_sentiment(spark, tables_dir)
    probs = tr.class_probabilities(spark, tables_dir)
    assert pred.filter("votes < 50 OR votes > 100").count() == 0
    joined = pred.withColumn("k", F.monotonically_increasing_id()).join(
        probs.withColumn("k", F.monotonically_increasing_id()), ["k", "id"])
    assert joined.filter("abs(prob_0 + prob_1 - 1) > 1e-9").count() == 0
    assert joined.filter("prediction <> CASE WHEN prob_1 > prob_0 THEN 1 ELSE 0 END").count() == 0

    same = tr.save_load_model(spark, tables_dir)
    assert same.filter("before <> after").count() == 0


def test_votes_follow_the_nodes(spark, tables_dir):
    m = tr.trained_model(spark, tables_dir)
    forest = fo.load_forest(spark, m.path)
    feats = tr.feature_table(spark, tables_dir).limit(40)
    voted = fo.tree_votes(feats, forest).collect()
    for r in voted:
        assert r["_tree_votes"] == fo.walk(forest, {f: r[f] for f in FEATURE_NAMES})
    nodes = tr.describe_forest(spark, tables_dir)
    assert nodes.filter("is_leaf AND (feature IS NOT NULL OR prediction IS NULL)").count() == 0
    assert nodes.filter("NOT is_leaf AND (threshold IS NULL OR left IS NULL)").count() == 0


def test_permutation_importance_laws(spark, tables_dir):
    imp = tr.permutation_importance(spark, tables_dir).collect()
    assert len(imp) == 15
    assert math.isclose(sum(r.gini_importance for r in imp), 1.0, rel_tol=1e-9)
    for r in imp:
        assert -1 <= r.importance <= 1 and r.gini_importance >= 0
        if r.gini_importance == 0:
            assert r.importance == 0


def test_compare_feature_sets_shape(spark, tables_dir):
    rows = tr.compare_feature_sets(spark, tables_dir).collect()
    assert len(rows) == 27
    n = read_table(spark, tables_dir, "labeled_corpus").filter("sentiment IS NOT NULL AND text IS NOT NULL").count()
    for r in rows:
        assert r.correct + r.wrong == n - math.floor(n * 80 / 100)


def test_splits_do_not_depend_on_partitioning(spark, odd_dir):
    corpus = read_table(spark, odd_dir, "labeled_corpus")
    n = corpus.count()
    one = rows_of(sa.exact_split(corpus.coalesce(1), 80, 1234).drop(sa.COPY))
    many = rows_of(sa.exact_split(corpus.repartition(7), 80, 1234).drop(sa.COPY))
    assert one == many
    assert sum(1 for r in one if r[-1] == "train") == math.floor(n * 0.8)
    assert len(one) == n
    rs = rows_of(sa.random_split(corpus.repartition(5), (0.7, 0.3), 3).drop(sa.COPY))
    assert rs == rows_of(sa.random_split(corpus, (0.7, 0.3), 3).drop(sa.COPY))
    train = sum(1 for r in rs if r[-1] == "train")
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n)


def test_copies_are_drawn_independently(spark):
    df = spark.createDataFrame([("x", 1, "same")] * 3000, "id string, sentiment int, text string")
    train = sa.random_split(df, (0.7, 0.3), 11).filter("part = 'train'").count()
    assert abs(train - 2100) <= 4 * math.sqrt(0.21 * 3000)
    samples = sa.disjoint_samples(df, (1000, 500), 5).groupBy("sample").count().collect()
    assert {r["sample"]: r["count"] for r in samples} == {"a": 1000, "b": 500}


def test_disjoint_samples_draw_rows_and_their_copies_at_most_once(spark):
    from collections import Counter
    rows = [(None, "a"), ("a", None), ("a", "a"), *[("x", f"t{i % 50}") for i in range(400)], *[("y", "same")] * 300]
    df = spark.createDataFrame(rows, "id string, text string")
    drawn = sa.disjoint_samples(df.repartition(3), (300, 250), 5).collect()
    assert Counter(r["sample"] for r in drawn) == {"a": 300, "b": 250}
    assert not Counter((r.id, r.text) for r in drawn) - Counter(rows)
    assert 100 < sum(r.id == "y" for r in drawn) < 300
    every = sa.disjoint_samples(df, (300, 10_000), 5)
    assert Counter((r.id, r.text) for r in every.collect()) == Counter(rows)


def test_disjoint_samples_cap_at_input(spark, tables_dir):
    s = tr.disjoint_samples(spark, tables_dir)
    n = read_table(spark, tables_dir, "labeled_corpus").count()
    assert s.filter("sample = 'a'").count() == min(10_000, n)
    assert s.count() == n
    assert tr.combine_corpora(spark, tables_dir).count() == n


def test_predict_posts_batch_one_class_per_id(spark, odd_dir):
    out = tr.predict_posts_batch(spark, odd_dir)
    posts = read_table(spark, odd_dir, "post_feed").filter("id IS NOT NULL AND text IS NOT NULL")
    assert out.count() == out.select("id").distinct().count() == posts.select("id").distinct().count()
    forest = fo.load_forest(spark, tr.trained_model(spark, odd_dir).path)
    from murai.operators.features import extract_features
    from murai.plans.inputs import lexicon_sets
    each = fo.vote(extract_features(posts.select("id", "text"), lexicon_sets(spark, odd_dir)), forest)
    allowed = each.groupBy("id").agg(F.collect_set("prediction").alias("ok"))
    bad = out.join(allowed, "id").filter(~F.array_contains("ok", F.col("prediction")))
    assert bad.count() == 0


def test_train_from_samples_sizes(spark, tables_dir):
    r = tr.train_from_samples(spark, tables_dir, sizes=(200, 50)).first()
    assert (r.kept_rows, r.translated_rows) == (200, 50)
    with_label = read_table(spark, tables_dir, "labeled_corpus").filter("sentiment IS NOT NULL AND text IS NOT NULL")
    assert r.train_rows + r.test_rows <= 250 and r.train_rows + r.test_rows <= with_label.count()


def test_training_repeats_with_the_same_seed(spark, odd_dir):
    first = tr.train(spark, odd_dir)
    second = tr.train(spark, odd_dir)
    assert (first.train_rows, first.test_rows, first.errors) == (second.train_rows, second.test_rows, second.errors)
    a = fo.describe_forest(spark, first.path)
    b = fo.describe_forest(spark, second.path)
    assert rows_of(a) == rows_of(b)
