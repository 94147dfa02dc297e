"""Offline training, evaluation and batch scoring of the sentiment forest."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.operators import forest as fo
from murai.operators import sampling as sa
from murai.operators.documents import document_json, sentiment_documents
from murai.operators.features import extract_features
from murai.plans.inputs import lexicon_sets, table
from murai.schemas import FEATURE_NAMES, LABEL
from murai.session import work_dir
from murai.sinks import feature_files as ff
from murai.sinks.collection import VERSION, append_versions, read_latest
from murai.sinks.commits import CommitLog
from murai.sinks.json_batches import send_documents
from murai.sources.corpus import read_libsvm as read_libsvm_file
from murai.sources.tables import table_state

SPLIT_SEED = 70
TRAIN_SHARE = 0.7
# Features the exploration's reduced model leaves out.
REDUCED_DROPS = ("numbers", "questions", "hashtags")


def feature_table(spark: SparkSession, tables_dir: str, corpus: DataFrame | None = None) -> DataFrame:
    """Labeled rows with a label and a text, as (id, sentiment double, 15 features)."""
    lex = lexicon_sets(spark, tables_dir)
    corpus = corpus if corpus is not None else table(spark, tables_dir, "labeled_corpus")
    corpus = corpus.filter(F.col(LABEL).isNotNull() & F.col("text").isNotNull())
    feats = extract_features(corpus.select("id", LABEL, "text"), lex)
    return feats.select("id", F.col(LABEL).cast("double").alias(LABEL), *FEATURE_NAMES)


def _fit_partitions(n: int) -> int:
    return max(4, math.ceil(n / 500_000))


def fit_forest(train: DataFrame, features: list[str] = FEATURE_NAMES, seed: int = fo.SEED) -> RandomForestClassificationModel:
    """Fit on rows laid out by their random keys, so the same seed gives the same trees."""
    n = train.count()
    laid_out = (train.repartition(_fit_partitions(n), sa.KEY1)
                .sortWithinPartitions(sa.KEY1, sa.KEY2))
    return fo.train_forest(fo.assemble_vectors(laid_out, features, LABEL), seed=seed)


@dataclass(frozen=True)
class TrainedModel:
    path: str
    train_rows: int
    test_rows: int
    errors: int
    test_path: str
    model: RandomForestClassificationModel


_TRAINED: dict[tuple[str, ...], TrainedModel] = {}


def _corpus_key(spark: SparkSession, tables_dir: str) -> tuple[str, ...]:
    inputs = (table_state(spark, tables_dir, name) for name in ("labeled_corpus", "lexicon_lines"))
    return spark.sparkContext.applicationId, tables_dir, *inputs


def train(spark: SparkSession, tables_dir: str, root: str | None = None, seed: int = SPLIT_SEED,
          corpus: DataFrame | None = None) -> TrainedModel:
    """Extract features, split 70/30, fit, evaluate on the test part and save the model."""
    base = root or work_dir(spark, "model")
    keyed = sa.with_random_keys(feature_table(spark, tables_dir, corpus), seed)
    u = sa.uniform(F.col(sa.KEY1))
    split = keyed.withColumn("part", F.when(u < TRAIN_SHARE, F.lit("train")).otherwise(F.lit("test")))
    split.write.parquet(f"{base}/split")
    split = spark.read.parquet(f"{base}/split")
    model = fit_forest(split.filter(F.col("part") == "train"))
    path = fo.save_forest(model, f"{base}/forest")
    forest = fo.load_forest(spark, path)
    test = split.filter(F.col("part") == "test")
    scored = fo.evaluate(fo.vote(test, forest), LABEL).first()
    train_rows = split.filter(F.col("part") == "train").count()
    return TrainedModel(path, train_rows, int(scored["rows"]), int(scored["wrong"]), f"{base}/split", model)


def trained_model(spark: SparkSession, tables_dir: str) -> TrainedModel:
    """The model trained on a folder's corpus, trained again only when the corpus or the word lists change."""
    key = _corpus_key(spark, tables_dir)
    if key not in _TRAINED:
        _TRAINED[key] = train(spark, tables_dir)
    return _TRAINED[key]


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the forest; report train and test sizes, errors and the test error."""
    m = train(spark, tables_dir)
    _TRAINED[_corpus_key(spark, tables_dir)] = m
    err = m.errors / m.test_rows if m.test_rows else None
    return spark.createDataFrame([(m.train_rows, m.test_rows, m.errors, err)],
                                 "train_rows bigint, test_rows bigint, errors bigint, test_error double")


def _split(spark: SparkSession, m: TrainedModel, part: str) -> DataFrame:
    return spark.read.parquet(m.test_path).filter(F.col("part") == part)


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tree of the fitted forest: depth, nodes, leaves and the class count."""
    m = trained_model(spark, tables_dir)
    forest = fo.load_forest(spark, m.path)
    return fo.tree_summary(spark, m.path, forest.num_classes)


def _score_corpus(spark: SparkSession, tables_dir: str, forest: fo.Forest) -> DataFrame:
    lex = lexicon_sets(spark, tables_dir)
    corpus = table(spark, tables_dir, "labeled_corpus").filter(F.col("text").isNotNull())
    return fo.class_probabilities(extract_features(corpus.select("id", LABEL, "text"), lex), forest)


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labeled text's label, the class most trees vote for, and how many trees did."""
    forest = fo.load_forest(spark, trained_model(spark, tables_dir).path)
    scored = _score_corpus(spark, tables_dir, forest)
    return scored.select("id", LABEL, "prediction", "votes")


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labeled text's share of trees voting for each class."""
    forest = fo.load_forest(spark, trained_model(spark, tables_dir).path)
    scored = _score_corpus(spark, tables_dir, forest)
    return scored.select("id", *[F.col(f"prob_{c}") for c in range(forest.num_classes)])


def save_load_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Score with the trained model and with a saved-and-reloaded copy, side by side."""
    m = trained_model(spark, tables_dir)
    target = path or f"{work_dir(spark, 'model-copy')}/forest"
    fo.save_forest(m.model, target)
    before = fo.forest_in_memory(m.model)
    after = fo.load_forest(spark, target)
    lex = lexicon_sets(spark, tables_dir)
    corpus = table(spark, tables_dir, "labeled_corpus").filter(F.col("text").isNotNull())
    feats = extract_features(corpus.select("id", "text"), lex)
    first = fo.vote(feats, before).withColumnRenamed("prediction", "before").drop(
        "votes", *[f"votes_{c}" for c in range(before.num_classes)])
    return fo.vote(first, after).select("id", "before", F.col("prediction").alias("after"))


def describe_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split and leaf node of the saved forest."""
    return fo.describe_forest(spark, trained_model(spark, tables_dir).path)


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy drop per permuted feature, beside the forest's impurity importance."""
    m = trained_model(spark, tables_dir)
    forest = fo.load_forest(spark, m.path)
    model = RandomForestClassificationModel.load(m.path)
    gini = model.featureImportances.toArray().tolist()
    total = sum(gini) or 1.0
    imp = fo.permutation_importance(_split(spark, m, "test"), forest, LABEL)
    g = spark.createDataFrame([(f, float(v / total)) for f, v in zip(FEATURE_NAMES, gini)],
                              "feature string, gini_importance double")
    return imp.join(g, "feature").select("feature", "importance", "gini_importance")


def _accuracy(df: DataFrame) -> float:
    r = fo.evaluate(df, LABEL).first()
    return float(r["correct"]) / r["rows"] if r["rows"] else float("nan")


def select_features(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    """Keep features whose importance exceeds ``threshold``, refit on them and compare accuracy."""
    m = trained_model(spark, tables_dir)
    imp = permutation_importance(spark, tables_dir).collect()
    chosen = [r.feature for r in imp if r.importance > threshold]
    test = _split(spark, m, "test")
    full = _accuracy(fo.vote(test, fo.load_forest(spark, m.path)))
    reduced = None
    if chosen:
        model = fit_forest(_split(spark, m, "train"), chosen)
        path = fo.save_forest(model, f"{work_dir(spark, 'model-reduced')}/forest")
        reduced = _accuracy(fo.vote(test, fo.load_forest(spark, path, chosen)))
    rows = [(r.feature, float(r.importance), r.feature in chosen, full, reduced) for r in imp]
    return spark.createDataFrame(rows, "feature string, importance double, selected boolean, "
                                       "full_accuracy double, reduced_accuracy double")


def compare_feature_sets(spark: SparkSession, tables_dir: str, seed: int = 1234) -> DataFrame:
    """Exact 80/20 split; forests on all 15 and on 12 features; accuracy and importance per feature."""
    base = work_dir(spark, "compare")
    keyed = sa.exact_split(feature_table(spark, tables_dir), 80, seed)
    keyed = keyed.withColumns({sa.KEY1: F.xxhash64(F.lit(seed), *[F.col(c) for c in keyed.columns if c != "part"]),
                               sa.KEY2: F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in keyed.columns if c != "part"])})
    keyed.write.parquet(f"{base}/split")
    split = spark.read.parquet(f"{base}/split")
    train_part, test = split.filter(F.col("part") == "train"), split.filter(F.col("part") == "test")
    out = []
    for name, feats in (("all", FEATURE_NAMES), ("reduced", [f for f in FEATURE_NAMES if f not in REDUCED_DROPS])):
        path = fo.save_forest(fit_forest(train_part, feats), f"{base}/{name}")
        forest = fo.load_forest(spark, path, feats)
        ev = fo.evaluate(fo.vote(test, forest), LABEL).first()
        imp = fo.permutation_importance(test, forest, LABEL, features=feats).collect()
        acc = ev["correct"] / ev["rows"] if ev["rows"] else None
        out += [(name, r.feature, float(r.importance), int(ev["correct"]), int(ev["wrong"]), acc) for r in imp]
    return spark.createDataFrame(out, "model string, feature string, importance double, correct bigint, "
                                      "wrong bigint, accuracy double")


def predict_posts_batch(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One predicted class per distinct staged post id, from the saved forest."""
    forest = fo.load_forest(spark, trained_model(spark, tables_dir).path)
    lex = lexicon_sets(spark, tables_dir)
    posts = table(spark, tables_dir, "post_feed").filter(F.col("id").isNotNull() & F.col("text").isNotNull())
    scored = fo.vote(extract_features(posts.select("id", "text"), lex), forest)
    # Rows are scored where they are read; only (id, text hash, class) is shuffled to keep one text's class per id.
    pick = F.struct(F.xxhash64("text").alias("h"), F.col("prediction").alias("p"))
    one = scored.groupBy("id").agg(F.min_by("prediction", pick).alias("prediction"))
    target = path or f"{work_dir(spark, 'predictions')}/predictions"
    one.select("id", F.col("prediction").cast("int").alias("prediction")).write.parquet(target)
    return spark.read.parquet(target)


def refresh_sentiment_docs(spark: SparkSession, tables_dir: str, root: str | None = None,
                           sender: Callable[[str], None] | None = None) -> DataFrame:
    """Score the sentiment collection again with the current model and add recent posts that have no document.

    New and changed documents are sent first and then stored as the next
    version, so a run that fails while sending can be repeated whole, and a
    run that finds no difference sends and stores nothing. Returns every
    document with its former class (NULL for a new one).
    """
    base = root or work_dir(spark, "refresh")
    collection, fields = f"{base}/sentiment", ["id", "created_at", "date_id", "hour_id", "text"]
    log = CommitLog(spark, collection)
    if not log.has(0):
        append_versions(table(spark, tables_dir, "sentiment_doc_log"), collection, 0, version=F.col(VERSION))
    old = read_latest(spark, collection).select(*fields, F.col(LABEL).alias("old_sentiment"), VERSION)
    posts = table(spark, tables_dir, "recent_posts").filter(F.col("text").isNotNull())
    posts = posts.select("id", "created_at", "text").dropDuplicates(["id"]).withColumn(LABEL, F.lit(None).cast("int"))
    new = sentiment_documents(posts).join(old.select("id"), "id", "left_anti").select(*fields)
    forest = fo.load_forest(spark, trained_model(spark, tables_dir).path)
    scored = fo.vote(extract_features(old.unionByName(new, allowMissingColumns=True), lexicon_sets(spark, tables_dir)), forest)
    target = f"{work_dir(spark, 'refreshed')}/documents"
    scored.select(*fields, "old_sentiment", F.col("prediction").alias(LABEL), VERSION).write.parquet(target)
    result = spark.read.parquet(target)
    changed = result.filter(~F.col("old_sentiment").eqNullSafe(F.col(LABEL))).select(*fields, LABEL)
    if not changed.isEmpty():
        batch = log.current().agg(F.max("key")).first()[0] + 1
        version = result.agg(F.max(VERSION)).first()[0] or 0
        send_documents(changed, document_json(changed), f"{base}/outbox", batch, sender=sender)
        append_versions(changed, collection, batch, version=F.lit(version + 1).cast("bigint"))
    return result.drop(VERSION)


def prepare_training_set(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The feature table, also written as CSV with one header line and as LibSVM."""
    base = root or work_dir(spark, "training-set")
    rows = feature_table(spark, tables_dir)
    rows.write.parquet(f"{base}/table")
    rows = spark.read.parquet(f"{base}/table")
    ff.write_feature_csv(rows, f"{base}/csv")
    ff.write_libsvm(rows, f"{base}/libsvm")
    return rows


def assemble_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the 15-feature vector of every row of the feature table."""
    vec = fo.assemble_vectors(feature_table(spark, tables_dir), FEATURE_NAMES, LABEL)
    return vec.select("label", fo.feature_array("features").alias("features"))


def write_feature_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The lines of the feature CSV written from the feature table."""
    target = path or f"{work_dir(spark, 'feature-csv')}/csv"
    ff.write_feature_csv(feature_table(spark, tables_dir), target)
    return spark.read.text(target).select(F.col("value").alias("line"))


def write_libsvm(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The lines of the LibSVM file written from the feature table."""
    target = path or f"{work_dir(spark, 'libsvm')}/libsvm"
    ff.write_libsvm(feature_table(spark, tables_dir), target)
    return spark.read.text(target).select(F.col("value").alias("line"))


def random_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every corpus row with part train (about 70%) or test, independently per row."""
    corpus = table(spark, tables_dir, "labeled_corpus")
    return sa.random_split(corpus, (0.7, 0.3), seed).select("id", LABEL, "text", "part")


def exact_split(spark: SparkSession, tables_dir: str, train_pct: float = 80, seed: int = 1234) -> DataFrame:
    """Every corpus row with part train (exactly floor(n * pct / 100) rows) or test."""
    corpus = table(spark, tables_dir, "labeled_corpus")
    return sa.exact_split(corpus, train_pct, seed).select("id", LABEL, "text", "part")


def disjoint_samples(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Two disjoint seeded samples of 10,000 and 2,500 corpus rows."""
    corpus = table(spark, tables_dir, "labeled_corpus")
    return sa.disjoint_samples(corpus, (10_000, 2_500), seed).select("id", LABEL, "text", "sample")


def combine_corpora(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The kept sample and the sample set aside for translation, appended as one corpus."""
    s = disjoint_samples(spark, tables_dir, seed)
    a = s.filter(F.col("sample") == "a").drop("sample")
    b = s.filter(F.col("sample") == "b").drop("sample")
    return sa.combine_corpora(a, b)


def read_libsvm(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The LibSVM file of the training set read back as label and dense features."""
    base = root or work_dir(spark, "training-set")
    prepare_training_set(spark, tables_dir, base)
    return read_libsvm_file(spark, f"{base}/libsvm")


def train_from_samples(spark: SparkSession, tables_dir: str, sizes=(10_000, 2_500), seed: int = 42) -> DataFrame:
    """The offline job end to end: draw the kept and the translation samples, combine them, then train.

    The translated sample stands in as drawn. Reports the sample sizes with
    the split sizes and test error of the forest trained on their union.
    """
    corpus = table(spark, tables_dir, "labeled_corpus")
    samples = sa.disjoint_samples(corpus, sizes, seed)
    combined = sa.combine_corpora(samples.filter(F.col("sample") == "a").drop("sample", sa.COPY),
                                  samples.filter(F.col("sample") == "b").drop("sample", sa.COPY))
    base = work_dir(spark, "model-samples")
    combined.write.parquet(f"{base}/corpus")
    counts = {r["sample"]: r["count"] for r in samples.groupBy("sample").count().collect()}
    m = train(spark, tables_dir, base, corpus=spark.read.parquet(f"{base}/corpus"))
    err = m.errors / m.test_rows if m.test_rows else None
    return spark.createDataFrame([(counts.get("a", 0), counts.get("b", 0), m.train_rows, m.test_rows, m.errors, err)],
                                 "kept_rows bigint, translated_rows bigint, train_rows bigint, test_rows bigint, "
                                 "errors bigint, test_error double")
