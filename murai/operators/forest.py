"""The random-forest sentiment classifier: fit, node table, hard-vote scoring and evaluation.

Scoring follows the trees' own votes: each tree votes for the class of the
leaf a row reaches and the class with most votes wins, ties to the lowest
class. The model finds the leaves and its node table (at most
``num_trees * 2^(depth+1)`` rows) gives their classes, so scoring is a
projection that runs in the JVM, needs no shuffle and works unchanged on a
stream.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murai.schemas import FEATURE_NAMES

NUM_TREES = 100
MAX_DEPTH = 4
MAX_BINS = 32
SEED = 20160701


def assemble_vectors(df: DataFrame, features: list[str] = FEATURE_NAMES, label: str = "sentiment") -> DataFrame:
    """``label`` (double) and a dense ``features`` vector in the given order."""
    staged = df.withColumn("label", F.col(label).cast("double"))
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(staged)


def feature_array(col: str = "features") -> Column:
    return vector_to_array(F.col(col))


def train_forest(vectors: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                 max_bins: int = MAX_BINS, seed: int = SEED) -> RandomForestClassificationModel:
    """Fit a Gini forest; classes run from 0 to the largest label."""
    rf = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity="gini",
                                featureSubsetStrategy="auto", seed=seed, labelCol="label", featuresCol="features")
    return rf.fit(vectors)


@dataclass(frozen=True)
class Node:
    node_id: int
    prediction: int
    left: int
    right: int
    feature: int
    threshold: float | None

    @property
    def is_leaf(self) -> bool:
        return self.left < 0


@dataclass(frozen=True)
class Forest:
    """A saved forest: the model, its nodes per tree and the names of its inputs."""

    model: RandomForestClassificationModel
    trees: tuple[tuple[Node, ...], ...]
    features: tuple[str, ...]
    num_classes: int

    @property
    def num_trees(self) -> int:
        return len(self.trees)

    def leaf_classes(self) -> list[list[int]]:
        """Per tree, the class of each leaf in the model's leaf order (left to right)."""
        return [[n.prediction for n in tree if n.is_leaf] for tree in self.trees]


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """The saved model's nodes: (tree_id, node_id, prediction, left, right, feature_index, threshold)."""
    data = spark.read.parquet(f"{model_path}/data")
    return data.select(
        F.col("treeID").alias("tree_id"), F.col("nodeData.id").alias("node_id"),
        F.col("nodeData.prediction").cast("int").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature_index"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"))


_LOADED: dict[tuple[str, str, tuple[str, ...]], Forest] = {}


def load_forest(spark: SparkSession, model_path: str, features: list[str] = FEATURE_NAMES) -> Forest:
    """Load a saved forest with its node table (bounded by trees x nodes per tree).

    Node ids are assigned in pre-order, so leaves ordered by id are the
    model's leaves from left to right. A saved model folder is never
    rewritten, so each is loaded once per application.
    """
    key = (spark.sparkContext.applicationId, model_path, tuple(features))
    if key not in _LOADED:
        _LOADED[key] = _read_forest(spark, model_path, features)
    return _LOADED[key]


def _read_forest(spark: SparkSession, model_path: str, features: list[str]) -> Forest:
    model = RandomForestClassificationModel.load(model_path)
    rows = node_table(spark, model_path).collect()
    by_tree: dict[int, list[Node]] = {}
    for r in rows:
        by_tree.setdefault(r.tree_id, []).append(Node(r.node_id, r.prediction, r.left, r.right,
                                                      r.feature_index, r.threshold))
    trees = tuple(tuple(sorted(ns, key=lambda n: n.node_id)) for _, ns in sorted(by_tree.items()))
    return Forest(model, trees, tuple(features), model.numClasses)


def forest_in_memory(model: RandomForestClassificationModel, features: list[str] = FEATURE_NAMES) -> Forest:
    """A fitted forest that has not been saved; the classes of its leaves come from the model's own description."""
    described = re.split(r"Tree \d+ \(weight", model.toDebugString)[1:]
    trees = tuple(tuple(Node(i, int(float(c)), -1, -1, -1, None)
                        for i, c in enumerate(re.findall(r"Predict: ([\d.]+)", tree))) for tree in described)
    return Forest(model, trees, tuple(features), model.numClasses)


def save_forest(model: RandomForestClassificationModel, path: str) -> str:
    model.write().save(path)
    return path


def tree_votes(df: DataFrame, forest: Forest, out: str = "_tree_votes") -> DataFrame:
    """Add the array of each tree's vote: the class of the leaf the row reaches."""
    vec = VectorAssembler(inputCols=list(forest.features), outputCol="_fv", handleInvalid="keep").transform(df)
    model = (forest.model.copy().setFeaturesCol("_fv").setLeafCol("_leaves")
             .setPredictionCol("").setRawPredictionCol("").setProbabilityCol(""))
    leaves = model.transform(vec)
    # One piece of SQL, as a call for each leaf would take longer than scoring a small batch.
    table = F.expr(f"array({', '.join(f'array({str(list(leaf))[1:-1]})' for leaf in forest.leaf_classes())})")
    classes = F.transform(vector_to_array(F.col("_leaves")),
                          lambda leaf, t: F.element_at(F.element_at(table, t + 1), leaf.cast("int") + 1))
    return leaves.withColumn(out, classes).drop("_fv", "_leaves")


def vote(df: DataFrame, forest: Forest) -> DataFrame:
    """Add ``votes_<c>`` per class, ``prediction`` (most votes, lowest class on ties) and ``votes``."""
    staged = tree_votes(df, forest)

    def equals(c: int):
        return lambda v: v == c

    counts = {f"votes_{c}": F.size(F.filter(F.col("_tree_votes"), equals(c))).cast("int")
              for c in range(forest.num_classes)}
    counted = staged.withColumns(counts).drop("_tree_votes")
    top = F.greatest(*[F.col(n) for n in counts]) if len(counts) > 1 else F.col("votes_0")
    pred = F.coalesce(*[F.when(F.col(f"votes_{c}") == top, F.lit(c)) for c in range(forest.num_classes)])
    return counted.withColumns({"prediction": pred.cast("int"), "votes": top.cast("int")})


def walk(forest: Forest, values: dict[str, float]) -> list[int]:
    """Each tree's vote for one row, by following its nodes (for checking and explanation)."""
    out = []
    for tree in forest.trees:
        by_id = {n.node_id: n for n in tree}
        n = tree[0]
        while not n.is_leaf:
            n = by_id[n.left] if values[forest.features[n.feature]] <= n.threshold else by_id[n.right]
        out.append(n.prediction)
    return out


def class_probabilities(df: DataFrame, forest: Forest) -> DataFrame:
    """Add ``prob_<c>``: the share of trees voting for each class."""
    voted = vote(df, forest)
    return voted.withColumns({f"prob_{c}": F.col(f"votes_{c}") / F.lit(float(forest.num_trees))
                              for c in range(forest.num_classes)})


def evaluate(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, correct and wrong predictions, and the error rate (NULL without rows)."""
    wrong = F.count_if(F.col(label).cast("double") != F.col(prediction).cast("double"))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), wrong.alias("wrong"))
    return agg.select("rows", (F.col("rows") - F.col("wrong")).alias("correct"), "wrong",
                      F.try_divide(F.col("wrong").cast("double"), F.col("rows")).alias("test_error"))


def neutral_band(df: DataFrame, margin: float = 0.20, enabled: bool = False, scale: int = 100) -> DataFrame:
    """Mark rows whose two class probabilities are closer than ``margin`` as neutral.

    Probabilities are compared in exact decimal steps of 1/``scale``, so 0.40
    against 0.60 is not neutral. Without ``enabled`` the column is not added.
    """
    if not enabled:
        return df
    gap = F.abs(F.round(F.col("prob_0") * scale) - F.round(F.col("prob_1") * scale))
    return df.withColumn("is_neutral", gap < F.lit(round(margin * scale)))


def describe_forest(spark: SparkSession, model_path: str, features: list[str] = FEATURE_NAMES) -> DataFrame:
    """Every node of every tree: split feature and threshold, or the leaf's class."""
    names = F.array(*[F.lit(f) for f in features])
    nodes = node_table(spark, model_path)
    leaf = F.col("left") < 0
    return nodes.select(
        F.col("tree_id").cast("int"), F.col("node_id").cast("int"), leaf.alias("is_leaf"),
        F.when(~leaf, F.get(names, F.col("feature_index"))).alias("feature"),
        F.when(~leaf, F.col("threshold")).alias("threshold"),
        F.when(~leaf, F.col("left")).cast("int").alias("left"),
        F.when(~leaf, F.col("right")).cast("int").alias("right"),
        F.when(leaf, F.col("prediction")).cast("int").alias("prediction"))


def tree_summary(spark: SparkSession, model_path: str, num_classes: int) -> DataFrame:
    """Per tree: depth, nodes and leaves."""
    forest = load_forest(spark, model_path)
    rows = []
    for tid, nodes in enumerate(forest.trees):
        by_id = {n.node_id: n for n in nodes}

        def depth(i: int) -> int:
            n = by_id[i]
            return 0 if n.is_leaf else 1 + max(depth(n.left), depth(n.right))

        rows.append((tid, depth(nodes[0].node_id), len(nodes), sum(n.is_leaf for n in nodes), num_classes))
    return spark.createDataFrame(rows, "tree_id int, depth int, nodes int, leaves int, num_classes int")


def permutation_importance(test: DataFrame, forest: Forest, label: str = "label",
                           features: list[str] | None = None) -> DataFrame:
    """Per feature: test accuracy minus the accuracy with that feature's values permuted.

    Rows must carry distinct random keys ``_r1`` and ``_r2``. Each feature is
    permuted by numbering the rows in the order of their random keys and
    moving its values on by a distance of its own. All features are permuted,
    re-scored and aggregated in one job.
    """
    from murai.operators.ranking import global_rank
    from murai.operators.sampling import KEY1, KEY2

    feats = features or list(forest.features)
    correct = (F.col("prediction") == F.col(label).cast("int")).cast("double")
    base = vote(test, forest).agg(F.avg(correct)).first()[0] or 0.0
    ranked = global_rank(test, [F.col(KEY1), F.col(KEY2)], "_rank")
    n = max(1, ranked.count())
    moved = [F.struct(F.lit(f).alias("_feature"), F.pmod(F.col("_rank") + max(1, (i + 1) * n // (len(feats) + 1)), F.lit(n))
                      .alias("_place"), F.col(f).cast("double").alias("_value")) for i, f in enumerate(feats)]
    values = ranked.select(F.explode(F.array(*moved)).alias("_m")).select("_m.*")
    swapped = ranked.withColumn("_place", F.pmod("_rank", F.lit(n))).join(values, "_place").withColumns(
        {f: F.when(F.col("_feature") == f, F.col("_value")).otherwise(F.col(f)) for f in feats})
    acc = vote(swapped, forest).groupBy("_feature").agg(F.avg(correct).alias("_acc"))
    out = acc.select(F.col("_feature").alias("feature"), (F.lit(float(base)) - F.col("_acc")).alias("importance"))
    return out
