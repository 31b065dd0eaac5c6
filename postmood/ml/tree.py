"""The decision-tree classifier: fit, evaluate, describe, save and reload.

Every fitted stage (label index, feature encoding, tree, label decoding) is
fitted on training rows only and saved together as one ``PipelineModel``, so a
reloaded model scores raw scored rows directly.
"""

from __future__ import annotations

import logging
import os
import re
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postmood.ml.features import FEATURES, MAX_CATEGORIES, distinct_counts

log = logging.getLogger(__name__)

MODES = ("continuous", "detected", "indexed")
MAX_DEPTH = 5
DEFAULT_SEED = 42
# Largest category count the indexed encoding accepts by default.
MAX_INDEXED_CATEGORIES = 4096
_PREDICTION_COLUMNS = ["indexed_label", "features", "raw_features", "rawPrediction", "probability", "prediction"]


@dataclass
class TreeFit:
    model: PipelineModel
    labels: list[str]
    mode: str

    @property
    def tree(self) -> DecisionTreeClassificationModel:
        return next(s for s in self.model.stages if isinstance(s, DecisionTreeClassificationModel))

    def rules_text(self) -> str:
        """The tree's printed rules, with feature and class numbers replaced by names."""
        named = re.sub(r"\bfeature (\d+)\b", lambda m: FEATURES[int(m.group(1))], self.tree.toDebugString)

        def label(m: re.Match) -> str:
            i = int(float(m.group(1)))
            return f"Predict: {self.labels[i] if i < len(self.labels) else m.group(1)}"

        return re.sub(r"Predict: ([0-9.]+)", label, named)


def _feature_stages(mode: str, train: DataFrame, max_categories: int) -> tuple[list, int]:
    """Feature stages for ``mode`` and the ``maxBins`` the tree needs."""
    if mode == "continuous":
        return [VectorAssembler(inputCols=FEATURES, outputCol="features")], 32
    if mode == "detected":
        return [
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=MAX_CATEGORIES),
        ], 32
    if mode == "indexed":
        counts = {r["feature"]: r["n_distinct"] for r in distinct_counts(train).collect()}
        n_rows = train.count()
        for f in FEATURES:
            if counts.get(f, 0) >= n_rows:
                raise ValueError(f"feature {f} has a different value in each of the {n_rows} training rows, so its categories tell nothing")
            if counts.get(f, 0) > max_categories:
                raise ValueError(
                    f"feature {f} has {counts[f]} distinct training values, more than the "
                    f"{max_categories} categories allowed"
                )
        indexed = [f"{f}_index" for f in FEATURES]
        stages = [
            StringIndexer(inputCols=FEATURES, outputCols=indexed, handleInvalid="keep"),
            VectorAssembler(inputCols=indexed, outputCol="features"),
        ]
        # One extra category holds values unseen in training.
        return stages, max(32, max(counts.values(), default=1) + 1)
    raise ValueError(f"unknown feature mode {mode!r}; expected one of {MODES}")


def fit_tree(
    train: DataFrame,
    mode: str = "continuous",
    seed: int = DEFAULT_SEED,
    max_categories: int = MAX_INDEXED_CATEGORIES,
) -> TreeFit:
    """Fit label indexing, feature encoding, a Gini tree of depth 5 and label decoding on ``train``.

    ``mode``: ``continuous`` uses the four numbers as they are; ``detected``
    treats features with at most four distinct values as categories;
    ``indexed`` turns every feature value into a category by frequency and
    refuses a feature with more than ``max_categories`` values.
    """
    rows = train.select(*[(F.col(f).cast("double") + F.lit(0.0)).alias(f) for f in FEATURES], "label")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_model = StringIndexer(inputCol="label", outputCol="indexed_label", handleInvalid="error").fit(rows)
        labels = list(label_model.labels)
        features, max_bins = _feature_stages(mode, rows, max_categories)
        tree = DecisionTreeClassifier(
            labelCol="indexed_label", featuresCol="features", impurity="gini",
            maxDepth=MAX_DEPTH, maxBins=max_bins, seed=seed,
        )
        decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
        model = Pipeline(stages=[label_model, *features, tree, decode]).fit(rows)
    finally:
        rows.unpersist()
    fit = TreeFit(model, labels, mode)
    log.info("learned tree (%s features):\n%s", mode, fit.rules_text())
    return fit


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``predicted_label`` for each row (rows need the four features and ``label``)."""
    extra = [] if "label" in keep else ["label"]
    features = [(F.col(f).cast("double") + F.lit(0.0)).alias(f) for f in FEATURES if f not in keep]
    scored = model.transform(rows.select(*keep, *features, *extra))
    return scored.select(*keep, "predicted_label")


def accuracy_table(predictions: DataFrame) -> DataFrame:
    """One row: ``n_test``, ``accuracy`` and ``test_error`` = 1 - accuracy."""
    hit = (F.col("predicted_label") == F.col("label")).cast("double")
    acc = F.avg(hit)
    return predictions.agg(F.count(F.lit(1)).alias("n_test"), acc.alias("accuracy")).withColumn(
        "test_error", F.lit(1.0) - F.col("accuracy")
    )


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save the whole fitted pipeline; an existing folder is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def tree_nodes(spark: SparkSession, model_path: str, model: PipelineModel) -> DataFrame:
    """The saved tree as a node table.

    Columns: ``node_id``, ``parent_id``, ``is_left``, ``depth``, ``feature``,
    ``threshold`` (rows with value <= threshold go left) and, for leaves,
    ``predicted_label``. The tree is read from the model's saved node data;
    its size is bounded by the depth limit (at most 2^(depth+1) - 1 nodes).
    """
    stages = model.stages
    tree_pos = next(i for i, s in enumerate(stages) if isinstance(s, DecisionTreeClassificationModel))
    tree = stages[tree_pos]
    decoder = next(s for s in stages if isinstance(s, IndexToString))
    labels = list(decoder.getLabels())
    # Pipeline stages are saved as stages/<index>_<uid>; a path pattern finds the tree's folder.
    data_dir = os.path.join(model_path, "stages", f"*_{tree.uid}", "data")
    nodes = spark.read.parquet(data_dir).select(
        "id", "prediction", "leftChild", "rightChild",
        "split.featureIndex", "split.leftCategoriesOrThreshold", "split.numCategories",
    )
    limit = 2 ** (MAX_DEPTH + 2)
    rows = nodes.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("saved tree is larger than its depth limit allows")
    by_id = {r["id"]: r for r in rows}
    parent: dict[int, tuple[int, bool]] = {}
    for r in rows:
        if r["leftChild"] >= 0:
            parent[r["leftChild"]] = (r["id"], True)
            parent[r["rightChild"]] = (r["id"], False)

    def depth(node_id: int) -> int:
        d = 0
        while node_id in parent:
            node_id = parent[node_id][0]
            d += 1
        return d

    out = []
    for node_id, r in sorted(by_id.items()):
        leaf = r["leftChild"] < 0
        p = parent.get(node_id)
        out.append((
            node_id,
            p[0] if p else None,
            p[1] if p else None,
            depth(node_id),
            None if leaf else FEATURES[r["featureIndex"]],
            None if leaf or r["numCategories"] >= 0 else float(r["leftCategoriesOrThreshold"][0]),
            labels[int(r["prediction"])] if leaf else None,
        ))
    schema = ("node_id int, parent_id int, is_left boolean, depth int, feature string, "
              "threshold double, predicted_label string")
    return spark.createDataFrame(out, schema)


def tree_rule_lines(spark: SparkSession, model_path: str, model: PipelineModel) -> DataFrame:
    """The saved tree's rules as printed text, one row per line, each with the node that it belongs to.

    Features are numbered in the order of the feature vector and classes by
    the label index. A leaf has one line, any other node an If and an Else.
    """
    labels = list(next(s for s in model.stages if isinstance(s, IndexToString)).getLabels())
    children = {(n["parent_id"], n["is_left"]): n for n in tree_nodes(spark, model_path, model).collect()}
    lines: list[tuple[int, int, str]] = []

    def add(node: Row, rule: str) -> None:
        lines.append((len(lines) + 1, node["node_id"], " " * (node["depth"] + 2) + rule))

    def print_node(node: Row) -> None:
        if node["feature"] is None:
            add(node, f"Predict: {float(labels.index(node['predicted_label']))}")
            return
        feature = FEATURES.index(node["feature"])
        add(node, f"If (feature {feature} <= {node['threshold']})")
        print_node(children[node["node_id"], True])
        add(node, f"Else (feature {feature} > {node['threshold']})")
        print_node(children[node["node_id"], False])

    print_node(children[None, None])
    return spark.createDataFrame(lines, "line_no int, node_id int, line string")
