"""Jobs that train, evaluate, describe, save, reload and apply the tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.ml import tree as tr
from postmood.ml.split import test_side, train_side
from postmood.plans.records import message_training_rows
from postmood.plans.scoring import training_table, write_training_table
from postmood.sources.tables import read_table
from postmood.sources.training_csv import read_training_csv, stage_training_lines, with_ratios, write_training_csv
from postmood.sources.workspace import fresh_folder

#: Rows of a preview of predictions, and those of them whose labels are printed side by side.
PREVIEW_ROWS, COMPARED_ROWS = 20, 5


@dataclass
class TrainedTree:
    fit: tr.TreeFit
    model_path: str
    test: DataFrame
    predictions: DataFrame


def both_predictions(fitted, reloaded, test: DataFrame) -> DataFrame:
    """``id``, ``predicted_label`` (fitted model) and ``reloaded_label`` (reloaded copy) per test row."""
    keep = ["id", "label", *tr.FEATURES]
    first = tr.predict(fitted, test, keep).withColumnRenamed("predicted_label", "_first")
    second = tr.predict(reloaded, first, ["id", "_first"])
    return second.select("id", F.col("_first").alias("predicted_label"), F.col("predicted_label").alias("reloaded_label"))


def train_and_evaluate(
    rows: DataFrame, spark: SparkSession, mode: str = "continuous", model_path: str | None = None,
    overwrite: bool = False, **kw,
) -> TrainedTree:
    """Split rows by id hash, fit on the training side, save the whole model and score the test side.

    The model goes to ``model_path`` (default: a new folder under the
    session's checkpoint folder); an existing folder is an error unless
    ``overwrite``.
    """
    fit = tr.fit_tree(train_side(rows), mode=mode, **kw)
    path = model_path or fresh_folder(spark, f"tree_{mode}")
    tr.save_model(fit.model, path, overwrite=overwrite)
    test = test_side(rows)
    predictions = tr.predict(fit.model, test, ["id", "label"])
    return TrainedTree(fit, path, test, predictions)


def staged_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The training file parsed once into a staged table: (model rows, rejected lines)."""
    valid, rejects = stage_training_lines(
        read_table(spark, tables_dir, "training_lines"), fresh_folder(spark, "training_rows"), ["id", *tr.FEATURES, "label"]
    )
    return with_ratios(valid), rejects


def staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_lines(spark, tables_dir)[0]


def train_evaluate_tree(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Fit the tree on the training CSV, report its test error, save and reload it; the test predictions.

    Invalid lines are written to a quarantine folder. The learned rules and
    the test error are printed, as the trainer's report. The reloaded copy
    must predict every test row exactly as the fitted model does.
    """
    rows, rejects = staged_lines(spark, tables_dir)
    quarantine = fresh_folder(spark, "training_quarantine")
    rejects.write.parquet(quarantine)
    trained = train_and_evaluate(rows, spark, model_path=model_path, overwrite=overwrite)
    report = tr.accuracy_table(trained.predictions).first()
    print(f"Learned classification tree model:\n{trained.fit.rules_text()}")
    print(f"Test Error = {report['test_error']} over {report['n_test']} test rows; invalid lines in {quarantine}")
    reloaded = tr.load_model(trained.model_path)
    compared = both_predictions(trained.fit.model, reloaded, trained.test)
    if compared.filter(~F.col("predicted_label").eqNullSafe(F.col("reloaded_label"))).limit(1).count():
        raise RuntimeError(f"model reloaded from {trained.model_path} predicts differently")
    return trained.predictions.select("id", "label", "predicted_label")


def tree_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows, accuracy and test error of the continuous-feature tree."""
    trained = train_and_evaluate(staged_rows(spark, tables_dir), spark)
    return tr.accuracy_table(trained.predictions)


def tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted tree as a node table."""
    trained = train_and_evaluate(staged_rows(spark, tables_dir), spark)
    return tr.tree_nodes(spark, trained.model_path, trained.fit.model)


def tree_rules_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted tree's rules as printed text, line by line, each with its node in the node table."""
    trained = train_and_evaluate(staged_rows(spark, tables_dir), spark)
    return tr.tree_rule_lines(spark, trained.model_path, trained.fit.model)


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by the fitted model and by its saved-and-reloaded copy."""
    trained = train_and_evaluate(staged_rows(spark, tables_dir), spark)
    return both_predictions(trained.fit.model, tr.load_model(trained.model_path), trained.test)


def tree_fit_indexed(spark: SparkSession, tables_dir: str, max_categories: int = tr.MAX_INDEXED_CATEGORIES) -> DataFrame:
    """Test predictions of a tree on frequency-indexed categorical features."""
    trained = train_and_evaluate(staged_rows(spark, tables_dir), spark, mode="indexed", max_categories=max_categories)
    return trained.predictions.select("id", "label", "predicted_label")


def tree_fit_detected_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions of a tree that treats low-cardinality features as categories."""
    trained = train_and_evaluate(staged_rows(spark, tables_dir), spark, mode="detected")
    return trained.predictions.select("id", "label", "predicted_label")


def posts_to_model_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score English posts, write them, fit and save the tree, and report its accuracy."""
    table_path = fresh_folder(spark, "training_table")
    write_training_table(training_table(spark, tables_dir), table_path)
    rows = spark.read.parquet(table_path).filter(
        F.col("ratio_pos_words").isNotNull() & F.col("ratio_neg_words").isNotNull()
    )
    trained = train_and_evaluate(rows, spark)
    n_train = train_side(rows).count()
    report = tr.accuracy_table(trained.predictions)
    return report.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "accuracy", "test_error")


def predict_new_posts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Label scored English posts with a saved tree model.

    ``model_path`` names a model folder saved by :func:`train_evaluate_tree`;
    without it, the tree is first trained on the training CSV and saved.
    """
    if model_path is None:
        model_path = train_and_evaluate(staged_rows(spark, tables_dir), spark).model_path
    model = tr.load_model(model_path)
    scored = training_table(spark, tables_dir).filter(
        F.col("ratio_pos_words").isNotNull() & F.col("ratio_neg_words").isNotNull()
    )
    out = tr.predict(model, scored, ["id", "label"])
    return out.select("id", F.col("label").alias("rule_label"), "predicted_label")


def messages_to_model(
    spark: SparkSession, tables_dir: str, csv_path: str | None = None, model_path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Score topic records, write them as the training CSV, train and save a tree on what that file holds, and predict the test side.

    ``csv_path`` and ``model_path`` name the folders of both outputs (default:
    new folders under the session's checkpoint folder); existing folders are an
    error unless ``overwrite``. The test error is printed.
    """
    path = csv_path or fresh_folder(spark, "message_training_csv")
    write_training_csv(message_training_rows(spark, tables_dir), path, mode="overwrite" if overwrite else "errorifexists")
    trained = train_and_evaluate(with_ratios(read_training_csv(spark, path)), spark, model_path=model_path, overwrite=overwrite)
    report = tr.accuracy_table(trained.predictions).first()
    print(f"Test Error = {report['test_error']} over {report['n_test']} test rows; model in {trained.model_path}")
    return trained.predictions.select("id", "label", "predicted_label")


def prediction_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 test rows by id with features, label and prediction; they are printed, as are the first five pairs of labels."""
    trained = train_and_evaluate(staged_rows(spark, tables_dir), spark)
    order = ["id", *tr.FEATURES, "label"]
    first = tr.predict(trained.fit.model, trained.test, order).orderBy(*order).limit(PREVIEW_ROWS)
    first.show(PREVIEW_ROWS, truncate=False)
    first.select("predicted_label", "label").show(COMPARED_ROWS)
    return first
