"""The decision tree: separable data, rules, save and reload, splits, encodings."""

import math
import os

import pytest
from pyspark.sql import functions as F

from postmood.ml import split as sp
from postmood.ml import tree as tr
from postmood.plans import models, training
from postmood.sources.training_csv import TRAINING_SCHEMA


@pytest.fixture(scope="module")
def separable(spark):
    """Even ids positive with ratios (r, 0), odd ids negative with (0, r)."""
    rows = []
    for i in range(200):
        r = (i % 10) / 10
        pos, neg, label = (r, 0.0, "positive") if i % 2 == 0 else (0.0, r, "negative")
        rows.append((i, "t", pos, neg, 5 + i % 3, 20 + i % 7, label))
    return spark.createDataFrame(rows, TRAINING_SCHEMA)


@pytest.mark.parametrize("mode", ["continuous", "indexed", "detected"])
def test_separable_table_is_learnt_exactly(spark, separable, mode):
    assert sp.train_side(separable).count() == 138
    trained = models.train_and_evaluate(separable, spark, mode=mode)
    report = tr.accuracy_table(trained.predictions).first()
    assert report["accuracy"] == 1.0 and report["test_error"] == 0.0
    assert report["n_test"] == 62
    nodes = tr.tree_nodes(spark, trained.model_path, trained.fit.model).collect()
    assert len(nodes) == 3


def _follow(nodes, row):
    node = next(n for n in nodes.values() if n["parent_id"] is None)
    while node["feature"] is not None:
        left = row[node["feature"]] <= node["threshold"]
        node = next(n for n in nodes.values() if n["parent_id"] == node["node_id"] and n["is_left"] == left)
    return node["predicted_label"]


def test_tree_rules_reproduce_predictions(spark, sf0001):
    rows = training.model_rows(spark, sf0001)
    trained = models.train_and_evaluate(rows, spark)
    nodes = {n["node_id"]: n for n in tr.tree_nodes(spark, trained.model_path, trained.fit.model).collect()}
    assert all(n["depth"] <= 5 for n in nodes.values())
    internal = [n for n in nodes.values() if n["feature"] is not None]
    for n in internal:
        assert sum(1 for c in nodes.values() if c["parent_id"] == n["node_id"]) == 2
    test_rows = {r["id"]: r for r in sp.test_side(rows).collect()}
    predictions = trained.predictions.collect()
    assert predictions
    for p in predictions:
        assert _follow(nodes, test_rows[p["id"]]) == p["predicted_label"]


def test_rule_lines_are_those_the_trainer_prints(spark, sf0001):
    trained = models.train_and_evaluate(training.model_rows(spark, sf0001), spark)
    lines = tr.tree_rule_lines(spark, trained.model_path, trained.fit.model).orderBy("line_no").collect()
    printed = trained.fit.tree.toDebugString.rstrip("\n").split("\n")[1:]
    assert [r["line"] for r in lines] == printed
    leaves = {n["node_id"]: n["feature"] is None for n in tr.tree_nodes(spark, trained.model_path, trained.fit.model).collect()}
    assert sorted(r["node_id"] for r in lines) == sorted(i for i, leaf in leaves.items() for _ in range(1 if leaf else 2))


def test_accuracy_floor_and_report(spark, sf001):
    predictions = models.train_evaluate_tree(spark, sf001)
    rows = predictions.collect()
    acc = sum(r["label"] == r["predicted_label"] for r in rows) / len(rows)
    assert acc >= 0.85
    report = models.tree_accuracy(spark, sf001).first()
    assert report["n_test"] == len(rows)
    assert math.isclose(report["accuracy"], acc) and math.isclose(report["test_error"], 1 - acc)


def test_end_to_end_from_posts(spark, sf001):
    report = models.posts_to_model_end_to_end(spark, sf001).first()
    assert report["accuracy"] >= 0.9
    assert report["n_train"] > report["n_test"] > 0


def test_saved_model_predicts_the_same_and_refuses_overwrite(spark, sf0001, tmp_path):
    both = models.model_save_load(spark, sf0001).collect()
    assert both and all(r["predicted_label"] == r["reloaded_label"] for r in both)
    trained = models.train_and_evaluate(training.model_rows(spark, sf0001), spark)
    with pytest.raises(Exception):
        tr.save_model(trained.fit.model, trained.model_path)
    tr.save_model(trained.fit.model, trained.model_path, overwrite=True)
    assert os.path.isdir(os.path.join(trained.model_path, "stages"))


def test_predict_new_posts_follows_rule(spark, sf0001):
    rows = models.predict_new_posts(spark, sf0001).collect()
    agree = sum(r["rule_label"] == r["predicted_label"] for r in rows) / len(rows)
    assert agree >= 0.8
    assert {r["predicted_label"] for r in rows} <= {"positive", "negative"}


def test_indexed_features_refuse_too_many_categories(spark, sf0001):
    with pytest.raises(ValueError, match="ratio_pos_words|ratio_neg_words|no_words|no_chars"):
        models.tree_fit_indexed(spark, sf0001, max_categories=3)


def test_detected_categories_tree(spark, sf0001):
    rows = models.tree_fit_detected_categories(spark, sf0001).collect()
    assert sum(r["label"] == r["predicted_label"] for r in rows) / len(rows) >= 0.85


def test_hash_split_laws(spark, sf001):
    split = training.hash_split(spark, sf001)
    by_id = split.groupBy("id").agg(F.countDistinct("side").alias("sides"))
    assert by_id.filter("sides > 1").count() == 0
    again = training.hash_split(spark, sf001).repartition(7)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    assert split.filter("(bucket < 70) <> (side = 'train')").count() == 0


def test_random_split_share_and_seed(spark, sf001):
    first = {r["line_no"]: r["side"] for r in training.random_split(spark, sf001, seed=7).collect()}
    second = {r["line_no"]: r["side"] for r in training.random_split(spark, sf001, seed=7).collect()}
    assert first == second
    n = len(first)
    share = sum(s == "train" for s in first.values()) / n
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / n) + 0.002


def test_label_index_has_no_gaps(spark, sf001):
    rows = training.label_index(spark, sf001).collect()
    assert sorted(r["label_index"] for r in rows) == [float(i) for i in range(len(rows))]


def test_category_detection_counts_distinct_training_values(spark, separable):
    train = sp.train_side(separable)
    got = {r["feature"]: (r["n_distinct"], r["categorical"]) for r in training.ft.category_detection(train).collect()}
    rows = train.collect()
    want = {}
    for f in ("ratio_pos_words", "ratio_neg_words", "no_words", "no_chars"):
        n = len({float(r[f]) for r in rows})
        want[f] = (n, n <= 4)
    assert got == want
    assert got["no_words"] == (3, True)


def test_named_model_and_table_folders(spark, sf0001, tmp_path):
    from postmood.plans import scoring

    model_path = str(tmp_path / "model")
    models.train_evaluate_tree(spark, sf0001, model_path=model_path)
    with pytest.raises(Exception):
        models.train_evaluate_tree(spark, sf0001, model_path=model_path)
    models.train_evaluate_tree(spark, sf0001, model_path=model_path, overwrite=True)
    rows = models.predict_new_posts(spark, sf0001, model_path=model_path).collect()
    assert rows and sum(r["rule_label"] == r["predicted_label"] for r in rows) / len(rows) >= 0.8

    table = str(tmp_path / "table")
    first = scoring.score_posts_to_training_table(spark, sf0001, output=table).count()
    with pytest.raises(Exception):
        scoring.score_posts_to_training_table(spark, sf0001, output=table)
    assert scoring.score_posts_to_training_table(spark, sf0001, output=table, overwrite=True).count() == first


def test_feature_index_breaks_ties_by_text_form(spark):
    # Training rows made up for the test: equal counts whose text forms sort differently from their values.
    rows = [(i, "t", r, 0.0, w, 20, "positive") for i, (r, w) in enumerate(
        [(0.5, 9), (0.5, 10), (5.0e-4, 9), (5.0e-4, 10), (0.25, 9), (0.25, 10)]
    )]
    df = spark.createDataFrame(rows, TRAINING_SCHEMA)
    got = {(r["feature"], r["value"]): (r["value_index"], r["n"]) for r in training.ft.feature_index(df).collect()}
    assert got[("no_words", 10.0)] == (0.0, 3) and got[("no_words", 9.0)] == (1.0, 3)
    # '0.25' < '0.5' < '5.0E-4' as text, all with two rows.
    assert [got[("ratio_pos_words", v)][0] for v in (0.25, 0.5, 5.0e-4)] == [0.0, 1.0, 2.0]
    assert got[("ratio_neg_words", 0.0)] == (0.0, 6) and got[("no_chars", 20.0)] == (0.0, 6)
