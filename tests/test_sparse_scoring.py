"""Tests that scoring with only the term weights a model uses matches scoring with full feature vectors."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr

from tests.support import get_query_plan
from tests.test_large_training_sets import (
    make_large_training_set,
    make_feature_df,
    probabilities,
)
from vulnlake.ml import comparison, training_sets
from vulnlake.ml.classifiers import Learner, score
from vulnlake.ml.featurizers import CodeRecipe, Featurizer
from vulnlake.ml.saved_models import SavedModel, TwoStageModel
from vulnlake.ml.tfidf import CHAR_NGRAMS
from vulnlake.ml.training_sets import TrainingSet


@pytest.fixture(scope="module")
def snippets(spark):
    """Return synthetic function call snippets with their featurizer, training set and fitted detector."""
    code_expr = "concat(if(id % 3 = 0, 'eval', 'show'), '(', left(md5(string(id)), 12), ')') AS code"
    df = spark.range(200, numPartitions=2).selectExpr(
        "id", "id % 3 = 0 OR id % 7 = 0 AS label", code_expr
    )
    recipe = CodeRecipe(["flags"], CHAR_NGRAMS)
    featurizer = Featurizer.fit(recipe.measure(df), recipe)
    training_set = TrainingSet.of(featurizer.transform(df), ["id"])
    return (
        df,
        featurizer,
        training_set,
        Learner("boosting", {"maxIter": 2, "maxDepth": 2}).fit(training_set),
    )


@pytest.fixture
def listed_terms(monkeypatch):
    """Return a function that counts the distinct terms in the most recently featurized DataFrame."""
    featurized_dfs = []
    original_finish = Featurizer.finish
    monkeypatch.setattr(
        Featurizer,
        "finish",
        lambda *args: featurized_dfs.append(original_finish(*args))
        or featurized_dfs[-1],
    )
    return lambda: featurized_dfs[-1].select(explode("terms.ids")).distinct().count()


def test_tree_scoring_prunes_unused_terms(snippets, listed_terms):
    df, featurizer, _, detector = snippets
    expected = score(featurizer.transform(df), {"p": detector}).collect()
    assert (
        SavedModel("detector", featurizer, detector).probabilities(df, "p").collect()
        == expected
    )
    assert 0 < listed_terms() <= 6


def test_large_training_set_assembles_vectors_in_one_step(spark, monkeypatch):
    empty_terms = "named_struct('ids', slice(terms.ids, 1, 0), 'weights', slice(terms.weights, 1, 0))"
    df = make_feature_df(spark).withColumn(
        "terms", expr(f"if(id % 4 < 2, {empty_terms}, terms)")
    )
    training_set = make_large_training_set(
        df.withMetadata("terms", {"width": 40}), monkeypatch
    )
    expected = [
        row.features.toArray().tolist()
        for row in training_set.inputs.assemble(df).collect()
    ]
    assert [
        row.features.toArray().tolist() for row in training_set.rows.collect()
    ] == expected
    assert "UDF(" not in get_query_plan(training_set.rows)


def test_large_second_stage_reads_feature_columns_instead_of_vector(spark, monkeypatch):
    df = make_feature_df(spark, classes=60)
    detector = Learner("tree", {"maxDepth": 3}).fit(
        TrainingSet.of(df.withColumn("label", df.label > 30), ["id"])
    )
    weakness_model = Learner("forest", {"numTrees": 4, "maxDepth": 3}).fit(
        make_large_training_set(df, monkeypatch)
    )
    (detector_probs,), (cwe_probs,) = probabilities(df, detector), probabilities(
        df, weakness_model
    )
    scored_df = TwoStageModel(None, detector, weakness_model).score_featurised(df)
    actual = (
        scored_df.orderBy("id")
        .select("probability", "top_cwe", "cwe_confidence")
        .collect()
    )
    assert list(map(tuple, actual)) == list(
        zip(detector_probs[:, 1], cwe_probs.argmax(axis=1), cwe_probs.max(axis=1))
    )
    assert "unwrap_udt" not in get_query_plan(scored_df)


def test_two_stage_scoring_prunes_terms_unused_by_both_stages(snippets, listed_terms):
    df, featurizer, training_set, detector = snippets
    model = TwoStageModel(
        featurizer,
        detector,
        Learner("forest", {"numTrees": 2, "maxDepth": 2}).fit(training_set),
    )
    assert (
        model.score_featurised(featurizer.transform(df)).collect()
        == model.score(df).collect()
    )
    assert 0 < listed_terms() <= 12


def test_weakness_classifier_prunes_unused_terms(snippets, listed_terms):
    df, featurizer, _, detector = snippets
    expected = [
        max(row.p) for row in score(featurizer.transform(df), {"p": detector}).collect()
    ]
    predictions = (
        SavedModel("weakness", featurizer, detector).name_weakness(df).collect()
    )
    assert [
        row.cwe_confidence for row in predictions
    ] == expected and 0 < listed_terms() <= 6


def test_sparse_network_scoring_matches_mllib_for_any_partitioning(spark):
    df = make_feature_df(spark, classes=3)
    network = Learner("network", {"layers": [5, 4], "maxIter": 3}).fit(
        TrainingSet.of(df, ["id"])
    )
    scored_dfs = [
        comparison.score_all(input_df, {"network": network}, ["id"])
        for input_df in (df, df.repartition(3))
    ]
    first, second = (
        [row.probabilities for row in scored_df.orderBy("id").collect()]
        for scored_df in scored_dfs
    )
    assert first == second and np.array(first) == pytest.approx(
        probabilities(df, network)[0], abs=1e-12
    )
    assert "UDF(" not in get_query_plan(scored_dfs[0])


def test_score_stored_runs_both_stages_in_one_python_round_trip(spark, monkeypatch):
    df = make_feature_df(spark, classes=60)
    detector = Learner("tree", {"maxDepth": 3}).fit(
        TrainingSet.of(df.withColumn("label", df.label > 30), ["id"])
    )
    weakness_model = Learner("forest", {"numTrees": 2, "maxDepth": 2}).fit(
        make_large_training_set(df, monkeypatch)
    )
    model = TwoStageModel(None, detector, weakness_model)
    scored_df = model.score_stored(df)
    expected_df = model.score_featurised(df)
    assert get_query_plan(scored_df).count("- ArrowEvalPython") == 1
    assert (
        scored_df.columns == expected_df.columns
        and scored_df.collect() == expected_df.collect()
    )


def test_large_training_set_prunes_unused_terms_from_held_out_rows(spark, monkeypatch):
    monkeypatch.setattr(training_sets, "MAX_DENSE_VALUES", 0)
    df = make_feature_df(spark).withColumn("fold", expr("int(id % 3)"))
    (training_set,) = training_sets.build_training_sets(df, ["id"], [1])
    tree = Learner("tree", {"maxDepth": 3}).fit(training_set)
    expected_df = comparison.score_all(
        df.filter("fold = 1"), {"tree": tree}, ["fold", "label"]
    )
    input_dfs = []
    score_rows = comparison._one_row_per_model
    monkeypatch.setattr(
        comparison,
        "_one_row_per_model",
        lambda *args: input_dfs.append(args[0]) or score_rows(*args),
    )
    actual_df = comparison.fold_confusion_counts([training_set], {"tree": [tree]})
    assert sorted(actual_df.collect()) == sorted(
        comparison.confusion_counts(expected_df, "fold").collect()
    )
    assert {
        index - 2
        for row in input_dfs[0].collect()
        for index in row.features.indices[2:]
    } == {*tree.used_terms}
