"""Tests for the training jobs on the supplied tables: data splits, held-out metrics and saved artifacts."""

import csv

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import pairwise_auc
from vulnlake.ml.saved_models import SavedModel, TwoStageModel
from vulnlake.plans.training.two_stage import two_stage_training
from vulnlake.sources.workspace import Workspace


def held_out(pdf):
    return pdf[pdf.split == "test"]


def assert_stratified(pdf, label_col, test_fraction=0.2):
    for _, class_pdf in pdf.groupby(label_col):
        assert abs(len(held_out(class_pdf)) - test_fraction * len(class_pdf)) <= 0.5


def test_explanation_summary_ranks_mean_absolute_contributions(result):
    explanations = result("prediction_explanations")
    summary = result("explanation_summary")
    sums = (
        explanations.contribution.abs()
        .groupby([explanations.model, explanations.feature])
        .sum()
    )
    impacts = sums / explanations.doc_id.nunique()
    for model, top_features in summary.groupby("model"):
        assert np.allclose(
            top_features.sort_values("place").mean_impact, impacts[model].nlargest(20)
        )


@pytest.mark.parametrize("job", ["two_stage_training", "segment_model_training"])
def test_two_stage_model_detects_and_classifies_held_out_vulnerabilities(
    result, supplied, job
):
    pdf = result(job)
    assert_stratified(pdf, "is_vulnerable")
    test_pdf = held_out(pdf)
    vulnerable_pdf = test_pdf[test_pdf.is_vulnerable]
    assert pairwise_auc(test_pdf.probability, test_pdf.is_vulnerable) >= 0.75
    assert (vulnerable_pdf.predicted_cwe == vulnerable_pdf.cwe_id).mean() >= 0.4
    assert pdf.predicted_cwe.str.startswith("CWE-").all()
    cwe_train_pdf = pdf[
        (pdf.split == "train")
        & pdf.is_vulnerable
        & pdf.cwe_id.str.startswith("CWE-", na=False)
    ]
    assert TwoStageModel.load(supplied.latest(job)).weakness.classes.labels == sorted(
        set(cwe_train_pdf.cwe_id)
    )
    folds = supplied.report(job, "cross_validation")
    assert len(folds) == 5 and sum(fold["rows"] for fold in folds) == len(pdf) - len(
        test_pdf
    )
    assert len(supplied.report(job, "accuracy")) == 4


def test_reloaded_two_stage_model_reproduces_scores(result, supplied):
    expected = result("two_stage_training").set_index("sample_id")
    samples_df = Workspace(supplied.spark, supplied.data).table("code_samples")
    actual = (
        TwoStageModel.load(supplied.latest("two_stage_training"))
        .score(samples_df)
        .toArrow()
        .to_pandas()
    )
    actual = actual.set_index("sample_id").loc[expected.index]
    assert (actual.probability == expected.probability).all() and (
        actual.top_cwe == expected.predicted_cwe
    ).all()


def test_min_class_share_excludes_singleton_classes(lake):
    templates = {
        "SAFE": "return total + {}",
        "CWE-78": "os.system(command + '{}')",
        "CWE-502": "pickle.loads(body[{}:])",
    }
    labels = [label for label in templates for _ in range(150)]
    snippets = [
        (templates[label].format(key), label) for key, label in enumerate(labels)
    ]
    snippets += [
        (templates["CWE-78"].format(key), f"CWE-{1000 + key}")
        for key in range(150, 300)
    ]
    rows = [
        {"code": code, "cwe_id": label, "is_vulnerable": label != "SAFE"}
        for code, label in snippets
    ]
    lake.put(
        "code_samples", [{"sample_id": key, **row} for key, row in enumerate(rows)]
    )
    scored = lake.rows(
        two_stage_training, settings={"detector": {"maxIter": 1}}, min_class_share=0.005
    )
    assert len(scored) == len(rows)
    assert all(
        row["predicted_cwe"] == row["cwe_id"]
        for row in scored
        if row["cwe_id"] in ("CWE-78", "CWE-502")
    )
    rare_classes = lake.report("two_stage_training", "rare_classes")
    assert len(rare_classes) == sum(
        row["split"] == "train" and row["cwe_id"] not in templates for row in scored
    )


def test_training_keeps_hundreds_of_balanced_classes(lake):
    labels = [f"CWE-{key % 300}" if key < 900 else "SAFE" for key in range(1000)]
    rows = [
        {"code": f"call('{label}')", "cwe_id": label, "is_vulnerable": label != "SAFE"}
        for label in labels
    ]
    lake.put(
        "code_samples", [{"sample_id": key, **row} for key, row in enumerate(rows)]
    )
    scored = lake.rows(
        two_stage_training,
        settings={"detector": {"maxIter": 1}, "weakness": {"numTrees": 3}},
    )
    train_cwes = {
        row["cwe_id"]
        for row in scored
        if row["split"] == "train" and row["is_vulnerable"]
    }
    assert len(train_cwes) > 290
    assert TwoStageModel.load(
        lake.latest("two_stage_training")
    ).weakness.classes.labels == sorted(train_cwes)


def test_every_snippet_detector_outperforms_random_baseline(result):
    pdf = result("snippet_model_comparison")
    auc = {
        name: pairwise_auc(group.probability, group.is_vulnerable)
        for name, group in held_out(pdf).groupby("model")
    }
    assert len(auc) == 5 and max(auc.values()) >= 0.75 and min(auc.values()) >= 0.55
    assert np.allclose(pdf.test_auc, pdf.model.map(auc))


def test_grid_search_scores_every_snippet_once_per_setting(result, supplied):
    pdf = result("detector_grid_search")
    for _, folds in pdf.groupby("setting"):
        assert sorted(folds.fold) == [0, 1, 2, 3, 4]
        num_scored = folds[["tp", "fp", "fn", "tn"]].to_numpy().sum()
        assert num_scored == len(result("two_stage_training")) == folds.samples.max()
        assert np.ptp(folds.tp + folds.fn) <= 1 and np.ptp(folds.fp + folds.tn) <= 1
        assert np.allclose(folds.mean_f1, folds.f1.mean()) and np.allclose(
            folds.std_f1, folds.f1.std(ddof=0)
        )
    best_pdf = pdf[pdf.is_best]
    assert (
        pdf.setting.nunique() >= 4
        and len(best_pdf) == 5
        and best_pdf.mean_f1.min() == pdf.mean_f1.max() >= 0.5
    )
    unseen_df = supplied.spark.range(1).select(lit("x = 1").alias("code"))
    assert (
        0
        <= SavedModel.load(supplied.latest("detector_grid_search"))
        .detect(unseen_df)
        .first()
        .probability
        <= 1
    )
