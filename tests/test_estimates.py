"""Test that sketch-based jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support import day_timestamp, pairwise_auc
from vulnlake.plans.monitoring.scores import (
    approx_model_auc,
    model_leaderboard,
    score_fusion,
)


def assert_near_quantile(estimate, values, quantile):
    tolerance = 0.01 * len(values) + 1
    target_rank = quantile * len(values)
    assert (values < estimate).sum() + 1 <= target_rank + tolerance and (
        values <= estimate
    ).sum() >= target_rank - tolerance


def assert_auc_estimates(estimates, score_log):
    reviewed = (
        pd.DataFrame(score_log)
        .dropna(subset=["reviewed_label", "p_code"])
        .drop_duplicates("score_id")
    )
    assert {estimate["model"] for estimate in estimates} == set(reviewed.model)
    for estimate in estimates:
        rows = reviewed[reviewed.model == estimate["model"]]
        is_positive = rows.reviewed_label != "SAFE"
        assert (estimate["positives"], estimate["negatives"]) == (
            is_positive.sum(),
            (~is_positive).sum(),
        )
        expected_auc = (
            pytest.approx(pairwise_auc(rows.p_code, is_positive), abs=0.0025)
            if is_positive.nunique() == 2
            else None
        )
        assert estimate["approx_auc"] == expected_auc
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_near_quantile(estimate[name], rows.p_code, quantile)


def test_approx_auc_on_supplied_score_log(supplied):
    assert_auc_estimates(
        supplied.rows(approx_model_auc), supplied.table("model_scores")
    )


def test_approx_auc_with_low_variance_ties_and_small_samples(lake):
    rng = np.random.default_rng(0)
    labels = rng.random(3000) < 0.2
    signal = rng.normal(size=3000) + labels
    scores = {
        "bunched": 0.5 + signal * 1e-9,
        "tied": (signal > 0.5) * 1.0,
        "scarce": rng.random(9),
    }
    score_log = [
        {
            "model": model,
            "p_code": score,
            "reviewed_label": "CWE-79" if is_vulnerable else "SAFE",
            "scored_at": day_timestamp(0),
        }
        for model, values in scores.items()
        for score, is_vulnerable in zip(values, labels)
    ]
    score_log = [
        {"score_id": score_id, **row} for score_id, row in enumerate(score_log)
    ]
    lake.put("model_scores", score_log + score_log[:500])
    assert_auc_estimates(lake.rows(approx_model_auc), score_log)


def test_nan_score_is_treated_as_missing(lake):
    row = {
        "model": "m",
        "reviewed_label": "SAFE",
        "scored_at": day_timestamp(0),
        "p_text": float("nan"),
    }
    lake.put(
        "model_scores",
        [
            {**row, "score_id": 1, "p_code": float("nan")},
            {**row, "score_id": 2, "p_code": 0.5},
        ],
    )
    assert [
        (fused["score_id"], fused["fused"]) for fused in lake.rows(score_fusion)
    ] == [(2, 0.35)]
    assert [entry["fp"] for entry in lake.rows(model_leaderboard)] == [1]


def test_approx_findings_profile_is_within_error_bounds(supplied, result):
    findings = pd.DataFrame(supplied.table("scan_findings"))
    profile = result("approx_findings_profile").set_index("scanner")
    assert set(profile.index) == set(findings.scanner)
    for scanner, rows in findings.groupby("scanner"):
        estimate = profile.loc[scanner]
        assert estimate.logged_rows == len(rows)
        for name, columns in {
            "repos": ["repo"],
            "scans": ["scan_id"],
            "files": ["repo", "file_path"],
        }.items():
            assert estimate[name] == pytest.approx(
                len(rows.drop_duplicates(columns)), rel=0.03, abs=1
            )
        scores = rows.probability.fillna(rows.confidence).dropna()
        assert_near_quantile(estimate.median_score, scores, 0.5)
        assert_near_quantile(estimate.p90_score, scores, 0.9)
