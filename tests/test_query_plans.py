"""Tests for query plan properties that matter at scale: column pruning, pushdown, shuffles and Python UDFs."""

import re

import pytest

from tests.support import get_query_plan
from vulnlake.ml.saved_models import TwoStageModel
from vulnlake.operators import chunking, sampling, score_log, source_trees
from vulnlake.operators.feeds import GHSA_FEED
from vulnlake.sources.workspace import Workspace


@pytest.fixture(scope="module")
def table(supplied):
    return Workspace(supplied.spark, supplied.data).table


def get_scanned_columns(df):
    return set(
        re.findall(
            r"(\w+)#",
            re.search(r"Scan parquet *\nOutput \[\d+\]: (.*)", get_query_plan(df))[1],
        )
    )


def test_model_scoring_has_no_shuffle_and_one_arrow_udf_node(table, supplied, result):
    result("two_stage_training")
    chunks_df = chunking.cut(
        source_trees.texts(table("source_files")), chunking.line_windows(20, 20)
    )
    plan = get_query_plan(
        TwoStageModel.load(supplied.latest("two_stage_training")).score(chunks_df)
    )
    assert not re.search(r"Exchange|BatchEvalPython", plan)
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


def test_stage_two_runs_only_on_stage_one_positives(table, supplied, result):
    result("two_stage_training")
    scored_df = TwoStageModel.load(supplied.latest("two_stage_training")).score(
        table("code_samples"), named_from=0.5
    )
    plan = get_query_plan(scored_df.select("probability", "top_cwe", "cwe_confidence"))
    assert (
        len(
            re.findall(
                r"CASE WHEN \(probability#\d+ >= 0.5\) THEN UDF\(UDF\(features", plan
            )
        )
        == 1
    )
    assert plan.count("UDF(UDF(") == 2


def test_class_weights_window_is_partitioned_by_slice(table):
    plan = get_query_plan(
        sampling.class_weights(
            table("code_samples").withColumnRenamed("cwe_id", "label")
        )
    )
    assert (
        re.search(r"windowspecdefinition\(_slice#\d+, label#", plan)
        and "windowspecdefinition(label" not in plan
    )


def test_predicate_pushdown_and_column_pruning(table):
    flagged_df = score_log.classify_findings(table("model_scores"), threshold=0.7)
    assert get_scanned_columns(flagged_df) == {"score_id", "p_code", "class_probs"}
    assert "GreaterThanOrEqual(p_code,0.7)" in get_query_plan(flagged_df)
    labelled_plan = get_query_plan(score_log.get_labelled_scores(table("model_scores")))
    assert (
        "IsNotNull(reviewed_label)" in labelled_plan
        and "IsNotNull(p_code)" in labelled_plan
    )
    latest_df = GHSA_FEED.newest_fields(table("ghsa_feed"), "severity")
    assert get_scanned_columns(latest_df) == {
        "ghsa_id",
        "fetch_id",
        "fetched_at",
        "severity",
    }
