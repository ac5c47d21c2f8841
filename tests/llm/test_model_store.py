"""Tests that saved models reproduce the fitted models' predictions on a later batch, without labels or retraining."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, evaluate_on_texts
from tests.support import LakeHarness, assert_same_rows
from vulnlake.llm import jobs
from vulnlake.llm.languages import LanguageModel
from vulnlake.llm.main_text import MainTextModel
from vulnlake.llm.model_store import load_model, save_model
from vulnlake.llm.personal_data import PersonalDataModel
from vulnlake.llm.toxicity import ToxicityModel

MODEL_CLASS_BY_JOB = {
    jobs.language_id: LanguageModel,
    jobs.toxicity_scores: ToxicityModel,
    jobs.page_main_text: MainTextModel,
    jobs.personal_data_scan: PersonalDataModel,
}


@pytest.mark.parametrize("job", MODEL_CLASS_BY_JOB)
def test_saved_model_reproduces_predictions(lake, data_root, monkeypatch, job):
    training_lake = LakeHarness(lake.spark, data_root / "sf0.001", lake.output)
    for table in ("documents.parquet", "pages.parquet"):
        lake.spark.read.parquet(str(training_lake.data / table)).drop(
            "lang"
        ).write.parquet(str(lake.data / table))
    expected = training_lake.rows(job, model_dir=lake.output)
    monkeypatch.delattr(MODEL_CLASS_BY_JOB[job], "fit")
    assert_same_rows(lake.rows(job, model_dir=lake.output), expected)


def test_loads_latest_model_of_requested_class(spark, tmp_path):
    empty_model = LanguageModel.fit(
        spark.createDataFrame([], "text string, lang string")
    )
    for languages in (("older",), ("newer",)):
        save_model(spark, tmp_path, LanguageModel(languages, empty_model.network))
    predictions = evaluate_on_texts(
        spark, EDGE_CASE_TEXTS, load_model(spark, tmp_path, LanguageModel).identify
    )
    assert {pred["lang"] for pred in predictions} == {"newer", "und"}
    assert load_model(spark, tmp_path, ToxicityModel) is None
