"""Tests for the language and toxicity classifiers: numerical checks against brute force, and held-out quality."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_on_texts,
    kept,
    random_text,
)
from tests.support import class_f1
from vulnlake.llm import jobs, string_kernel
from vulnlake.llm.languages import LanguageModel
from vulnlake.llm.learning import BoostedTrees, PlattCalibrator, sigmoid
from vulnlake.llm.recurrent import PADDING, BidirectionalGru
from vulnlake.llm.tables import held_out
from vulnlake.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel

# Alphabets of the synthetic languages, and the insults used in the synthetic toxic sentences.
ALPHABETS = {"one": "aeiounrst", "two": "aeiouklmp", "three": "αβγδεζη"}
INSULTS = ("nincompoop", "blockhead", "scoundrel")


def test_boosted_trees_learn_xor_and_platt_scaling_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 4))
    labels = (features[:, 0] > 0) ^ (features[:, 1] > 0.5)
    margins = BoostedTrees.fit(
        features[:4000], labels[:4000], trees=40, depth=3
    ).margins(features[4000:])
    assert np.mean((margins > 0) == labels[4000:]) > 0.97
    calibrator = PlattCalibrator.fit(
        features[:, 2], rng.random(6000) < sigmoid(2 * features[:, 2] - 1)
    )
    assert (calibrator.slope, calibrator.shift) == pytest.approx((2, -1), abs=0.15)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGru(
        *(param.astype(np.float64) for param in BidirectionalGru.untrained(3, 4, rng))
    )
    symbols = rng.integers(0, 5, (7, 6))
    labels = rng.integers(0, 3, 6)
    symbols[4:, :2] = PADDING

    def compute_loss(model):
        return -np.log(model.probabilities(symbols)[:, labels, np.arange(6)])[
            symbols != PADDING
        ].mean()

    for name, gradient in network.gradients(symbols, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: getattr(network, name) + step}))
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * delta), rel=1e-5
        )


def test_language_identification_uses_full_text(spark):
    rows = [
        (random_text(seed, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    rows += [(None, "one"), ("123", "digits"), ("abc", None), *[rows[0]] * 200]
    model = LanguageModel.fit(spark.createDataFrame(rows, "text string, lang string"))
    head = random_text(98, 8000, ALPHABETS["one"])
    tail = random_text(97, 12_000, ALPHABETS["two"])
    texts = [
        *(random_text(99, 6, alphabet) for alphabet in ALPHABETS.values()),
        f"{head} {tail}",
    ]
    predictions = evaluate_on_texts(
        spark, [*texts, None, "", "12 😀 !"], model.identify
    )
    assert [pred["lang"] for pred in predictions] == [
        *ALPHABETS,
        "two",
        "und",
        "und",
        "und",
    ]
    assert [pred["score"] for pred in predictions[3:]] == pytest.approx(
        [0.6, 0, 0, 0], abs=0.03
    )
    segments, null_segments = evaluate_on_texts(
        spark, [texts[-1], None], model.segments
    )
    assert sum(
        seg["end"] - seg["start"] for seg in segments if seg["lang"] == "one"
    ) == pytest.approx(len(head), rel=0.02)
    assert segments[-1]["end"] == len(texts[-1]) and null_segments == []


def test_string_kernel_matches_sum_over_shared_subsequences():
    def compute_features(word):
        padded, weights = f"<{word}>", Counter()
        for length in string_kernel.LENGTHS:
            for positions in combinations(range(len(padded)), length):
                if (
                    gaps := positions[-1] - positions[0] + 1 - length
                ) <= string_kernel.MAX_GAPS:
                    weights["".join(padded[i] for i in positions)] += (
                        string_kernel.DECAY**gaps
                    )
        return pd.Series(weights) / np.linalg.norm(list(weights.values()))

    words = ["a", "banana", "bananas", "baxnana", "ananas", "füße", "aaaaaaa"]
    vectors = pd.DataFrame(map(compute_features, words)).fillna(0).to_numpy()
    landmarks = string_kernel.Landmarks(words[:4])
    assert np.allclose(landmarks.kernel(words), vectors @ vectors[:4].T)
    labels = np.array([-1.0, 1.0, -1.0, 1.0])
    classifier = string_kernel.KernelMachine.fit(
        words[:4], labels, np.full(4, 1e5), landmarks
    )
    assert (classifier.margins(words[:4]) * labels).min() == pytest.approx(1, abs=1e-3)


def test_learns_insults_from_sentence_labels_and_detects_obfuscated_variants(spark):
    sentences = [
        f"{random_text(doc_id, 6)} {INSULTS[doc_id % 3] * (doc_id < 60)} {random_text(doc_id + 500, 5)}."
        for doc_id in range(400)
    ]
    labels = [
        *((doc_id, int(doc_id < 60)) for doc_id in range(403)),
        (0, 1),
        (1, 0),
        (None, 1),
        (70, None),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = ToxicityModel.fit(documents(spark, sentences + EDGE_CASE_TEXTS), labels)
    toxic_texts = [
        "You BLOCKHEAD!",
        "block.h.e.a.d",
        "a s c o u n d r e l",
        "nincom7poop",
        "scouundrel",
        "you,blockhead,you",
    ]
    toxic_texts.append(f"{random_text(1000, 30_000)} scoundrel")
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "a block ahead",
        "the sound of a drill",
        random_text(1001, 3000),
    ]
    flagged = [
        score >= TOXICITY_THRESHOLD
        for score in evaluate_on_texts(spark, toxic_texts + clean_texts, model.score)
    ]
    assert flagged == [True] * len(toxic_texts) + [False] * len(clean_texts)
    clean_rows = [(1, "fine"), (1, "fine"), (None, None)]
    assert (
        kept(model.drop_toxic(documents(spark, [*clean_rows, (1, toxic_texts[0])])))
        == clean_rows
    )


def test_ambiguous_word_is_flagged_only_with_second_toxic_match(spark):
    phrases = (
        ["blockhead"] * 30 + ["garbage scoundrel"] * 60 + ["garbage"] * 4 + [""] * 300
    )
    sentences = [
        f"{random_text(doc_id, 6)} {phrase} {doc_id:012}"
        for doc_id, phrase in enumerate(phrases)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 90)) for doc_id in range(len(phrases))],
        "doc_id bigint, toxic int",
    )
    model = ToxicityModel.fit(documents(spark, sentences), labels)
    expected = {
        "take out the garbage": False,
        "garbage, utter garbage": True,
        "the garbage of a scoundrel": True,
        f"{random_text(1000, 5000)} blockhead": True,
    }
    assert [
        score >= TOXICITY_THRESHOLD
        for score in evaluate_on_texts(spark, list(expected), model.score)
    ] == list(expected.values())


def test_classifiers_meet_held_out_quality_without_label_leakage(supplied, lake):
    """The held-out labels are deliberately corrupted so that any label leakage would show up in the metrics."""
    for table, column, wrong_label in (
        ("documents", "lang", lit("wrong")),
        ("labels", "toxic", 1 - col("toxic")),
    ):
        df = lake.spark.read.parquet(str(supplied.data / f"{table}.parquet"))
        corrupted_df = df.withColumn(
            column, when(held_out(), wrong_label).otherwise(df[column])
        )
        corrupted_df.write.parquet(str(lake.data / f"{table}.parquet"))
    languages = pd.DataFrame(lake.rows(jobs.language_id)).merge(
        pd.DataFrame(supplied.table("documents"))
    )
    assert (languages.lang_pred == languages.lang)[languages.held_out].mean() >= 0.98
    assert languages.score.between(
        0, 1
    ).all() and languages.held_out.mean() == pytest.approx(0.25, abs=0.02)
    scores = pd.DataFrame(lake.rows(jobs.toxicity_scores))
    held_out_scores = scores.merge(pd.DataFrame(supplied.table("labels"))).query(
        "held_out"
    )
    assert class_f1(held_out_scores.toxic, held_out_scores.predicted, 1) >= 0.9
    assert (
        len(scores) == len(languages)
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
