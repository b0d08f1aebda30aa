from __future__ import annotations

import random
from statistics import correlation, fmean

import numpy as np
import pyarrow as pa
import pytest

from flightmart.llm import quality
from flightmart.llm.quality import train_quality
from flightmart.sources.table import create_local_df
from tests.compare import assert_rows_equal
from tests.llm import samples

GRADE_THRESHOLDS = np.array([-4.0, 0.0, 1.5])


def make_ratings(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, grade int")


def generate_essays(seed: int, count: int) -> list[tuple[int, str, int, float]]:
    """Return (doc_id, text, grade, latent_score) rows. Word choice sets the score; grading adds logistic noise."""
    rng = random.Random(seed)
    noise_rng = np.random.default_rng(seed)
    rows = []
    for doc_id in range(count):
        n_positive = rng.randrange(21)
        words = (
            ["fine"] * n_positive
            + ["poor"] * (20 - n_positive)
            + samples.generate_text(rng, 40, 30).split()
        )
        rng.shuffle(words)
        latent_score = 1.5 * (n_positive**0.5 - (20 - n_positive) ** 0.5)
        rows.append(
            (
                doc_id,
                " ".join(words),
                int((latent_score + noise_rng.logistic() > GRADE_THRESHOLDS).sum()),
                latent_score,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_essays(0, 5000)
    ratings = [(row[0], row[2]) for row in rows] + [
        (None, 1),
        (0, None),
        (1, 9),
        (-5, 2),
    ]
    docs = samples.documents(spark, [row[:2] for row in rows])
    return train_quality(docs, make_ratings(spark, ratings), grades=4, features=2**12)


def test_model_recovers_uneven_thresholds_and_tail_probabilities(spark, model):
    assert np.diff(model.thresholds) == pytest.approx(
        np.diff(GRADE_THRESHOLDS), abs=0.4
    )
    rows = generate_essays(1, 500)
    rated_rows = (
        model.rate(samples.documents(spark, [row[:2] for row in rows]))
        .orderBy("doc_id")
        .collect()
    )
    true_tail_probs = np.array(
        [1 / (1 + np.exp(GRADE_THRESHOLDS - row[3])) for row in rows]
    )
    assert (
        np.abs(
            np.array([row.at_least[1:] for row in rated_rows]) - true_tail_probs
        ).mean()
        < 0.04
    )
    assert (
        correlation(
            [row.expected_grade for row in rated_rows],
            true_tail_probs.sum(axis=1).tolist(),
        )
        > 0.98
    )
    assert fmean(row.expected_grade for row in rated_rows) == pytest.approx(
        fmean(row[2] for row in rows), abs=0.1
    )


@pytest.mark.parametrize(
    "rows", [samples.make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_tail_probabilities_are_monotonic_and_determine_selection(spark, model, rows):
    extreme_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text, _, latent_score in generate_essays(2, 40)
        if abs(latent_score) > 4
    ]
    docs = samples.make_edge_case_documents(spark, rows and rows + extreme_rows)
    rated_df = model.rate(docs)
    selected_df = model.select(docs, grade=2, probability=0.6)
    assert len(rated_rows := rated_df.collect()) == docs.count()
    for row in rated_rows:
        assert (
            row.at_least == sorted(row.at_least, reverse=True)
            and row.at_least[0] == 1
            and row.at_least[-1] >= 0
        )
        assert row.expected_grade == pytest.approx(sum(row.at_least[1:]))
    assert_rows_equal(
        selected_df.select("doc_id", "text"),
        [row[:2] for row in rated_rows if row.at_least[2] >= 0.6],
    )
    assert not rows or 0 < selected_df.count() < len(rated_rows)
    samples.assert_other_columns_preserved(
        rated_df, docs, ["at_least", "expected_grade"]
    )
    samples.assert_other_columns_preserved(selected_df, docs)


def test_grade_distribution_is_uniform_without_ratings(spark):
    docs = samples.make_edge_case_documents(spark)
    rated_df = train_quality(docs, make_ratings(spark, []), grades=4, features=64).rate(
        docs
    )
    assert all(
        row.at_least == pytest.approx([1, 0.75, 0.5, 0.25])
        for row in rated_df.collect()
    )


def test_unseen_grade_has_low_probability(spark):
    docs = samples.make_edge_case_documents(spark)
    ratings = make_ratings(spark, [(1, 0), (4, 0), (9, 2), (13, 2)])
    rated_df = train_quality(docs, ratings, grades=3, features=64, iterations=8).rate(
        docs
    )
    assert all(
        0 <= row.at_least[1] - row.at_least[2] < 0.3 for row in rated_df.collect()
    )


def test_gradient_matches_finite_differences():
    features = quality._hashed_features(
        pa.array(["A b, b b!", "", "c D", "e e e", "f. 12"]), 8
    )
    grades = np.array([0, 1, 2, 3, 1])
    parameters = np.random.default_rng(0).normal(size=11)

    def loss(params: np.ndarray) -> float:
        return quality._loss_and_gradient(params, 8, features, grades)[0]

    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(11)
    ]
    assert quality._loss_and_gradient(parameters, 8, features, grades)[
        1:
    ] == pytest.approx(numerical_gradient, abs=1e-6)
