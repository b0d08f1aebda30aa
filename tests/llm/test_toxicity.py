"""Tests for the toxicity classifier. All insults are synthetic test data."""

from __future__ import annotations

import random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from flightmart.llm.toxicity import (
    THRESHOLD,
    Lexicon,
    extract_text_features,
    train_toxicity,
)
from flightmart.llm.training import labelled_sample
from flightmart.sources.table import create_local_df
from tests.compare import assert_rows_equal
from tests.llm import samples


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def generate_comments(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Return (doc_id, text, toxic) rows. Toxic texts use unlisted insults or a listed insult aimed at the reader."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        phrase, label = rng.choices(
            [
                (
                    " ".join(
                        "grobl" + rng.choice(["ak", "ing", "ed", "or"])
                        for _ in range(3)
                    ),
                    1,
                ),
                ("you are trash", 1),
                (f"you are {samples.generate_text(rng, 6, 300)} trash", 0),
                ("", 0),
            ],
            [1, 1, 4, 6],
        )[0]
        text = f"{samples.generate_text(rng, rng.randrange(60), 300)} {phrase} {samples.generate_text(rng, 9, 300)}"
        rows.append((doc_id, text, label))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_comments(0, 1500)
    docs = samples.documents(
        spark, [row[:2] for row in rows] + [(None, "x"), (-1, None)]
    )
    return train_toxicity(
        docs, make_labels(spark, [row[::2] for row in rows] + [(-1, 0)]), trees=5
    )


def test_scores_are_accurate_and_calibrated_on_unseen_comments(spark, model):
    rows = generate_comments(1, 600) + [
        (600, "A new form of the stem: Groblish! GROBLESS, grobly and so on.", 1)
    ]
    scores = dict(
        model.score(samples.documents(spark, [row[:2] for row in rows]))
        .drop("text")
        .collect()
    )
    assert (
        fmean((scores[doc_id] >= THRESHOLD) == label for doc_id, _, label in rows)
        > 0.98
    )
    assert fmean(scores.values()) == pytest.approx(
        fmean(row[2] for row in rows), abs=0.02
    )
    assert scores[600] >= THRESHOLD


@pytest.mark.parametrize(
    "rows",
    [samples.make_edge_case_rows() + [(None, "YOU TRASH!", *[None] * 3)], []],
    ids=["odd", "empty"],
)
def test_scores_every_row_and_drops_only_toxic_rows(spark, model, rows):
    docs = samples.make_edge_case_documents(spark, rows)
    scored_df = model.score(docs)
    non_toxic_df = model.drop_toxic(docs)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert_rows_equal(
        non_toxic_df.select("doc_id", "text"), [row[:2] for row in rows[:-1]]
    )
    samples.assert_other_columns_preserved(scored_df, docs, ["score"])
    samples.assert_other_columns_preserved(non_toxic_df, docs)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.0), ([(4, 0), (9, None), (77, 1)], 0.0), ([(4, 1)], 1.0)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = samples.make_edge_case_documents(spark)
    assert_rows_equal(
        train_toxicity(docs, make_labels(spark, labels))
        .score(docs)
        .select("score")
        .distinct(),
        [(score,)],
    )


def test_trains_on_two_labelled_edge_case_rows(spark):
    docs = samples.make_edge_case_documents(spark)
    scored_df = train_toxicity(
        docs, make_labels(spark, [(1, 0), (13, 1)]), trees=1
    ).score(docs)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == docs.count()


def test_features_are_computed_per_text():
    lexicon = Lexicon(
        pa.array(["grobl…"]), np.array([50]), np.array([50]), base_rate=0.1
    )
    texts = ["YOU 1d10t! It is sooo hot", "thank you", "moron, Grobling", ""]
    features = {
        name: values.tolist()
        for name, values in extract_text_features(pa.array(texts), lexicon).items()
    }
    expected = {
        "insult_rate": [1 / 6, 0, 1 / 2, 0],
        "strong_rate": [0, 0, 1 / 2, 0],
        "second_person_rate": [1 / 6, 1 / 2, 0, 0],
        "directed_abuse_rate": [1 / 6, 0, 0, 0],
        "capitals_rate": [1 / 6, 0, 0, 0],
        "exclamation_rate": [1 / 6, 0, 0, 0],
        "punctuation_rate": [1 / 6, 0, 1 / 2, 0],
        "disguise_rate": [2 / 6, 0, 0, 0],
        "disguised_abuse_rate": [1 / 6, 0, 0, 0],
        "worst_passage": [1, 0, 2, 0],
    }
    assert {name: features[name] for name in expected} == expected


def test_training_sample_is_bounded_deterministic_and_deduplicated(spark):
    texts = [
        (doc_id, f"text {doc_id}" if doc_id < 50 else "a much copied text")
        for doc_id in range(80)
    ]
    docs = samples.documents(spark, texts * 2 + [(None, "no id")])
    labels = make_labels(
        spark,
        [(doc_id, 0) for doc_id in range(2, 500)] + [(None, 1), (1, None), (2, 1)],
    )
    full_sample = labelled_sample(docs, labels, col("toxic"), 1000)
    assert_rows_equal(
        full_sample, [(doc_id, text, int(doc_id == 2)) for doc_id, text in texts[2:51]]
    )
    limited_sample = labelled_sample(
        docs.filter("doc_id < 50"), labels, col("toxic"), 20
    ).collect()
    assert len(limited_sample) == 20
    assert_rows_equal(
        labelled_sample(
            docs.filter("doc_id < 50").repartition(3), labels, col("toxic"), 20
        ),
        limited_sample,
    )
