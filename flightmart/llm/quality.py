"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A single weight vector over hashed words and word shapes gives each text a score s. Ordered thresholds
divide the score range into grades, with P(grade > k) = sigmoid(s - threshold k) (McCullagh, "Regression
models for ordinal data", 1980). Unlike with one classifier per grade, these probabilities are always
monotonic in k, and unlike with linear regression on the grade, grades need not be evenly spaced.

Training maximises the L2-penalised likelihood with L-BFGS, using Spark to aggregate the gradients.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, lit, when

from flightmart.llm.steps import unique_column_name, temporary_store
from flightmart.llm.training import labelled_sample
from flightmart.llm.words import normalize_words, hash_strings, map_texts, split_words

_ENTRY = np.dtype([("feature", np.int32), ("value", np.float32)])
_ROWS_PER_TASK = 4_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal regression model. For n grades, ``thresholds`` holds n - 1 ascending cutpoints."""

    weights: np.ndarray
    thresholds: np.ndarray

    def rate(self, docs: DataFrame) -> DataFrame:
        """Add ``expected_grade`` and ``at_least``, an array whose element k is P(grade >= k).

        Null and empty texts have no features, so their predictions depend only on the thresholds.
        """
        scored = self._with_tails(docs, "at_least")
        tail_probs = (
            col("at_least")[grade + 1] for grade in range(len(self.thresholds))
        )
        return scored.withColumn("expected_grade", sum(tail_probs))

    def select(
        self, docs: DataFrame, grade: int, probability: float = 0.5
    ) -> DataFrame:
        """Keep the documents rated ``grade`` or higher with at least this ``probability``, preserving all columns."""
        probs_col = unique_column_name(docs, "tails")
        return (
            self._with_tails(docs, probs_col)
            .filter(col(probs_col)[grade] >= probability)
            .drop(probs_col)
        )

    def _with_tails(self, docs: DataFrame, output_col: str) -> DataFrame:
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                _hashed_features(texts, len(weights.value)).times(weights.value),
                pa.float64(),
            )

        tail_probs = (
            1 / (1 + exp(threshold - col(output_col)))
            for threshold in self.thresholds.tolist()
        )
        return docs.withColumn(output_col, map_texts(score_texts, "double")).withColumn(
            output_col, array(lit(1.0), *tail_probs)
        )


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_rows: int = 20_000,
    features: int = 2**18,
    l2_penalty: float = 0.02,
    iterations: int = 25,
) -> QualityModel:
    """Fit a model to ``ratings`` (``doc_id``, ``grade``) using a ``labelled_sample`` of at most ``max_rows`` rows.

    Grades range from 0 (worst) to ``grades`` - 1; other ratings are ignored. A grade missing from the
    training data gets a low probability. With no ratings, all grades are equally likely for every text.
    """
    if grades < 2:
        raise ValueError("there must be at least two grades")
    cumulative_probs = np.arange(1, grades) / grades
    uniform_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    # Parameter layout: the weights, the first threshold, then the log of each gap between consecutive thresholds.
    initial_params = np.concatenate(
        [
            np.zeros(features),
            uniform_thresholds[:1],
            np.log(np.diff(uniform_thresholds)),
        ]
    )

    def featurize(texts: pa.Array) -> pa.Array:
        return _hashed_features(texts, features).pack()

    def estimate_curvature(texts: _SparseFeatures, grade: np.ndarray) -> np.ndarray:
        sum_of_squares = np.bincount(
            texts.entries["feature"], texts.entries["value"] ** 2, features
        )
        return np.append(sum_of_squares, np.full(grades - 1, len(grade))) / 16

    with temporary_store(docs.sparkSession) as materialize:
        grade = when(col("grade").isin(*range(grades)), col("grade").cast("int"))
        sample = labelled_sample(docs, ratings, grade, max_rows)
        examples = materialize(
            sample.select("label", map_texts(featurize, "binary").alias("features"))
        )
        examples = examples.coalesce(examples.count() // _ROWS_PER_TASK + 1)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            totals = _sum_over_batches(
                examples,
                partial(_loss_and_gradient, parameters, features),
                len(initial_params) + 1,
            )
            delta = parameters - initial_params
            return (
                totals[0] + l2_penalty * delta @ delta / 2,
                totals[1:] + l2_penalty * delta,
            )

        fitted_params = _minimise(
            objective,
            initial_params,
            1
            / (
                _sum_over_batches(examples, estimate_curvature, len(initial_params))
                + l2_penalty
            ),
            iterations,
        )
    return QualityModel(
        fitted_params[:features], _decode_thresholds(fitted_params[features:])
    )


class _SparseFeatures(NamedTuple):
    """A row-major sparse matrix with one row per text. Row ``i`` consists of ``lengths[i]`` consecutive entries."""

    entries: np.ndarray
    lengths: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(
            rows,
            weights[self.entries["feature"]] * self.entries["value"],
            len(self.lengths),
        )

    def pack(self) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in np.split(self.entries, np.cumsum(self.lengths))[:-1]
            ],
            pa.binary(),
        )

    @classmethod
    def unpack(cls, rows: pa.Array) -> _SparseFeatures:
        lengths = pc.binary_length(rows).to_numpy() // _ENTRY.itemsize
        return cls(np.frombuffer(b"".join(rows.to_pylist()), _ENTRY), lengths)


def _hashed_features(texts: pa.Array, features: int) -> _SparseFeatures:
    """Hash words and word shapes into features, each valued at the square root of its relative term frequency.

    A word's shape encodes its case, its last character if not a letter, and whether it repeats the previous word.
    """
    words = split_words(texts)
    last_chars = pc.utf8_slice_codeunits(words.vocabulary, -1)
    suffixes = pc.if_else(
        pc.utf8_is_alpha(last_chars), "", last_chars
    ).dictionary_encode()
    case = (
        1
        + np.asarray(pc.utf8_is_upper(words.vocabulary))
        + 2 * np.asarray(pc.utf8_is_lower(words.vocabulary))
    )
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    shape_hashes = (
        hash_strings(suffixes.dictionary).view(np.int64)[suffixes.indices.to_numpy()]
        + case
    )[words.codes] + 4 * is_repeat
    word_hashes = hash_strings(normalize_words(words.vocabulary)).view(np.int64)[
        words.codes
    ]

    flat_indices, counts = np.unique(
        words.rows * features + np.vstack([word_hashes, shape_hashes]) % features,
        return_counts=True,
    )
    rows = flat_indices // features
    entries = np.empty(len(flat_indices), _ENTRY)
    entries["feature"], entries["value"] = flat_indices - rows * features, np.sqrt(
        counts / words.lengths[rows]
    )
    return _SparseFeatures(entries, np.bincount(rows, minlength=len(texts)))


def _decode_thresholds(parameters: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(parameters[:1], np.exp(parameters[1:])))


def _loss_and_gradient(
    parameters: np.ndarray, features: int, texts: _SparseFeatures, grade: np.ndarray
) -> np.ndarray:
    """Return a batch's negative log-likelihood followed by its gradient, as a single vector."""
    cutpoints = np.concatenate(
        [[-np.inf], _decode_thresholds(parameters[features:]), [np.inf]]
    )
    score = texts.times(parameters)
    upper_logit = score - cutpoints[grade + 1]
    lower_logit = cutpoints[grade] - score
    gap = np.diff(cutpoints)[grade]
    loss = (
        np.logaddexp(0, upper_logit)
        + np.logaddexp(0, lower_logit)
        - np.log(-np.expm1(-gap))
    )

    p_above = (1 + np.tanh(upper_logit / 2)) / 2
    p_below = (1 + np.tanh(lower_logit / 2)) / 2
    gap_term = 1 / np.expm1(gap)
    entry_grads = np.repeat(p_above - p_below, texts.lengths) * texts.entries["value"]
    cutpoint_grads = np.bincount(
        grade, p_below + gap_term, len(cutpoints)
    ) - np.bincount(grade + 1, p_above + gap_term, len(cutpoints))
    threshold_param_grads = np.cumsum(cutpoint_grads[-2:0:-1])[::-1] * np.append(
        1, np.exp(parameters[features + 1 :])
    )
    return np.concatenate(
        [
            [loss.sum()],
            np.bincount(texts.entries["feature"], entry_grads, features),
            threshold_param_grads,
        ]
    )


def _sum_over_batches(
    examples: DataFrame,
    batch_fn: Callable[[_SparseFeatures, np.ndarray], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum the vectors returned by ``batch_fn`` over all batches, collecting one partial sum per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = (
            batch_fn(
                _SparseFeatures.unpack(batch["features"]), batch["label"].to_numpy()
            )
            for batch in batches
        )
        yield pa.record_batch({"total": [sum(vectors, np.zeros(length)).tobytes()]})

    partial_sums = examples.mapInArrow(sum_partition, "total binary").collect()
    return sum((np.frombuffer(row.total) for row in partial_sums), np.zeros(length))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    preconditioner: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``preconditioner`` estimates the inverse of the Hessian diagonal."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(x)
    for _ in range(iterations):
        step, alphas = -gradient, []
        for x_delta, grad_delta in reversed(history):
            alphas.append(x_delta @ step / (x_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        step *= preconditioner
        if history:
            x_delta, grad_delta = history[-1]
            step *= x_delta @ grad_delta / (grad_delta @ (preconditioner * grad_delta))
        for (x_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (alpha - grad_delta @ step / (x_delta @ grad_delta)) * x_delta

        while (predicted_decrease := -gradient @ step) > 1e-6 * loss:
            # The loss is non-negative, so cap the predicted decrease at the current loss.
            step *= min(1, loss / predicted_decrease)
            new_loss, new_gradient = objective(x + step)
            if new_loss < loss + 1e-4 * gradient @ step:
                break
            step /= 4
        else:
            return x
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x
