"""Predict the probability of a flight delay or cancellation from its weekday, month, airport and pilot.

The model is a logistic regression with one effect per level of each factor. There are too many
pilots for a coefficient vector on one machine, so effects are stored as DataFrames. Each is fitted
in one aggregation, a Newton step on the residuals of the preceding factors, and applied with a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, month, weekday

from flightmart.functions.numbers import total
from flightmart.functions.times import date_literal
from flightmart.operators.joins import null_safe_join
from flightmart.sources.scratch import materialize
from flightmart.tables import CANCELLED, DELAYED, FLIGHT_KEY, ON_TIME

_FACTORS = ("weekday", "month", "airport_code", "pilot_name")


@dataclass(frozen=True)
class DelayModel:
    """A model of disruption log-odds, with an intercept and a (value, ``effect``) DataFrame per factor."""

    intercept: float
    effects: dict[str, DataFrame] = field(default_factory=dict)

    def score(self, flights: DataFrame) -> DataFrame:
        """Add the predicted disruption probability as ``risk``. Unseen airports and pilots have zero effect."""
        scored = _add_calendar_features(flights).withColumn(
            "log_odds", lit(self.intercept)
        )
        for factor, effects in self.effects.items():
            joined = null_safe_join(scored, effects, [factor], "left")
            scored = joined.withColumn(
                "log_odds", expr("log_odds + coalesce(effect, 0)")
            ).drop("effect")
        return scored.selectExpr(*flights.columns, "1 / (1 + exp(-log_odds)) AS risk")


def build_training_examples(arrivals: DataFrame) -> DataFrame:
    """Return the distinct flights with a known outcome, with the label ``disrupted``: 0 if on time, else 1."""
    status = col("flight_status")
    return (
        arrivals.filter(status.isin(ON_TIME, DELAYED, CANCELLED))
        .select(*FLIGHT_KEY, "pilot_name", "flight_status")
        .distinct()
        .withColumn("disrupted", (status != ON_TIME).cast("int"))
    )


def fit(training_data: DataFrame, prior_stddev: float = 0.4) -> DelayModel:
    """Fit the model on the output of ``build_training_examples``, scanning it once per factor.

    ``prior_stddev`` is the prior standard deviation of an effect. It shrinks the effects of rare
    airports and pilots towards zero.
    """
    row_count, disrupted_count = training_data.agg(
        count("*"), total("disrupted")
    ).first()
    model = DelayModel(
        math.log((disrupted_count + 0.5) / (row_count - disrupted_count + 0.5))
    )
    newton_step = expr("sum(disrupted - risk)") / (
        expr("sum(risk * (1 - risk))") + prior_stddev**-2
    )
    for factor in _FACTORS:
        effects = (
            _add_calendar_features(model.score(training_data))
            .groupBy(factor)
            .agg(newton_step.alias("effect"))
        )
        model = DelayModel(
            model.intercept, {**model.effects, factor: materialize(effects)}
        )
    return model


def backtest(arrivals: DataFrame, cutoff: date) -> DataFrame:
    """Train on the examples before ``cutoff`` and score those on or after it."""
    examples = materialize(build_training_examples(arrivals))
    is_before_cutoff = col("departure_date") < date_literal(cutoff)
    return fit(examples.filter(is_before_cutoff)).score(
        examples.filter(~is_before_cutoff)
    )


def _add_calendar_features(flights: DataFrame) -> DataFrame:
    return flights.withColumns(
        {"weekday": weekday("departure_date"), "month": month("departure_date")}
    )
