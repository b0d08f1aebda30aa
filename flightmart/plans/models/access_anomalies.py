"""Anomaly scores for each user's daily activity against their own baseline, for security review.

Baselines are leave-one-out, so an anomalous day cannot mask itself. Users with little history are
smoothed towards a global prior. Queries are first aggregated per user and day, so window sizes
are bounded by the number of days even for a high-volume service account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    hour,
    isnotnull,
    lit,
    log1p,
    log2,
    sqrt,
    struct,
    to_date,
    upper,
    var_pop,
    when,
)

from flightmart.functions.numbers import total
from flightmart.operators.joins import null_safe_join
from flightmart.plans.audit.access import QUERY_FAILED, deduplicate_queries
from flightmart.sources.scratch import materialize

_CATEGORICAL_FEATURES = ("hours", "tables")
_VOLUME_METRICS = ("queries", "failed_queries", "rows_produced", "bytes_scanned")

# Pseudo-counts that weight the global prior against a user's own history.
_PRIOR_QUERIES = 10
_PRIOR_DAYS = 5
# Standard deviation floor, so that a tiny change does not trigger an alert for a user with zero variance.
_MIN_SPREAD = 0.5
# Daily query count at which the hour and table z-scores get half their full weight.
_HALF_EVIDENCE_QUERIES = 2


def score_user_days(
    history: DataFrame, database: str, alert_threshold: float = 4.0
) -> DataFrame:
    """Return volume metrics and anomaly scores for each user and active day.

    The ``*_z`` columns are z-scores against the user's baseline, computed on the surprisal of the
    day's hours and tables and on its log-transformed volume metrics.
    ``anomaly_score`` is the Euclidean norm of the positive z-scores, ``main_reason`` names the
    largest, and ``flagged`` marks a score of at least ``alert_threshold``.
    """
    activity = materialize(_aggregate_activity(history, database))
    user_day_keys = ["user_name", "activity_date"]
    volumes = activity.groupBy(*user_day_keys).agg(
        *(F.sum(name).alias(name) for name in _VOLUME_METRICS)
    )
    user_days = materialize(volumes.join(_mean_surprisal(activity), user_day_keys))

    features = {name: col(name) for name in _CATEGORICAL_FEATURES}
    features |= {name: log1p(greatest(name, lit(0))) for name in _VOLUME_METRICS}
    global_stats = user_days.agg(
        *(struct(avg(value), var_pop(value)) for value in features.values())
    ).first()
    z_scores = {
        f"{name}_z": _z_score(value, mean or 0.0, variance or 0.0)
        for (name, value), (mean, variance) in zip(features.items(), global_stats)
    }
    for name in _CATEGORICAL_FEATURES:
        z_scores[f"{name}_z"] *= col("queries") / (
            col("queries") + _HALF_EVIDENCE_QUERIES
        )
    score = sqrt(sum(greatest(name, lit(0.0)) ** 2 for name in z_scores))
    top_feature = greatest(
        *(
            struct(col(f"{name}_z").alias("z"), lit(name).alias("name"))
            for name in features
        )
    )
    result_columns = {
        "anomaly_score": score,
        "main_reason": when(top_feature["z"] > 0, top_feature["name"]),
        "flagged": score >= alert_threshold,
    }
    return (
        user_days.withColumns(z_scores)
        .drop(*_CATEGORICAL_FEATURES)
        .withColumns(result_columns)
    )


def _aggregate_activity(history: DataFrame, database: str) -> DataFrame:
    """Aggregate ``_VOLUME_METRICS`` by user, day, hour and table."""
    user_queries = history.filter(
        (col("database_name") == database) & isnotnull("user_name")
    )
    queries = deduplicate_queries(
        user_queries,
        "user_name",
        "start_time",
        "table_name",
        "execution_status",
        "rows_produced",
        "bytes_scanned",
    )
    return queries.groupBy(
        "user_name",
        to_date("start_time").alias("activity_date"),
        hour("start_time").cast("string").alias("hours"),
        upper("table_name").alias("tables"),
    ).agg(
        count("*").alias("queries"),
        count_if(col("execution_status") == QUERY_FAILED).alias("failed_queries"),
        total("rows_produced").alias("rows_produced"),
        total("bytes_scanned").alias("bytes_scanned"),
    )


def _mean_surprisal(activity: DataFrame) -> DataFrame:
    """Compute each categorical feature's mean leave-one-out surprisal, in bits per query, by user and day."""
    unpivoted = activity.unpivot(
        ["user_name", "activity_date", "queries"],
        list(_CATEGORICAL_FEATURES),
        "habit",
        "choice",
    )
    global_shares = (
        unpivoted.groupBy("habit", "choice")
        .agg(F.sum("queries").alias("queries"))
        .selectExpr(
            "habit",
            "choice",
            "queries / sum(queries) OVER (PARTITION BY habit) AS common_share",
        )
    )
    daily = unpivoted.groupBy("user_name", "habit", "choice", "activity_date").agg(
        F.sum("queries").alias("queries")
    )

    def sum_queries_by(*columns: str) -> Column:
        return F.sum("queries").over(Window.partitionBy("user_name", "habit", *columns))

    smoothed_count = (
        sum_queries_by("choice") - col("queries") + _PRIOR_QUERIES * col("common_share")
    )
    smoothed_total = sum_queries_by() - sum_queries_by("activity_date") + _PRIOR_QUERIES
    return (
        null_safe_join(daily, global_shares, ["habit", "choice"])
        .repartition("user_name")
        .withColumn("bits", log2(smoothed_total / smoothed_count))
        .groupBy("user_name", "activity_date")
        .pivot("habit", list(_CATEGORICAL_FEATURES))
        .agg(expr("sum(queries * bits) / sum(queries)"))
    )


def _z_score(value: Column, global_mean: float, global_variance: float) -> Column:
    """Compute the per-user leave-one-out z-score of ``value``, with a global prior weighted by ``_PRIOR_DAYS``."""
    user_window = Window.partitionBy("user_name")
    effective_days = count("*").over(user_window) - 1 + _PRIOR_DAYS

    def leave_one_out_mean(column: Column, prior_mean: float) -> Column:
        return (
            F.sum(column).over(user_window) - column + _PRIOR_DAYS * prior_mean
        ) / effective_days

    mean = leave_one_out_mean(value, global_mean)
    variance = leave_one_out_mean(value**2, global_variance + global_mean**2) - mean**2
    return (value - mean) / sqrt(greatest(variance, lit(_MIN_SPREAD**2)))
