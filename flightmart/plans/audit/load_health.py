"""Load health reports based on the load log.

The log has only a few series, one per job and table, and each holds a large share of the
rows. To avoid skew, none of these reports processes a whole series in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
)

from flightmart.functions.numbers import percent, sum_if
from flightmart.functions.times import microseconds_since_year_one, seconds_between
from flightmart.operators.intervals import aggregate_overlaps
from flightmart.operators.ordered import with_preceding_max, with_preceding_values
from flightmart.plans.audit.load_log import SUCCESS

_SERIES = ("job_name", "table_name")
_RUN_ORDER = ("started_at", "log_id")


def is_successful() -> Column:
    """Return whether a log entry has status SUCCESS. Any other status counts as a failure."""
    return col("status") == SUCCESS


def log_history(log: DataFrame) -> DataFrame:
    """Return the full log ordered by load start time."""
    return log.orderBy(*_RUN_ORDER)


def job_health(log: DataFrame) -> DataFrame:
    """Return the success rate, and the volume and duration of successful loads, per job, table and month.

    Percentiles are exact. They are computed from a histogram of durations in whole seconds, which
    stays small regardless of the number of loads.
    """
    group_cols = [*_SERIES, "run_month"]
    duration_sec = when(
        is_successful(), seconds_between(col("started_at"), col("finished_at"))
    )
    histogram = (
        log.withColumn("run_month", trunc(to_date("started_at"), "month"))
        .groupBy(*group_cols, duration_sec.alias("seconds"))
        .agg(
            count("*").alias("entries"),
            count_if(is_successful()).alias("successes"),
            sum_if(is_successful(), col("rows_affected")).alias("rows_loaded"),
        )
    )
    month_window = Window.partitionBy(*group_cols)
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("successes").over(month_window.orderBy("seconds")),
            "of": F.sum("successes").over(month_window),
        }
    )

    def percentile(rank: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("of") * rank, col("seconds")))

    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum("entries").alias("entries"),
        (F.sum("entries") - F.sum("successes")).alias("failures"),
        percent(F.sum("successes"), F.sum("entries")).alias("success_pct"),
        F.sum("rows_loaded").alias("rows_loaded"),
        percentile(50).alias("median_sec"),
        percentile(95).alias("p95_sec"),
        F.max("seconds").alias("max_sec"),
    )


def volume_anomalies(log: DataFrame, lookback: int = 7, factor: int = 2) -> DataFrame:
    """Return successful loads whose row count is over ``factor`` times smaller or larger than the baseline.

    The baseline is the median of the previous ``lookback`` successful loads in the same series.
    """
    loads = log.filter(is_successful()).select(
        "log_id", *_SERIES, "started_at", "rows_affected"
    )
    row_count, baseline = (
        col(name).cast("decimal(19,0)") for name in ("rows_affected", "baseline_rows")
    )
    return (
        with_preceding_values(
            loads, _SERIES, _RUN_ORDER, "rows_affected", lookback, "recent"
        )
        .filter(size("recent") == lookback)
        .select(
            *loads.columns, sort_array("recent")[lookback // 2].alias("baseline_rows")
        )
        .withColumn(
            "direction",
            when(row_count * factor < baseline, "drop").when(
                row_count > baseline * factor, "spike"
            ),
        )
        .filter("direction IS NOT NULL")
    )


def outages(log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures in a series, with the finish time of the next successful load.

    Grouping by the most recent preceding success puts a streak together with the success that ends it.
    """
    entries = log.select(
        *_SERIES, *_RUN_ORDER, "finished_at", "status", "error_message"
    )
    success_key = when(is_successful(), struct(*_RUN_ORDER))
    return (
        with_preceding_max(entries, _SERIES, _RUN_ORDER, success_key, "last_success")
        .groupBy(*_SERIES, "last_success")
        .agg(
            count_if(~is_successful()).alias("failures"),
            F.min(struct(*_RUN_ORDER, "error_message")).alias("first"),
            F.max(when(is_successful(), col("finished_at"))).alias("recovered_at"),
        )
        .filter("failures > 0")
        .selectExpr(
            "first.log_id AS first_log_id",
            *_SERIES,
            "first.started_at AS began_at",
            "failures",
            "first.error_message AS first_error",
            "recovered_at",
        )
    )


def overlapping_loads(log: DataFrame) -> DataFrame:
    """Return loads that started while another load of the same table was running, risking a lost update."""
    start = microseconds_since_year_one(col("started_at"))
    end = microseconds_since_year_one(col("finished_at"))
    spans = log.select(
        "table_name", start.alias("start"), end.alias("end"), lit(1).alias("running")
    )
    start_probes = log.select(
        "log_id",
        *_SERIES,
        "started_at",
        start.alias("start"),
        start.alias("end"),
        (end > start).cast("int").alias("itself"),
    )
    return (
        aggregate_overlaps(start_probes, spans, ["table_name"], {"running": F.sum})
        .selectExpr("log_id", *_SERIES, "started_at", "running - itself AS other_loads")
        .filter("other_loads > 0")
    )
