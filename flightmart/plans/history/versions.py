"""Update, backfill and audit the SCD Type 2 passenger dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from flightmart.functions.choice import top_ranked_row, struct_field_paths, latest_row
from flightmart.functions.times import timestamp
from flightmart.operators.joins import join_summary, null_safe_join, union_all
from flightmart.operators.ordered import with_preceding_max
from flightmart.plans.marts import staging
from flightmart.sources.snapshots import create_snapshots
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import DIM_PASSENGERS, PASSENGER_ATTRIBUTES, PASSENGER_COLUMNS


def latest_passengers(raw: DataFrame) -> DataFrame:
    """Return each passenger's most recently loaded attributes, first and last load times, and record count."""
    stats = {
        "first_seen_at": F.min("_loaded_at"),
        "last_seen_at": F.max("_loaded_at"),
        "records": count("*"),
    }
    return (
        staging.passenger_records(raw)
        .groupBy("passenger_id")
        .agg(
            latest_row(PASSENGER_ATTRIBUTES).alias("latest"),
            *(expr.alias(name) for name, expr in stats.items()),
        )
        .select(
            "passenger_id", *struct_field_paths("latest", PASSENGER_ATTRIBUTES), *stats
        )
    )


def append_new_descriptions(
    warehouse: Warehouse, raw: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Append and return the passenger records in ``raw`` that match no current row. No versions are closed."""
    with warehouse.load(now) as load:
        current = (
            load.read(DIM_PASSENGERS)
            .filter("_is_current")
            .select(*PASSENGER_COLUMNS)
            .distinct()
        )
        new_records = null_safe_join(
            staging.stg_passengers(raw), current, list(PASSENGER_COLUMNS), "left_anti"
        )
        appended = load.append(DIM_PASSENGERS, new_records)
        create_snapshots(load, DIM_PASSENGERS)
    return appended.rows


def merge_versions(
    warehouse: Warehouse, raw: DataFrame, now: datetime | None = None
) -> None:
    """Run an SCD Type 2 merge so each passenger in ``raw`` has one current version with the latest attributes.

    The newest current row with matching attributes is retained, and the passenger's other current rows
    are closed. If none matches, a new version is inserted. The merge is idempotent.
    """
    match_columns = list(PASSENGER_COLUMNS)
    with warehouse.load(now) as load:
        versions = load.read(DIM_PASSENGERS)
        current = (
            versions.filter("_is_current")
            .groupBy(*match_columns)
            .agg(F.max("passenger_key").alias("stays"))
        )
        updates = load.materialize(
            null_safe_join(_latest_descriptions(raw), current, match_columns, "left")
        )

        should_close = F.expr(
            "_is_current AND updated AND passenger_key IS DISTINCT FROM stays"
        )
        existing_versions = (
            versions.join(
                updates.selectExpr("passenger_id", "stays", "true AS updated"),
                "passenger_id",
                "left",
            )
            .withColumns(
                {
                    "_valid_to": when(should_close, timestamp(load.now)).otherwise(
                        col("_valid_to")
                    ),
                    "_is_current": when(should_close, False).otherwise(
                        col("_is_current")
                    ),
                }
            )
            .select(*versions.columns)
        )
        new_versions = DIM_PASSENGERS.conform(
            updates.filter("stays IS NULL").drop("stays"),
            load.now,
            load.stored(DIM_PASSENGERS).last_key,
        )
        load.replace(DIM_PASSENGERS, existing_versions.union(new_versions))
        create_snapshots(load, DIM_PASSENGERS)


def backfill_versions(raw: DataFrame) -> DataFrame:
    """Rebuild each passenger's version history from all loads, without gaps or overlaps.

    Reverting to earlier attributes also creates a new version. Records are deduplicated first, so
    each passenger's window partition holds at most one row per load.
    """
    states = (
        staging.passenger_records(raw)
        .groupBy("passenger_id", "_loaded_at")
        .agg(top_ranked_row(PASSENGER_ATTRIBUTES).alias("state"))
    )
    passenger_window = Window.partitionBy("passenger_id").orderBy("_loaded_at")
    valid_to = lead("_loaded_at").over(passenger_window)
    return (
        states.withColumn("previous", lag("state").over(passenger_window))
        .filter("state IS DISTINCT FROM previous")
        .select(
            "passenger_id",
            row_number().over(passenger_window).alias("version_no"),
            *struct_field_paths("state", PASSENGER_ATTRIBUTES),
            col("_loaded_at").alias("_valid_from"),
            valid_to.alias("_valid_to"),
            valid_to.isNull().alias("_is_current"),
        )
    )


def find_validity_issues(versions: DataFrame) -> DataFrame:
    """Validate each passenger's history and return one row per version and issue found."""
    row_level_issues = versions.withColumn(
        "issue",
        explode(
            array(
                when(isnull("_valid_from"), "no_start"),
                when(F.expr("_valid_to <= _valid_from"), "empty_interval"),
                when(
                    F.expr("(_is_current IS TRUE) != (_valid_to IS NULL)"), "wrong_flag"
                ),
            )
        ),
    )
    current = versions.filter("_is_current")
    duplicate_ids = current.groupBy("passenger_id").count().filter("count > 1")
    multiple_current = join_summary(
        current, duplicate_ids, ["passenger_id"], "left_semi"
    ).withColumn("issue", lit("several_current"))
    return union_all(
        issues.filter("issue IS NOT NULL").select(
            "passenger_key", "issue", "passenger_id"
        )
        for issues in (
            row_level_issues,
            multiple_current,
            _find_gaps_and_overlaps(versions),
        )
    )


def _latest_descriptions(raw: DataFrame) -> DataFrame:
    """Return each passenger's latest attributes, as in ``latest_passengers``.

    Selecting the latest row requires a sort, so records are first deduplicated with a hash aggregate.
    """
    deduped = (
        staging.passenger_records(raw)
        .groupBy(*PASSENGER_COLUMNS)
        .agg(F.max("_loaded_at").alias("_loaded_at"))
    )
    latest = deduped.groupBy("passenger_id").agg(
        latest_row(PASSENGER_ATTRIBUTES).alias("latest")
    )
    return latest.select(
        "passenger_id", *struct_field_paths("latest", PASSENGER_ATTRIBUTES)
    )


def _find_gaps_and_overlaps(versions: DataFrame) -> DataFrame:
    """Flag gaps and overlaps by comparing each valid interval's start with the latest preceding end."""
    intervals = versions.filter(
        "_valid_from IS NOT NULL AND (_valid_to IS NULL OR _valid_to > _valid_from)"
    ).select("passenger_id", "passenger_key", "_valid_from", "_valid_to")
    end = struct(isnull("_valid_to").alias("is_open"), col("_valid_to").alias("at"))
    issue = when(F.expr("end.is_open OR _valid_from < end.at"), "overlap").when(
        F.expr("_valid_from > end.at"), "gap"
    )
    with_preceding_end = with_preceding_max(
        intervals, ["passenger_id"], ["_valid_from", "passenger_key"], end, "end"
    )
    return with_preceding_end.withColumn("issue", issue)
