"""Backfill a streaming job by replaying a stored table into its source folder in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from flightmart.functions.times import timestamp
from flightmart.session import run_concurrently
from flightmart.sources.files import DRAFT_PREFIX, Folder
from flightmart.sources.scratch import scratch_folder
from flightmart.streaming.runner import read_feed


def split_into_batches(
    df: DataFrame, time_column: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` similarly sized batches, ordered by a non-null ``time_column``."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = df.agg(percentile_approx(time_column, quantiles, 100)).first()[0] or []
    past_cutoffs = [
        col(time_column) > timestamp(cutoff) for cutoff in sorted(set(cutoffs))
    ]
    return [
        df.filter(past_start & ~past_end)
        for past_start, past_end in pairwise([lit(True), *past_cutoffs, lit(False)])
    ]


def backfill(
    batches: Sequence[DataFrame], start_job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Run a streaming job on each batch in order. The job stops after each and resumes from its checkpoint."""
    for stream_df in replay_as_stream(batches):
        start_job(stream_df).awaitTermination()


def replay_as_stream(batches: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Add batches to a temporary feed one at a time, yielding a streaming DataFrame over it after each."""
    for feed_path in replay_into_folder(
        batches, lambda df, folder: df.write.parquet(folder)
    ):
        yield read_feed(batches[0].sparkSession, feed_path, batches[0].schema.toDDL())


def replay_into_folder(
    batches: Sequence[DataFrame], write: Callable[[DataFrame, str], None]
) -> Iterator[str]:
    """Add batches to a temporary folder one at a time, yielding its path after each."""
    spark = batches[0].sparkSession
    with scratch_folder(spark, "inbox") as path:
        source_folder = Folder(spark, path)
        # Streaming readers ignore folders starting with DRAFT_PREFIX, so all batches can be staged concurrently.
        staging_paths = [source_folder.new_child(DRAFT_PREFIX) for _ in batches]
        run_concurrently(
            spark,
            *(
                partial(write, df, staging_path)
                for df, staging_path in zip(batches, staging_paths)
            ),
        )
        for batch_number, staging_path in enumerate(staging_paths, start=1):
            source_folder.rename_own(staging_path, f"delivery-{batch_number}")
            yield path
