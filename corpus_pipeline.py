"""Build training shards from raw documents: filter toxic text, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the previous stage's output and the data folder containing the labels and the
benchmark. All stages except the last preserve their input columns. Nulls, empty and long texts,
duplicate rows and empty tables are handled as documented in ``flightmart.llm``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from flightmart.llm.corpus import read_table, training_labels
from flightmart.llm.decontamination import drop_contaminated
from flightmart.llm.jaccard.join import JaccardJoin
from flightmart.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from flightmart.llm.queries import SOURCE_WEIGHTS
from flightmart.llm.sharding import assign_shards, repartition_by_shard, write_shards
from flightmart.llm.steps import store
from flightmart.llm.toxicity import train_toxicity
from flightmart.session import build_session
from flightmart.sources.scratch import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the folder's labels and drop toxic documents. Equal texts score the same; null counts as empty."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per group of exact and near duplicates. Texts without words are all kept."""
    return JaccardJoin().deduplicate(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains an item from the folder's benchmark. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Texts without words are dropped."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and repartition by it. All rows are kept, and duplicates get the same shard."""
    return repartition_by_shard(assign_shards(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each stage's output as Parquet."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(
    stages: list, spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Run ``stages`` and store the result at ``path``. Delete each intermediate output once the next is written."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    with scratch_folder(spark, "stage") as upstream_path:
        return store(
            last_stage(
                spark,
                _run_stages(upstream_stages, spark, sf_dir, upstream_path),
                sf_dir,
            ),
            path,
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
