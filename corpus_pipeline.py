"""Build shuffled training shards from raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves the input schema.

All stages process text of any length without truncation, return an empty result for empty input, and pass
extra columns through regardless of their names or null values.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hiremill.llm.decontamination import drop_contaminated
from hiremill.llm.mixing import mix_sources, temperature_weights
from hiremill.llm.near_dedup import drop_near_duplicates
from hiremill.llm.quality import drop_low_quality, fit_quality_model
from hiremill.llm.queries import training_labels
from hiremill.llm.sharding import save_shards, shuffle_into_shards
from hiremill.session import session_builder
from hiremill.sources.tables import load
from hiremill.sources.workspace import materialise

log = logging.getLogger("hiremill.llm.pipeline")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents, then drop low-quality, null and blank documents."""
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest doc_id in each group.

    Identical rows collapse to one, null IDs sort last, and all rows with null or blank text are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null or empty text never matches."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, downsampling large sources to their target share.

    Null is treated as its own source, duplicate rows count individually, and scheduling ties break by source name.
    """
    return mix_sources(docs, temperature_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows into shards, including nulls and duplicates. Overwrites any `shard` and `slot` columns."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple]
) -> DataFrame:
    docs = load(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialise(stage(spark, docs, sf_dir))
        log.info("%d documents after %s", docs.count(), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet in the shared directory."""
    return _apply_stages(spark, sf_dir, STAGES)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline, writing the last stage's output directly to one directory per shard."""
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the shards")
    args = parser.parse_args(argv)
    logging.basicConfig()
    log.setLevel(logging.INFO)
    spark = spark or session_builder("corpus pipeline").getOrCreate()
    save_shards(
        shard(spark, _apply_stages(spark, args.data_dir, STAGES[:-1]), args.data_dir),
        args.output_dir,
    )


if __name__ == "__main__":
    main()
