"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns. See ``fraudlens.llm.queries`` for the tables in the data directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fraudlens.llm.decontamination import drop_contaminated
from fraudlens.llm.mixing import mix_sources, prose_quality, word_count
from fraudlens.llm.near_duplicates import drop_near_duplicates
from fraudlens.llm.quality import drop_low_quality
from fraudlens.llm.queries import SHARDS, quality_model, read_table, training_mixture
from fraudlens.llm.sharding import assign_shards, write_shards
from fraudlens.session import build_session
from fraudlens.sources.workspace import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or no words and, if labels exist, those the quality classifier rejects."""
    return drop_low_quality(docs, quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows, exact duplicates and near-duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight. Each row is emitted 0 to 2 times."""
    return mix_sources(docs, training_mixture(word_count(), prose_quality()))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a unique (``shard``, ``slot``), overwriting those columns if present."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training shards."
    )
    parser.add_argument(
        "data",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
