"""Build training shards from raw documents: filter toxic text, deduplicate, decontaminate, mix sources and shard.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory, which contains the
labelled documents and the benchmark. Every stage preserves all input columns and returns empty output for empty
input. Text is never truncated, and null text is treated as an empty string.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from motorlake.llm.decontamination import drop_contaminated
from motorlake.llm.mixing import mix_sources
from motorlake.llm.queries import MIXTURE, NUM_SHARDS, read_table, train_toxicity_model
from motorlake.llm.rows import text_or_empty, word_count
from motorlake.llm.sharding import assign_shards
from motorlake.llm.simhash import drop_near_duplicates
from motorlake.llm.toxicity import drop_toxic
from motorlake.session import build_session
from motorlake.sources.staging import StagingArea


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus. Documents with no words are kept."""
    return drop_toxic(
        docs, train_toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Exact duplicates share a cluster, as do all documents with no words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark. Rows that share an ID are checked independently."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count. Null is treated as its own source."""
    return mix_sources(docs, word_count(text_or_empty()), MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the size, shard and slot columns. Duplicate rows get separate slots."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next stage to read."""
    staging = StagingArea(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staging.stage(stage(spark, docs, sf_dir), instead_of=docs)
    return docs


def main() -> None:
    """Run the pipeline and write the result to a new directory, partitioned by shard."""
    parser = argparse.ArgumentParser(description="Turn a corpus into training shards.")
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.partitionBy("shard").parquet(
        options.output
    )


if __name__ == "__main__":
    main()
