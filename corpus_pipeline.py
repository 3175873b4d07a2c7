"""From raw documents to a training mix: filter, drop near duplicates, cut repeats, decontaminate, mix.

Each stage takes the session, the previous stage's output, and the directory of auxiliary tables
(`labels`, `benchmark`). Every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fundloom.llm import (
    decontamination,
    jaccard_join,
    mixing,
    quality_rules,
    substring_dedup,
)
from fundloom.llm.queries import SOURCE_WEIGHTS, read, trusted_ids
from fundloom.llm.staging import materialize
from fundloom.session import build_session
from fundloom.sources.scratch import ScratchDir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled as high quality."""
    return quality_rules.filter_by_quality(
        docs, quality_rules.learn_log_ratios(docs, trusted_ids(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document and recompute `n_chars` if present."""
    deduplicated_df = substring_dedup.remove_duplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per sampled document copy, to be read in `offset` order."""
    return mixing.mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared checkpoint directory."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch)
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).orderBy("offset").write.parquet(
        arguments.output
    )
