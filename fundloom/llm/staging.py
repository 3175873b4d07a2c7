"""Materialization of intermediate results to truncate lineage and release shuffle files."""

from pyspark.sql import DataFrame

from fundloom.sources.scratch import ScratchDir

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, scratch: ScratchDir | None = None) -> DataFrame:
    """Write `df` to the shared checkpoint directory and return a DataFrame that reads it back.

    Spark deletes the shuffle files as soon as the write completes. They can be as large as the corpus
    and would otherwise remain on disk until a later garbage collection.
    """
    spark = df.sparkSession
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return (scratch or ScratchDir(spark)).stage(df)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
