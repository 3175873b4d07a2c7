"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and gives the planner accurate size
statistics, so downstream joins broadcast it only if it really is small.
"""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fundloom.session import is_local
from fundloom.sources.files import TemporaryFolder
from fundloom.sources.warehouse import configure_open_file_limit

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundloom-"))
    return sc.getCheckpointDir()


class ScratchDir(TemporaryFolder):
    """A per-job scratch directory. As a context manager, it is deleted when the block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_checkpoint_dir(spark))
        self._spark = spark

    def stage(self, df: DataFrame) -> DataFrame:
        """Compute `df` once and return a DataFrame that reads the saved result."""
        location = self.resolve(uuid4().hex)
        df.write.parquet(location)
        return self._spark.read.schema(df.schema).parquet(location)

    def stage_by(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Stage `df` partitioned by `partition_cols`, so that filters on them can prune partitions.

        The columns must have low cardinality and contain no empty strings. Nothing is shuffled or sorted.
        """
        location = self.resolve(uuid4().hex)
        configure_open_file_limit(df.sparkSession)
        df.write.parquet(location, partitionBy=list(partition_cols))
        return self._spark.read.schema(df.schema).parquet(location).select(df.columns)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep the result until the application exits."""
    return ScratchDir(df.sparkSession).stage(df)
