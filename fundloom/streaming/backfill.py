"""Backfill a streaming job's tables by replaying stored tables through it."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from fundloom.schemas import Table
from fundloom.sources.files import Folder
from fundloom.sources.scratch import ScratchDir
from fundloom.sources.warehouse import Warehouse
from fundloom.streaming.job import StreamJob, read_parquet_stream


def backfill(
    source: Warehouse,
    tables: list[Table],
    job_factory: Callable[..., StreamJob],
    num_runs: int = 2,
) -> None:
    """Replay every row of `tables` through a job over `num_runs` runs, restarting the job for each.

    `job_factory` receives one stream per table. Rows are hash-partitioned by ID, so runs are evenly
    sized and not in time order. Afterwards the job can resume from its live input directory.
    """
    spark = source.spark
    with ScratchDir(spark) as scratch:
        input_dirs = {
            table: Folder(spark, scratch.resolve(f"inbox/{table.name}"))
            for table in tables
        }
        for table, input_dir in input_dirs.items():
            input_dir.create()
            _assign_runs_by_hash(source.read(table), num_runs).write.parquet(
                scratch.resolve(table.name), partitionBy="run"
            )
        for run in range(num_runs):
            for table, input_dir in input_dirs.items():
                partition_path = f"{table.name}/run={run}"
                if scratch.exists(partition_path):
                    scratch.move(partition_path, input_dir.resolve(f"part-{run}"))
            job_factory(
                *(
                    read_parquet_stream(spark, input_dir.uri, table)
                    for table, input_dir in input_dirs.items()
                )
            ).run_available()


def _assign_runs_by_hash(df: DataFrame, num_runs: int) -> DataFrame:
    id_column = df.columns[0]
    return df.withColumn("run", pmod(xxhash64(id_column), lit(num_runs)))
