"""Shared streaming utilities: reading an input directory, checkpointing, and publishing each micro-batch.

A batch's writes are published together. After a crash Spark replays the last batch, so every
job's writes are idempotent. No job sets a watermark, because a correction must be applied
however late it arrives.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundloom.functions.dates import TimestampLike
from fundloom.schemas import Table
from fundloom.sources.files import FILES_OF_ANY_AGE
from fundloom.sources.warehouse import Warehouse


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table: Table, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir`, using the schema of `table`.

    `options` such as `maxFilesPerTrigger` are passed to the file source.
    """
    reader = spark.readStream.schema(table.ddl).options(
        recursiveFileLookup="true", **FILES_OF_ANY_AGE | options
    )
    return reader.parquet(str(input_dir))


def resolve_batch_time(run_time: TimestampLike | None) -> TimestampLike:
    """Return the timestamp for a batch's rows: `run_time` if given, otherwise the current UTC time."""
    return run_time or datetime.now(UTC)


@dataclass(frozen=True)
class StreamJob:
    """A stream and the function that writes each of its micro-batches to the tables in `root`.

    The checkpoint is stored in `root` under the job's `name`, so it stays with the tables it describes.
    """

    name: str
    stream: DataFrame
    root: str
    write: Callable[[Warehouse, DataFrame], object]
    output_mode: str = "append"

    def run_available(self) -> None:
        """Process the data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query in the background with a Spark trigger, such as `processingTime="1 minute"`."""
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/_progress/{self.name}")
            .foreachBatch(lambda batch, _: self.apply(batch))
            .trigger(**trigger)
            .start()
        )

    def apply(self, batch: DataFrame) -> None:
        """Write and publish one micro-batch."""
        warehouse = Warehouse(self.stream.sparkSession, self.root)
        self.write(warehouse, batch)
        warehouse.publish()
