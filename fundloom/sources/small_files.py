"""Read a directory containing millions of small files.

Spark's file sources keep the whole listing on the driver and assign only a few dozen files to each task.
Here the executors list directories breadth-first into a table, and then read thousands of files each.
"""

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis

from fundloom.session import estimate_task_count
from fundloom.sources.files import Folder
from fundloom.sources.scratch import ScratchDir

FILES_PER_TASK = 50_000
FOLDERS_PER_TASK = 500
BATCH_BYTES = 8 << 20

LISTING_SCHEMA = "name string, is_folder boolean, modified bigint"
CONTENTS_SCHEMA = "file_path string, modified bigint, content binary"

# The names that Spark's file sources skip, and the characters that they escape in a file's URI.
HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x20\x7f-\x9f"#%<>?\[\\\]^`{|}\s]')


def arrow_uri(folder: Folder) -> str:
    """Return the directory's URI in the format that Arrow file systems accept."""
    return quote(folder.uri.replace("s3a://", "s3://"), safe=":/@")


def arrow_can_list(folder: Folder) -> bool:
    """Return whether `folder` is an existing directory, not a glob, on a file system that Arrow can open."""
    try:
        fs, root = FileSystem.from_uri(arrow_uri(folder))
        return fs.get_file_info(root).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def read_small_files(spark: SparkSession, folder: Folder, suffix: str) -> DataFrame:
    """Recursively read files ending in `suffix`, returning `file_path`, `modificationTime` and `content`.

    As with Spark's binary file source, files are listed eagerly, and hidden and empty files are skipped.
    """
    uri = arrow_uri(folder)
    prefix = folder.uri.removesuffix("/")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            rows, buffered_bytes = [], 0
            for entry in batch.to_pylist():
                with fs.open_input_file(root + entry["name"]) as file:
                    content = file.read()
                path = URI_ESCAPE_PATTERN.sub(
                    lambda match: quote(match[0]), prefix + entry["name"]
                )
                rows.append(
                    {
                        "file_path": path,
                        "modified": entry["modified"],
                        "content": content,
                    }
                )
                buffered_bytes += len(content)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    listing = _list_files(spark, uri, suffix)
    partitioned_listing = listing.repartitionByRange(
        estimate_task_count(spark, listing.count(), FILES_PER_TASK), "name"
    )
    contents = partitioned_listing.mapInArrow(read_files, CONTENTS_SCHEMA)
    return contents.select(
        "file_path", timestamp_millis("modified").alias("modificationTime"), "content"
    )


def _list_files(spark: SparkSession, uri: str, suffix: str) -> DataFrame:
    """List each file's path relative to `uri` (`name`) and modification time in epoch milliseconds (`modified`)."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for parent in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = [
                {
                    "name": f"{parent}/{entry.base_name}",
                    "is_folder": not entry.is_file,
                    "modified": (entry.mtime_ns or 0) // 1_000_000,
                }
                for entry in fs.get_file_info(
                    FileSelector(root + parent, allow_not_found=True)
                )
                if entry.type == FileType.Directory
                or (entry.size and entry.base_name.endswith(suffix))
                if not HIDDEN_FILE_PATTERN.fullmatch(entry.base_name)
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    scratch, levels = ScratchDir(spark), []
    pending_dirs = spark.range(1, numPartitions=1).select(lit("").alias("name"))
    dir_count = 1
    while dir_count:
        task_count = min(
            dir_count, estimate_task_count(spark, dir_count, FOLDERS_PER_TASK)
        )
        levels.append(
            scratch.stage(
                pending_dirs.repartition(task_count).mapInArrow(
                    list_children, LISTING_SCHEMA
                )
            )
        )
        pending_dirs = levels[-1].filter("is_folder").select("name")
        dir_count = pending_dirs.count()
    return (
        reduce(DataFrame.unionByName, levels).filter("NOT is_folder").drop("is_folder")
    )
