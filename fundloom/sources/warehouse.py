"""A directory of plain Parquet tables, with a version manifest for atomic multi-table commits.

    funds.parquet                       a table's initial input data
    ledger/<write>/period=2022-01-01/   one period partition written by a job
    _versions/00000007.json             manifest listing each table's directories

Conflicts are resolved on write (copy-on-write), so reading a table is a scan of its directories. A job
writes new directories and commits by adding one manifest; readers see all of its writes or none. Files
are never overwritten or deleted. Only one job at a time may write to a warehouse.
"""

import json
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct, to_date, trunc

from fundloom.concurrency import run_concurrently
from fundloom.functions.key_filter import bloom_filter_condition
from fundloom.schemas import Table
from fundloom.sources.files import Folder

VERSIONS = "_versions"
PERIOD = "period"
FILE = "stored_file"
COMPRESSION = "zstd"

# Default Parquet row group size. One task reads a whole row group, regardless of how Spark splits the file.
ROW_GROUP_BYTES = 128 << 20

# Each task keeps one writer open per period partition to avoid a sort. Past this limit, it sorts the remaining rows.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32


class Warehouse:
    """A snapshot of the latest published tables in a directory, plus this instance's unpublished writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        manifest = max(self._root.names(VERSIONS), default=None)
        self.version = int(manifest.removesuffix(".json")) if manifest else 0
        self._published = (
            json.loads(self._root.read_text(f"{VERSIONS}/{manifest}"))
            if manifest
            else {}
        )
        self._tables: dict[str, list[str]] = dict(self._published)

    @property
    def root(self) -> str:
        """The full URI of the warehouse root."""
        return self._root.uri

    def has(self, table: Table) -> bool:
        """Return whether the table exists, either as initial input or from a write."""
        return table.name in self._tables or bool(self._folders(table))

    def locations(self, table: Table) -> list[str]:
        """Return the full URIs of the table's directories, usable by any Parquet reader."""
        return [self._root.resolve(path) for path in self._folders(table)]

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows, raising `FileNotFoundError` if it does not exist."""
        if not self.has(table):
            raise FileNotFoundError(f"no table {table.name!r} in {self.root}")
        df = self.read_or_empty(table)
        num_cores = self.spark.sparkContext.defaultParallelism
        if table.needs_parsing and not _has_enough_parallelism(
            df, self._size(table), num_cores
        ):
            return df.repartition(num_cores, *table.key)
        return df

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame if it does not exist yet."""
        return self._scan(table, self._folders(table))

    def read_with_files(self, table: Table) -> DataFrame:
        """Read the table's current rows, if any, with each row's source file path in the `FILE` column."""
        return self._scan_with_files(table, self._folders(table))

    def read_periods(self, table: Table, dates_df: DataFrame) -> DataFrame:
        """Read the table, pruning partitions outside the periods present in `dates_df`."""
        return self._scan(table, self._folders_during(table, dates_df))

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows and return them as written. They must not conflict with existing rows."""
        new_paths = self._write(table, rows)
        self._tables[table.name] = [*self._folders(table), *new_paths]
        return self._scan(table, new_paths)

    def upsert(
        self, table: Table, rows: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows, which must be unique by key, and return them as written.

        If the matching existing rows are already known, pass their keys and `FILE` as `replacing`. This avoids
        a table scan and lets the write and delete run concurrently.
        """
        if replacing is None:
            new_paths = self._write(table, rows)
            self.delete(table, self._scan(table, new_paths).select(*table.key))
        else:
            new_paths, _ = run_concurrently(
                self.spark,
                lambda: self._write(table, rows),
                lambda: self._rewrite_without(
                    table,
                    self._folders_of(table, replacing),
                    replacing.select(*table.key),
                ),
            )
        self._tables[table.name] = [*self._folders(table), *new_paths]
        return self._scan(table, new_paths)

    def delete(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Delete and return rows matching `keys_df` on all its columns, rewriting only the affected directories."""
        can_prune = table.period and table.period.column in keys_df.columns
        candidate_paths = (
            self._folders_during(table, keys_df) if can_prune else self._folders(table)
        )
        matched_df = _null_safe_join(
            self._scan_with_files(table, candidate_paths), keys_df, "semi"
        )
        affected_paths = self._folders_of(table, matched_df) if candidate_paths else []
        self._rewrite_without(table, affected_paths, keys_df)
        return _null_safe_join(self._scan(table, affected_paths), keys_df, "semi")

    def replace(self, table: Table, rows: DataFrame, gather: bool = True) -> DataFrame:
        """Replace the table's entire contents with `rows` and return them as written.

        With `gather=False`, the shuffle and sort are skipped, and each task writes one file per period in its input.
        """
        self.assign(table, self._write(table, rows, gather))
        return self.read(table)

    def assign(self, table: Table, locations: list[str]) -> None:
        """Point the table at existing Parquet directories, which may be external and are treated as read-only."""
        self._tables[table.name] = locations

    def publish(self) -> list[str]:
        """Commit all writes atomically and return the URIs of superseded directories under the root.

        Fails if another job published in the meantime.
        """
        self._root.write_text(
            f"{VERSIONS}/{self.version + 1:08d}.json",
            json.dumps(self._tables, indent=1),
        )
        replaced_paths = (
            path
            for name, paths in self._published.items()
            for path in {*paths} - {*self._tables[name]}
        )
        managed_uris = sorted(
            uri
            for uri in map(self._root.resolve, replaced_paths)
            if uri.startswith(f"{self.root}/")
        )
        self.version, self._published = self.version + 1, dict(self._tables)
        return managed_uris

    def _folders(self, table: Table) -> list[str]:
        if table.name in self._tables:
            return self._tables[table.name]
        default_path = f"{table.name}.parquet"
        return [default_path] if self._root.exists(default_path) else []

    def _size(self, table: Table) -> int:
        return sum(
            Folder(self.spark, location).size(".") for location in self.locations(table)
        )

    def _folders_during(self, table: Table, dates_df: DataFrame) -> list[str]:
        period_by_path = {
            path: path.partition(f"/{PERIOD}=")[2] for path in self._folders(table)
        }
        if not any(period_by_path.values()):
            return list(period_by_path)
        periods = {
            "",
            *(
                str(row[0])
                for row in dates_df.select(_partition_start_date(table))
                .distinct()
                .collect()
            ),
        }
        return [path for path, period in period_by_path.items() if period in periods]

    def _folders_of(self, table: Table, matched_df: DataFrame) -> list[str]:
        pattern = rf".*/({table.name}/[^/]+(?:/{PERIOD}=[^/]+)?(?=/[^/]+$)|{table.name}\.parquet(?=/|$))"
        suffixes = tuple(
            row[0]
            for row in matched_df.select(regexp_extract(FILE, pattern, 1))
            .distinct()
            .collect()
        )
        return [path for path in self._folders(table) if path.endswith(suffixes)]

    def _rewrite_without(
        self, table: Table, paths: list[str], keys_df: DataFrame
    ) -> None:
        if paths:
            unaffected_paths = [
                path for path in self._folders(table) if path not in paths
            ]
            df = self._scan(table, paths)
            might_match = bloom_filter_condition(keys_df)
            false_positives_df = _null_safe_join(
                df.filter(might_match), keys_df, "anti"
            )
            retained_df = df.filter(~might_match).unionByName(false_positives_df)
            self._tables[table.name] = unaffected_paths + self._write(
                table, retained_df, gather=False
            )

    def _scan_with_files(self, table: Table, paths: list[str]) -> DataFrame:
        file_path_col = (
            col("_metadata.file_path") if paths else lit(None).cast("string")
        )
        return self._scan(table, paths).withColumn(FILE, file_path_col)

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(table.ddl).parquet(
                *map(self._root.resolve, paths)
            )
        columns = [
            lit(None).cast(dtype).alias(name) for name, dtype in table.columns.items()
        ]
        return self.spark.range(1).select(columns).limit(0)

    def _write(self, table: Table, rows: DataFrame, gather: bool = True) -> list[str]:
        path = f"{table.name}/{self.version + 1:08d}-{uuid4().hex}"
        typed_df = rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in table.columns.items()
            )
        )
        if not table.period:
            typed_df.write.parquet(self._root.resolve(path), compression=COMPRESSION)
            return [path]
        configure_open_file_limit(rows.sparkSession)
        output_df = typed_df.withColumn(PERIOD, _partition_start_date(table))
        # Rebalancing coalesces small partitions into few files and splits large ones. Stored rows are already sorted.
        if gather:
            output_df = output_df.hint("rebalance", PERIOD).sortWithinPartitions(
                PERIOD, table.period.column
            )
        output_df.write.parquet(
            self._root.resolve(path), partitionBy=PERIOD, compression=COMPRESSION
        )
        return [
            f"{path}/{name}"
            for name in self._root.names(path)
            if name.startswith(f"{PERIOD}=")
        ]


def read_table(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read the current rows of one table from the warehouse at `root`."""
    return Warehouse(spark, root).read(table)


def read_tables(spark: SparkSession, root: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the same published version of the warehouse at `root`."""
    warehouse = Warehouse(spark, root)
    return [warehouse.read(table) for table in tables]


def configure_open_file_limit(spark: SparkSession) -> None:
    """Set the writer limit to `OPEN_FILES` if unset. It is never reset, as other threads may be writing."""
    if spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)


def _has_enough_parallelism(df: DataFrame, size: int, num_cores: int) -> bool:
    """Check that a scan of `size` bytes has, per core, a row group or a file of at most twice a core's share."""
    if size >= num_cores * ROW_GROUP_BYTES:
        return True
    return (
        len(df.inputFiles()) >= num_cores
        and df.filter(col("_metadata.file_size") > 2 * size // num_cores).isEmpty()
    )


def _null_safe_join(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on all columns of `keys_df` using null-safe equality."""
    return rows.join(
        keys_df.select(struct("*").alias("wanted")),
        struct(*keys_df.columns) == col("wanted"),
        how,
    )


def _partition_start_date(table: Table) -> Column:
    """Return the start date of each row's period partition."""
    return trunc(to_date(table.period.column), table.period.unit)
