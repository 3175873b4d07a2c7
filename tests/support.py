"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom import schemas
from fundloom.schemas import Table

INPUT_TABLES = (
    *schemas.STORED_TABLES,
    schemas.TYPE_OVERRIDES,
    schemas.CAGR_REQUESTS,
    schemas.PAYLOADS,
    schemas.INCOMING_FUNDS,
    schemas.INCOMING_TXNS,
    schemas.INCOMING_TICKS,
)


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as "sf0.01"."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `folder`."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(as_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual_rows, expected_rows, strict=False):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"{found} != {wanted}"
        assert len(found) == len(wanted)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table, folder: str, sql: str) -> None:
    """Assert that a result has the same column names, types and rows as the SQL query's output."""
    expected = run_sql(folder, sql)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(as_tuples(actual), as_tuples(expected))


def make_table(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame with the schema of `table`.

    Timestamps, dates and decimals may be given as strings. Omitted trailing columns default to null.
    """
    column_types = list(table.columns.values())
    padded_rows = ([*row, *[None] * (len(column_types) - len(row))] for row in rows)
    typed_rows = [
        dict(zip(table.columns, map(_cast_value, row, column_types), strict=True))
        for row in padded_rows
    ]
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    return spark.createDataFrame(pa.Table.from_pylist(typed_rows, schema), table.ddl)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def _cast_value(value: object, kind: str) -> object:
    if value is None:
        return None
    if kind.startswith("decimal"):
        return Decimal(str(value))
    parse = {
        schemas.TIMESTAMP_TYPE: datetime.fromisoformat,
        "date": date.fromisoformat,
    }.get(kind)
    return parse(str(value)) if parse else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
