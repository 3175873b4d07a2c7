"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import as_tuples, data_dir, run_sql

SYLLABLES = "an be ci do el fa gu ho iñ jé ka lo mü na or pe".split()

# Column names that the operators use internally or return.
CONFLICTING_COLUMNS = (
    "block shard carried row group tile host key queue range served size label features prediction rawPrediction"
    " unwanted wrapper place part messages weight"
).split()


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`, coalesced to two partitions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl).coalesce(2)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of (`doc_id`, `text`) rows."""
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add any missing columns whose names could collide with an operator's, each holding its own name."""
    return df.withColumns(
        {
            name: lit(name)
            for name in (*CONFLICTING_COLUMNS, "odd.name", *extra_columns)
            if name not in df.columns
        }
    )


def generate_text(num_words: int, seed: object) -> str:
    """Generate text from synthetic words; different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def query_sample_rows(scale: str, sql: str) -> list[tuple]:
    """Query the sample tables without Spark and return the rows as tuples."""
    return as_tuples(run_sql(data_dir(scale), sql))
