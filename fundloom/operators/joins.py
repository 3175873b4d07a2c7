"""Join helpers that handle data skew caused by hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Fund filter: a short list of codes, a DataFrame with a `schema_code` column, or None for all funds.
Codes = DataFrame | Sequence[str] | None

# Above this row count, a batch's keys approach or exceed Spark's default broadcast join threshold.
LARGE_BATCH_ROWS = 200_000


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one row per join key.

    Adaptive query execution (AQE) broadcasts `lookup` if it is small enough, and otherwise splits
    the skewed partitions of `rows` across tasks. AQE skips the split when the join shares its
    partitioning with an upstream or downstream aggregation. The rebalance hint prevents the
    upstream case, and joining on copies of the key columns prevents the downstream case.
    """
    key_aliases = {name: f"wanted_{name}" for name in as_list(on)}
    keyed = rows.withColumns({alias: col(name) for name, alias in key_aliases.items()})
    joined = keyed.join(
        lookup.withColumnsRenamed(key_aliases).hint("rebalance"),
        list(key_aliases.values()),
        how,
    )
    return joined.drop(*key_aliases.values())


def filter_new_rows(
    batch: DataFrame, target: DataFrame, key: list[str], count: int | None = None
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `target`. Keys must be unique within `batch`.

    A plain anti join would shuffle all of `target`. Prefiltering it by the batch's keys lets Spark
    broadcast a small batch and scan the large table without shuffling it.
    """
    return batch.join(
        prefilter_by_keys(target.select(key), batch.select(key), count), key, "anti"
    )


def prefilter_by_keys(
    target: DataFrame, batch_keys: DataFrame, count: int | None = None
) -> DataFrame:
    """Filter `target` to the rows matching `batch_keys` ahead of a join with the batch.

    If the batch's row `count` is too large for a broadcast, the semi join would cost as much as
    the join itself, so `target` is returned unfiltered.
    """
    if count is not None and count > LARGE_BATCH_ROWS:
        return target
    return target.join(batch_keys, batch_keys.columns, "semi")


def filter_by_codes(rows: DataFrame, codes: Codes) -> DataFrame:
    """Filter rows to the given fund codes. A list of codes is pushed down to the scan."""
    if codes is None:
        return rows.filter(col("schema_code").isNotNull())
    if isinstance(codes, DataFrame):
        return skew_safe_join(
            rows, codes.select("schema_code").distinct(), "schema_code", "semi"
        )
    return rows.filter(col("schema_code").isin(as_list(codes)))


def as_list(values: Sequence[str]) -> list[str]:
    """Convert a sequence of strings to a list, treating a single string as one element."""
    return [values] if isinstance(values, str) else list(values)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
