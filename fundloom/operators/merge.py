"""Compute the changes needed to merge validated records into the target tables.

Each table has its own conflict resolution rule:

    funds   upsert by code; the latest record overwrites all values
    ledger  upsert by ID; the latest record updates price, time, units and amount, never fund or type
    ticks   deduplicate on (code, time, price); a different price at an existing time is a new row

Each record has an `arrival` ordering key. The `arrivals` side table tracks the first and last
arrival applied to each row, so merges are idempotent and independent of batching and record order.

A change is a table row plus its `action`, `first_arrival` and `last_arrival`, and is written by
`fundloom.plans.deliveries`. Callers can pass the record `count` if they know it; it affects only
the query plan, never the result.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from fundloom.functions.dates import TimestampLike, timestamp_literal
from fundloom.operators.joins import prefilter_by_keys, filter_new_rows
from fundloom.schemas import ARRIVAL_TYPE, FUNDS, LEDGER, TICKS, Table
from fundloom.session import estimate_task_count

# Values of the `action` column. CONFIRM leaves the stored row unchanged and only updates its arrival metadata.
INSERT = "insert"
UPDATE = "update"
CONFIRM = "confirm"

# Incoming prices per task, sized so that they and the matching stored prices can be compared in memory.
PRICES_PER_TASK = 200_000


def with_arrival_order(
    records: DataFrame, id_column: str, position: Column | int = 0
) -> DataFrame:
    """Add `arrival`, which orders records by `fetched_at`, then by ID, then by position in a document."""
    return records.withColumn(
        "arrival", struct("fetched_at", id_column, lit(position)).cast(ARRIVAL_TYPE)
    )


def fund_changes(
    funds: DataFrame,
    arrivals: DataFrame,
    records: DataFrame,
    run_time: TimestampLike,
    count: int | None = None,
) -> DataFrame:
    """Compute the changes needed to upsert `records` into the funds table."""
    return _compute_upsert_changes(funds, arrivals, records, FUNDS, (), run_time, count)


def transaction_changes(
    ledger: DataFrame,
    arrivals: DataFrame,
    records: DataFrame,
    run_time: TimestampLike,
    count: int | None = None,
) -> DataFrame:
    """Compute the changes needed to upsert `records` into the ledger."""
    return _compute_upsert_changes(
        ledger, arrivals, records, LEDGER, ("schema_code", "txn_type"), run_time, count
    )


def tick_changes(
    ticks: DataFrame,
    arrivals: DataFrame,
    records: DataFrame,
    run_time: TimestampLike,
    count: int | None = None,
) -> DataFrame:
    """Return deduplicated inserts for the prices in `records` that are not already in `ticks`.

    A price with a null fund code never conflicts with another price. It is deduplicated by arrival,
    so it is skipped only when the same record is redelivered. Other prices need no arrival tracking.
    """
    has_code = col("schema_code").isNotNull()
    price_columns = TICKS.data_columns
    # Only the code of a valid price can be null. Filtering nulls in every column lets both joins reuse one batch shuffle.
    incoming = records.select(price_columns).filter(
        reduce(and_, (col(name).isNotNull() for name in price_columns))
    )
    count = incoming.count() if count is None else count
    num_partitions = estimate_task_count(incoming.sparkSession, count, PRICES_PER_TASK)
    new_ticks = filter_new_rows(
        incoming.repartition(num_partitions, *price_columns).distinct(),
        ticks,
        price_columns,
        count,
    )
    null_code_ticks = (
        records.filter(~has_code)
        .select(*price_columns, col("arrival").alias("first_arrival"))
        .distinct()
    )
    now = timestamp_literal(run_time)
    return new_ticks.unionByName(
        filter_new_rows(null_code_ticks, arrivals, ["first_arrival"]),
        allowMissingColumns=True,
    ).withColumns(
        {
            "created_at": now,
            "updated_at": now,
            "last_arrival": col("first_arrival"),
            "action": lit(INSERT),
        }
    )


CHANGE_RULES = {FUNDS: fund_changes, LEDGER: transaction_changes, TICKS: tick_changes}


def _compute_upsert_changes(
    target: DataFrame,
    arrivals: DataFrame,
    records: DataFrame,
    table: Table,
    immutable_columns: Sequence[str],
    run_time: TimestampLike,
    count: int | None,
) -> DataFrame:
    """Compute upserts, taking `immutable_columns` from each key's first arrival and the rest from its last.

    A stored row with no arrival metadata is treated as older than any incoming record. `created_at`
    never changes, and `updated_at` advances only when a value changes. Columns of `target` outside
    the table schema are passed through.
    """
    key = list(table.key)
    mutable_columns = [
        name for name in table.data_columns if name not in (*key, *immutable_columns)
    ]
    passthrough_columns = [name for name in target.columns if name not in table.columns]

    def build_version(arrival_column: str, columns: Sequence[str]) -> Column:
        return struct(
            col(arrival_column).alias("arrival"), struct(*columns).alias("values")
        )

    def filter_by_incoming_keys(df: DataFrame) -> DataFrame:
        # Prefiltering avoids shuffling the stored table when the batch is small.
        return prefilter_by_keys(df, records.select(key).distinct(), count)

    incoming = records.groupBy(key).agg(
        F.min(build_version("arrival", immutable_columns)).alias("sent_first"),
        F.max(build_version("arrival", mutable_columns)).alias("sent_last"),
    )
    arrival_bounds = (
        filter_by_incoming_keys(arrivals)
        .groupBy(key)
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
    )
    existing = (
        filter_by_incoming_keys(target)
        .join(arrival_bounds, key, "left")
        .select(
            *key,
            build_version("first_arrival", immutable_columns).alias("old_first"),
            build_version("last_arrival", mutable_columns).alias("old_last"),
            "created_at",
            "updated_at",
            *passthrough_columns,
        )
    )
    is_stale = col("sent_last.arrival") < col("old_last.arrival")
    merged = incoming.join(existing, key, "left").withColumns(
        {
            "first": least("old_first", "sent_first"),
            "last": when(is_stale, col("old_last")).otherwise(col("sent_last")),
        }
    )

    def has_changed(field: str) -> Column:
        first_matches, last_matches = (
            col(f"{version}.{field}").eqNullSafe(col(f"old_{version}.{field}"))
            for version in ("first", "last")
        )
        return ~(first_matches & last_matches)

    is_new = col("old_last").isNull()
    action = (
        when(is_new, INSERT)
        .when(has_changed("values"), UPDATE)
        .when(has_changed("arrival"), CONFIRM)
    )
    now = timestamp_literal(run_time)
    return (
        merged.withColumn("action", action)
        .filter(col("action").isNotNull())
        .select(
            *key,
            "first.values.*",
            "last.values.*",
            when(col("action") == INSERT, now)
            .otherwise(col("created_at"))
            .alias("created_at"),
            when(col("action") != CONFIRM, now)
            .otherwise(col("updated_at"))
            .alias("updated_at"),
            col("first.arrival").alias("first_arrival"),
            col("last.arrival").alias("last_arrival"),
            "action",
            *passthrough_columns,
        )
    )
