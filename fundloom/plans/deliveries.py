"""Load jobs for deliveries: batches of flat records, such as the `incoming_*` tables."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, when, zeroifnull

from fundloom.concurrency import run_concurrently
from fundloom.functions.control_totals import table_name
from fundloom.functions.dates import TimestampLike, month_start
from fundloom.functions.key_filter import bloom_filter_condition
from fundloom.operators.merge import CHANGE_RULES, CONFIRM, UPDATE, with_arrival_order
from fundloom.operators.quality import (
    filter_valid_records,
    validate_records,
    filter_rejected_records,
)
from fundloom.operators.versions import fund_versions
from fundloom.plans.quarantine import RECORD_REJECTS, raise_on_rejects
from fundloom.schemas import (
    ARRIVAL_TABLES,
    FUNDS,
    LEDGER,
    TICKS,
    TIMESTAMP_TYPE,
    UNROUNDED_TYPE,
    Table,
)
from fundloom.sources.scratch import ScratchDir
from fundloom.sources.warehouse import Warehouse

FUND_VERSIONS = Table(
    "fund_versions",
    {
        "schema_code": "string",
        "version": "int",
        "name": "string",
        "type": "string",
        "expense_ratio": UNROUNDED_TYPE,
        "valid_from": TIMESTAMP_TYPE,
        "valid_to": TIMESTAMP_TYPE,
    },
    key=("schema_code", "version"),
)


def load_delivery(
    incoming: DataFrame,
    root: str,
    table: Table,
    run_time: TimestampLike,
    strict: bool = False,
) -> DataFrame:
    """Merge a delivery into a stored table under `root` and return the updated table.

    Rejected records are quarantined. With `strict`, any reject fails the run before it writes.
    """
    warehouse = Warehouse(incoming.sparkSession, root)
    write_delivery(warehouse, incoming, table, run_time, strict)
    warehouse.publish()
    return warehouse.read(table)


def write_delivery(
    warehouse: Warehouse,
    incoming: DataFrame,
    table: Table,
    run_time: TimestampLike,
    strict: bool = False,
) -> None:
    """Validate a delivery, merge the valid records and quarantine the rest, without publishing."""
    funds = None if table is FUNDS else warehouse.read_or_empty(FUNDS)
    validation_results = validate_records(
        incoming.withColumn("content", struct("*")), table, funds
    )
    content = when(col("reason").isNotNull(), to_json("content"))
    with ScratchDir(warehouse.spark) as scratch:
        validated = scratch.stage(validation_results.withColumn("content", content))
        if strict:
            raise_on_rejects([validated])
        records = with_arrival_order(filter_valid_records(validated), "record_id")

        def merge() -> None:
            write_changes(
                warehouse,
                table,
                scratch.stage(
                    find_changes(warehouse, table, records, run_time, scratch)
                ),
            )

        run_concurrently(
            warehouse.spark,
            merge,
            lambda: warehouse.upsert(
                RECORD_REJECTS,
                filter_rejected_records(validated)
                .select(table_name(table), "*")
                .distinct(),
            ),
        )


def find_changes(
    warehouse: Warehouse,
    table: Table,
    records: DataFrame,
    run_time: TimestampLike,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Compute the changes that valid `records` make to a table. Stage the result and pass it to `write_changes`.

    The result may read from `scratch`, which defaults to a directory kept until the application ends.
    """
    # Prices conflict only within their own period, so other periods can be pruned. The ledger cannot be
    # pruned this way, because a correction can move a transaction out of any period.
    if table is TICKS:
        stored, record_count = _read_ticks_for_batch_months(
            warehouse, records, scratch or ScratchDir(warehouse.spark)
        )
    else:
        stored = warehouse.read_with_files(table)
        record_count = None
    arrivals = warehouse.read_or_empty(ARRIVAL_TABLES[table])
    if table is LEDGER:
        # Prefilter with a Bloom filter: even a batch too large to broadcast matches only a small part of the ledger.
        record_count = records.count()
        batch_key_filter = bloom_filter_condition(
            records.select(*table.key), record_count
        )
        stored = stored.filter(batch_key_filter)
        arrivals = arrivals.filter(batch_key_filter)
    return CHANGE_RULES[table](stored, arrivals, records, run_time, record_count)


def write_changes(
    warehouse: Warehouse, table: Table, changes: DataFrame
) -> Counter[str]:
    """Apply staged `changes` to a stored table and return the counts by action.

    New rows are appended. Only directories containing updated rows are rewritten.
    """

    def write_rows() -> Counter[str]:
        counts = Counter(dict(changes.groupBy("action").count().collect()))
        rows = changes.filter(col("action") != CONFIRM)
        if counts[UPDATE]:
            warehouse.upsert(
                table, rows, replacing=changes.filter(col("action") == UPDATE)
            )
        else:
            warehouse.append(table, rows)
        return counts

    arrivals = changes.filter(col("last_arrival").isNotNull())
    return run_concurrently(
        warehouse.spark,
        write_rows,
        lambda: warehouse.append(ARRIVAL_TABLES[table], arrivals),
    )[0]


def rebuild_fund_history(incoming_funds: DataFrame, root: str) -> DataFrame:
    """Rebuild and return the fund versions table (SCD Type 2) under `root` from all fund records."""
    warehouse = Warehouse(incoming_funds.sparkSession, root)
    history = warehouse.replace(FUND_VERSIONS, fund_versions(incoming_funds))
    warehouse.publish()
    return history


def _read_ticks_for_batch_months(
    warehouse: Warehouse, records: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, int]:
    """Return the stored prices for each (fund, month) pair in `records`, and the batch's record count.

    The prices may include Bloom filter false positives. A batch has far fewer pairs than prices, so the
    filter stays selective for long histories. `records` is scanned once: the monthly counts also provide
    the periods to read and the filter keys.
    """
    month = month_start("tick_date").alias("month")
    monthly_counts = scratch.stage(records.groupBy("schema_code", month).count())
    key_count, record_count = monthly_counts.agg(
        count("*"), zeroifnull(F.sum("count"))
    ).first()
    ticks = warehouse.read_periods(
        TICKS, monthly_counts.select(col("month").alias("tick_date"))
    )
    batch_key_filter = bloom_filter_condition(monthly_counts.drop("count"), key_count)
    return ticks.select("*", month).filter(batch_key_filter).drop("month"), record_count
