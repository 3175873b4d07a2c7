"""Portfolio reports updated incrementally from streams.

Each is a stateful aggregation with map-side combining and fixed-size state per fund, or per fund
and week. It emits the keys that a batch changed, and those rows are upserted.

A report has read-only access to the `tables` directory and writes to its own `output` directory, so it
can run concurrently with a reload. Each batch reads one published version of the stored tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from fundloom.concurrency import run_concurrently
from fundloom.operators.portfolio import (
    fund_balances,
    split_by_type,
    valued_positions,
    weekly_flows,
)
from fundloom.schemas import (
    FUNDS,
    GROSS_MONEY_TYPE,
    LEDGER,
    NET_MONEY_TYPE,
    NET_UNITS_TYPE,
    PRICE_TYPE,
    TIMESTAMP_TYPE,
    TOTAL_MONEY_TYPE,
    TOTAL_VALUE_TYPE,
    VALUE_TYPE,
    TimePartitionSpec,
    Table,
)
from fundloom.sources.warehouse import Warehouse, read_table
from fundloom.streaming.job import StreamJob

FUND_BALANCES = Table(
    "fund_balances",
    {
        "schema_code": "string",
        "invested": NET_MONEY_TYPE,
        "qty_owned": NET_UNITS_TYPE,
        "was_purchased": "boolean",
    },
    key=("schema_code",),
)
INVESTED_BY_TYPE = Table(
    "invested_by_type", {"type": "string", "invested": TOTAL_MONEY_TYPE}
)
WEEKLY_FLOWS = Table(
    "weekly_flows",
    {
        "schema_code": "string",
        "week_start": "date",
        "txn_count": "bigint",
        "purchased": GROSS_MONEY_TYPE,
        "redeemed": GROSS_MONEY_TYPE,
    },
    key=("schema_code", "week_start"),
    period=TimePartitionSpec("week_start", "year"),
)
LIVE_PRICES = Table(
    "live_prices",
    {"schema_code": "string", "price": PRICE_TYPE, "price_time": TIMESTAMP_TYPE},
    key=("schema_code",),
)
LIVE_VALUES = Table(
    "live_values",
    {
        "schema_code": "string",
        "qty_owned": NET_UNITS_TYPE,
        "price": PRICE_TYPE,
        "price_time": TIMESTAMP_TYPE,
        "live_value": VALUE_TYPE,
    },
)
LIVE_SPLIT = Table(
    "live_split",
    {"type": "string", "invested": TOTAL_MONEY_TYPE, "live_value": TOTAL_VALUE_TYPE},
)

# Net position per fund from the stored ledger, cached until the stored tables' `version` changes.
POSITIONS = Table(
    "positions",
    {
        "schema_code": "string",
        "type": "string",
        "invested": NET_MONEY_TYPE,
        "qty_owned": NET_UNITS_TYPE,
        "nav": PRICE_TYPE,
        "version": "int",
    },
)


def invested_by_type_job(
    transactions: DataFrame, tables: str, output: str
) -> StreamJob:
    """Build a job that updates `invested_by_type` from a ledger stream, using the stored funds' asset types."""

    def write_batch(report_warehouse: Warehouse, updates: DataFrame) -> None:
        report_warehouse.upsert(FUND_BALANCES, updates)
        positions = report_warehouse.read(FUND_BALANCES).filter("was_purchased")
        report_warehouse.replace(
            INVESTED_BY_TYPE,
            split_by_type(positions, read_table(report_warehouse.spark, tables, FUNDS)),
        )

    return StreamJob(
        INVESTED_BY_TYPE.name,
        fund_balances(transactions),
        output,
        write_batch,
        "update",
    )


def weekly_flows_job(transactions: DataFrame, output: str) -> StreamJob:
    """Build a job that updates `weekly_flows` from a ledger stream; a late row updates the week it belongs to."""

    def write_batch(report_warehouse: Warehouse, updates: DataFrame) -> None:
        report_warehouse.upsert(WEEKLY_FLOWS, updates)

    return StreamJob(
        WEEKLY_FLOWS.name, weekly_flows(transactions), output, write_batch, "update"
    )


def live_value_job(ticks: DataFrame, tables: str, output: str) -> StreamJob:
    """Build a job that updates `live_values` and `live_split` with each fund's latest price from a tick stream.

    A fund with no streamed price falls back to its stored NAV. Prices for funds that are not
    stored yet are retained and take effect once a reload adds those funds.
    """
    latest_prices = (
        ticks.dropna(subset=["schema_code", "tick_date"])
        .withColumn("price", col("tick_value").try_cast(PRICE_TYPE))
        .filter(col("price") > 0)
        .groupBy("schema_code")
        .agg(
            F.max(struct("tick_date", "fetched_at", "record_id", "price")).alias(
                "newest"
            )
        )
        .select(
            "schema_code", "newest.price", col("newest.tick_date").alias("price_time")
        )
    )

    def write_batch(report_warehouse: Warehouse, updates: DataFrame) -> None:
        run_concurrently(
            report_warehouse.spark,
            lambda: report_warehouse.upsert(LIVE_PRICES, updates),
            lambda: _refresh_positions_if_stale(report_warehouse, tables),
        )
        _recompute_live_values(report_warehouse)

    return StreamJob(LIVE_VALUES.name, latest_prices, output, write_batch, "update")


def refresh_live_values(ticks: DataFrame, tables: str, output: str) -> None:
    """Process available prices, then pick up any changes to the stored tables, even if no new price arrived."""
    live_value_job(ticks, tables, output).run_available()
    refresh_if_tables_changed(Warehouse(ticks.sparkSession, output), tables)


def refresh_if_tables_changed(report_warehouse: Warehouse, tables: str) -> None:
    """Recompute and publish live values if the stored tables changed. Must not run concurrently with `live_value_job`."""
    if _refresh_positions_if_stale(report_warehouse, tables):
        _recompute_live_values(report_warehouse)
        report_warehouse.publish()


def _refresh_positions_if_stale(report_warehouse: Warehouse, tables: str) -> bool:
    source = Warehouse(report_warehouse.spark, tables)
    is_stale = (
        report_warehouse.read_or_empty(POSITIONS)
        .filter(col("version") == source.version)
        .isEmpty()
    )
    if is_stale:
        positions = valued_positions(source.read(LEDGER), source.read(FUNDS))
        report_warehouse.replace(
            POSITIONS, positions.withColumn("version", lit(source.version))
        )
    return is_stale


def _recompute_live_values(report_warehouse: Warehouse) -> None:
    has_stored_nav = col("nav").isNotNull()
    priced_positions = report_warehouse.read(POSITIONS).join(
        report_warehouse.read_or_empty(LIVE_PRICES), "schema_code", "left"
    )
    valuations = priced_positions.withColumn(
        "price", when(has_stored_nav, coalesce("price", "nav"))
    )
    valuations = valuations.withColumn("live_value", col("qty_owned") * col("price"))
    totals_by_type = valuations.groupBy("type").agg(
        *(F.sum(name).alias(name) for name in ("invested", "live_value"))
    )
    run_concurrently(
        report_warehouse.spark,
        lambda: report_warehouse.replace(
            LIVE_VALUES, valuations.filter(has_stored_nav)
        ),
        lambda: report_warehouse.replace(LIVE_SPLIT, totals_by_type),
    )
