"""Join streaming transactions to the prices published for the same fund and day.

Either side may arrive arbitrarily late, so both must be retained indefinitely. They are stored in Parquet
tables rather than in stream-stream join state, which could never be evicted and cannot split a skewed key.
Each batch reads only the monthly partitions that its own rows fall in.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fundloom.concurrency import map_concurrently
from fundloom.functions.dates import day_of
from fundloom.operators.joins import filter_new_rows
from fundloom.schemas import UNROUNDED_TYPE, TimePartitionSpec, Table
from fundloom.sources.warehouse import Warehouse
from fundloom.streaming.job import StreamJob

FUND_DAY_KEYS = ["schema_code", "day"]
RECORD_COLUMNS = {"record_id": "bigint", "txn_id": "string", "schema_code": "string"}
MONTHLY_PARTITION_SPEC = TimePartitionSpec("day", "month")

SEEN_TRADES = Table(
    "seen_trades",
    {**RECORD_COLUMNS, "day": "date", "txn_price": UNROUNDED_TYPE},
    period=MONTHLY_PARTITION_SPEC,
)
SEEN_PRICES = Table(
    "seen_prices",
    {"schema_code": "string", "day": "date", "tick_value": UNROUNDED_TYPE},
    period=MONTHLY_PARTITION_SPEC,
)
TRADE_PRICES = Table(
    "trade_prices",
    {**RECORD_COLUMNS, "tick_value": UNROUNDED_TYPE, "price_gap": "decimal(19,6)"},
)

# The columns used to deduplicate each side of the join.
DEDUP_KEYS = {SEEN_TRADES: ["record_id"], SEEN_PRICES: list(SEEN_PRICES.columns)}


def trade_prices_job(transactions: DataFrame, ticks: DataFrame, root: str) -> StreamJob:
    """Build a job that appends one `trade_prices` row per transaction record and distinct price for its fund and day."""
    trades = _select_join_side(transactions, SEEN_TRADES, "txn_date")
    prices = _select_join_side(
        ticks.filter(col("tick_value") > 0), SEEN_PRICES, "tick_date"
    )
    return StreamJob(
        TRADE_PRICES.name,
        trades.unionByName(prices, allowMissingColumns=True),
        root,
        _write_incremental_join,
    )


def _select_join_side(records: DataFrame, table: Table, time_column: str) -> DataFrame:
    keyed_records = records.withColumn("day", day_of(time_column)).dropna(
        subset=FUND_DAY_KEYS
    )
    return keyed_records.select(lit(table.name).alias("side"), *table.columns)


def _write_incremental_join(warehouse: Warehouse, batch: DataFrame) -> None:
    """Join new trades to all prices and existing trades to new prices, then append the matches."""
    existing_rows = {
        table: warehouse.read_periods(table, batch) for table in DEDUP_KEYS
    }

    def append_new_rows(table: Table) -> DataFrame:
        incoming = (
            batch.filter(col("side") == table.name).select(*table.columns).distinct()
        )
        return warehouse.append(
            table, filter_new_rows(incoming, existing_rows[table], DEDUP_KEYS[table])
        )

    new_rows = map_concurrently(warehouse.spark, append_new_rows, DEDUP_KEYS)
    new_trade_matches = new_rows[SEEN_TRADES].join(
        existing_rows[SEEN_PRICES].unionByName(new_rows[SEEN_PRICES]), FUND_DAY_KEYS
    )
    matches = new_trade_matches.unionByName(
        existing_rows[SEEN_TRADES].join(new_rows[SEEN_PRICES], FUND_DAY_KEYS)
    )
    warehouse.append(
        TRADE_PRICES,
        matches.withColumn("price_gap", col("txn_price") - col("tick_value")),
    )
