"""Sandbox runs of the streaming jobs. Each replays a stored table through a job, restarting it halfway."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fundloom.functions.dates import TimestampLike, timestamp_literal
from fundloom.queries import shared_sql as sql
from fundloom.queries.loads import FULL_RELOAD, RELOAD_TABLES, UPSERT_TRANSACTIONS_SQL
from fundloom.queries.portfolio import INVESTED_BY_TYPE_SQL
from fundloom.queries.trial import RUN_TIME, create_sandbox
from fundloom.schemas import (
    FUNDS,
    INCOMING_TICKS,
    INCOMING_TXNS,
    LEDGER,
    PAYLOADS,
    STORED_TABLES,
    TICKS,
)
from fundloom.sources.warehouse import Warehouse, read_table, read_tables
from fundloom.streaming import alerts, loads, reports, trade_prices
from fundloom.streaming.backfill import backfill


def reload_incremental(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Stream all documents and return each fund with control totals for its transactions and prices."""
    root = create_sandbox(spark, data_dir, RELOAD_TABLES)
    backfill(
        Warehouse(spark, data_dir),
        [PAYLOADS],
        partial(loads.reload_job, root=root, run_time=run_time),
    )
    funds, ledger, ticks = read_tables(spark, root, *STORED_TABLES)
    totals = funds.select(FUNDS.data_columns)
    for df, value_col, count_alias, sum_alias in (
        (ledger, "total_amount", "txn_count", "amount_sum"),
        (ticks, "tick_value", "tick_count", "tick_sum"),
    ):
        fund_totals = df.groupBy("schema_code").agg(
            count("*").alias(count_alias), F.sum(value_col).alias(sum_alias)
        )
        totals = totals.join(fund_totals, "schema_code", "left").fillna(
            0, [count_alias, sum_alias]
        )
    return totals


RELOAD_INCREMENTAL_SQL = f"""
WITH {FULL_RELOAD},
trades AS (SELECT schema_code, count(*) AS n, sum(total_amount) AS total FROM merged_ledger GROUP BY ALL),
prices AS (SELECT schema_code, count(*) AS n, sum(tick_value) AS total FROM merged_ticks GROUP BY ALL)
SELECT schema_code, name, type, expense_ratio, nav,
       coalesce(trades.n, 0) AS txn_count, coalesce(trades.total, 0)::DECIMAL(20, 2) AS amount_sum,
       coalesce(prices.n, 0) AS tick_count, coalesce(prices.total, 0)::DECIMAL(20, 4) AS tick_sum
FROM merged_funds LEFT JOIN trades USING (schema_code) LEFT JOIN prices USING (schema_code)
"""


def stream_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `incoming_txns` and return the updated ledger."""
    root = create_sandbox(spark, data_dir, [FUNDS, LEDGER])
    backfill(
        Warehouse(spark, data_dir),
        [INCOMING_TXNS],
        partial(loads.delivery_job, root=root, table=LEDGER),
    )
    return read_table(spark, root, LEDGER).select(LEDGER.data_columns)


STREAM_UPSERT_TRANSACTIONS_SQL = (
    f"SELECT * EXCLUDE (created_at, updated_at) FROM ({UPSERT_TRANSACTIONS_SQL})"
)


def stream_new_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `incoming_ticks` and return the prices appended to the tick table."""
    root = create_sandbox(spark, data_dir, [FUNDS, TICKS])
    started_at = datetime.now(UTC)
    job = partial(loads.delivery_job, root=root, table=TICKS, run_time=started_at)
    backfill(Warehouse(spark, data_dir), [INCOMING_TICKS], job)
    return (
        read_table(spark, root, TICKS)
        .filter(col("created_at") == timestamp_literal(started_at))
        .select(TICKS.data_columns)
    )


STREAM_NEW_TICKS_SQL = f"WITH {sql.VALID_INCOMING_TICKS_CTE}, {sql.merged_ticks_cte('valid_ticks')} FROM added_ticks"


def stream_invested_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The investment split after streaming in the ledger."""
    output_dir = create_sandbox(spark, data_dir)
    job = partial(reports.invested_by_type_job, tables=data_dir, output=output_dir)
    backfill(Warehouse(spark, data_dir), [LEDGER], job)
    return Warehouse(spark, output_dir).read_or_empty(reports.INVESTED_BY_TYPE)


STREAM_INVESTED_BY_TYPE_SQL = INVESTED_BY_TYPE_SQL


def stream_weekly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and return purchases and redemptions by fund and week."""
    output_dir = create_sandbox(spark, data_dir)
    backfill(
        Warehouse(spark, data_dir),
        [LEDGER],
        partial(reports.weekly_flows_job, output=output_dir),
    )
    return Warehouse(spark, output_dir).read_or_empty(reports.WEEKLY_FLOWS)


STREAM_WEEKLY_FLOWS_SQL = """
SELECT schema_code, date_trunc('week', txn_date)::DATE AS week_start, count(*) AS txn_count,
       sum(if(txn_type = 'PURCHASE', total_amount, 0))::DECIMAL(20, 2) AS purchased,
       sum(if(txn_type = 'REDEEM', total_amount, 0))::DECIMAL(20, 2) AS redeemed
FROM ledger GROUP BY ALL
"""


def stream_live_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `incoming_ticks` and return each position valued at its latest price."""
    output_dir = create_sandbox(spark, data_dir)
    job = partial(reports.live_value_job, tables=data_dir, output=output_dir)
    backfill(Warehouse(spark, data_dir), [INCOMING_TICKS], job)
    reports.refresh_if_tables_changed(Warehouse(spark, output_dir), data_dir)
    return read_table(spark, output_dir, reports.LIVE_VALUES)


STREAM_LIVE_VALUE_SQL = f"""
WITH {sql.POSITIONS_CTE},
newest AS (
    SELECT schema_code, round(tick_value, 4) AS streamed, tick_date AS price_time FROM incoming_ticks
    WHERE tick_date IS NOT NULL AND streamed > 0 AND streamed < 1000000
    QUALIFY row_number() OVER (
        PARTITION BY schema_code ORDER BY tick_date DESC, fetched_at DESC, record_id DESC) = 1
)
SELECT schema_code, qty_owned, coalesce(streamed, nav)::DECIMAL(10, 4) AS price, price_time,
       (qty_owned * price)::DECIMAL(32, 7) AS live_value
FROM valued LEFT JOIN newest USING (schema_code) WHERE nav IS NOT NULL
"""


def stream_nav_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `incoming_ticks` and return the active alerts for large price moves."""
    root = create_sandbox(spark, data_dir)
    backfill(
        Warehouse(spark, data_dir),
        [INCOMING_TICKS],
        partial(alerts.nav_alerts_job, root=root),
    )
    return alerts.active_alerts(Warehouse(spark, root))


STREAM_NAV_ALERTS_SQL = """
WITH prices AS (
    SELECT schema_code, tick_date, last(tick_value ORDER BY fetched_at, record_id) AS tick_value
    FROM incoming_ticks WHERE COLUMNS(*) IS NOT NULL AND tick_value > 0 GROUP BY ALL
)
SELECT *, lag(tick_date) OVER w AS previous_date, lag(tick_value) OVER w AS previous_value
FROM prices WINDOW w AS (PARTITION BY schema_code ORDER BY tick_date)
QUALIFY abs(tick_value - previous_value)::DECIMAL(30, 6) * 50 > previous_value
"""


def stream_trade_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `incoming_txns` and `incoming_ticks` and return each transaction joined to same-day prices."""
    root = create_sandbox(spark, data_dir)
    job = partial(trade_prices.trade_prices_job, root=root)
    backfill(Warehouse(spark, data_dir), [INCOMING_TXNS, INCOMING_TICKS], job)
    return Warehouse(spark, root).read_or_empty(trade_prices.TRADE_PRICES)


STREAM_TRADE_PRICES_SQL = """
SELECT DISTINCT t.record_id, txn_id, schema_code, tick_value,
       (txn_price::DECIMAL(19, 6) - tick_value)::DECIMAL(19, 6) AS price_gap
FROM incoming_txns t JOIN incoming_ticks p USING (schema_code)
WHERE tick_value > 0 AND tick_date::DATE = txn_date::DATE
"""
