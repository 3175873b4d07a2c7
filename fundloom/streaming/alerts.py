"""Alerts on large price moves, updated when late or corrected prices arrive.

A late price can fall anywhere in a fund's history, so the history is stored in a table rather than
in unbounded per-fund streaming state. Each batch reads only the monthly partitions it touches. Adjacent
prices in other months come from a summary table of each fund's first and last price per month.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, inline, lit, struct

from fundloom.concurrency import run_concurrently
from fundloom.functions.dates import month_start
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.ordered import OrderedGroups
from fundloom.schemas import (
    DELIVERY_COLUMNS,
    TIMESTAMP_TYPE,
    UNROUNDED_TYPE,
    TimePartitionSpec,
    Table,
)
from fundloom.sources.scratch import ScratchDir
from fundloom.sources.warehouse import Warehouse
from fundloom.streaming.job import StreamJob

ALERT_THRESHOLD = Decimal("0.02")

TICK_KEYS = ["schema_code", "tick_date"]
FUND_MONTH_KEYS = ["schema_code", "month"]
PRICE_COLUMNS = {
    "schema_code": "string",
    "tick_date": TIMESTAMP_TYPE,
    "tick_value": UNROUNDED_TYPE,
}
MONTHLY_PARTITION_SPEC = TimePartitionSpec("tick_date", "month")

# The most recently delivered price for each fund and timestamp.
WATCHED_PRICES = Table(
    "watched_prices",
    {**PRICE_COLUMNS, **DELIVERY_COLUMNS},
    key=tuple(TICK_KEYS),
    period=MONTHLY_PARTITION_SPEC,
)

MONTH_BOUNDARIES = Table(
    "month_ends",
    {
        "schema_code": "string",
        "month": "date",
        "ends": f"array<struct<tick_date: {TIMESTAMP_TYPE}, tick_value: {UNROUNDED_TYPE}>>",
    },
    key=tuple(FUND_MONTH_KEYS),
    period=TimePartitionSpec("month", "year"),
)

# Every alert ever raised; `is_active` is set to false when later prices invalidate the alert.
NAV_ALERTS = Table(
    "nav_alerts",
    {
        **PRICE_COLUMNS,
        "previous_date": TIMESTAMP_TYPE,
        "previous_value": UNROUNDED_TYPE,
        "is_active": "boolean",
    },
    key=tuple(TICK_KEYS),
    period=MONTHLY_PARTITION_SPEC,
)


def active_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts that are still active given all prices received so far."""
    return warehouse.read_or_empty(NAV_ALERTS).filter("is_active").drop("is_active")


def nav_alerts_job(
    ticks: DataFrame, root: str, threshold: Decimal = ALERT_THRESHOLD
) -> StreamJob:
    """Build a job that alerts when the relative change from a fund's previous price exceeds `threshold`."""

    def write_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        changed_prices = warehouse.upsert(
            WATCHED_PRICES,
            _get_price_updates(batch, warehouse.read_periods(WATCHED_PRICES, batch)),
        )
        with ScratchDir(warehouse.spark) as scratch:
            prices = scratch.stage(_read_surrounding_prices(changed_prices, warehouse))
            evaluated = scratch.stage(_evaluate_price_changes(prices, threshold))
            was_active = col("is_active").alias("was_active")
            existing_alerts = warehouse.read_periods(NAV_ALERTS, evaluated).select(
                *TICK_KEYS, was_active
            )
            alert_updates = evaluated.join(existing_alerts, TICK_KEYS, "left").filter(
                col("is_active") | col("was_active")
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.upsert(NAV_ALERTS, alert_updates),
                lambda: warehouse.upsert(
                    MONTH_BOUNDARIES,
                    _get_month_boundaries(prices.filter(col("is_changed").isNotNull())),
                ),
            )

    return StreamJob(
        NAV_ALERTS.name,
        ticks.dropna(subset=TICK_KEYS).filter(col("tick_value") > 0),
        root,
        write_batch,
    )


def _get_price_updates(batch: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Return the batch's latest price per fund and timestamp, if it is new or supersedes the stored one."""
    delivery = struct("fetched_at", "record_id", "tick_value")
    incoming = batch.groupBy(TICK_KEYS).agg(F.max(delivery).alias("sent"))
    existing = stored_prices.join(incoming, TICK_KEYS, "semi").select(
        *TICK_KEYS, delivery.alias("known")
    )
    is_newer = col("known").isNull() | (col("sent") > col("known"))
    return (
        incoming.join(existing, TICK_KEYS, "left")
        .filter(is_newer)
        .select(*TICK_KEYS, "sent.*")
    )


def _read_surrounding_prices(
    changed_prices: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Read all prices in the changed fund-months, plus those funds' other month boundaries with a null `is_changed`."""
    month = month_start("tick_date").alias("month")
    changed_months = changed_prices.select("schema_code", month).distinct()
    month_prices = skew_safe_join(
        warehouse.read_periods(WATCHED_PRICES, changed_prices).select("*", month),
        changed_months,
        FUND_MONTH_KEYS,
        "semi",
    )
    flagged_prices = month_prices.join(
        changed_prices.select(*TICK_KEYS, lit(True).alias("is_changed")),
        TICK_KEYS,
        "left",
    ).fillna(False)
    unchanged_months = (
        warehouse.read_or_empty(MONTH_BOUNDARIES)
        .join(changed_months, "schema_code", "semi")
        .join(changed_months, FUND_MONTH_KEYS, "anti")
    )
    boundary_prices = unchanged_months.select("schema_code", inline("ends"))
    return flagged_prices.select(*PRICE_COLUMNS, "is_changed").unionByName(
        boundary_prices, allowMissingColumns=True
    )


def _get_month_boundaries(prices: DataFrame) -> DataFrame:
    price = struct("tick_date", "tick_value")
    boundaries = array_distinct(array(F.min(price), F.max(price)))
    return prices.groupBy("schema_code", month_start("tick_date").alias("month")).agg(
        boundaries.alias("ends")
    )


def _evaluate_price_changes(prices: DataFrame, threshold: Decimal) -> DataFrame:
    """Evaluate the alert condition for each changed price and the price that follows it."""
    fund_history = OrderedGroups(["schema_code"], ["tick_date"])
    lagged_prices = fund_history.with_previous(
        fund_history.split(prices), ["tick_date", "tick_value", "is_changed"]
    )
    previous_value = col("previous.tick_value")
    return lagged_prices.filter(col("is_changed") | col("previous.is_changed")).select(
        *PRICE_COLUMNS,
        col("previous.tick_date").alias("previous_date"),
        previous_value.alias("previous_value"),
        (F.abs(col("tick_value") - previous_value) > previous_value * threshold)
        .eqNullSafe(True)
        .alias("is_active"),
    )
