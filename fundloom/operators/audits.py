"""Checks for rows that obey every table rule and still distort the reports."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from fundloom.functions.control_totals import row_count, table_name, value_sum
from fundloom.functions.dates import day_of
from fundloom.functions.flows import is_redemption, coalesce_zero
from fundloom.operators.closes import (
    first_and_last_closes,
    fund_daily_window,
    with_recent_close,
)
from fundloom.operators.joins import filter_by_codes
from fundloom.operators.portfolio import fund_balances, units_held
from fundloom.operators.quality import filter_valid_records, validate_records
from fundloom.schemas import LEDGER, TIMESTAMP_TYPE, Table
from fundloom.session import estimate_task_count
from fundloom.sources.scratch import materialize

# Prices and amounts may be off by this fraction, and amounts also by this much money.
RELATIVE_TOLERANCE = Decimal("0.01")
MONEY_TOLERANCE = Decimal("1.00")

MAX_GAP_DAYS = 7

# Two versions of a table are compared in pieces that a task can sort in memory.
COMPARED_ROWS_PER_TASK = 1_000_000


def ledger_audit(ledger: DataFrame) -> DataFrame:
    """One row per transaction and `issue`.

    no_code          it names no fund
    never_purchased  it redeems a fund that has no purchase
    not_positive     its price, units or amount is zero or less
    amount_mismatch  its amount is not price times units
    double_booking   an equal order has a lesser id; not at midnight, where standing orders coincide
    """
    order = [name for name in LEDGER.data_columns if name != "txn_id"]
    twins = (
        filter_by_codes(ledger, None)
        .filter(col("txn_date") != day_of("txn_date").cast(TIMESTAMP_TYPE))
        .groupBy(order)
        .agg(F.min("txn_id").alias("original_id"), count("*").alias("bookings"))
        .filter(col("bookings") > 1)
    )
    unpurchased = (
        fund_balances(ledger)
        .filter(~col("was_purchased"))
        .select("schema_code", "was_purchased")
    )
    worth = col("txn_price") * col("qty")
    error = F.abs(col("total_amount") - worth)
    issues = {
        "no_code": col("schema_code").isNull(),
        "never_purchased": is_redemption() & ~col("was_purchased"),
        "not_positive": least("txn_price", "qty", "total_amount") <= 0,
        "amount_mismatch": (error > MONEY_TOLERANCE)
        & (error > F.abs(worth) * RELATIVE_TOLERANCE),
        "double_booking": col("txn_id") > col("original_id"),
    }
    found = explode(array(*(when(applies, issue) for issue, applies in issues.items())))
    # Both findings are usually tiny. Once written, their size is known, and the ledger is not shuffled to meet them.
    return (
        ledger.join(materialize(unpurchased), "schema_code", "left")
        .join(materialize(twins), order, "left")
        .select("txn_id", found.alias("issue"), "schema_code", "total_amount")
        .filter(col("issue").isNotNull())
    )


def ledger_corrections(
    ledger: DataFrame, incoming: DataFrame, funds: DataFrame
) -> DataFrame:
    """How the last valid re-sent record of each stored transaction differs from it.

    `code_conflict` and `type_conflict` show the changes that a merge would silently ignore.
    """
    values = struct(*(name for name in LEDGER.data_columns if name != "txn_id"))
    sent = (
        filter_valid_records(validate_records(incoming, LEDGER, funds))
        .groupBy("txn_id")
        .agg(max_by(values, struct("fetched_at", "record_id")).alias("new"))
    )
    # Filtering by the sent ids first lets a small delivery pick its rows without shuffling the ledger.
    resent = ledger.join(incoming.select("txn_id").distinct(), "txn_id", "semi")
    pairs = resent.select("txn_id", values.alias("old")).join(sent, "txn_id")

    def change(name: str) -> Column:
        return col(f"new.{name}") - col(f"old.{name}")

    def conflict(name: str) -> Column:
        return ~col(f"new.{name}").eqNullSafe(col(f"old.{name}"))

    return pairs.filter(col("old") != col("new")).select(
        "txn_id",
        col("old.txn_date").alias("old_date"),
        col("new.txn_date").alias("new_date"),
        change("txn_price").alias("price_change"),
        change("qty").alias("qty_change"),
        change("total_amount").alias("amount_change"),
        conflict("schema_code").alias("code_conflict"),
        conflict("txn_type").alias("type_conflict"),
    )


def trade_price_check(ledger: DataFrame, ticks: DataFrame) -> DataFrame:
    """Transactions that have no close of the last week ("no_price") or stray from it ("off_price")."""
    trades = with_recent_close(
        filter_by_codes(ledger, None).withColumn("day", day_of("txn_date")), ticks
    )
    strays = F.abs(col("txn_price") - col("nav")) > col("nav") * RELATIVE_TOLERANCE
    issue = when(col("nav").isNull(), "no_price").when(strays, "off_price")
    return trades.filter(issue.isNotNull()).select(
        "txn_id", "schema_code", "txn_price", "price_day", "nav", issue.alias("issue")
    )


def stale_nav_check(funds: DataFrame, ticks: DataFrame, ledger: DataFrame) -> DataFrame:
    """The NAV used for valuation beside each fund's latest close, and what the difference is worth."""
    status = (
        when(col("last_close").isNull(), "no_ticks")
        .when(col("last_close") == col("nav"), "equal")
        .otherwise("differs")
    )
    gap = coalesce_zero("qty_owned") * (col("last_close") - col("nav"))
    return (
        funds.join(first_and_last_closes(ticks), "schema_code", "left")
        .join(units_held(ledger), "schema_code", "left")
        .select(
            "schema_code",
            "nav",
            "last_day",
            "last_close",
            status.alias("status"),
            gap.alias("value_gap"),
        )
    )


def nav_revisions(ticks: DataFrame) -> DataFrame:
    """The instants at which a fund has several prices, which make growth rates ambiguous."""
    instant_key = ["schema_code", "tick_date"]
    prices = (
        filter_by_codes(ticks, None)
        .groupBy(*instant_key, "tick_value")
        .agg(F.max("created_at").alias("created_at"))
    )
    instants = prices.groupBy(instant_key).agg(
        count("*").alias("price_count"),
        F.min("tick_value").alias("low_value"),
        F.max("tick_value").alias("high_value"),
        F.max(struct("created_at", "tick_value"))["tick_value"].alias("latest_value"),
    )
    return instants.filter(col("price_count") > 1)


def nav_gaps(ticks: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Holes in price histories. One that has stopped has no `next_day` and is measured to the latest tick."""
    days = filter_by_codes(ticks, None).select(
        "schema_code", day_of("tick_date").alias("day")
    )
    latest_day = days.agg(F.max("day")).scalar()
    steps = days.distinct().select(
        "schema_code",
        col("day").alias("last_day"),
        lead("day").over(fund_daily_window()).alias("next_day"),
    )
    gaps = steps.withColumn(
        "gap_days", datediff(coalesce("next_day", latest_day), "last_day")
    )
    return gaps.filter(col("gap_days") > max_gap_days)


def undone_changes(changed: DataFrame, restored: DataFrame, table: Table) -> DataFrame:
    """Per fund of a changed table: the rows that restoring it `removed` and `reverted`, and totals of what is left."""
    fund = struct("schema_code").alias("fund")
    counts = changed.groupBy(fund).count()
    differs = lit(False)
    if table.key:
        counts = materialize(counts)
        differs = struct(*table.columns) != col("changed")
        (total,) = counts.agg(zeroifnull(F.sum("count"))).first()
        tasks = estimate_task_count(changed.sparkSession, total, COMPARED_ROWS_PER_TASK)
        versions = changed.repartition(tasks, *table.key).select(
            *table.key, struct("*").alias("changed")
        )
        restored = restored.repartition(tasks, *table.key).join(
            versions, list(table.key), "left"
        )
    left = restored.groupBy(fund).agg(
        count_if(differs).alias("reverted"), row_count(), value_sum(table)
    )
    both = counts.join(left, "fund", "left").fillna(0, ["reverted", "row_count"])
    removed = (col("count") - col("row_count")).alias("removed")
    return both.select(
        table_name(table),
        "fund.schema_code",
        removed,
        "reverted",
        "row_count",
        "value_sum",
    )
