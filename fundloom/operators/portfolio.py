"""Portfolio holdings: amounts invested, units and market value, per fund and in total.

"Invested" is net cash flow, purchases minus redemptions, so it can be negative. A fund is included
only if it has a purchase. Purchases without a fund code count as invested but have no value.
Positions are valued at the NAV in the fund table, not at the latest tick.

Every report first reduces the ledger to a few rows per fund, in one scan with map-side
aggregation, before joining the fund table, so skew towards one fund adds no cost.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, try_divide

from fundloom.functions.dates import month_start, week_start
from fundloom.functions.flows import (
    gross_totals,
    is_purchase,
    is_redemption,
    signed_flow,
)
from fundloom.operators.joins import Codes, filter_by_codes
from fundloom.schemas import (
    GROSS_MONEY_TYPE,
    LEDGER,
    NET_MONEY_TYPE,
    NET_UNITS_TYPE,
    TRANSACTION_TYPES,
)


def transactions_of_type(ledger: DataFrame, txn_type: str) -> DataFrame:
    """Filter the ledger to either purchases or redemptions."""
    if txn_type not in TRANSACTION_TYPES:
        raise ValueError(
            f"txn_type must be one of {TRANSACTION_TYPES}, got {txn_type!r}"
        )
    return ledger.filter(col("txn_type") == txn_type).select(LEDGER.data_columns)


def fund_info(funds: DataFrame, codes: Codes) -> DataFrame:
    """Return the name, asset type, NAV and expense ratio of the selected funds, ordered by code."""
    selected_funds = filter_by_codes(funds, codes)
    return selected_funds.select(
        "schema_code", "name", "type", "nav", "expense_ratio"
    ).orderBy("schema_code", "name")


def traded_fund_names(ledger: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the distinct names of funds with any transaction; null and unknown codes yield a null name."""
    traded_codes = ledger.select("schema_code").distinct()
    return traded_codes.join(funds, "schema_code", "left").select("name").distinct()


def gross_flows(ledger: DataFrame) -> DataFrame:
    """Return the count, amount and units per fund and transaction type, before netting."""
    return ledger.groupBy("schema_code", "txn_type").agg(
        count("*").alias("txn_count"),
        F.sum("total_amount").alias("amount"),
        F.sum("qty").alias("units"),
    )


def gross_amounts(ledger: DataFrame) -> DataFrame:
    """Return the gross amounts purchased and redeemed per fund."""
    return gross_flows(ledger).select("schema_code", "txn_type", "amount")


def gross_units(ledger: DataFrame) -> DataFrame:
    """Return the gross units purchased and redeemed per fund."""
    return gross_flows(ledger).select("schema_code", "txn_type", "units")


def fund_balances(ledger: DataFrame) -> DataFrame:
    """Return the net amount and units for every fund code in the ledger, and whether it has a purchase."""
    return ledger.groupBy("schema_code").agg(
        F.sum(signed_flow("total_amount")).cast(NET_MONEY_TYPE).alias("invested"),
        F.sum(signed_flow("qty")).cast(NET_UNITS_TYPE).alias("qty_owned"),
        bool_or(is_purchase()).alias("was_purchased"),
    )


def net_positions(ledger: DataFrame) -> DataFrame:
    """Return the net amount and units for each purchased fund."""
    return fund_balances(ledger).filter("was_purchased").drop("was_purchased")


def invested_by_fund(ledger: DataFrame) -> DataFrame:
    """Return the amount purchased minus the amount redeemed for each purchased fund."""
    return net_positions(ledger).select("schema_code", "invested")


def units_held(ledger: DataFrame) -> DataFrame:
    """Return the units purchased minus the units redeemed for each purchased fund."""
    return net_positions(ledger).select("schema_code", "qty_owned")


def valued_positions(
    ledger: DataFrame, funds: DataFrame, how: str = "left"
) -> DataFrame:
    """Join net positions to the fund table and add `current_value`; an "inner" join drops unknown funds."""
    positions = net_positions(ledger).join(funds, "schema_code", how)
    return positions.withColumn("current_value", col("qty_owned") * col("nav"))


def fund_positions(ledger: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the net amount invested, units held and market value for each purchased fund."""
    return valued_positions(ledger, funds).select(
        "schema_code", "invested", "qty_owned", "nav", "current_value"
    )


def value_by_fund(ledger: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the units held and their market value for each purchased fund."""
    return fund_positions(ledger, funds).drop("invested")


def split_by_type(positions: DataFrame, funds: DataFrame) -> DataFrame:
    """Sum per-fund `invested` by asset type; null and unknown codes are grouped under a null type."""
    return (
        positions.join(funds, "schema_code", "left")
        .groupBy("type")
        .agg(F.sum("invested").alias("invested"))
    )


def invested_by_type(ledger: DataFrame, funds: DataFrame) -> DataFrame:
    """The investment split: net amount invested in each asset type."""
    return split_by_type(invested_by_fund(ledger), funds)


def invested_value(ledger: DataFrame) -> DataFrame:
    """Return the total net amount invested as a single row; null if there are no purchases."""
    return invested_by_fund(ledger).agg(F.sum("invested").alias("invested_value"))


def current_value(ledger: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the portfolio's total market value as a single row; null if no position can be valued."""
    return value_by_fund(ledger, funds).agg(
        F.sum("current_value").alias("current_value")
    )


def dashboard_totals(ledger: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the amount invested and market value per asset type, always with a grand total row."""
    sums = [F.sum(name).alias(name) for name in ("invested", "current_value")]
    by_type = valued_positions(ledger, funds).groupBy("type").agg(*sums)
    subtotals = by_type.select(lit(False).alias("is_total"), "*")
    grand_total = (
        by_type.agg(*sums).withColumn("is_total", lit(True)).to(subtotals.schema)
    )
    return subtotals.unionByName(grand_total)


def allocation_by_type(ledger: DataFrame, funds: DataFrame) -> DataFrame:
    """Return each asset type's market value, portfolio weight and annual fund expenses."""
    yearly_cost = col("current_value").cast("double") * col("expense_ratio") / 100
    by_type = (
        valued_positions(ledger, funds, "inner")
        .groupBy("type")
        .agg(
            count("*").alias("fund_count"),
            F.sum("current_value").alias("current_value"),
            F.sum(yearly_cost).alias("yearly_cost"),
        )
    )
    total_value = by_type.agg(F.sum("current_value").cast("double")).scalar()
    share = try_divide(col("current_value").cast("double"), total_value)
    return by_type.select(
        "type", "fund_count", "current_value", share.alias("share"), "yearly_cost"
    )


def monthly_cash_flows(ledger: DataFrame, funds: DataFrame) -> DataFrame:
    """Return inflows and outflows per asset type and month, with the cumulative net amount invested."""
    monthly_by_fund = (
        ledger.filter(
            is_purchase() | (is_redemption() & col("schema_code").isNotNull())
        )
        .groupBy("schema_code", month_start("txn_date").alias("month"))
        .agg(*gross_totals(), bool_or(is_purchase()).alias("has_purchase"))
        .withColumn(
            "was_purchased",
            bool_or("has_purchase").over(Window.partitionBy("schema_code")),
        )
        .filter("was_purchased")
    )
    monthly_by_type = (
        monthly_by_fund.join(funds, "schema_code", "left")
        .groupBy("type", "month")
        .agg(
            *(
                F.sum(name).cast(GROSS_MONEY_TYPE).alias(name)
                for name in ("purchased", "redeemed")
            )
        )
        .withColumn("net", col("purchased") - col("redeemed"))
    )
    running_window = Window.partitionBy("type").orderBy("month")
    return monthly_by_type.withColumn(
        "invested_to_date", F.sum("net").over(running_window)
    )


def weekly_flows(ledger: DataFrame) -> DataFrame:
    """Return the transaction count, inflows and outflows per fund and week. Also supports streaming input."""
    by_week = ledger.groupBy("schema_code", week_start("txn_date").alias("week_start"))
    return by_week.agg(count("*").alias("txn_count"), *gross_totals())
