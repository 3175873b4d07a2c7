"""Running balances and cost basis calculations that depend on the order of a fund's transactions.

Transactions are ordered by timestamp, then type (purchases before redemptions), then ID.
`rows_per_block` only tunes how a large fund is split across tasks; see `fundloom.operators.ordered`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    make_date,
    product,
    try_divide,
    unix_date,
    when,
    year,
)

from fundloom.functions.dates import TimestampLike, day_of, timestamp_literal
from fundloom.functions.flows import (
    is_purchase,
    is_redemption,
    coalesce_zero,
    signed_flow,
)
from fundloom.functions.steps import (
    MONEY_PLACES,
    UNIT_PLACES,
    from_fixed_point,
    to_fixed_point,
)
from fundloom.operators.joins import skew_safe_join, filter_by_codes
from fundloom.operators.matching import (
    thousandths_to_units,
    compute_fifo_cost_basis,
    holdings_over_time,
    build_statement_ordering,
)
from fundloom.operators.ordered import sum_of
from fundloom.schemas import (
    LEDGER,
    NET_MONEY_TYPE,
    NET_UNITS_TYPE,
    TOTAL_VALUE_TYPE,
    UNITS_TYPE,
)
from fundloom.sources.scratch import materialize

LONG_TERM_DAYS = 365
TAX_YEAR_FIRST_MONTH = 4

# Units of tax-saving equity funds (ELSS) cannot be redeemed during the lock-in period after purchase.
LOCKED_ASSET_TYPE = "stocks-elss"
LOCK_IN_YEARS = 3


def running_balances(ledger: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Compute units and net amount invested after each transaction. `oversold` flags sales exceeding the balance."""
    ordering = build_statement_ordering(rows_per_block)
    balances = ordering.running(
        ordering.split(filter_by_codes(ledger, None)),
        units=sum_of(to_fixed_point(signed_flow("qty"), UNIT_PLACES)),
        money=sum_of(to_fixed_point(signed_flow("total_amount"), MONEY_PLACES)),
    )
    return balances.select(
        "txn_id",
        "schema_code",
        "txn_date",
        from_fixed_point(col("units"), UNIT_PLACES, NET_UNITS_TYPE).alias(
            "units_after"
        ),
        from_fixed_point(col("money"), MONEY_PLACES, NET_MONEY_TYPE).alias(
            "invested_after"
        ),
        (is_redemption() & (col("units") < 0)).alias("oversold"),
    )


def fifo_realized_gains(
    ledger: DataFrame, rows_per_block: int | None = None
) -> DataFrame:
    """Compute the cost basis and realized gain of each redemption using FIFO lot matching."""
    trades = holdings_over_time(ledger, build_statement_ordering(rows_per_block))
    sales = compute_fifo_cost_basis(
        trades, {"whole": (col("sold") - col("matched"), col("sold"))}, rows_per_block
    )
    return sales.select(
        "sale.txn_id",
        "schema_code",
        col("units").alias("matched_qty"),
        (col("qty") - col("units")).cast(UNITS_TYPE).alias("unmatched_qty"),
        "lot_count",
        "cost",
        "gain",
    )


def capital_gains_by_year(
    ledger: DataFrame,
    long_term_days: int = LONG_TERM_DAYS,
    first_month: int = TAX_YEAR_FIRST_MONTH,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Aggregate FIFO realized gains by fund, tax year and `term`.

    Units held for more than `long_term_days` calendar days are "long" term; all others are "short" term.
    """
    long_term_window = Window.partitionBy("schema_code").orderBy(unix_date("day"))
    long_term_window = long_term_window.rangeBetween(
        Window.unboundedPreceding, -long_term_days - 1
    )
    daily_units_bought = F.sum(
        when(is_purchase() & (col("qty") > 0), to_fixed_point(col("qty"), UNIT_PLACES))
    )
    dated_ledger = ledger.withColumn("day", day_of("txn_date"))
    long_term_units = dated_ledger.groupBy("schema_code", "day").agg(
        F.sum(daily_units_bought).over(long_term_window).alias("aged")
    )
    trades = holdings_over_time(
        dated_ledger, build_statement_ordering(rows_per_block)
    ).join(long_term_units, ["schema_code", "day"])
    start = col("sold") - col("matched")
    end = col("sold")
    term_cutoff = least(greatest("aged", start), end)
    gains_by_term = compute_fifo_cost_basis(
        trades,
        {"long": (start, term_cutoff), "short": (term_cutoff, end)},
        rows_per_block,
    )
    tax_year = year(add_months(day_of("sale.txn_date"), 1 - first_month))
    year_start = make_date(tax_year, lit(first_month), lit(1))
    return (
        gains_by_term.filter(col("units") > 0)
        .groupBy(
            "schema_code", year_start.alias("year_start"), col("part").alias("term")
        )
        .agg(*(F.sum(name).alias(name) for name in ("units", "cost", "gain")))
    )


def open_lots(
    ledger: DataFrame, funds: DataFrame, rows_per_block: int | None = None
) -> DataFrame:
    """Return the purchase lots with units remaining after FIFO redemptions, with their unrealized gain."""
    trades = holdings_over_time(ledger, build_statement_ordering(rows_per_block))
    remaining = least("change", col("bought") - col("sold_in_all"))
    lots = skew_safe_join(
        trades.filter(remaining > 0).withColumn(
            "open_qty", thousandths_to_units(remaining)
        ),
        funds,
        "schema_code",
    )
    gain = col("open_qty") * (col("nav") - col("txn_price"))
    return lots.select(
        "txn_id",
        "schema_code",
        "txn_date",
        "txn_price",
        "open_qty",
        gain.cast(TOTAL_VALUE_TYPE).alias("unrealized_gain"),
    )


def locked_units(
    ledger: DataFrame,
    funds: DataFrame,
    as_of: TimestampLike,
    years: int = LOCK_IN_YEARS,
) -> DataFrame:
    """Return the locked-in and redeemable units for each tax-saving fund held on the `as_of` date."""
    as_of_day = day_of(timestamp_literal(as_of))
    elss_funds = funds.filter(col("type") == LOCKED_ASSET_TYPE)
    trades = materialize(
        filter_by_codes(
            ledger.filter(day_of("txn_date") <= as_of_day), elss_funds
        ).select(LEDGER.data_columns)
    )
    unlock_day = add_months(day_of("txn_date"), 12 * years)
    return (
        open_lots(trades, elss_funds)
        .groupBy("schema_code")
        .agg(
            coalesce_zero(F.sum(when(unlock_day > as_of_day, col("open_qty")))).alias(
                "locked_qty"
            ),
            coalesce_zero(F.sum(when(unlock_day <= as_of_day, col("open_qty")))).alias(
                "free_qty"
            ),
            F.min(when(unlock_day > as_of_day, unlock_day)).alias("next_unlock_day"),
        )
    )


def average_cost(ledger: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Compute each fund's units, cost basis and cost per unit using the moving-average cost method.

    A redemption reduces the cost basis and the units by the same proportion. The final cost basis is
    therefore the sum of each purchase amount times the product of the fractions retained by all
    later redemptions.
    """
    ordering = build_statement_ordering(rows_per_block)
    retained_fraction = when(
        is_redemption(), try_divide("held", col("held") - col("change"))
    ).otherwise(1.0)
    reverse_window = Window.partitionBy(ordering.block_keys).orderBy(
        *map(desc, ordering.order)
    )
    block_totals = (
        holdings_over_time(ledger, ordering)
        .withColumn(
            "kept",
            product(retained_fraction).over(
                reverse_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(ordering.block_keys)
        .agg(
            F.sum(when(is_purchase(), col("total_amount") * col("kept"))).alias("cost"),
            F.min("kept").alias("kept"),
            F.max("bought").alias("bought"),
            F.max("sold").alias("sold"),
        )
    )
    later_blocks_window = (
        Window.partitionBy("schema_code")
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fund_totals = (
        block_totals.withColumn(
            "kept_later", coalesce(product("kept").over(later_blocks_window), lit(1.0))
        )
        .groupBy("schema_code")
        .agg(
            from_fixed_point(
                F.max("bought") - F.max("sold"), UNIT_PLACES, NET_UNITS_TYPE
            ).alias("units"),
            F.sum(col("cost") * col("kept_later")).alias("cost_basis"),
        )
        .filter(col("cost_basis").isNotNull())
    )
    return fund_totals.withColumn("average_cost", try_divide("cost_basis", "units"))
