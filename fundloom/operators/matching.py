"""FIFO matching of redemptions to purchase lots.

Each rule is expressed as running sums, minimums and maximums, so a fund's history can be processed
in parallel instead of row by row in a single task. Quantities are fixed-point integers in
thousandths of a unit.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from fundloom.functions.flows import (
    is_purchase,
    is_redemption,
    coalesce_zero,
    signed_flow,
)
from fundloom.functions.steps import UNIT_PLACES, from_fixed_point, to_fixed_point
from fundloom.operators.joins import filter_by_codes
from fundloom.operators.ordered import OrderedGroups, max_of, sum_of
from fundloom.schemas import TOTAL_VALUE_TYPE, UNITS_TYPE, VALUE_TYPE
from fundloom.sources.scratch import materialize

# Tie-break order for boundaries at the same position, so a sale ends in the previous lot and starts in the next.
SALE_END, LOT_START, SALE_START = range(3)

# Maps each named part of a redemption to its (start, end) interval in cumulative units sold.
SaleParts = Mapping[str, tuple[Column, Column]]


def build_statement_ordering(rows_per_block: int | None) -> OrderedGroups:
    """Build the per-fund transaction ordering. PURCHASE sorts before REDEEM lexicographically."""
    return OrderedGroups(
        ["schema_code"], ["txn_date", "txn_type", "txn_id"], rows_per_block
    )


def thousandths_to_units(thousandths: Column) -> Column:
    """Convert fixed-point thousandths to decimal units. The value must fit in a single transaction's quantity."""
    return from_fixed_point(thousandths, UNIT_PLACES, UNITS_TYPE)


def holdings_over_time(ledger: DataFrame, ordering: OrderedGroups) -> DataFrame:
    """Return positive-quantity transactions with their signed `change` and running `bought`, `sold` and `held` units.

    A redemption sells only its `matched` units, which are capped at the units held. `held` is
    therefore the raw running balance plus the largest shortfall below zero so far. `sold_in_all`
    is the fund's final value of `sold`.
    """
    trades = (
        filter_by_codes(ledger, None)
        .filter(col("qty") > 0)
        .withColumn("change", to_fixed_point(signed_flow("qty"), UNIT_PLACES))
    )
    change = col("change")
    running_window = ordering.rows_so_far()
    zero = lit(0)
    block_trades = ordering.split(trades).withColumns(
        {
            "net": F.sum(change).over(running_window),
            "added": F.sum(greatest(change, zero)).over(running_window),
        }
    )
    unclamped_balance = col("net") + greatest("depth_before", "opening_held")
    return (
        block_trades.withColumn(
            "depth_before", F.max(change - col("net")).over(running_window)
        )
        .join(
            _get_block_opening_balances(block_trades, ordering),
            ordering.block_keys,
            "left",
        )
        .withColumns(
            {
                "bought": col("added") + coalesce("opening_bought", zero),
                "held": greatest(unclamped_balance, zero),
                "matched": least(unclamped_balance, zero) - change,
            }
        )
        .withColumn("sold", col("bought") - col("held"))
        .withColumn(
            "sold_in_block", F.max("sold").over(Window.partitionBy(ordering.block_keys))
        )
        .withColumn("sold_in_all", coalesce("sold_in_all", "sold_in_block"))
    )


def _get_block_opening_balances(
    block_trades: DataFrame, ordering: OrderedGroups
) -> DataFrame:
    """Return the units bought and held before each block of a large fund, plus the fund's `sold_in_all`."""
    earlier_blocks_window = ordering.earlier_blocks()
    fund_window = Window.partitionBy("schema_code")
    zero = lit(0)

    def compute_closing_balance(window: WindowSpec) -> Column:
        return F.sum("net").over(window) + greatest(F.max("depth").over(window), zero)

    return (
        block_trades.filter("is_cut")
        .groupBy(ordering.block_keys)
        .agg(
            F.sum("change").alias("net"),
            F.max("added").alias("added"),
            F.min("net").alias("lowest_net"),
        )
        .withColumn(
            "depth",
            -(
                coalesce(F.sum("net").over(earlier_blocks_window), zero)
                + col("lowest_net")
            ),
        )
        .select(
            *ordering.block_keys,
            F.sum("added").over(earlier_blocks_window).alias("opening_bought"),
            compute_closing_balance(earlier_blocks_window).alias("opening_held"),
            (
                F.sum("added").over(fund_window) - compute_closing_balance(fund_window)
            ).alias("sold_in_all"),
        )
    )


def compute_fifo_cost_basis(
    trades: DataFrame, sale_parts: SaleParts, rows_per_block: int | None
) -> DataFrame:
    """Compute `units`, `lot_count`, `cost` and `gain` for each named `part` of each `sale`.

    Each lot and each redemption is an interval over the fund's cumulative purchased units. The cost
    of an interval is the difference between the prefix sums of cost at its end and start, so it
    takes two lookups regardless of how many lots it spans.
    """
    ordering = OrderedGroups(
        ["schema_code"], ["position", "side", "sale", "part"], rows_per_block
    )
    is_lot = col("side") == LOT_START
    running_totals = ordering.running(
        ordering.split(materialize(_build_unit_boundaries(trades, sale_parts))),
        lot_number=sum_of(is_lot.cast("long")),
        cost_of_lots=sum_of(when(is_lot, col("qty") * col("txn_price"))),
        lot=max_of(
            when(
                is_lot,
                struct((col("position") + col("length")).alias("end"), "txn_price"),
            )
        ),
    )
    cumulative_cost = col("cost_of_lots") - thousandths_to_units(
        col("lot.end") - col("position")
    ) * col("lot.txn_price")
    cost = coalesce_zero(
        F.sum(
            when(col("side") == SALE_END, cumulative_cost).otherwise(-cumulative_cost)
        )
    ).cast(VALUE_TYPE)
    units = thousandths_to_units(col("length"))
    return (
        running_totals.filter(~is_lot)
        .groupBy("schema_code", "sale", "part", "length", "qty", "txn_price")
        .agg(
            units.alias("units"),
            when(col("length") > 0, F.max("lot_number") - F.min("lot_number") + 1)
            .otherwise(0)
            .alias("lot_count"),
            cost.cast(TOTAL_VALUE_TYPE).alias("cost"),
            (units * col("txn_price") - cost).cast(TOTAL_VALUE_TYPE).alias("gain"),
        )
    )


def _build_unit_boundaries(trades: DataFrame, sale_parts: SaleParts) -> DataFrame:
    """Build start and end rows for each redemption part, and a start row for each fully or partially sold lot."""

    def build_boundary(
        position: Column, side: int, length: Column, part: str | None = None
    ) -> Column:
        fields = {
            "position": position,
            "side": lit(side),
            "length": length,
            "part": lit(part).cast("string"),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    lot_start = col("bought") - col("change")
    lot_boundaries = array(build_boundary(lot_start, LOT_START, col("change")))
    sale_boundaries = [
        build_boundary(position, side, end - start, part)
        for part, (start, end) in sale_parts.items()
        for position, side in ((start, SALE_START), (end, SALE_END))
    ]
    return trades.filter(is_redemption() | (lot_start < col("sold_in_all"))).select(
        "schema_code",
        when(is_redemption(), struct("txn_id", "txn_date")).alias("sale"),
        "qty",
        "txn_price",
        inline(when(is_purchase(), lot_boundaries).otherwise(array(*sale_boundaries))),
    )
