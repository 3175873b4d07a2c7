"""Folio-level reports. These read the source records because the stored ledger merges folios."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    max_by,
    min_by,
    row_number,
    struct,
)

from fundloom.functions.dates import month_index, month_start
from fundloom.functions.flows import is_purchase, signed_flow
from fundloom.schemas import TRANSACTION_TYPES

POSITION_KEYS = ("folio_number", "schema_code")
UNROUNDED_TOTAL_TYPE = "decimal(29,6)"
MIN_PLAN_MONTHS = 3


def deduplicate_transactions(
    records: DataFrame, mutable_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by `txn_id`, taking folio, fund and type from the earliest record and `mutable_columns` from the latest.

    Records with a null in any of these columns are dropped; values are not rounded.
    """
    immutable_columns = [*POSITION_KEYS, "txn_type"]
    arrival_order = struct("fetched_at", "record_id")
    return (
        records.dropna(subset=["txn_id", *immutable_columns, *mutable_columns])
        .groupBy("txn_id")
        .agg(
            min_by(struct(*immutable_columns), arrival_order).alias("first"),
            max_by(struct(*mutable_columns), arrival_order).alias("last"),
        )
        .select("txn_id", "first.*", "last.*")
    )


def folio_positions(records: DataFrame, funds: DataFrame) -> DataFrame:
    """Return units held, net amount invested and market value for each folio and fund with a purchase."""
    trades = deduplicate_transactions(
        records.filter(col("txn_type").isin(*TRANSACTION_TYPES)),
        ["qty", "total_amount"],
    )
    positions = trades.groupBy(*POSITION_KEYS).agg(
        count("*").alias("txn_count"),
        F.sum(signed_flow("qty")).cast(UNROUNDED_TOTAL_TYPE).alias("qty_owned"),
        F.sum(signed_flow("total_amount")).cast(UNROUNDED_TOTAL_TYPE).alias("invested"),
        bool_or(is_purchase()).alias("was_purchased"),
    )
    market_value = col("qty_owned").cast("double") * col("nav")
    return (
        positions.filter("was_purchased")
        .join(funds, "schema_code", "left")
        .select(
            *POSITION_KEYS,
            "txn_count",
            "qty_owned",
            "invested",
            market_value.alias("current_value")
        )
    )


def recurring_purchases(
    records: DataFrame, min_months: int = MIN_PLAN_MONTHS
) -> DataFrame:
    """Detect monthly investment plans: consecutive months in which a folio bought a fund for the same amount."""
    plan_keys = [*POSITION_KEYS, "total_amount"]
    monthly_purchases = (
        deduplicate_transactions(records, ["txn_date", "total_amount"])
        .filter(is_purchase() & (col("total_amount") > 0))
        .groupBy(*plan_keys, month_start("txn_date").alias("month"))
        .count()
    )
    # Gaps and islands: the month index minus the row number is constant across consecutive months.
    run_id = month_index("month") - row_number().over(
        Window.partitionBy(plan_keys).orderBy("month")
    )
    runs = (
        monthly_purchases.withColumn("run", run_id)
        .groupBy(*plan_keys, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("count").alias("txn_count"),
        )
    )
    return runs.filter(col("month_count") >= min_months).drop("run")
