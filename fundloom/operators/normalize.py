"""Normalize raw document fields to the column names and types of the stored tables.

Numbers are rounded to their column's scale, half away from zero. Missing, unparseable or
overflowing values become null and their rows are kept, so that validation can report them.
Lineage columns pass through unchanged.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from fundloom.functions.dates import utc_to_local_time
from fundloom.functions.parsing import parse_decimal, parse_epoch_millis, parse_iso_time
from fundloom.schemas import (
    ASSET_TYPES,
    BUILT_IN_ASSET_TYPES,
    DEFAULT_ASSET_TYPE,
    MONEY_TYPE,
    PRICE_TYPE,
    UNITS_TYPE,
)
from fundloom.sources.documents import DETAILS, HISTORY, RECORD_FIELDS, TRANSACTIONS


def normalize_funds(raw: DataFrame) -> DataFrame:
    """Parse raw fund records into typed columns. The asset type is added later by `classify_funds`."""
    typed_columns = {
        "schema_code": col("scheme_code"),
        "name": col("scheme_name"),
        "expense_ratio": parse_decimal(col("expense_ratio"), PRICE_TYPE),
        "nav": parse_decimal(col("nav"), PRICE_TYPE),
    }
    return _select_typed_fields(raw, DETAILS, typed_columns)


def normalize_transactions(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse raw transactions into typed columns, converting timestamps to local time in `zone`."""
    typed_columns = {
        "txn_id": col("transaction_id"),
        "schema_code": col("scheme_code"),
        "txn_type": col("transaction_type"),
        "txn_date": parse_iso_time(col("transaction_time")),
        "txn_price": parse_decimal(col("transaction_price"), PRICE_TYPE),
        "qty": parse_decimal(col("units"), UNITS_TYPE),
        "total_amount": parse_decimal(col("transaction_amount"), MONEY_TYPE),
    }
    return _select_typed_fields(raw, TRANSACTIONS, typed_columns).withColumn(
        "txn_date", utc_to_local_time(col("txn_date"), zone)
    )


def normalize_ticks(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse raw prices. Lookups expect daily prices at midnight, so `zone` should be the feed's time zone."""
    typed_columns = {
        "schema_code": col("request_key"),
        "tick_date": parse_epoch_millis(col("epoch_ms")),
        "tick_value": parse_decimal(col("nav"), PRICE_TYPE),
    }
    return _select_typed_fields(raw, HISTORY, typed_columns).withColumn(
        "tick_date", utc_to_local_time(col("tick_date"), zone)
    )


def classify_funds(
    funds: DataFrame, overrides: DataFrame, default: str = DEFAULT_ASSET_TYPE
) -> DataFrame:
    """Set `type` to the fund's override, falling back to its built-in type and then to `default`."""
    built_in_types = [
        when(col("schema_code") == code, asset_type)
        for code, asset_type in BUILT_IN_ASSET_TYPES.items()
    ]
    override_types = overrides.select("schema_code", col("type").alias("chosen_type"))
    classified = funds.join(override_types, "schema_code", "left")
    return classified.withColumn(
        "type", coalesce("chosen_type", *built_in_types, lit(default))
    ).drop("chosen_type")


def type_changes(funds: DataFrame, overrides: DataFrame) -> DataFrame:
    """Compare each fund's stored type with the type a reload would assign, and flag whether that type is allowed."""
    classified = classify_funds(
        funds.select("schema_code", col("type").alias("old_type")), overrides
    )
    return classified.select(
        "schema_code",
        "old_type",
        col("type").alias("new_type"),
        (col("type") != col("old_type")).alias("changed"),
        col("type").isin(*ASSET_TYPES).alias("allowed"),
    )


def _select_typed_fields(
    raw: DataFrame, kind: str, typed_columns: Mapping[str, Column]
) -> DataFrame:
    lineage_columns = [name for name in raw.columns if name not in RECORD_FIELDS[kind]]
    return raw.select(
        *lineage_columns, *(value.alias(name) for name, value in typed_columns.items())
    )
