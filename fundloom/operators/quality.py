"""The stored tables' constraints as jobs that return the offending rows instead of failing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    length,
    lit,
    struct,
    when,
)

from fundloom.functions.control_totals import table_name
from fundloom.operators.joins import skew_safe_join, union_all
from fundloom.schemas import (
    ALLOWED_VALUES,
    INCOMING_TABLES,
    FUNDS,
    INCOMING_FUNDS,
    INCOMING_TICKS,
    INCOMING_TXNS,
    LEDGER,
    MAX_LENGTHS,
    TICKS,
    TIMESTAMP_TYPE,
    Table,
)

# Rejection reasons for documents and records, in order of precedence.
BAD_NAME = "bad_name"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
BAD_TYPE = "bad_type"
UNKNOWN_FUND = "unknown_fund"

REASON_FOR_RULE = {
    "required": BAD_VALUE,
    "overflow": BAD_VALUE,
    "too_long": TOO_LONG,
    "not_allowed": BAD_TYPE,
}

# Type for incoming prices: the stored scale, with extra precision for values that would overflow the stored column.
ROUNDED_PRICE = "decimal(18,4)"


def validate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Add `errors`: one (`column_name`, `rule`) pair for each column rule of `table` that the row violates."""
    errors = [
        when(
            is_violated, struct(lit(name).alias("column_name"), lit(rule).alias("rule"))
        )
        for name, rule, is_violated in _column_rules(table)
    ]
    return df.withColumn("errors", array_compact(array(*errors)))


def validate_records(
    records: DataFrame, table: Table, funds: DataFrame | None = None
) -> DataFrame:
    """Cast records to the schema of `table` and add a rejection `reason`, which is null for valid records.

    If `funds` is provided, records with an unknown fund code are also rejected.
    """
    typed_records = records.withColumns(
        {name: col(name).try_cast(table.columns[name]) for name in table.data_columns}
    )
    rules = _column_rules(table)
    reasons = [
        when(is_violated, reason)
        for target_rule, reason in REASON_FOR_RULE.items()
        for _, rule, is_violated in rules
        if rule == target_rule
    ]
    if funds is not None:
        typed_records = typed_records.join(
            funds.select("schema_code", lit(True).alias("is_known")),
            "schema_code",
            "left",
        )
        reasons.append(
            when(
                col("schema_code").isNotNull() & col("is_known").isNull(), UNKNOWN_FUND
            )
        )
    return typed_records.select(*records.columns, coalesce(*reasons).alias("reason"))


def filter_valid_records(validated_records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated_records.filter(col("reason").isNull())


def filter_rejected_records(validated_records: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return validated_records.filter(col("reason").isNotNull())


def duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], id_column: str | None = None
) -> DataFrame:
    """Return the keys that occur in more than one row, with their `row_count`. Keys containing a null are ignored.

    If `id_column` is provided, also add `record_count`, the number of distinct ids per key.
    """
    counts = [count("*").alias("row_count")]
    if id_column:
        counts.append(count_distinct(id_column).alias("record_count"))
    return (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(*counts)
        .filter(col("row_count") > 1)
    )


def orphan_rows(df: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the rows with a non-null fund code that has no match in `funds`."""
    return skew_safe_join(
        df.dropna(subset="schema_code"),
        funds.select("schema_code"),
        "schema_code",
        "anti",
    )


def delivery_violations(
    new_funds: DataFrame, new_txns: DataFrame, new_ticks: DataFrame
) -> DataFrame:
    """Return all column rule violations in the three incoming tables, deduplicated per record."""
    return union_all(
        validate_rows(df, table).select(
            table_name(INCOMING_TABLES[table]), "record_id", inline("errors")
        )
        for table, df in ((FUNDS, new_funds), (LEDGER, new_txns), (TICKS, new_ticks))
    ).distinct()


def delivery_conflicts(
    new_funds: DataFrame, new_txns: DataFrame, new_ticks: DataFrame
) -> DataFrame:
    """Return the duplicate keys among incoming records. Prices are compared after rounding to the stored scale."""
    null_tick_columns = [
        lit(None).cast(TIMESTAMP_TYPE).alias("tick_date"),
        lit(None).cast(ROUNDED_PRICE).alias("tick_value"),
    ]
    rounded_tick_columns = [col("tick_date"), col("tick_value").cast(ROUNDED_PRICE)]
    source_specs = (
        (INCOMING_FUNDS, new_funds, "schema_code", [], null_tick_columns),
        (INCOMING_TXNS, new_txns, "txn_id", [], null_tick_columns),
        (
            INCOMING_TICKS,
            new_ticks,
            "schema_code",
            ["tick_date", "tick_value"],
            rounded_tick_columns,
        ),
    )
    conflicts = []
    for source, df, key_column, extra_key_columns, tick_columns in source_specs:
        keys = df.select(col(key_column).alias("key_id"), *tick_columns, "record_id")
        duplicates = duplicate_keys(keys, ["key_id", *extra_key_columns], "record_id")
        conflicts.append(
            duplicates.select(
                table_name(source), "key_id", *tick_columns, "row_count", "record_count"
            )
        )
    return union_all(conflicts)


def delivery_orphans(
    new_funds: DataFrame, new_txns: DataFrame, new_ticks: DataFrame, funds: DataFrame
) -> DataFrame:
    """Return incoming transactions and prices for unknown funds; `fund_waiting` flags funds found in `new_funds`."""
    records = union_all(
        df.select(table_name(source), "record_id", "schema_code")
        for source, df in ((INCOMING_TXNS, new_txns), (INCOMING_TICKS, new_ticks))
    )
    incoming_codes = new_funds.select(
        "schema_code", lit(True).alias("is_waiting")
    ).distinct()
    return skew_safe_join(
        orphan_rows(records, funds).distinct(), incoming_codes, "schema_code"
    ).select(*records.columns, col("is_waiting").isNotNull().alias("fund_waiting"))


def _column_rules(table: Table) -> list[tuple[str, str, Column]]:
    """Return the table's validation rules as (column name, rule name, violation condition) tuples."""
    rules = []
    for name in table.data_columns:
        value = col(name)
        stored_type = table.columns[name]
        if name not in table.optional:
            rules.append((name, "required", value.isNull()))
        if stored_type.startswith("decimal"):
            rules.append(
                (
                    name,
                    "overflow",
                    value.isNotNull() & value.try_cast(stored_type).isNull(),
                )
            )
        if name in MAX_LENGTHS:
            rules.append((name, "too_long", length(value) > MAX_LENGTHS[name]))
        if name in ALLOWED_VALUES:
            rules.append((name, "not_allowed", ~value.isin(*ALLOWED_VALUES[name])))
    return rules
