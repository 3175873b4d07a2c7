"""Data quality reports on incoming records and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import audits, quality
from fundloom.queries.shared_sql import (
    ASSET_TYPES,
    CLOSES_CTE,
    POSITIONS_CTE,
    TRANSACTION_TYPES,
    VALID_INCOMING_TXNS_CTE,
)
from fundloom.schemas import INCOMING_TABLES, FUNDS, INCOMING_TXNS, LEDGER, TICKS
from fundloom.sources.warehouse import read_table, read_tables


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all column constraint violations in the incoming records."""
    return quality.delivery_violations(
        *read_tables(spark, data_dir, *INCOMING_TABLES.values())
    )


VALIDATE_ROWS_SQL = f"""
WITH tests AS (
    SELECT 'incoming_funds' AS table_name, record_id, unnest([
        ('schema_code', 'too_long', length(schema_code) > 20),
        ('name', 'too_long', length(name) > 50),
        ('type', 'not_allowed', type NOT IN {ASSET_TYPES}),
        ('expense_ratio', 'overflow', abs(round(expense_ratio, 4)) >= 1000000),
        ('nav', 'overflow', abs(round(nav, 4)) >= 1000000)]) AS test
    FROM incoming_funds
    UNION ALL SELECT 'incoming_txns', record_id, unnest([
        ('txn_id', 'too_long', length(txn_id) > 20),
        ('schema_code', 'too_long', coalesce(length(schema_code) > 20, false)),
        ('txn_type', 'not_allowed', txn_type NOT IN {TRANSACTION_TYPES}),
        ('txn_date', 'required', txn_date IS NULL),
        ('txn_price', 'overflow', abs(round(txn_price, 4)) >= 1000000),
        ('qty', 'overflow', abs(round(qty, 3)) >= 10000000),
        ('total_amount', 'overflow', abs(round(total_amount, 2)) >= 100000000)])
    FROM incoming_txns
    UNION ALL SELECT 'incoming_ticks', record_id, unnest([
        ('schema_code', 'too_long', coalesce(length(schema_code) > 20, false)),
        ('tick_date', 'required', tick_date IS NULL),
        ('tick_value', 'overflow', abs(round(tick_value, 4)) >= 1000000)])
    FROM incoming_ticks
)
SELECT DISTINCT table_name, record_id, test[1] AS column_name, if(test[3], test[2], 'required') AS rule
FROM tests WHERE test[3] IS NOT false
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the incoming records."""
    return quality.delivery_conflicts(
        *read_tables(spark, data_dir, *INCOMING_TABLES.values())
    )


DUPLICATE_KEYS_SQL = """
WITH keys AS (
    SELECT 'incoming_ticks' AS table_name, schema_code AS key_id, tick_date,
           round(tick_value, 4)::DECIMAL(18, 4) AS tick_value, record_id
    FROM incoming_ticks WHERE tick_date IS NOT NULL AND tick_value IS NOT NULL
    UNION ALL SELECT 'incoming_funds', schema_code, NULL, NULL, record_id FROM incoming_funds
    UNION ALL SELECT 'incoming_txns', txn_id, NULL, NULL, record_id FROM incoming_txns
)
SELECT * EXCLUDE (record_id), count(*) AS row_count, count(DISTINCT record_id) AS record_count
FROM keys WHERE key_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming transactions and prices whose fund is missing from the funds table."""
    return quality.delivery_orphans(
        *read_tables(spark, data_dir, *INCOMING_TABLES.values(), FUNDS)
    )


ORPHAN_ROWS_SQL = """
WITH records AS (
    SELECT 'incoming_txns' AS table_name, record_id, schema_code FROM incoming_txns
    UNION SELECT 'incoming_ticks', record_id, schema_code FROM incoming_ticks
)
SELECT *, EXISTS (FROM incoming_funds f WHERE f.schema_code = records.schema_code) AS fund_waiting
FROM records ANTI JOIN funds USING (schema_code) WHERE schema_code IS NOT NULL
"""


def ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how re-sent transactions differ from their stored versions."""
    return audits.ledger_corrections(
        *read_tables(spark, data_dir, LEDGER, INCOMING_TXNS, FUNDS)
    )


LEDGER_CORRECTIONS_SQL = f"""
WITH {VALID_INCOMING_TXNS_CTE},
sent AS (FROM valid_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrival DESC) = 1)
SELECT txn_id, o.txn_date AS old_date, n.txn_date AS new_date, n.txn_price - o.txn_price AS price_change,
       n.qty - o.qty AS qty_change, n.total_amount - o.total_amount AS amount_change,
       n.schema_code IS DISTINCT FROM o.schema_code AS code_conflict, n.txn_type <> o.txn_type AS type_conflict
FROM ledger o JOIN sent n USING (txn_id)
WHERE old_date <> new_date OR price_change <> 0 OR qty_change <> 0 OR amount_change <> 0
   OR code_conflict OR type_conflict
"""


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored transactions that satisfy the table constraints but distort reports."""
    return audits.ledger_audit(read_table(spark, data_dir, LEDGER))


LEDGER_AUDIT_SQL = """
WITH context AS (
    SELECT *, txn_price::DECIMAL(20, 4) * qty AS worth,
           bool_or(txn_type = 'PURCHASE') OVER (PARTITION BY schema_code) AS purchased,
           min(txn_id) OVER (PARTITION BY schema_code, txn_type, txn_date, txn_price, qty, total_amount)
               AS first_id
    FROM ledger
)
FROM (
    SELECT txn_id, unnest([
        CASE WHEN schema_code IS NULL THEN 'no_code' END,
        CASE WHEN schema_code IS NOT NULL AND NOT purchased THEN 'never_purchased' END,
        CASE WHEN txn_price <= 0 OR qty <= 0 OR total_amount <= 0 THEN 'not_positive' END,
        CASE WHEN abs(total_amount - worth) > greatest(1, abs(worth) * 0.01) THEN 'amount_mismatch' END,
        CASE WHEN schema_code IS NOT NULL AND txn_id > first_id AND txn_date::TIME > TIME '00:00'
             THEN 'double_booking' END]) AS issue, schema_code, total_amount
    FROM context)
WHERE issue IS NOT NULL
"""


def trade_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose price deviates from the published NAV, or that have no NAV to compare with."""
    return audits.trade_price_check(*read_tables(spark, data_dir, LEDGER, TICKS))


TRADE_PRICE_CHECK_SQL = f"""
WITH {CLOSES_CTE},
priced AS (
    SELECT txn_id, l.schema_code, txn_price, max(day) AS price_day, arg_max(nav, day) AS nav
    FROM ledger l LEFT JOIN closes c ON c.schema_code = l.schema_code AND txn_date::DATE - day BETWEEN 0 AND 7
    WHERE l.schema_code IS NOT NULL GROUP BY ALL
)
SELECT *, if(nav IS NULL, 'no_price', 'off_price') AS issue
FROM priced WHERE nav IS NULL OR abs(txn_price - nav) * 100 > nav
"""


def stale_nav_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fund's stored NAV with its latest closing price."""
    return audits.stale_nav_check(*read_tables(spark, data_dir, FUNDS, TICKS, LEDGER))


STALE_NAV_CHECK_SQL = f"""
WITH {CLOSES_CTE}, {POSITIONS_CTE},
latest AS (SELECT schema_code, max(day) AS last_day, arg_max(nav, day) AS last_close FROM closes GROUP BY ALL)
SELECT schema_code, nav, last_day, last_close,
       CASE WHEN last_day IS NULL THEN 'no_ticks' WHEN last_close = nav THEN 'equal' ELSE 'differs' END
           AS status,
       (coalesce(qty_owned, 0) * (last_close - nav))::DECIMAL(33, 7) AS value_gap
FROM funds LEFT JOIN latest USING (schema_code) LEFT JOIN positions USING (schema_code)
"""


def nav_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which a fund has multiple distinct prices."""
    return audits.nav_revisions(read_table(spark, data_dir, TICKS))


NAV_REVISIONS_SQL = """
SELECT schema_code, tick_date, count(DISTINCT tick_value) AS price_count, min(tick_value) AS low_value,
       max(tick_value) AS high_value,
       last(tick_value ORDER BY created_at NULLS FIRST, tick_value) AS latest_value
FROM ticks WHERE schema_code IS NOT NULL GROUP BY ALL HAVING price_count > 1
"""


def nav_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than a week in price histories, including histories that have stopped updating."""
    return audits.nav_gaps(read_table(spark, data_dir, TICKS))


NAV_GAPS_SQL = """
WITH days AS (SELECT DISTINCT schema_code, tick_date::DATE AS last_day FROM ticks WHERE schema_code IS NOT NULL)
SELECT *, lead(last_day) OVER (PARTITION BY schema_code ORDER BY last_day) AS next_day,
       (coalesce(next_day, max(last_day) OVER ()) - last_day)::INT AS gap_days
FROM days QUALIFY gap_days > 7
"""
