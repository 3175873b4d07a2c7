"""Statements, cost accounting and per-folio reports."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.dates import TimestampLike
from fundloom.operators import folios, lots
from fundloom.queries.shared_sql import SIGNED_LEDGER_CTE, TRANSACTION_TYPES
from fundloom.schemas import FUNDS, INCOMING_TXNS, LEDGER
from fundloom.sources.warehouse import read_table, read_tables

# FIFO matching: map lots and sales to intervals of each fund's cumulative purchased units, then join on overlap.
STRETCHES = f"""{SIGNED_LEDGER_CTE},
totals AS (
    SELECT *, row_number() OVER w AS step, sum(net_qty) OVER w AS balance,
           sum(greatest(net_qty, 0)) OVER w AS bought
    FROM signed WHERE qty > 0 WINDOW w AS (PARTITION BY schema_code ORDER BY txn_date, txn_type, txn_id)
),
steps AS (
    SELECT *, balance - least(0, min(balance) OVER (PARTITION BY schema_code ORDER BY step)) AS held
    FROM totals
),
purchases AS (SELECT *, bought - qty AS low, bought AS high FROM steps WHERE txn_type = 'PURCHASE'),
sales AS (
    SELECT *, bought - held AS high,
           lag(bought - held, 1, 0) OVER (PARTITION BY schema_code ORDER BY step) AS low
    FROM steps WHERE txn_type = 'REDEEM'
),
matches AS (
    SELECT s.txn_id AS sale_id, p.txn_id AS lot_id, p.txn_price AS lot_price, p.day AS lot_day,
           (least(s.high, p.high) - greatest(s.low, p.low))::DECIMAL(20, 3) AS units
    FROM sales s JOIN purchases p ON p.schema_code = s.schema_code AND p.low < s.high AND s.low < p.high
    WHERE s.low < s.high
)"""


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's running unit balance and net amount invested after every transaction."""
    return lots.running_balances(read_table(spark, data_dir, LEDGER))


RUNNING_BALANCES_SQL = f"""
WITH {SIGNED_LEDGER_CTE}
SELECT txn_id, schema_code, txn_date, (sum(net_qty) OVER w)::DECIMAL(21, 3) AS units_after,
       (sum(net_amount) OVER w)::DECIMAL(21, 2) AS invested_after,
       txn_type = 'REDEEM' AND units_after < 0 AS oversold
FROM signed WINDOW w AS (PARTITION BY schema_code ORDER BY txn_date, txn_type = 'REDEEM', txn_id)
"""


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost basis and realized gain of each redemption using FIFO lot matching."""
    return lots.fifo_realized_gains(read_table(spark, data_dir, LEDGER))


FIFO_REALIZED_GAINS_SQL = f"""
WITH {STRETCHES}
SELECT txn_id, schema_code, coalesce(sum(units), 0)::DECIMAL(10, 3) AS matched_qty,
       (qty - matched_qty)::DECIMAL(10, 3) AS unmatched_qty, count(lot_id) AS lot_count,
       coalesce(sum(units * lot_price), 0) AS cost, coalesce(sum(units * (txn_price - lot_price)), 0) AS gain
FROM sales LEFT JOIN matches ON sale_id = txn_id GROUP BY txn_id, schema_code, qty
"""


def capital_gains_by_year(
    spark: SparkSession,
    data_dir: str,
    long_term_days: int = lots.LONG_TERM_DAYS,
    first_month: int = lots.TAX_YEAR_FIRST_MONTH,
) -> DataFrame:
    """Compute short-term and long-term realized gains per fund and tax year."""
    return lots.capital_gains_by_year(
        read_table(spark, data_dir, LEDGER), long_term_days, first_month
    )


CAPITAL_GAINS_BY_YEAR_SQL = f"""
WITH {STRETCHES}
SELECT schema_code, make_date(year(day) - (month(day) < 4)::INT, 4, 1) AS year_start,
       if(day - lot_day > 365, 'long', 'short') AS term, sum(m.units)::DECIMAL(20, 3) AS units,
       sum(m.units * lot_price) AS cost, sum(m.units * (txn_price - lot_price)) AS gain
FROM sales JOIN matches m ON sale_id = txn_id GROUP BY ALL
"""


def open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open purchase lots with their unrealized gains."""
    return lots.open_lots(*read_tables(spark, data_dir, LEDGER, FUNDS))


OPEN_LOTS_SQL = f"""
WITH {STRETCHES},
taken AS (SELECT lot_id AS txn_id, sum(units) AS units FROM matches GROUP BY ALL)
SELECT txn_id, schema_code, txn_date, txn_price, (qty - coalesce(units, 0))::DECIMAL(10, 3) AS open_qty,
       (open_qty::DECIMAL(20, 3) * (nav - txn_price))::DECIMAL(38, 7) AS unrealized_gain
FROM purchases LEFT JOIN taken USING (txn_id) LEFT JOIN funds USING (schema_code) WHERE open_qty > 0
"""


def locked_units(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2022-03-31"
) -> DataFrame:
    """Return each tax-saving (ELSS) fund's locked and unlocked units and its next lock-in expiry date."""
    return lots.locked_units(*read_tables(spark, data_dir, LEDGER, FUNDS), as_of)


LOCKED_UNITS_SQL = f"""
WITH tax_savers AS (
    SELECT ledger.* FROM ledger JOIN funds USING (schema_code) WHERE type = 'stocks-elss' AND txn_date < '2022-04-01'
),
lots AS (
    WITH ledger AS (FROM tax_savers)
    SELECT *, (txn_date + INTERVAL 3 YEAR)::DATE AS unlock_day, unlock_day > '2022-03-31' AS locked
    FROM ({OPEN_LOTS_SQL})
)
SELECT schema_code, sum(if(locked, open_qty, 0))::DECIMAL(20, 3) AS locked_qty,
       sum(if(locked, 0, open_qty))::DECIMAL(20, 3) AS free_qty, min(unlock_day) FILTER (locked) AS next_unlock_day
FROM lots GROUP BY schema_code
"""


def average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's cost basis and cost per unit using the moving-average cost method."""
    return lots.average_cost(read_table(spark, data_dir, LEDGER))


AVERAGE_COST_SQL = f"""
WITH {SIGNED_LEDGER_CTE},
replayed AS (
    SELECT schema_code, list_reduce(
        list({{'units': net_qty::DECIMAL(21, 3), 'cost': total_amount::DOUBLE}}
             ORDER BY txn_date, txn_type, txn_id),
        lambda held, trade: {{
            'units': greatest(held.units + trade.units, 0)::DECIMAL(21, 3),
            'cost': CASE WHEN trade.units > 0 THEN held.cost + trade.cost
                         WHEN held.units + trade.units <= 0 THEN 0
                         ELSE held.cost * ((held.units + trade.units) / held.units) END}},
        {{'units': 0::DECIMAL(21, 3), 'cost': 0::DOUBLE}}) AS final
    FROM signed WHERE qty > 0 GROUP BY schema_code HAVING max(net_qty) > 0
)
SELECT schema_code, final.units AS units, final.cost AS cost_basis,
       final.cost / nullif(final.units, 0) AS average_cost
FROM replayed
"""


def folio_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units, net amount invested and market value per folio and fund."""
    return folios.folio_positions(*read_tables(spark, data_dir, INCOMING_TXNS, FUNDS))


FOLIO_POSITIONS_SQL = f"""
WITH settled AS (
    SELECT first(COLUMNS(['folio_number', 'schema_code', 'txn_type']) ORDER BY fetched_at, record_id),
           last(COLUMNS(['qty', 'total_amount']) ORDER BY fetched_at, record_id)
    FROM incoming_txns
    WHERE txn_type IN {TRANSACTION_TYPES}
      AND COLUMNS(['txn_id', 'folio_number', 'schema_code', 'qty', 'total_amount']) IS NOT NULL
    GROUP BY txn_id
)
SELECT folio_number, schema_code, count(*) AS txn_count,
       sum(if(txn_type = 'PURCHASE', qty, -qty))::DECIMAL(29, 6) AS qty_owned,
       sum(if(txn_type = 'PURCHASE', total_amount, -total_amount))::DECIMAL(29, 6) AS invested,
       qty_owned::DOUBLE * nav AS current_value
FROM settled LEFT JOIN funds USING (schema_code)
GROUP BY folio_number, schema_code, nav HAVING bool_or(txn_type = 'PURCHASE')
"""


def recurring_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly systematic investment plans (SIPs) in the incoming transactions."""
    return folios.recurring_purchases(read_table(spark, data_dir, INCOMING_TXNS))


RECURRING_PURCHASES_SQL = """
WITH settled AS (
    SELECT first(COLUMNS(['folio_number', 'schema_code', 'txn_type']) ORDER BY fetched_at, record_id),
           last(COLUMNS(['txn_date', 'total_amount']) ORDER BY fetched_at, record_id)
    FROM incoming_txns WHERE COLUMNS(* EXCLUDE (txn_price, qty)) IS NOT NULL GROUP BY txn_id
),
purchases AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month, month - to_months(
        (dense_rank() OVER (PARTITION BY folio_number, schema_code, total_amount ORDER BY month))::INT) AS run
    FROM settled WHERE txn_type = 'PURCHASE' AND total_amount > 0
)
SELECT folio_number, schema_code, total_amount, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month)::INT AS month_count, count(*) AS txn_count
FROM purchases GROUP BY folio_number, schema_code, total_amount, run HAVING month_count >= 3
"""
