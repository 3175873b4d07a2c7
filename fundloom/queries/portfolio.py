"""Reports on portfolio positions and valuation."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import portfolio
from fundloom.operators.joins import Codes
from fundloom.queries.shared_sql import POSITIONS_CTE
from fundloom.schemas import FUNDS, LEDGER, REDEEM
from fundloom.sources.warehouse import read_table, read_tables


def invested_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The investment split: net amount invested in each asset type."""
    return portfolio.invested_by_type(*read_tables(spark, data_dir, LEDGER, FUNDS))


INVESTED_BY_TYPE_SQL = f"""
WITH {POSITIONS_CTE}
SELECT type, sum(invested)::DECIMAL(31, 2) AS invested FROM valued GROUP BY type
"""


def invested_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net amount invested in the whole portfolio."""
    return portfolio.invested_value(read_table(spark, data_dir, LEDGER))


INVESTED_VALUE_SQL = f"WITH {POSITIONS_CTE} SELECT sum(invested)::DECIMAL(31, 2) AS invested_value FROM positions"


def current_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market value of the whole portfolio at the stored NAVs."""
    return portfolio.current_value(*read_tables(spark, data_dir, LEDGER, FUNDS))


CURRENT_VALUE_SQL = (
    f"WITH {POSITIONS_CTE} SELECT sum(current_value) AS current_value FROM valued"
)


def fund_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net amount invested, units and market value for each purchased fund."""
    return portfolio.fund_positions(*read_tables(spark, data_dir, LEDGER, FUNDS))


FUND_POSITIONS_SQL = f"WITH {POSITIONS_CTE} SELECT schema_code, invested, qty_owned, nav, current_value FROM valued"


def invested_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net amount invested in each purchased fund."""
    return portfolio.invested_by_fund(read_table(spark, data_dir, LEDGER))


INVESTED_BY_FUND_SQL = (
    f"WITH {POSITIONS_CTE} SELECT schema_code, invested FROM positions"
)


def units_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net units held in each purchased fund."""
    return portfolio.units_held(read_table(spark, data_dir, LEDGER))


UNITS_HELD_SQL = f"WITH {POSITIONS_CTE} SELECT schema_code, qty_owned FROM positions"


def value_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market value of each purchased fund."""
    return portfolio.value_by_fund(*read_tables(spark, data_dir, LEDGER, FUNDS))


VALUE_BY_FUND_SQL = f"WITH {POSITIONS_CTE} SELECT schema_code, qty_owned, nav, current_value FROM valued"


def gross_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, total amount and total units per fund and transaction type."""
    return portfolio.gross_flows(read_table(spark, data_dir, LEDGER))


GROSS_FLOWS_SQL = """
SELECT schema_code, txn_type, count(*) AS txn_count,
       sum(total_amount)::DECIMAL(20, 2) AS amount, sum(qty)::DECIMAL(20, 3) AS units
FROM ledger GROUP BY ALL
"""


def gross_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total purchase and redemption amounts per fund."""
    return portfolio.gross_amounts(read_table(spark, data_dir, LEDGER))


GROSS_AMOUNTS_SQL = f"SELECT schema_code, txn_type, amount FROM ({GROSS_FLOWS_SQL})"


def gross_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total units purchased and redeemed per fund."""
    return portfolio.gross_units(read_table(spark, data_dir, LEDGER))


GROSS_UNITS_SQL = f"SELECT schema_code, txn_type, units FROM ({GROSS_FLOWS_SQL})"


def transactions_of_type(
    spark: SparkSession, data_dir: str, txn_type: str = REDEEM
) -> DataFrame:
    """Return all transactions of the given type (redemptions by default)."""
    return portfolio.transactions_of_type(read_table(spark, data_dir, LEDGER), txn_type)


TRANSACTIONS_OF_TYPE_SQL = (
    "SELECT * EXCLUDE (created_at, updated_at) FROM ledger WHERE txn_type = 'REDEEM'"
)


def stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored transactions, including the `created_at` and `updated_at` audit columns."""
    return read_table(spark, data_dir, LEDGER)


STORED_LEDGER_SQL = "FROM ledger"


def fund_info(spark: SparkSession, data_dir: str, codes: Codes = None) -> DataFrame:
    """Return the details of the funds in `codes` (all funds ever traded by default)."""
    funds, ledger = read_tables(spark, data_dir, FUNDS, LEDGER)
    return portfolio.fund_info(funds, ledger if codes is None else codes)


FUND_INFO_SQL = """
SELECT schema_code, name, type, nav, expense_ratio
FROM funds SEMI JOIN ledger USING (schema_code) ORDER BY schema_code
"""


def traded_fund_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names of all funds ever traded."""
    return portfolio.traded_fund_names(*read_tables(spark, data_dir, LEDGER, FUNDS))


TRADED_FUND_NAMES_SQL = (
    "SELECT name FROM ledger LEFT JOIN funds USING (schema_code) GROUP BY name"
)


def allocation_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market value, portfolio weight and annual fund expenses per asset type."""
    return portfolio.allocation_by_type(*read_tables(spark, data_dir, LEDGER, FUNDS))


ALLOCATION_BY_TYPE_SQL = f"""
WITH {POSITIONS_CTE}
SELECT type, count(*) AS fund_count, sum(v.current_value) AS current_value,
       sum(v.current_value) / nullif(sum(sum(v.current_value)) OVER (), 0) AS share,
       sum(v.current_value::DOUBLE * expense_ratio / 100) AS yearly_cost
FROM valued v WHERE type IS NOT NULL GROUP BY type
"""


def monthly_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflows, outflows and the cumulative net amount invested per asset type and month."""
    return portfolio.monthly_cash_flows(*read_tables(spark, data_dir, LEDGER, FUNDS))


MONTHLY_CASH_FLOWS_SQL = """
WITH months AS (
    SELECT type, date_trunc('month', txn_date)::DATE AS month,
           sum(if(txn_type = 'PURCHASE', total_amount, 0))::DECIMAL(20, 2) AS purchased,
           sum(if(txn_type = 'REDEEM', total_amount, 0))::DECIMAL(20, 2) AS redeemed
    FROM ledger LEFT JOIN funds USING (schema_code)
    WHERE txn_type = 'PURCHASE' OR schema_code IN (SELECT schema_code FROM ledger WHERE txn_type = 'PURCHASE')
    GROUP BY ALL
)
SELECT *, purchased - redeemed AS net,
       (sum(purchased - redeemed) OVER (PARTITION BY type ORDER BY month))::DECIMAL(31, 2) AS invested_to_date
FROM months
"""
