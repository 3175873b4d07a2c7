"""Reports on volatility, drawdowns and correlation."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import risk
from fundloom.queries.shared_sql import CLOSES_CTE, POSITIONS_CTE, RETURNS_CTE
from fundloom.schemas import FUNDS, LEDGER, TICKS
from fundloom.sources.warehouse import read_table, read_tables


def fund_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's annualized volatility and its beta against the median index fund return."""
    return risk.fund_risk(*read_tables(spark, data_dir, TICKS, FUNDS))


FUND_RISK_SQL = f"""
WITH {RETURNS_CTE},
market AS (
    SELECT day, median(r) AS m FROM returns JOIN funds USING (schema_code) WHERE type = 'index' GROUP BY day
)
SELECT schema_code, count(*) AS return_count, stddev_samp(r) * sqrt(252) AS volatility,
       CASE WHEN count(m) >= 30 AND min(m) < max(m) THEN regr_slope(r, m) END AS beta
FROM returns LEFT JOIN market USING (day) GROUP BY schema_code HAVING count(*) >= 30
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's maximum drawdown, with its peak, trough and recovery dates."""
    return risk.max_drawdown(read_table(spark, data_dir, TICKS))


MAX_DRAWDOWN_SQL = f"""
WITH {CLOSES_CTE},
peaks AS (SELECT *, max(steps) OVER (PARTITION BY schema_code ORDER BY day) AS peak FROM closes),
troughs AS (
    SELECT schema_code, peak, 1 - steps / peak AS max_drawdown, CASE WHEN steps < peak THEN day END AS trough
    FROM peaks QUALIFY row_number() OVER (PARTITION BY schema_code ORDER BY steps / peak, day) = 1
)
SELECT schema_code, max_drawdown, max(day) FILTER (day < trough AND steps = peak) AS peak_day,
       trough AS trough_day, min(day) FILTER (day > trough AND steps >= peak) AS recovery_day
FROM troughs JOIN closes USING (schema_code) GROUP BY ALL
"""


def top_holding_correlations(
    spark: SparkSession, data_dir: str, holdings: int = risk.TOP_HOLDINGS
) -> DataFrame:
    """Compute pairwise correlations of daily returns for the largest holdings."""
    return risk.top_holding_correlations(
        *read_tables(spark, data_dir, LEDGER, FUNDS, TICKS), holdings
    )


TOP_HOLDING_CORRELATIONS_SQL = f"""
WITH {POSITIONS_CTE}, {RETURNS_CTE},
largest AS (FROM valued WHERE current_value > 0 ORDER BY current_value DESC, schema_code LIMIT 50),
chosen AS (FROM returns SEMI JOIN largest USING (schema_code))
SELECT a.schema_code AS code_a, b.schema_code AS code_b, count(*) AS shared_days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM chosen a JOIN chosen b ON a.day = b.day AND a.schema_code < b.schema_code
GROUP BY code_a, code_b HAVING count(*) >= 30
"""
