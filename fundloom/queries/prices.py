"""Price lookups and cleaned price series."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.dates import TimestampLike
from fundloom.operators import closes, prices
from fundloom.operators.joins import Codes
from fundloom.queries.shared_sql import CLOSES_CTE
from fundloom.schemas import FUNDS, TICKS
from fundloom.sources.warehouse import read_table, read_tables


def nav_series(spark: SparkSession, data_dir: str, codes: Codes = None) -> DataFrame:
    """Return price histories for charting, labelled by fund name and sorted by time."""
    return prices.nav_series(*read_tables(spark, data_dir, TICKS, FUNDS), codes)


NAV_SERIES_SQL = """
SELECT schema_code, tick_date AS time, name AS metric, tick_value
FROM ticks LEFT JOIN funds USING (schema_code)
WHERE schema_code IS NOT NULL ORDER BY time, metric NULLS LAST
"""


def ticks_on(
    spark: SparkSession,
    data_dir: str,
    base: TimestampLike = "2017-03-27",
    offset_days: int = 6,
) -> DataFrame:
    """Return all prices timestamped exactly `offset_days` days after `base`."""
    return prices.ticks_on(read_table(spark, data_dir, TICKS), base, offset_days)


TICKS_ON_SQL = "SELECT schema_code, tick_date, tick_value FROM ticks WHERE tick_date = TIMESTAMP '2017-04-02'"


def endpoint_prices(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2017-03-27",
    years: int = 1,
    codes: Codes = None,
) -> DataFrame:
    """Return each fund's prices at `start` and exactly `years` years later."""
    return prices.endpoint_prices(
        read_table(spark, data_dir, TICKS), start, years, codes
    )


ENDPOINT_PRICES_SQL = """
SELECT schema_code, tick_date, tick_value FROM ticks
WHERE schema_code IS NOT NULL AND tick_date IN ('2017-03-27', '2018-03-27') ORDER BY tick_date
"""


def trailing_history(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = "2022-03-31",
    months: int = 12,
) -> DataFrame:
    """Return the prices for the trailing `months` months ending at `as_of`."""
    return prices.trailing_history(
        read_table(spark, data_dir, TICKS).select(TICKS.data_columns), as_of, months
    )


TRAILING_HISTORY_SQL = """
SELECT schema_code, tick_date, tick_value FROM ticks WHERE tick_date BETWEEN '2021-03-31' AND '2022-03-31'
"""


def first_tick_date(
    spark: SparkSession, data_dir: str, codes: Codes = None
) -> DataFrame:
    """Return the earliest tick date for each fund in `codes` (all stored funds by default)."""
    ticks, funds = read_tables(spark, data_dir, TICKS, FUNDS)
    return prices.first_tick_date(ticks, funds if codes is None else codes)


FIRST_TICK_DATE_SQL = """
SELECT schema_code, min(tick_date) AS first_tick, strftime(first_tick, '%Y-%m-%d') AS first_day,
       first_tick + INTERVAL 1 DAY AS next_day
FROM funds LEFT JOIN ticks USING (schema_code) GROUP BY schema_code
"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closing NAV, daily return and moving averages per fund and day."""
    return closes.daily_returns(read_table(spark, data_dir, TICKS))


DAILY_RETURNS_SQL = f"""
WITH {CLOSES_CTE}
SELECT schema_code, day, nav, lag(day) OVER w AS previous_day, steps / lag(steps) OVER w - 1 AS daily_return,
       CASE WHEN row_number() OVER w >= 50 THEN avg(nav) OVER (w ROWS 49 PRECEDING) END AS average_50,
       CASE WHEN row_number() OVER w >= 200 THEN avg(nav) OVER (w ROWS 199 PRECEDING) END AS average_200
FROM closes WINDOW w AS (PARTITION BY schema_code ORDER BY day)
"""


def filled_daily_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each fund's closing NAV to cover every calendar day of its history."""
    return closes.filled_daily_nav(read_table(spark, data_dir, TICKS))


FILLED_DAILY_NAV_SQL = f"""
WITH {CLOSES_CTE},
days AS (
    SELECT schema_code, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM closes GROUP BY schema_code
)
SELECT d.schema_code, d.day, c.nav, c.day AS price_day
FROM days d ASOF JOIN closes c ON c.schema_code = d.schema_code AND c.day <= d.day
"""


def monthly_nav_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fund's daily closing NAVs into monthly OHLC (open, high, low, close) bars."""
    return closes.monthly_nav_bars(read_table(spark, data_dir, TICKS))


MONTHLY_NAV_BARS_SQL = f"""
WITH {CLOSES_CTE},
bars AS (
    SELECT schema_code, date_trunc('month', day)::DATE AS month, first(nav ORDER BY day) AS open_nav,
           max(nav) AS high_nav, min(nav) AS low_nav, last(nav ORDER BY day) AS close_nav,
           count(*) AS day_count
    FROM closes GROUP BY ALL
)
SELECT b.*, b.close_nav / p.close_nav - 1 AS month_return
FROM bars b LEFT JOIN bars p ON p.schema_code = b.schema_code AND p.month + INTERVAL 1 MONTH = b.month
"""
