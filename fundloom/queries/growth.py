"""Fund growth reports: compound annual growth rate (CAGR) and NAV trends."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.dates import TimestampLike
from fundloom.operators import growth
from fundloom.operators.joins import Codes, filter_by_codes
from fundloom.queries.shared_sql import (
    CLOSES_CTE,
    POSITIONS_CTE,
    cagr_sql,
    rounded_ratio_sql,
)
from fundloom.schemas import CAGR_REQUESTS, FUNDS, LEDGER, TICKS
from fundloom.sources.warehouse import read_table, read_tables

# CTEs that compute a status and CAGR (`answers`) from the lists of distinct start and end prices in `questions`.
ANSWERS = f"""
rated AS (
    SELECT *, CASE WHEN len(starts) = 1 THEN starts[1] END AS start_price,
           CASE WHEN len(ends) = 1 THEN ends[1] END AS end_price,
           CASE WHEN years IS NULL THEN 'bad_request'
                WHEN starts IS NULL OR ends IS NULL THEN 'missing'
                WHEN len(starts) > 1 OR len(ends) > 1 THEN 'ambiguous'
                WHEN starts[1] <= 0 OR ends[1] < 0 THEN 'invalid' ELSE 'ok' END AS status
    FROM questions
),
answers AS (
    SELECT *, CASE WHEN status = 'ok' THEN {cagr_sql("end_price", "start_price", "years")} END AS cagr
    FROM rated
)"""


def fund_cagr(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2019-03-27",
    years: int = 1,
    codes: Codes = None,
) -> DataFrame:
    """Return each selected fund's CAGR between two exact timestamps, or the reason it cannot be computed."""
    return growth.fund_cagr(
        filter_by_codes(read_table(spark, data_dir, TICKS), codes), start, years
    )


FUND_CAGR_SQL = f"""
WITH questions AS (
    SELECT schema_code, 1 AS years,
           list(DISTINCT tick_value) FILTER (tick_date = '2019-03-27') AS starts,
           list(DISTINCT tick_value) FILTER (tick_date = '2020-03-27') AS ends
    FROM ticks WHERE schema_code IS NOT NULL AND tick_date IN ('2019-03-27', '2020-03-27')
    GROUP BY schema_code
), {ANSWERS}
SELECT schema_code, start_price, end_price, cagr, status FROM answers
"""


def cagr_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CAGR for each request in `cagr_requests`."""
    return growth.cagr_for_requests(*read_tables(spark, data_dir, CAGR_REQUESTS, TICKS))


CAGR_FOR_REQUESTS_SQL = f"""
WITH instants AS (SELECT schema_code, tick_date, list(DISTINCT tick_value) AS prices FROM ticks GROUP BY ALL),
requests AS (
    SELECT *, CASE WHEN schema_code IS NOT NULL AND years_forward >= 1
                    AND year(start_date) + years_forward <= 9999 THEN years_forward END AS years
    FROM cagr_requests
),
questions AS (
    SELECT request_id, years, s.prices AS starts, e.prices AS ends
    FROM requests r
    LEFT JOIN instants s ON s.schema_code = r.schema_code AND s.tick_date = start_date AND years IS NOT NULL
    LEFT JOIN instants e ON e.schema_code = r.schema_code AND e.tick_date = start_date + to_years(years)
), {ANSWERS}
SELECT request_id, start_price, end_price, cagr, status FROM answers
"""


def asset_summary(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2019-03-27",
    years: int = 1,
) -> DataFrame:
    """Summarize each purchased fund's amount invested, current value, absolute gain and CAGR."""
    return growth.asset_summary(
        *read_tables(spark, data_dir, LEDGER, FUNDS, TICKS), start, years
    )


ASSET_SUMMARY_SQL = f"""
WITH {POSITIONS_CTE}
SELECT schema_code, name, type, invested, current_value, current_value - invested AS growth, cagr
FROM valued LEFT JOIN ({FUND_CAGR_SQL}) USING (schema_code) WHERE schema_code IS NOT NULL
"""


def cagr_since_first_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's CAGR over its full price history."""
    return growth.cagr_since_first_tick(read_table(spark, data_dir, TICKS))


CAGR_SINCE_FIRST_TICK_SQL = f"""
WITH {CLOSES_CTE},
spans AS (
    SELECT schema_code, min(day) AS first_day, max(day) AS last_day, first(nav ORDER BY day) AS start_price,
           last(nav ORDER BY day) AS end_price, (max(day) - min(day)) / 365.25 AS years
    FROM closes GROUP BY schema_code
)
SELECT *, CASE WHEN last_day - first_day >= 365
               THEN {cagr_sql("end_price", "start_price", "years")} END AS cagr
FROM spans
"""


def trailing_cagr_ranks(
    spark: SparkSession, data_dir: str, end_day: TimestampLike = "2022-03-31"
) -> DataFrame:
    """Rank funds within each asset type by trailing one-, three- and five-year CAGR."""
    return growth.trailing_cagr_ranks(
        *read_tables(spark, data_dir, TICKS, FUNDS), end_day
    )


TRAILING_CAGR_RANKS_SQL = f"""
WITH {CLOSES_CTE},
prices AS (
    SELECT schema_code, years, last(nav ORDER BY day) AS nav
    FROM (SELECT *, unnest([0, 1, 3, 5]) AS years FROM closes)
    WHERE make_date(2022 - years, 3, 31) - day BETWEEN 0 AND 7 GROUP BY ALL
),
ratios AS (
    SELECT schema_code, s.years, type, {rounded_ratio_sql("e.nav", "s.nav")} AS ratio
    FROM prices s JOIN prices e USING (schema_code) JOIN funds USING (schema_code)
    WHERE s.years > 0 AND e.years = 0
)
SELECT schema_code, years, type, pow(ratio, 1 / years) - 1 AS cagr,
       rank() OVER (PARTITION BY type, years ORDER BY ratio DESC) AS type_rank,
       count(*) OVER (PARTITION BY type, years) AS peer_count
FROM ratios
"""


def rolling_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's minimum, median and maximum CAGR over rolling one- and three-year windows."""
    return growth.rolling_cagr(read_table(spark, data_dir, TICKS))


ROLLING_CAGR_SQL = f"""
WITH {CLOSES_CTE},
rates AS (
    SELECT s.schema_code, years, {cagr_sql("e.nav", "s.nav", "years")} AS rate
    FROM (SELECT *, unnest([1, 3]) AS years FROM closes) s
    JOIN closes e ON e.schema_code = s.schema_code AND e.day = s.day + to_years(years)
)
SELECT schema_code, years, count(*) AS window_count, count(*) FILTER (rate < 0) AS loss_count,
       min(rate) AS min_cagr, list_sort(list(rate))[(count(*) + 1) // 2] AS median_cagr, max(rate) AS max_cagr
FROM rates GROUP BY schema_code, years
"""


def nav_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear trend to each fund's closing prices."""
    return growth.nav_trend(read_table(spark, data_dir, TICKS))


NAV_TREND_SQL = f"""
WITH {CLOSES_CTE},
points AS (
    SELECT schema_code, ln(nav) AS y, (day - max(day) OVER (PARTITION BY schema_code)) / 365.25 AS x
    FROM closes
)
SELECT schema_code, count(*) AS close_count, exp(regr_slope(y, x)) AS yearly_factor,
       exp(regr_intercept(y, x)) AS trend_nav, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY schema_code HAVING count(*) >= 30
"""
