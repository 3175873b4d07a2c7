"""Dry runs of the batch loads, returning the resulting tables or reports."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundloom.functions.control_totals import row_count, table_name, value_sum
from fundloom.functions.dates import TimestampLike
from fundloom.operators.joins import union_all
from fundloom.plans import deliveries, net_worth, reload
from fundloom.queries import shared_sql as sql
from fundloom.queries.documents import LINKED_ACCOUNTS_SQL
from fundloom.queries.trial import (
    RUN_TIME,
    InjectedFailure,
    stop_after,
    copy_to_sandbox,
    create_sandbox,
)
from fundloom.schemas import (
    FUNDS,
    INCOMING_FUNDS,
    INCOMING_TICKS,
    INCOMING_TXNS,
    LEDGER,
    PAYLOADS,
    STORED_TABLES,
    TICKS,
    TYPE_OVERRIDES,
)
from fundloom.sources.warehouse import Warehouse, read_table

RELOAD_TABLES = (*STORED_TABLES, TYPE_OVERRIDES)


def _build_reload_sql(funds_table: str) -> str:
    """Build the validation and merge CTEs for a reload, checking fund codes against `funds_table`."""
    is_unknown = f"schema_code IS NOT NULL AND schema_code NOT IN (SELECT schema_code FROM {funds_table})"
    return f"""{sql.TYPED_ENTRIES_CTE},
checked_funds AS (
    SELECT *, (fetched_at, payload_id) AS arrival,
           CASE WHEN schema_code IS NULL OR name IS NULL OR expense_ratio + nav IS NULL THEN 'bad_value'
                WHEN length(schema_code) > 20 OR length(name) > 50 THEN 'too_long'
                WHEN type NOT IN {sql.ASSET_TYPES} THEN 'bad_type' END AS reason
    FROM (
        SELECT * REPLACE (coalesce(type, if(schema_code = '120503', 'stocks-elss', 'stocks-mf')) AS type)
        FROM typed_funds SEMI JOIN held USING (payload_id) LEFT JOIN type_overrides USING (schema_code))
), {sql.merged_funds_cte("(FROM checked_funds WHERE reason IS NULL)")},
checked_txns AS (
    SELECT *, (fetched_at, payload_id, position) AS arrival,
           CASE WHEN txn_id IS NULL OR txn_type IS NULL OR txn_date IS NULL
                  OR txn_price + qty + total_amount IS NULL THEN 'bad_value'
                WHEN length(txn_id) > 20 OR length(schema_code) > 20 THEN 'too_long'
                WHEN txn_type NOT IN {sql.TRANSACTION_TYPES} THEN 'bad_type'
                WHEN {is_unknown} THEN 'unknown_fund' END AS reason
    FROM typed_txns SEMI JOIN held USING (payload_id)
), {sql.merged_ledger_cte("(FROM checked_txns WHERE reason IS NULL)")},
checked_ticks AS (
    SELECT *, CASE WHEN tick_date IS NULL OR tick_value IS NULL THEN 'bad_value'
                   WHEN length(schema_code) > 20 THEN 'too_long'
                   WHEN {is_unknown} THEN 'unknown_fund' END AS reason
    FROM typed_ticks SEMI JOIN held USING (payload_id)
),
recent_ticks AS (FROM checked_ticks WHERE reason IS NULL AND tick_date BETWEEN '1972-07-01' AND '2022-07-01'),
{sql.merged_ticks_cte("recent_ticks")},
rejects AS (
    FROM (
        SELECT payload_id, -1 AS position, kind, 'malformed' AS reason FROM documents
        WHERE items IS NULL AND (kind = 'dashboard' OR payload_id IN (SELECT payload_id FROM held))
        UNION ALL SELECT payload_id, 0, 'details', reason FROM checked_funds
        UNION ALL SELECT payload_id, position, 'transactions', reason FROM checked_txns
        UNION ALL SELECT payload_id, position, 'history', reason FROM checked_ticks)
    WHERE reason IS NOT NULL
)"""


FULL_RELOAD = _build_reload_sql("merged_funds")
SINGLE_LOAD = _build_reload_sql("funds")


def reload_all(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Load all raw payloads and count the rows inserted, updated and rejected per table."""
    sandbox = create_sandbox(spark, data_dir, RELOAD_TABLES)
    return reload.reload_all(read_table(spark, data_dir, PAYLOADS), sandbox, run_time)


RELOAD_ALL_SQL = f"""
WITH {FULL_RELOAD},
counts(table_name, kind, rows_before, rows_after, updated) AS (
    SELECT 'funds', 'details', (SELECT count(*) FROM funds), count(*), count(*) FILTER (changed)
    FROM merged_funds
    UNION ALL SELECT 'ledger', 'transactions', (SELECT count(*) FROM ledger), count(*), count(*) FILTER (changed)
    FROM merged_ledger
    UNION ALL SELECT 'ticks', 'history', (SELECT count(*) FROM ticks), count(*), 0 FROM merged_ticks
)
SELECT table_name, rows_before, rows_after - rows_before AS inserted, updated, count(reason) AS rejected,
       rows_after
FROM counts LEFT JOIN rejects USING (kind) GROUP BY ALL
"""


def load_funds(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Return the funds table after loading the details of held funds."""
    sandbox = create_sandbox(spark, data_dir, [FUNDS, TYPE_OVERRIDES])
    reload.load_funds(read_table(spark, data_dir, PAYLOADS), sandbox, run_time)
    return read_table(spark, sandbox, FUNDS)


LOAD_FUNDS_SQL = f"WITH {SINGLE_LOAD} SELECT * EXCLUDE (changed) FROM merged_funds"


def load_transactions(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Return the ledger after loading all raw transaction pages for the held folios."""
    sandbox = create_sandbox(spark, data_dir, [FUNDS, LEDGER])
    reload.load_transactions(read_table(spark, data_dir, PAYLOADS), sandbox, run_time)
    return read_table(spark, sandbox, LEDGER)


LOAD_TRANSACTIONS_SQL = (
    f"WITH {SINGLE_LOAD} SELECT * EXCLUDE (changed) FROM merged_ledger"
)


def load_ticks(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Return the ticks table after loading the price histories of held funds."""
    sandbox = create_sandbox(spark, data_dir, [FUNDS, TICKS])
    reload.load_ticks(read_table(spark, data_dir, PAYLOADS), sandbox, run_time)
    return read_table(spark, sandbox, TICKS)


LOAD_TICKS_SQL = f"WITH {SINGLE_LOAD} FROM merged_ticks"


def reload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents and records a reload would quarantine, with their rejection reasons."""
    sandbox = create_sandbox(spark, data_dir, [FUNDS, TYPE_OVERRIDES])
    rejects = reload.screen_documents(
        read_table(spark, data_dir, PAYLOADS), sandbox, RUN_TIME
    )
    return rejects.select("payload_id", "position", "kind", "reason")


RELOAD_REJECTS_SQL = f"WITH {FULL_RELOAD} FROM rejects"


def reload_and_report(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Return the dashboard's asset type breakdown and totals after a reload."""
    sandbox = create_sandbox(spark, data_dir, RELOAD_TABLES)
    return reload.reload_and_report(
        read_table(spark, data_dir, PAYLOADS), sandbox, run_time
    )


RELOAD_AND_REPORT_SQL = f"""
WITH {FULL_RELOAD}
FROM (
    WITH ledger AS (FROM merged_ledger), funds AS (FROM merged_funds), {sql.POSITIONS_CTE}
    SELECT grouping(type) = 1 AS is_total, type, sum(invested)::DECIMAL(31, 2) AS invested,
           sum(current_value) AS current_value
    FROM valued GROUP BY ROLLUP (type))
"""


def reload_resume(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Inject a failure mid-reload and return the control totals readers see before and after the retry."""
    payloads = read_table(spark, data_dir, PAYLOADS)
    sandbox = copy_to_sandbox(spark, data_dir)

    def get_control_totals(stage: str) -> list[DataFrame]:
        warehouse = Warehouse(spark, sandbox)
        return [
            warehouse.read(table).agg(
                lit(stage).alias("stage"),
                table_name(table),
                row_count(),
                value_sum(table),
            )
            for table in STORED_TABLES
        ]

    with suppress(InjectedFailure):
        reload.reload_all(
            payloads, sandbox, run_time, reload.ReloadOptions(on_written=stop_after)
        )
    totals_after_failure = get_control_totals("stopped")
    reload.reload_all(payloads, sandbox, run_time)
    return union_all([*totals_after_failure, *get_control_totals("finished")])


RELOAD_RESUME_SQL = f"""
WITH {FULL_RELOAD}
SELECT 'stopped' AS stage, 'funds' AS table_name, count(*) AS row_count, sum(nav) AS value_sum FROM funds
UNION ALL SELECT 'stopped', 'ledger', count(*), sum(total_amount)::DECIMAL(38, 4) FROM ledger
UNION ALL SELECT 'stopped', 'ticks', count(*), sum(tick_value) FROM ticks
UNION ALL SELECT 'finished', 'funds', count(*), sum(nav) FROM merged_funds
UNION ALL SELECT 'finished', 'ledger', count(*), sum(total_amount)::DECIMAL(38, 4) FROM merged_ledger
UNION ALL SELECT 'finished', 'ticks', count(*), sum(tick_value) FROM merged_ticks
"""


def upsert_funds(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Return the funds table after upserting `incoming_funds`."""
    sandbox = create_sandbox(spark, data_dir, [FUNDS])
    return deliveries.load_delivery(
        read_table(spark, data_dir, INCOMING_FUNDS), sandbox, FUNDS, run_time
    )


UPSERT_FUNDS_SQL = f"""
WITH valid_funds AS (
    FROM (
        SELECT schema_code, name, type, (fetched_at, record_id) AS arrival,
               try_cast(round(COLUMNS(['expense_ratio', 'nav']), 4) AS DECIMAL(10, 4))
        FROM incoming_funds)
    WHERE COLUMNS(*) IS NOT NULL AND length(schema_code) <= 20 AND length(name) <= 50
      AND type IN {sql.ASSET_TYPES}
), {sql.merged_funds_cte("valid_funds")}
SELECT * EXCLUDE (changed) FROM merged_funds
"""


def upsert_transactions(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Return the ledger after upserting `incoming_txns`."""
    sandbox = create_sandbox(spark, data_dir, [FUNDS, LEDGER])
    return deliveries.load_delivery(
        read_table(spark, data_dir, INCOMING_TXNS), sandbox, LEDGER, run_time
    )


UPSERT_TRANSACTIONS_SQL = f"""
WITH {sql.VALID_INCOMING_TXNS_CTE}, {sql.merged_ledger_cte("valid_txns")}
SELECT * EXCLUDE (changed) FROM merged_ledger
"""


def insert_ticks(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Return the ticks table after inserting the new prices from `incoming_ticks`."""
    sandbox = create_sandbox(spark, data_dir, [FUNDS, TICKS])
    return deliveries.load_delivery(
        read_table(spark, data_dir, INCOMING_TICKS), sandbox, TICKS, run_time
    )


INSERT_TICKS_SQL = f"WITH {sql.VALID_INCOMING_TICKS_CTE}, {sql.merged_ticks_cte('valid_ticks')} FROM merged_ticks"


def fund_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each fund's name, type and expense ratio."""
    incoming_funds = read_table(spark, data_dir, INCOMING_FUNDS)
    return deliveries.rebuild_fund_history(
        incoming_funds, create_sandbox(spark, data_dir)
    )


FUND_VERSIONS_SQL = """
WITH states AS (
    FROM incoming_funds WHERE COLUMNS(* EXCLUDE (nav)) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY schema_code, fetched_at ORDER BY record_id DESC) = 1
),
starts AS (
    FROM states QUALIFY (name, type, expense_ratio) IS DISTINCT FROM
        lag((name, type, expense_ratio)) OVER (PARTITION BY schema_code ORDER BY fetched_at)
)
SELECT schema_code, (row_number() OVER w)::INT AS version, name, type, expense_ratio,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY schema_code ORDER BY fetched_at)
"""


def household_net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net investment and market value per household and asset type directly from the raw payloads."""
    return net_worth.household_net_worth(
        read_table(spark, data_dir, PAYLOADS), data_dir
    )


HOUSEHOLD_NET_WORTH_SQL = f"""
WITH {FULL_RELOAD},
folios AS (
    SELECT DISTINCT folio_number, household FROM holdings JOIN ({LINKED_ACCOUNTS_SQL}) USING (account)
    WHERE folio_number <> ''
),
trades AS (
    SELECT first(COLUMNS(['schema_code', 'txn_type', 'folio_number']) ORDER BY arrival),
           last(COLUMNS(['qty', 'total_amount']) ORDER BY arrival)
    FROM checked_txns WHERE reason IS NULL GROUP BY txn_id
),
positions AS (
    SELECT household, schema_code, sum(if(txn_type = 'PURCHASE', total_amount, -total_amount)) AS amount,
           sum(if(txn_type = 'PURCHASE', qty, -qty))::DECIMAL(21, 3) AS units
    FROM trades JOIN folios USING (folio_number) GROUP BY ALL HAVING bool_or(txn_type = 'PURCHASE')
)
SELECT household, type, count(*) AS fund_count, sum(amount)::DECIMAL(31, 2) AS invested,
       sum(units * nav) AS current_value
FROM positions JOIN merged_funds USING (schema_code) GROUP BY ALL
"""
