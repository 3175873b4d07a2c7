"""Tables and reports derived directly from landed documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import holdings, normalize
from fundloom.operators.joins import as_list, union_all
from fundloom.queries.shared_sql import (
    ASSET_TYPES,
    DOCUMENTS_CTE,
    POSITIONS_CTE,
    TYPED_ENTRIES_CTE,
)
from fundloom.schemas import FUNDS, LEDGER, PAYLOADS, TICKS, TYPE_OVERRIDES
from fundloom.sources import documents
from fundloom.sources.scratch import materialize
from fundloom.sources.warehouse import read_table, read_tables

MARKET_ZONE = "Asia/Kolkata"


def read_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdings from all dashboards."""
    return documents.read_holdings(read_table(spark, data_dir, PAYLOADS))


READ_HOLDINGS_SQL = f"WITH {DOCUMENTS_CTE} FROM holdings"


def holding_keys(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("folio_number", "scheme_code"),
) -> DataFrame:
    """Return the distinct (folio, fund) pairs across all dashboards, or other `columns` such as `search_id`."""
    return holdings.holding_keys(read_holdings(spark, data_dir), as_list(columns))


HOLDING_KEYS_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT DISTINCT folio_number, scheme_code FROM holdings WHERE folio_number IS NOT NULL AND scheme_code IS NOT NULL
"""


def held_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed documents whose request key matches a holding."""
    payloads = read_table(spark, data_dir, PAYLOADS)
    holdings_df = materialize(
        read_holdings(spark, data_dir).select(
            *documents.RECORD_FIELDS[documents.DASHBOARD]
        )
    )
    return union_all(
        holdings.held_payloads(payloads, holdings_df, kind)
        for kind in holdings.REQUEST_KEYS
    )


HELD_PAYLOADS_SQL = (
    f"WITH {DOCUMENTS_CTE} FROM payloads SEMI JOIN held USING (payload_id)"
)


def read_fund_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fields of every fund document as unvalidated strings."""
    return documents.read_fund_details(read_table(spark, data_dir, PAYLOADS))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fields of every landed transaction as unvalidated strings."""
    return documents.read_transactions(read_table(spark, data_dir, PAYLOADS))


def read_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every landed (timestamp, price) pair as unvalidated strings."""
    return documents.read_nav_history(read_table(spark, data_dir, PAYLOADS))


def normalize_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all landed fund documents into typed rows, without filtering by holdings."""
    return normalize.normalize_funds(read_fund_details(spark, data_dir)).drop(
        "position"
    )


NORMALIZE_FUNDS_SQL = f"WITH {TYPED_ENTRIES_CTE} FROM typed_funds"


def normalize_transactions(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Normalize all landed transactions into typed rows with folio numbers, without filtering by holdings."""
    normalized = normalize.normalize_transactions(
        read_transactions(spark, data_dir), zone
    )
    return normalized.select(
        "payload_id", "position", "folio_number", *LEDGER.data_columns
    )


NORMALIZE_TRANSACTIONS_SQL = f"WITH {TYPED_ENTRIES_CTE} SELECT * EXCLUDE (request_key, fetched_at) FROM typed_txns"


def normalize_ticks(
    spark: SparkSession, data_dir: str, zone: str = MARKET_ZONE
) -> DataFrame:
    """Normalize all landed prices into typed rows in the market time zone, without filtering by holdings."""
    normalized = normalize.normalize_ticks(read_nav_history(spark, data_dir), zone)
    return normalized.select("payload_id", "position", *TICKS.data_columns)


NORMALIZE_TICKS_SQL = f"""
WITH {TYPED_ENTRIES_CTE}
SELECT payload_id, position, schema_code,
       timezone('{MARKET_ZONE}', timezone('UTC', tick_date)) AS tick_date, tick_value
FROM typed_ticks
"""


def classify_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fund's stored asset type with the type a reload would assign."""
    return normalize.type_changes(*read_tables(spark, data_dir, FUNDS, TYPE_OVERRIDES))


CLASSIFY_FUNDS_SQL = f"""
SELECT schema_code, f.type AS old_type,
       coalesce(o.type, if(schema_code = '120503', 'stocks-elss', 'stocks-mf')) AS new_type,
       old_type <> new_type AS changed, new_type IN {ASSET_TYPES} AS allowed
FROM funds f LEFT JOIN type_overrides o USING (schema_code)
"""


def fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests required for the holdings, and whether each has a usable response."""
    return holdings.fetch_list(read_table(spark, data_dir, PAYLOADS))


FETCH_LIST_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT r.*, count(payload_id) AS landed, count(items) AS usable,
       max(fetched_at) FILTER (items IS NOT NULL) AS last_usable_at
FROM requests r LEFT JOIN documents d
  ON d.kind = r.kind AND d.request_key = r.request_key
 AND (r.kind <> 'transactions' OR d.folio_number = r.folio_number)
GROUP BY ALL
"""


def incomplete_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction fetches with missing pages."""
    return holdings.incomplete_fetches(read_table(spark, data_dir, PAYLOADS))


INCOMPLETE_FETCHES_SQL = f"""
WITH {DOCUMENTS_CTE},
pages AS (
    SELECT folio_number, request_key, fetched_at, page_no, max(len(items)) AS size FROM documents
    WHERE kind = 'transactions' AND COLUMNS(*) IS NOT NULL AND page_no >= 0 GROUP BY ALL
)
SELECT folio_number, request_key, fetched_at, max(page_no) AS last_page,
       last_page - count(*) + 1 AS missing_pages, arg_max(size, page_no) >= 50 AS more_expected
FROM pages GROUP BY folio_number, request_key, fetched_at HAVING missing_pages > 0 OR more_expected
"""


def holdings_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings added or removed between an account's consecutive dashboards."""
    return holdings.holdings_changes(read_table(spark, data_dir, PAYLOADS))


HOLDINGS_CHANGES_SQL = f"""
WITH {DOCUMENTS_CTE},
steps AS (
    SELECT payload_id, request_key AS account, fetched_at,
           lag(payload_id) OVER (PARTITION BY request_key ORDER BY fetched_at, payload_id) AS earlier_id
    FROM documents WHERE kind = 'dashboard' AND items IS NOT NULL AND request_key IS NOT NULL
    QUALIFY earlier_id IS NOT NULL
),
later AS (SELECT s.*, folio_number, scheme_code FROM steps s JOIN holdings USING (payload_id)),
earlier AS (SELECT s.*, folio_number, scheme_code FROM steps s JOIN holdings h ON h.payload_id = earlier_id)
SELECT * EXCLUDE (earlier_id) FROM (
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later))
WHERE scheme_code IS NOT NULL
"""


def holdings_vs_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the funds on the latest dashboards with open positions in the ledger."""
    return holdings.holdings_vs_ledger(*read_tables(spark, data_dir, PAYLOADS, LEDGER))


HOLDINGS_VS_LEDGER_SQL = f"""
WITH {DOCUMENTS_CTE}, {POSITIONS_CTE},
latest AS (
    SELECT last(payload_id ORDER BY fetched_at, payload_id) AS payload_id FROM documents
    WHERE kind = 'dashboard' AND items IS NOT NULL AND request_key IS NOT NULL GROUP BY request_key
),
shown AS (
    SELECT scheme_code AS schema_code, count(DISTINCT account) AS accounts
    FROM holdings JOIN latest USING (payload_id) GROUP BY ALL
)
SELECT schema_code, coalesce(accounts, 0) AS account_count, qty_owned,
       CASE WHEN accounts IS NULL THEN 'owned_only' WHEN qty_owned > 0 THEN 'both' ELSE 'listed_only' END
           AS status
FROM shown FULL JOIN positions USING (schema_code)
WHERE schema_code IS NOT NULL AND (accounts > 0 OR qty_owned > 0)
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into households: the connected components of accounts linked by shared folios."""
    return holdings.linked_accounts(read_table(spark, data_dir, PAYLOADS))


LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE {DOCUMENTS_CTE},
folios AS (SELECT DISTINCT account, folio_number FROM holdings WHERE account IS NOT NULL AND folio_number <> ''),
reach(account, other) AS (
    SELECT request_key, request_key FROM documents
    WHERE kind = 'dashboard' AND items IS NOT NULL AND request_key IS NOT NULL
    UNION SELECT r.account, b.account
    FROM reach r JOIN folios a ON a.account = r.other JOIN folios b USING (folio_number)
)
SELECT r.account, min(other) AS household, count(DISTINCT other) AS account_count,
       count(DISTINCT folio_number) AS folio_count
FROM reach r LEFT JOIN folios f ON f.account = r.other GROUP BY r.account
"""
