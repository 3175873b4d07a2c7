"""Common table expressions (CTEs) and formulas shared by the `*_SQL` statements."""

ASSET_TYPES = "('index', 'stocks', 'debt', 'stocks-elss', 'stocks-mf')"
TRANSACTION_TYPES = "('PURCHASE', 'REDEEM')"
RUN_TIME = "TIMESTAMP '2022-07-01'"

POSITIONS_CTE = """
bought AS (
    SELECT schema_code, sum(total_amount) AS amount, sum(qty) AS units
    FROM ledger WHERE txn_type = 'PURCHASE' GROUP BY ALL
),
positions AS (
    SELECT b.schema_code,
           (b.amount - coalesce(sum(s.total_amount), 0))::DECIMAL(21, 2) AS invested,
           (b.units - coalesce(sum(s.qty), 0))::DECIMAL(21, 3) AS qty_owned
    FROM bought b LEFT JOIN ledger s ON s.schema_code = b.schema_code AND s.txn_type = 'REDEEM'
    GROUP BY b.schema_code, b.amount, b.units
),
valued AS (
    SELECT *, (qty_owned * nav)::DECIMAL(32, 7) AS current_value
    FROM positions LEFT JOIN funds USING (schema_code)
)"""

SIGNED_LEDGER_CTE = """
signed AS (
    SELECT *, txn_date::DATE AS day,
           if(txn_type = 'PURCHASE', qty, -qty) AS net_qty,
           if(txn_type = 'PURCHASE', total_amount, -total_amount) AS net_amount
    FROM ledger WHERE schema_code IS NOT NULL
)"""

CLOSES_CTE = """
closes AS (
    SELECT schema_code, tick_date::DATE AS day, tick_value AS nav, (tick_value * 10000)::BIGINT AS steps
    FROM ticks WHERE schema_code IS NOT NULL AND tick_value > 0
    QUALIFY row_number() OVER (
        PARTITION BY schema_code, tick_date::DATE
        ORDER BY tick_date DESC, created_at DESC NULLS LAST, tick_value DESC) = 1
)"""

RETURNS_CTE = f"""{CLOSES_CTE},
returns AS (
    SELECT schema_code, day, ln(steps / lag(steps) OVER history) AS r FROM closes
    WINDOW history AS (PARTITION BY schema_code ORDER BY day)
    QUALIFY day - lag(day) OVER history <= 5
)"""

DOCUMENTS_CTE = """
parsed AS (SELECT *, try_cast(body AS JSON) AS root FROM payloads),
listed AS (
    SELECT *, CASE WHEN json_type(root) = 'OBJECT' THEN CASE kind
                  WHEN 'dashboard' THEN root -> '$.investments.portfolio_schemes'
                  WHEN 'details' THEN json_array(root)
                  WHEN 'transactions' THEN root -> '$.data.transaction_list'
                  WHEN 'history' THEN root -> '$.folio.data' END END AS list
    FROM parsed
),
documents AS (
    SELECT payload_id, kind, request_key, folio_number, page_no, fetched_at,
           CASE WHEN json_type(list) = 'ARRAY' THEN json_extract(list, '$[*]') END AS items
    FROM listed
),
entries AS (
    SELECT * EXCLUDE (items), (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS entry
    FROM documents
),
holdings AS (
    SELECT payload_id, position, request_key AS account, fetched_at, entry ->> 'search_id' AS search_id,
           entry ->> 'folio_number' AS folio_number, entry ->> 'scheme_code' AS scheme_code
    FROM entries WHERE kind = 'dashboard'
),
requests AS (
    FROM (
        SELECT 'transactions' AS kind, scheme_code AS request_key, folio_number
        FROM holdings WHERE folio_number IS NOT NULL
        UNION SELECT 'details', search_id, NULL FROM holdings
        UNION SELECT 'history', scheme_code, NULL FROM holdings)
    WHERE request_key IS NOT NULL
),
held AS (
    FROM documents d SEMI JOIN requests r
      ON d.kind = r.kind AND d.request_key = r.request_key
     AND (r.kind <> 'transactions' OR d.folio_number = r.folio_number)
)"""


def json_decimal_sql(path: str, decimal_type: str) -> str:
    """Build SQL that extracts a decimal from a JSON path in `entry`, or null if it is malformed or overflows."""
    text = f"(entry ->> '{path}')"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {decimal_type}) END"


TYPED_ENTRIES_CTE = rf"""{DOCUMENTS_CTE},
typed_funds AS (
    SELECT payload_id, request_key, fetched_at, entry ->> 'scheme_code' AS schema_code,
           entry ->> 'scheme_name' AS name, {json_decimal_sql("expense_ratio", "DECIMAL(10, 4)")} AS expense_ratio,
           {json_decimal_sql("nav", "DECIMAL(10, 4)")} AS nav
    FROM entries WHERE kind = 'details'
),
typed_txns AS (
    SELECT payload_id, position, request_key, folio_number, fetched_at,
           entry ->> 'transaction_id' AS txn_id,
           entry ->> 'scheme_code' AS schema_code,
           entry ->> 'transaction_type' AS txn_type,
           try_cast(part.local AS TIMESTAMP) - to_minutes(
               if(part.sign = '-', -1, 1) * (('0' || part.h)::INT * 60 + ('0' || part.m)::INT)
           ) AS txn_date,
           {json_decimal_sql("transaction_price", "DECIMAL(10, 4)")} AS txn_price,
           {json_decimal_sql("units", "DECIMAL(10, 3)")} AS qty,
           {json_decimal_sql("transaction_amount", "DECIMAL(10, 2)")} AS total_amount
    FROM (
        SELECT *, regexp_extract(
            entry ->> 'transaction_time',
            '^(\d\d\d\d-\d\d-\d\d(?:T\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|([+-])(\d\d)(?::(\d\d))?)?$',
            ['local', 'sign', 'h', 'm']) AS part
        FROM entries WHERE kind = 'transactions')
),
typed_ticks AS (
    SELECT payload_id, position, fetched_at, request_key AS schema_code,
           CASE WHEN ms = floor(ms) AND ms BETWEEN -62135596800000 AND 253402300799999
                THEN epoch_ms(ms::BIGINT) END AS tick_date,
           {json_decimal_sql("$[1]", "DECIMAL(10, 4)")} AS tick_value
    FROM (SELECT *, {json_decimal_sql("$[0]", "DECIMAL(38, 12)")} AS ms FROM entries WHERE kind = 'history')
)"""


def rounded_ratio_sql(end_price: str, start_price: str) -> str:
    """Build SQL that rounds `end_price / start_price` to four significant digits using integer division."""
    digits = f"(({end_price} * 10000)::HUGEINT * 1000000000000000 // ({start_price} * 10000)::HUGEINT)::VARCHAR"
    return f"((left({digits}, 5)::INT + 5) // 10 || 'e' || (length({digits}) - 19))::DOUBLE"


def cagr_sql(end_price: str, start_price: str, years: str) -> str:
    """Build SQL that computes the compound annual growth rate from the rounded price ratio."""
    return f"pow({rounded_ratio_sql(end_price, start_price)}, 1 / {years}) - 1"


def merged_funds_cte(source: str) -> str:
    """Build the `merged_funds` CTE: the funds table after upserting `source` in `arrival` order."""
    return f"""
merged_funds AS (
    SELECT schema_code, coalesce(n.name, o.name) AS name, coalesce(n.type, o.type) AS type,
           coalesce(n.expense_ratio, o.expense_ratio) AS expense_ratio, coalesce(n.nav, o.nav) AS nav,
           if(o.name IS NULL, {RUN_TIME}, o.created_at) AS created_at,
           n.name <> o.name OR n.type <> o.type OR n.expense_ratio <> o.expense_ratio OR n.nav <> o.nav
               AS changed,
           if(o.name IS NULL OR changed, {RUN_TIME}, o.updated_at) AS updated_at
    FROM funds o FULL JOIN (
        FROM {source} QUALIFY row_number() OVER (PARTITION BY schema_code ORDER BY arrival DESC) = 1
    ) n USING (schema_code)
)"""


def merged_ledger_cte(source: str) -> str:
    """Build the `merged_ledger` CTE: the ledger after upserting `source` in `arrival` order."""
    return f"""
merged_ledger AS (
    SELECT txn_id, if(o.txn_type IS NULL, f.schema_code, o.schema_code) AS schema_code,
           coalesce(o.txn_type, f.txn_type) AS txn_type, coalesce(n.txn_date, o.txn_date) AS txn_date,
           coalesce(n.txn_price, o.txn_price) AS txn_price, coalesce(n.qty, o.qty) AS qty,
           coalesce(n.total_amount, o.total_amount) AS total_amount,
           if(o.txn_type IS NULL, {RUN_TIME}, o.created_at) AS created_at,
           n.txn_date <> o.txn_date OR n.txn_price <> o.txn_price OR n.qty <> o.qty
               OR n.total_amount <> o.total_amount AS changed,
           if(o.txn_type IS NULL OR changed, {RUN_TIME}, o.updated_at) AS updated_at
    FROM ledger o
    FULL JOIN (
        FROM {source} QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrival) = 1
    ) f USING (txn_id)
    FULL JOIN (
        FROM {source} QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrival DESC) = 1
    ) n USING (txn_id)
)"""


def merged_ticks_cte(source: str) -> str:
    """Build the `added_ticks` (new prices in `source`) and `merged_ticks` (existing plus new prices) CTEs."""
    return f"""
added_ticks AS (
    (SELECT schema_code, tick_date, tick_value FROM {source} WHERE schema_code IS NOT NULL
     EXCEPT SELECT schema_code, tick_date, tick_value FROM ticks)
    UNION ALL SELECT schema_code, tick_date, tick_value FROM {source} WHERE schema_code IS NULL
),
merged_ticks AS (FROM ticks UNION ALL SELECT *, {RUN_TIME}, {RUN_TIME} FROM added_ticks)"""


VALID_INCOMING_TXNS_CTE = f"""
valid_txns AS (
    FROM (
        SELECT txn_id, schema_code, txn_type, txn_date, (fetched_at, record_id) AS arrival,
               try_cast(round(txn_price, 4) AS DECIMAL(10, 4)) AS txn_price,
               try_cast(round(qty, 3) AS DECIMAL(10, 3)) AS qty,
               try_cast(round(total_amount, 2) AS DECIMAL(10, 2)) AS total_amount
        FROM incoming_txns)
    WHERE COLUMNS(['txn_date', 'txn_price', 'qty', 'total_amount']) IS NOT NULL
      AND length(txn_id) <= 20 AND txn_type IN {TRANSACTION_TYPES}
      AND (schema_code IS NULL OR schema_code IN (SELECT schema_code FROM funds))
)"""

VALID_INCOMING_TICKS_CTE = """
valid_ticks AS (
    FROM (
        SELECT DISTINCT record_id, schema_code, tick_date,
               try_cast(round(tick_value, 4) AS DECIMAL(10, 4)) AS tick_value
        FROM incoming_ticks)
    WHERE tick_date IS NOT NULL AND tick_value IS NOT NULL
      AND (schema_code IS NULL OR schema_code IN (SELECT schema_code FROM funds))
)"""
