"""Table schemas and column constraints for the fund tracker.

A fund's NAV is its price per unit, a tick is one dated NAV, and a folio is an investor's account
with a fund house. Timestamps are timezone-naive, so no result depends on the session's time zone.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

PURCHASE = "PURCHASE"
REDEEM = "REDEEM"

# Allowed values for the `txn_type` and `type` columns.
TRANSACTION_TYPES = (PURCHASE, REDEEM)
ASSET_TYPES = ("index", "stocks", "debt", "stocks-elss", "stocks-mf")

# The asset type of a fund that has no entry in `type_overrides`.
DEFAULT_ASSET_TYPE = "stocks-mf"
BUILT_IN_ASSET_TYPES = {"120503": "stocks-elss"}

# Constraints on stored string columns; lengths are in Unicode code points.
MAX_LENGTHS = {"schema_code": 20, "txn_id": 20, "name": 50}
ALLOWED_VALUES = {"type": ASSET_TYPES, "txn_type": TRANSACTION_TYPES}

# Lookback window for prices in a reload.
HISTORY_MONTHS = 600

TIMESTAMP_TYPE = "timestamp_ntz"
PRICE_TYPE = "decimal(10,4)"
UNITS_TYPE = "decimal(10,3)"
MONEY_TYPE = "decimal(10,2)"
UNROUNDED_TYPE = "decimal(18,6)"
GROSS_MONEY_TYPE = "decimal(20,2)"
NET_MONEY_TYPE = "decimal(21,2)"
NET_UNITS_TYPE = "decimal(21,3)"
TOTAL_MONEY_TYPE = "decimal(31,2)"
VALUE_TYPE = "decimal(32,7)"
TOTAL_VALUE_TYPE = "decimal(38,7)"

# Sort key for arrival order. Merges compare it to determine which record is newer.
ARRIVAL_TYPE = f"struct<fetched_at: {TIMESTAMP_TYPE}, source_id: bigint, position: int>"


class TimePartitionSpec(NamedTuple):
    """Table partitioning by the "year", "quarter" or "month" of a non-null column."""

    column: str
    unit: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    `key` lists the upsert key columns; a table without a key is append-only.
    `optional` lists the columns that validation treats as nullable.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    period: TimePartitionSpec | None = None
    # Parsing costs far more than a shuffle, so these tables are repartitioned if a scan would leave cores idle.
    needs_parsing: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def data_columns(self) -> list[str]:
        """The columns supplied by the source, excluding the audit columns that merges populate."""
        return [name for name in self.columns if name not in AUDIT_COLUMNS]


AUDIT_COLUMNS = {"created_at": TIMESTAMP_TYPE, "updated_at": TIMESTAMP_TYPE}
DELIVERY_COLUMNS = {"record_id": "bigint", "fetched_at": TIMESTAMP_TYPE}

FUNDS = Table(
    "funds",
    {
        "schema_code": "string",
        "name": "string",
        "type": "string",
        "expense_ratio": PRICE_TYPE,
        "nav": PRICE_TYPE,
        **AUDIT_COLUMNS,
    },
    key=("schema_code",),
)

LEDGER = Table(
    "ledger",
    {
        "txn_id": "string",
        "schema_code": "string",
        "txn_type": "string",
        "txn_date": TIMESTAMP_TYPE,
        "txn_price": PRICE_TYPE,
        "qty": UNITS_TYPE,
        "total_amount": MONEY_TYPE,
        **AUDIT_COLUMNS,
    },
    key=("txn_id",),
    optional=("schema_code",),
    period=TimePartitionSpec("txn_date", "year"),
)

TICKS = Table(
    "ticks",
    {
        "schema_code": "string",
        "tick_date": TIMESTAMP_TYPE,
        "tick_value": PRICE_TYPE,
        **AUDIT_COLUMNS,
    },
    optional=("schema_code",),
    period=TimePartitionSpec("tick_date", "year"),
)

STORED_TABLES = (FUNDS, LEDGER, TICKS)

# First and last arrival of the records merged into each stored table. Only merges read these.
ARRIVAL_TABLES = {
    table: Table(
        f"{table.name}_arrivals",
        {
            **{name: table.columns[name] for name in table.key},
            "first_arrival": ARRIVAL_TYPE,
            "last_arrival": ARRIVAL_TYPE,
        },
    )
    for table in STORED_TABLES
}

TYPE_OVERRIDES = Table(
    "type_overrides", {"schema_code": "string", "type": "string"}, key=("schema_code",)
)

CAGR_REQUESTS = Table(
    "cagr_requests",
    {
        "request_id": "bigint",
        "schema_code": "string",
        "start_date": "date",
        "years_forward": "int",
    },
    key=("request_id",),
)

PAYLOADS = Table(
    "payloads",
    {
        "payload_id": "bigint",
        "kind": "string",
        "request_key": "string",
        "folio_number": "string",
        "page_no": "int",
        "fetched_at": TIMESTAMP_TYPE,
        "body": "string",
    },
    key=("payload_id",),
    needs_parsing=True,
)

INCOMING_FUNDS = Table(
    "incoming_funds",
    {
        **DELIVERY_COLUMNS,
        "schema_code": "string",
        "name": "string",
        "type": "string",
        "expense_ratio": UNROUNDED_TYPE,
        "nav": UNROUNDED_TYPE,
    },
)

INCOMING_TXNS = Table(
    "incoming_txns",
    {
        **DELIVERY_COLUMNS,
        "folio_number": "string",
        "txn_id": "string",
        "schema_code": "string",
        "txn_type": "string",
        "txn_date": TIMESTAMP_TYPE,
        "txn_price": UNROUNDED_TYPE,
        "qty": UNROUNDED_TYPE,
        "total_amount": UNROUNDED_TYPE,
    },
)

INCOMING_TICKS = Table(
    "incoming_ticks",
    {
        **DELIVERY_COLUMNS,
        "schema_code": "string",
        "tick_date": TIMESTAMP_TYPE,
        "tick_value": UNROUNDED_TYPE,
    },
)

# Maps each stored table to the schema of its flat incoming records.
INCOMING_TABLES = {FUNDS: INCOMING_FUNDS, LEDGER: INCOMING_TXNS, TICKS: INCOMING_TICKS}
