"""Sample portfolio data and payload builders. All funds, accounts and figures are synthetic."""

import json
from datetime import UTC

from pyspark.sql import DataFrame, SparkSession

from fundloom.schemas import FUNDS, LEDGER, PAYLOADS, TICKS, Table
from fundloom.sources.warehouse import Warehouse
from tests.support import parse_timestamp, make_table

STORED_AT = "2021-06-01"
RUN_TIME = parse_timestamp("2022-07-01")

FUND_ROWS = [
    ("120503", "Alpha Tax Saver", "stocks-elss", "0.54", "50", STORED_AT, STORED_AT),
    ("200001", "Beta Growth", "stocks-mf", "1.1", "20.5", STORED_AT, STORED_AT),
    ("200002", "Beta Growth", "stocks-mf", "0.75", "12", STORED_AT, STORED_AT),
    ("300001", "Gamma Liquid", "debt", "0.2", "100", STORED_AT, STORED_AT),
    ("400001", "Omega Index", "index", "0.1", "15", None, None),
]

LEDGER_ROWS = [
    (
        "T1",
        "120503",
        "PURCHASE",
        "2019-03-27",
        "40",
        "100",
        "4000",
        STORED_AT,
        STORED_AT,
    ),
    (
        "T2",
        "120503",
        "PURCHASE",
        "2019-09-02",
        "45",
        "10.5",
        "472.5",
        STORED_AT,
        STORED_AT,
    ),
    ("T3", "120503", "REDEEM", "2020-04-01", "48", "20", "960", STORED_AT, STORED_AT),
    (
        "T4",
        "200001",
        "PURCHASE",
        "2020-01-10",
        "20",
        "50",
        "1000",
        STORED_AT,
        STORED_AT,
    ),
    ("T5", "200002", "PURCHASE", "2020-01-10", "10", "30", "300", STORED_AT, STORED_AT),
    ("T6", "200002", "REDEEM", "2021-01-11", "12", "30", "360", STORED_AT, STORED_AT),
    ("T7", "300001", "REDEEM", "2021-02-01", "100", "5", "500", STORED_AT, STORED_AT),
    ("T8", None, "PURCHASE", "2021-03-01", "10", "7", "70", STORED_AT, STORED_AT),
    ("T9", None, "REDEEM", "2021-03-02", "10", "2", "20", None, None),
]

TICK_ROWS = [
    ("120503", "2019-03-27", "42.4778"),
    ("120503", "2019-04-02", "43"),
    ("120503", "2020-03-27", "46.2936"),
    ("200001", "2019-03-27", "18"),
    ("200001", "2020-03-27 09:30", "19"),
    ("200002", "2019-03-27", "9"),
    ("200002", "2019-03-27", "9.1"),
    ("200002", "2020-03-27", "11"),
    ("400001", "2020-02-29", "10"),
    ("400001", "2021-02-28", "11"),
]

SAMPLE_ROWS = {FUNDS: FUND_ROWS, LEDGER: LEDGER_ROWS, TICKS: TICK_ROWS}

# Timestamps that omit the seconds or the offset's minutes, mapped to their UTC equivalents.
SHORT_TIMESTAMP_CASES = {
    "2021-03-14T10:00Z": "2021-03-14 10:00",
    "2021-03-14T10:00+05:30": "2021-03-14 04:30",
    "2021-03-14T10:00-04:00": "2021-03-14 14:00",
    "2021-03-14T10:00:00+05": "2021-03-14 05:00",
}

# Synthetic suffixes that could close the JSON array a response body is wrapped in during parsing.
JSON_INJECTION_SUFFIXES = ("]}", "]} <html>", '],"x":[1')


def sample(spark: SparkSession, table: Table) -> DataFrame:
    """Return the sample funds, ledger or ticks table."""
    return make_table(spark, table, SAMPLE_ROWS[table])


def store_samples(spark: SparkSession, root: str, *tables: Table) -> Warehouse:
    """Publish the given sample tables (all three by default) to a warehouse at `root`."""
    warehouse = Warehouse(spark, root)
    for table in tables or SAMPLE_ROWS:
        warehouse.replace(table, sample(spark, table).coalesce(1))
    warehouse.publish()
    return warehouse


def make_dashboard(account: str | None, *holdings: tuple) -> tuple:
    """Build a dashboard payload from (search ID, folio number, scheme code) holdings."""
    entries = [
        dict(zip(("search_id", "folio_number", "scheme_code"), holding, strict=True))
        for holding in holdings
    ]
    return (
        "dashboard",
        account,
        None,
        None,
        json.dumps({"investments": {"portfolio_schemes": entries}}),
    )


def make_fund_details(
    search_id: str,
    code: object,
    name: str = "A Fund",
    expense_ratio: str = "0.5",
    nav: object = 10,
) -> tuple:
    """Build a fund details payload."""
    body = {
        "scheme_code": code,
        "scheme_name": name,
        "expense_ratio": expense_ratio,
        "nav": nav,
    }
    return "details", search_id, None, None, json.dumps(body)


def order(
    txn_id: str,
    code: object,
    txn_type: str = "PURCHASE",
    amount: object = 100,
    **overrides: object,
) -> dict:
    """Build one transaction record for a transactions page."""
    return {
        "transaction_id": txn_id,
        "scheme_code": code,
        "transaction_type": txn_type,
        "transaction_time": "2022-01-03T00:00:00",
        "transaction_price": 10,
        "units": 10,
        "transaction_amount": amount,
        **overrides,
    }


def make_transactions_page(
    code: str, folio: str, *transactions: object, page_no: int = 0
) -> tuple:
    """Build a payload for one page of transactions."""
    return (
        "transactions",
        code,
        folio,
        page_no,
        json.dumps({"data": {"transaction_list": transactions}}),
    )


def make_price_history(code: str | None, *price_points: object) -> tuple:
    """Build a price history payload."""
    return "history", code, None, None, json.dumps({"folio": {"data": price_points}})


def with_body(payload: tuple, body: str | None) -> tuple:
    """Return a copy of the payload with its response body replaced."""
    return *payload[:-1], body


def to_epoch_millis(timestamp: str) -> int:
    """Convert a UTC timestamp string to epoch milliseconds."""
    return int(parse_timestamp(timestamp).replace(tzinfo=UTC).timestamp() * 1000)


def make_payloads(spark: SparkSession, *payloads: tuple) -> DataFrame:
    """Build a payloads DataFrame with IDs starting at 1 and fetch times one minute apart."""
    rows = [
        (payload_id, *request, f"2022-04-01 10:{payload_id:02d}", body)
        for payload_id, (*request, body) in enumerate(payloads, 1)
    ]
    return make_table(spark, PAYLOADS, rows).coalesce(1)
