"""Synthetic edge-case tables with low-cardinality keys, many ties, nulls and extreme values."""

import random
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from fundloom import schemas
from tests.samples import (
    make_dashboard,
    make_fund_details,
    make_price_history,
    to_epoch_millis,
    order,
    make_transactions_page,
    with_body,
)
from tests.support import make_table

STORED_CODES = ["120503", "007", "7", "", " a", "A", "é", "￮", "🌱"]
CODES = [*STORED_CODES, "120503", "120503", "120503", "new", "unlisted", "c" * 21, None]
NAMES = ["Fund", "fund", "Fund ", "", "🌱" * 50]
FOLIOS = ["1", "01", "1/2", "", None]
KEY_DAYS = [
    "2017-03-27",
    "2017-04-02",
    "2018-03-27",
    "2019-03-27",
    "2020-02-29",
    "2020-03-27",
    "2021-02-28",
]
RECENT_DAYS = [
    "2021-03-14",
    "2021-03-24",
    "2021-03-31",
    "2022-01-31",
    "2022-02-28",
    "2022-03-24",
    "2022-03-31",
]
TIMES = [
    f"{day} {time}"
    for day in KEY_DAYS + RECENT_DAYS
    for time in ("00:00", "00:00", "02:30", "23:59:59.999999")
]
AUDIT_TIMESTAMPS = ["2021-11-07 01:30", "2022-03-31", None]
FETCH_TIMES = ["2022-04-01", "2022-05-01 10:00", "2022-06-30"]
PRICES = ["10", "10", "10.1", "10.2", "12.3456", "0.0001", "999999.9999", "0", "-1"]
UNITS = ["1", "1", "2", "0.001", "9999999.999", "0", "-1"]
AMOUNTS = ["10", "10", "10.1", "500", "99999999.99", "0", "-10"]
UNROUNDED_DECIMALS = [
    *["10"] * 8,
    "10.2",
    "10.00005",
    "-0.00005",
    "0",
    "999999.99995",
    "999999999999.999999",
    None,
]
JSON_NUMBERS = [
    *[10] * 6,
    10.00005,
    "10.2",
    "1.5E1",
    -1,
    0,
    1e9,
    "N.A.",
    "",
    None,
    True,
    [1],
]
JSON_TIMES = [
    "2021-03-14",
    "2021-03-14T02:30:00",
    "2021-03-14T02:30:00.5Z",
    "2021-03-14T02:30:00-05:30",
] * 3
MALFORMED_BODIES = [None, "", "{", "[]", "null", '{"error": 1}', "<html>"]


def write_edge_case_tables(
    spark: SparkSession, output_dir: Path, seed: int = 0
) -> None:
    """Write all nine input tables. Only their unique-key and non-null constraints are guaranteed to hold."""
    for table, rows in _generate_rows(random.Random(seed)).items():
        make_table(spark, table, rows).coalesce(2).write.parquet(
            str(output_dir / f"{table.name}.parquet")
        )


def _generate_rows(rng: random.Random) -> dict:
    def sample_values(*choices):
        return tuple(map(rng.choice, choices))

    def generate_delivery_rows(count, *choices):
        rows = [
            (record_id, *sample_values(FETCH_TIMES, *choices))
            for record_id in range(count)
        ]
        return rows + rng.choices(rows, k=count // 5)

    asset_types = schemas.ASSET_TYPES
    txn_types = schemas.TRANSACTION_TYPES
    txn_ids = [f"T{i}" for i in range(250, 400)] + ["", "t" * 21, None]
    consecutive_days = [date(2021, 10, 1) + timedelta(offset) for offset in range(60)]
    return {
        schemas.FUNDS: [
            (
                code,
                *sample_values(
                    NAMES,
                    asset_types,
                    PRICES,
                    PRICES,
                    AUDIT_TIMESTAMPS,
                    AUDIT_TIMESTAMPS,
                ),
            )
            for code in STORED_CODES
        ],
        schemas.LEDGER: [
            (
                f"T{i}",
                *sample_values(
                    CODES,
                    txn_types,
                    TIMES,
                    PRICES,
                    UNITS,
                    AMOUNTS,
                    AUDIT_TIMESTAMPS,
                    AUDIT_TIMESTAMPS,
                ),
            )
            for i in range(300)
        ],
        schemas.TICKS: [
            sample_values(CODES, TIMES, PRICES, AUDIT_TIMESTAMPS, AUDIT_TIMESTAMPS)
            for _ in range(500)
        ]
        + [
            (code, day, rng.choice(PRICES))
            for code in CODES[::2]
            for day in consecutive_days
        ],
        schemas.TYPE_OVERRIDES: [
            (code, rng.choice([*asset_types, "Debt"]))
            for code in [*STORED_CODES[1:], "new"]
        ],
        schemas.CAGR_REQUESTS: [
            (
                request_id,
                *sample_values(
                    CODES, [*KEY_DAYS, None], [1, 1, 1, 2, 3, 0, 7979, 9000, None]
                ),
            )
            for request_id in range(300)
        ],
        schemas.INCOMING_FUNDS: generate_delivery_rows(
            100,
            CODES,
            [*NAMES, "n" * 51, None],
            [*asset_types, "", None],
            *[UNROUNDED_DECIMALS] * 2,
        ),
        schemas.INCOMING_TXNS: generate_delivery_rows(
            600,
            FOLIOS,
            txn_ids,
            CODES,
            [*txn_types * 4, "x", None],
            [*TIMES, None],
            *[UNROUNDED_DECIMALS] * 3,
        ),
        schemas.INCOMING_TICKS: generate_delivery_rows(
            400, CODES, [*TIMES, None], UNROUNDED_DECIMALS
        ),
        schemas.PAYLOADS: [
            _generate_payload(rng, payload_id, txn_ids) for payload_id in range(200)
        ],
    }


def _generate_payload(rng: random.Random, payload_id: int, txn_ids: list) -> tuple:
    choice = rng.choice
    item_range = range(rng.randrange(4))
    search_ids = ["s", "t", "", None]
    orders = [
        order(
            choice(txn_ids),
            choice([*CODES, 7]),
            choice([*schemas.TRANSACTION_TYPES * 4, "x", None]),
            choice(JSON_NUMBERS),
            transaction_time=choice([*JSON_TIMES, "2021-02-30", None]),
        )
        for _ in item_range
    ]
    epoch_values = [
        *(to_epoch_millis(time) for time in TIMES[:9]),
        str(to_epoch_millis(FETCH_TIMES[0])),
        1,
        1.5,
        10**18,
        None,
    ]
    document = choice(
        [
            make_dashboard(
                choice([*"abcdefgh", None]),
                *(
                    (choice(search_ids), choice(FOLIOS), choice(CODES))
                    for _ in item_range
                ),
            ),
            make_fund_details(
                choice(search_ids),
                choice([*CODES[:-3], 7, None]),
                choice(NAMES),
                choice(JSON_NUMBERS),
                choice(JSON_NUMBERS),
            ),
            make_transactions_page(
                choice(CODES),
                choice(FOLIOS),
                *orders * choice([1, 25]),
                choice([None, 5]),
                page_no=choice([0, 0, 2, -1, None]),
            ),
            make_price_history(
                choice(CODES),
                *([choice(epoch_values), choice(JSON_NUMBERS)] for _ in item_range),
                choice([None, [], [1], {}]),
            ),
        ]
    )
    *request, body = (
        with_body(document, choice(MALFORMED_BODIES))
        if rng.random() < 0.1
        else document
    )
    return payload_id, *request, choice(FETCH_TIMES), body
