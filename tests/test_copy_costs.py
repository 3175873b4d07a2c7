"""Tests that backups and restores copy rows without a shuffle."""

from datetime import date

from fundloom.operators.audits import undone_changes
from fundloom.schemas import LEDGER, STORED_TABLES, TICKS
from tests.costs import stages_run
from tests.large_samples import make_purchases
from tests.samples import LEDGER_ROWS, sample
from tests.support import assert_same_rows, make_table


def test_ledger_diff_needs_no_extra_scan_to_size_partitions(spark):
    changed, restored = (
        make_purchases(spark, *args).select(*LEDGER.columns)
        for args in ((1_000, 2), (900, 1))
    )
    with stages_run(spark) as stages:
        assert undone_changes(changed, restored, LEDGER).collect() == [
            ("ledger", "120503", 100, 900, 900, 900)
        ]
    assert sum(stage.rows_read for stage in stages) < 3 * 1_000


def test_ledger_diff_handles_null_codes_duplicate_ids_and_empty_input(spark):
    first_row = LEDGER_ROWS[0]
    null_code_row = LEDGER_ROWS[-1]
    changed = make_table(
        spark,
        LEDGER,
        [first_row, first_row, null_code_row[:-1] + ("2022-07-01",), (None, "200001")],
    )
    restored = make_table(
        spark, LEDGER, [first_row, null_code_row, null_code_row, (None, "200001")]
    )
    assert_same_rows(
        undone_changes(changed, restored, LEDGER).drop("table_name"),
        [("120503", 0, 0, 2, 8000), (None, -1, 2, 2, 40), ("200001", 0, 0, 1, None)],
    )
    assert undone_changes(changed.limit(0), restored, LEDGER).isEmpty()
