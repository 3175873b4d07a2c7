"""End-to-end CLI tests, from landed files to a saved report."""

from fundloom.cli import main
from fundloom.schemas import FUNDS, INCOMING_FUNDS
from fundloom.sources.warehouse import read_table
from tests.samples import (
    make_dashboard,
    make_payloads,
    order,
    make_transactions_page,
    store_samples,
)
from tests.support import assert_same_rows, make_table


def test_report_settings_are_converted_to_their_types(spark, root, capsys):
    store_samples(spark, root)
    settings = [
        "--set",
        "start=2019-03-27",
        "--set",
        "years=1",
        "--set",
        "codes=120503,300001",
    ]
    assert main(["report", "endpoint_prices", "--tables", root, *settings]) == 0
    output = capsys.readouterr().out
    assert "46.2936" in output and "200002" not in output


def test_user_errors_print_message_and_return_exit_code_one(spark, root, capsys):
    assert main(["report", "fund_cagr", "--tables", root, "--set", "yeras=2"]) == 1
    assert "start, years" in capsys.readouterr().err
    assert main(["report", "fund_cagr", "--tables", root]) == 1
    assert "no table 'ticks'" in capsys.readouterr().err


def test_invalid_setting_type_prints_error(root, capsys):
    assert main(["report", "fund_cagr", "--tables", root, "--set", "years=two"]) == 1
    assert "'two'" in capsys.readouterr().err


def test_strict_merge_fails_on_records_default_merge_quarantines(spark, root, tmp_path):
    rows = [
        (1, "2022-04-01", "A", "A Fund", "debt", 1, 1),
        (2, "2022-04-01", "B", "B Fund", "hybrid", 1, 1),
    ]
    make_table(spark, INCOMING_FUNDS, rows).write.parquet(str(tmp_path / "delivery"))
    command = ["merge", "funds", str(tmp_path / "delivery"), "--tables", root]
    assert main([*command, "--strict"]) == 1
    assert main(command) == 0
    assert_same_rows(read_table(spark, root, FUNDS).select("schema_code"), [("A",)])


def test_list_describes_every_report(capsys):
    assert main(["list"]) == 0
    assert "invested_by_type            The investment split" in capsys.readouterr().out
