"""Test that fund suggestions do not broadcast account-level tables through the driver. Holdings are synthetic."""

from fundloom.models.suggestions import suggest_funds
from fundloom.schemas import FUNDS
from tests.support import make_table


def test_account_tables_are_not_broadcast_even_when_small(spark, capsys):
    holdings = spark.range(300).selectExpr(
        "string(id DIV 3) AS account", "string(id % 7) AS schema_code"
    )
    suggest_funds(
        holdings, make_table(spark, FUNDS, [(str(code),) for code in range(7)])
    ).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    account_joins = [line for line in joins if "account" in line or "standing" in line]
    assert len(account_joins) == 2
    assert all("SortMergeJoin" in line for line in account_joins)
