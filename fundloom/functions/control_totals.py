"""Control totals for reconciling a copy of a stored table with its source."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fundloom.schemas import FUNDS, LEDGER, TICKS, Table

VALUE_COLUMNS = {FUNDS: "nav", LEDGER: "total_amount", TICKS: "tick_value"}


def table_name(table: Table) -> Column:
    """Return the table name as a literal column for labelling report rows."""
    return lit(table.name).alias("table_name")


def row_count() -> Column:
    """Count rows, including duplicates."""
    return count("*").alias("row_count")


def value_sum(table: Table) -> Column:
    """Return the exact sum of the table's value column, in a decimal type common to all three tables."""
    return F.sum(VALUE_COLUMNS[table]).cast("decimal(38,4)").alias("value_sum")
