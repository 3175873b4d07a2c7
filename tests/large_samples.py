"""A synthetic ledger that is much larger than the batches merged into it."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.schemas import LEDGER
from fundloom.sources.scratch import materialize
from fundloom.sources.warehouse import Warehouse
from tests.samples import store_samples

LEDGER_ROWS = 60_000

# Too many keys to rely on a broadcast join.
BATCH_ROWS = 6_000


def make_purchases(spark: SparkSession, num_rows: int, amount: int) -> DataFrame:
    """Build purchases T0, T1 and so on, with both the ledger and delivery columns."""
    purchases = spark.range(num_rows).selectExpr(
        "id AS record_id",
        "'F1' AS folio_number",
        "concat('T', id) AS txn_id",
        "'120503' AS schema_code",
        "'PURCHASE' AS txn_type",
        *(f"{amount} AS {name}" for name in ("txn_price", "qty", "total_amount")),
        *(
            f"TIMESTAMP_NTZ '2020-01-01' AS {name}"
            for name in ("fetched_at", "txn_date", "created_at", "updated_at")
        ),
    )
    return materialize(purchases)


def store_large_ledger(spark: SparkSession, root: str) -> Warehouse:
    """Publish the sample tables with a ledger of `LEDGER_ROWS` purchases, each with an amount of 1."""
    warehouse = store_samples(spark, root)
    warehouse.replace(LEDGER, make_purchases(spark, LEDGER_ROWS, 1))
    warehouse.publish()
    return warehouse
