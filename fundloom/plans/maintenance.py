"""Warehouse table maintenance."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from fundloom.schemas import ARRIVAL_TABLES, STORED_TABLES, Table
from fundloom.sources.warehouse import Warehouse


def compact_tables(
    spark: SparkSession,
    root: str,
    tables: Iterable[Table] = (*STORED_TABLES, *ARRIVAL_TABLES.values()),
) -> list[str]:
    """Compact the small files left by incremental loads and return the superseded directories."""
    warehouse = Warehouse(spark, root)
    for table in filter(warehouse.has, tables):
        warehouse.replace(table, warehouse.read(table).hint("rebalance"))
    return warehouse.publish()
