"""Sandbox helpers for running write jobs without modifying their source tables."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import SparkSession

from fundloom.schemas import TYPE_OVERRIDES, Table
from fundloom.sources.scratch import ScratchDir
from fundloom.sources.snapshots import copy_tables
from fundloom.sources.warehouse import Warehouse

# Sandbox runs default to a fixed timestamp so that they are reproducible.
RUN_TIME = datetime(2022, 7, 1)


def create_sandbox(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = ()
) -> str:
    """Create a warehouse seeded with `tables` from `data_dir` and return its root, which is deleted on exit."""
    source = Warehouse(spark, data_dir)
    sandbox = Warehouse(spark, ScratchDir(spark).uri)
    for table in filter(source.has, tables):
        sandbox.assign(table, source.locations(table))
    sandbox.publish()
    return sandbox.root


def copy_to_sandbox(spark: SparkSession, data_dir: str) -> str:
    """Create a recovery test sandbox with the source's type overrides and physical copies of its stored tables."""
    root = create_sandbox(spark, data_dir, [TYPE_OVERRIDES])
    copy_tables(Warehouse(spark, data_dir), Warehouse(spark, root))
    return root


class InjectedFailure(Exception):
    """Raised to abort a job partway through a recovery test."""


def stop_after(table: Table) -> None:
    """Abort the job at the first table it reports. Use as a progress callback."""
    raise InjectedFailure(table.name)
