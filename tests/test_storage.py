"""Test warehouse versioning, upserts, sandboxes, compaction and scratch directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fundloom.plans.deliveries import load_delivery
from fundloom.plans.maintenance import compact_tables
from fundloom.queries.trial import create_sandbox
from fundloom.schemas import (
    FUNDS,
    INCOMING_TICKS,
    LEDGER,
    PAYLOADS,
    STORED_TABLES,
    TICKS,
    Table,
)
from fundloom.sources.scratch import ScratchDir, get_checkpoint_dir
from fundloom.sources.warehouse import Warehouse, read_table
from tests.samples import RUN_TIME, sample, store_samples
from tests.support import assert_same_rows, make_table

KEYED_TABLE = Table("keyed", {"key": "string", "value": "int"}, key=("key",))
APPEND_TABLE = Table("growing", KEYED_TABLE.columns)


def add(warehouse, table, *rows):
    write = warehouse.upsert if table.key else warehouse.append
    write(table, make_table(warehouse.spark, table, rows).coalesce(1))


def test_readers_see_only_published_writes_with_snapshot_isolation(spark, root):
    writer = Warehouse(spark, root)
    add(writer, KEYED_TABLE, ("a", 1))
    with pytest.raises(FileNotFoundError, match="keyed"):
        read_table(spark, root, KEYED_TABLE)
    writer.publish()
    reader = Warehouse(spark, root)
    add(writer, KEYED_TABLE, ("a", 2))
    writer.publish()
    assert_same_rows(reader.read(KEYED_TABLE), [("a", 1)])
    assert_same_rows(read_table(spark, root, KEYED_TABLE), [("a", 2)])


def test_second_concurrent_writer_fails_to_publish(spark, root):
    first_writer = Warehouse(spark, root)
    second_writer = Warehouse(spark, root)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_upsert_keeps_latest_row_per_key_including_null_keys(spark, root):
    warehouse = Warehouse(spark, root)
    batches = [
        [("a", 0), (None, 0), ("b", 0)],
        [(None, 1), ("c", 1)],
        [("c", 2)],
        [("a", 3)],
        [("a", 4)],
    ]
    for rows in batches:
        add(warehouse, KEYED_TABLE, *rows)
        add(warehouse, APPEND_TABLE, *rows)
    assert_same_rows(
        warehouse.read(KEYED_TABLE), [("a", 4), (None, 1), ("b", 0), ("c", 2)]
    )
    assert_same_rows(
        warehouse.read(APPEND_TABLE), [row for rows in batches for row in rows]
    )
    assert_same_rows(
        spark.read.parquet(*warehouse.locations(KEYED_TABLE)),
        warehouse.read(KEYED_TABLE),
    )


def test_sandbox_writes_do_not_modify_source(spark, tmp_path):
    source_dir = tmp_path / "funds" / "source 100%"
    sample(spark, FUNDS).write.parquet(str(source_dir / "funds.parquet"))
    original_paths = sorted(source_dir.rglob("*"))
    sandbox = Warehouse(spark, create_sandbox(spark, str(source_dir), STORED_TABLES))
    add(sandbox, FUNDS, ("new",), ("120503", "Renamed"))
    assert sandbox.publish() == []
    assert sandbox.read(FUNDS).count() == 6
    assert not sandbox.has(LEDGER)
    assert sorted(source_dir.rglob("*")) == original_paths


def test_compaction_merges_all_rows_into_one_directory(spark, root):
    warehouse = store_samples(spark, root, FUNDS)
    add(warehouse, FUNDS, ("120503", "Renamed"))
    warehouse.publish()
    replaced_dirs = compact_tables(spark, root)
    compacted = Warehouse(spark, root)
    assert_same_rows(compacted.read(FUNDS), warehouse.read(FUNDS))
    assert len(compacted.locations(FUNDS)) == 1
    assert replaced_dirs == sorted(warehouse.locations(FUNDS))


def test_scratch_dir_is_created_under_checkpoint_dir_and_deletes_only_itself(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    with ScratchDir(spark) as scratch:
        scratch_dir = Path(urlparse(scratch.uri).path)
        assert scratch.stage(spark.range(3)).count() == 3
    assert scratch_dir.parent == checkpoint_dir
    assert checkpoint_dir.exists() and not scratch_dir.exists()


def test_checkpoint_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
