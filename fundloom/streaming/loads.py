"""Incrementally load the stored tables from streams of documents or flat records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fundloom.functions.dates import TimestampLike
from fundloom.operators.holdings import (
    REQUEST_COLUMNS,
    REQUEST_KEYS,
    get_required_requests,
    build_request_struct,
)
from fundloom.operators.joins import filter_new_rows
from fundloom.plans.checking import validate_dashboards, validate_documents
from fundloom.plans.deliveries import write_delivery
from fundloom.plans.reload import DEFAULT_OPTIONS, ReloadOptions, write_checked
from fundloom.schemas import PAYLOADS, STORED_TABLES, Table
from fundloom.sources.landing import stream_payloads
from fundloom.sources.scratch import ScratchDir
from fundloom.sources.warehouse import Warehouse
from fundloom.streaming.job import StreamJob, resolve_batch_time

REQUEST_SCHEMA = {
    "request": f"struct<{', '.join(f'{name}: string' for name in REQUEST_COLUMNS)}>"
}

# Every request required by the dashboards received so far.
REQUIRED_REQUESTS = Table("held_requests", REQUEST_SCHEMA)

# Documents that no dashboard requires yet. A batch reads bodies only from the directories it releases documents from.
DEFERRED_DOCUMENTS = Table(
    "early_documents", {**PAYLOADS.columns, **REQUEST_SCHEMA}, key=PAYLOADS.key
)


def delivery_job(
    records: DataFrame, root: str, table: Table, run_time: TimestampLike | None = None
) -> StreamJob:
    """Build a job that merges a stream of flat records into one stored table and quarantines invalid records."""

    def write_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        write_delivery(warehouse, batch, table, resolve_batch_time(run_time))

    return StreamJob(f"merge_{table.name}", records, root, write_batch)


def reload_job(
    payloads: DataFrame,
    root: str,
    run_time: TimestampLike | None = None,
    options: ReloadOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Build a job that reloads from a document stream, matching a full reload regardless of arrival order.

    A document that arrives before its dashboard is deferred until a dashboard requires it. A record
    that arrives before its fund's details is quarantined and retried when they arrive.
    """

    def write_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            dashboards = validate_dashboards(batch, scratch)
            required_documents = _route_documents(warehouse, batch, dashboards, scratch)
            validated = validate_documents(
                warehouse,
                dict.fromkeys(STORED_TABLES, required_documents),
                scratch,
                options.zone,
                retry=True,
            )
            write_checked(
                warehouse,
                required_documents,
                dashboards,
                validated,
                resolve_batch_time(run_time),
                options,
            )

    return StreamJob("reload", payloads, root, write_batch)


def reload_incremental(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    run_time: TimestampLike | None = None,
    options: ReloadOptions = DEFAULT_OPTIONS,
) -> None:
    """Load the files added to `landing_dir` since the last call, then stop."""
    reload_job(
        stream_payloads(spark, landing_dir), root, run_time, options
    ).run_available()


def _route_documents(
    warehouse: Warehouse, batch: DataFrame, holdings: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Record the batch's new requests, defer documents that are not yet required, and return those ready to load."""
    batch_requests = get_required_requests(holdings).select(
        build_request_struct().alias("request")
    )
    new_requests = filter_new_rows(
        batch_requests, warehouse.read_or_empty(REQUIRED_REQUESTS), ["request"]
    )
    released_documents = warehouse.delete(
        DEFERRED_DOCUMENTS, warehouse.append(REQUIRED_REQUESTS, new_requests)
    )
    responses = batch.filter(col("kind").isin(*REQUEST_KEYS)).withColumn(
        "request", build_request_struct()
    )
    required_requests = warehouse.read(REQUIRED_REQUESTS).withColumn(
        "is_held", lit(True)
    )
    documents = responses.join(required_requests, "request", "left").unionByName(
        released_documents.withColumn("is_held", lit(True))
    )
    # Five downstream steps read these documents. Without staging, each would repeat both joins and scan the bodies of all kinds.
    staged_documents = scratch.stage_by(documents, "is_held", "kind")
    warehouse.upsert(
        DEFERRED_DOCUMENTS, staged_documents.filter(col("is_held").isNull()).distinct()
    )
    return staged_documents.filter("is_held").drop("is_held", "request")
