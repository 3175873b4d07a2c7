"""Quarantine tables that store rejected input with its lineage, raw content and rejection reason."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fundloom.functions.dates import TimestampLike, timestamp_literal
from fundloom.functions.key_filter import bloom_filter_condition
from fundloom.operators.joins import union_all
from fundloom.operators.quality import (
    UNKNOWN_FUND,
    filter_valid_records,
    filter_rejected_records,
)
from fundloom.schemas import TIMESTAMP_TYPE, Table
from fundloom.sources.documents import MALFORMED_POSITION, entry_from_json
from fundloom.sources.warehouse import Warehouse

LINEAGE_COLUMNS = {
    "payload_id": "bigint",
    "position": "int",
    "kind": "string",
    "request_key": "string",
    "folio_number": "string",
    "fetched_at": TIMESTAMP_TYPE,
}
VALIDATION_RESULT_COLUMNS = {
    **LINEAGE_COLUMNS,
    "schema_code": "string",
    "reason": "string",
    "content": "string",
}

# Rejected documents and document records. `resolved_at` is set once a later run loads the record.
DOCUMENT_REJECTS = Table(
    "document_rejects",
    {**VALIDATION_RESULT_COLUMNS, "resolved_at": TIMESTAMP_TYPE},
    key=("payload_id", "position"),
)

# The raw, unmodified body of each document that contains a rejected record.
REJECTED_BODIES = Table(
    "rejected_bodies", {"payload_id": "bigint", "body": "string"}, key=("payload_id",)
)

# Rejected flat records. `table_name` is the target table.
RECORD_REJECTS = Table(
    "record_rejects",
    {
        "table_name": "string",
        "record_id": "bigint",
        "fetched_at": TIMESTAMP_TYPE,
        "reason": "string",
        "content": "string",
    },
    key=("table_name", "record_id"),
)


class RejectedInputError(ValueError):
    """Raised when a strict run finds invalid input, before any table is modified."""


def raise_on_rejects(validated_dfs: Iterable[DataFrame]) -> None:
    """Raise `RejectedInputError` with counts by rejection reason if any row failed validation."""
    counts = (
        union_all(filter_rejected_records(df).select("reason") for df in validated_dfs)
        .groupBy("reason")
        .count()
        .collect()
    )
    if counts:
        raise RejectedInputError(
            "rejected input: "
            + ", ".join(f"{n} {reason}" for reason, n in sorted(counts))
        )


def get_unresolved_rejects(warehouse: Warehouse) -> DataFrame:
    """Return the rejected documents and records that no later run has loaded."""
    return warehouse.read_or_empty(DOCUMENT_REJECTS).filter(col("resolved_at").isNull())


def quarantine_documents(
    warehouse: Warehouse,
    payloads: DataFrame,
    validated_dfs: Iterable[DataFrame],
    run_time: TimestampLike,
) -> DataFrame:
    """Upsert and return this run's rejects, and mark earlier rejects that now pass validation as resolved."""
    key = list(DOCUMENT_REJECTS.key)
    validation_results = union_all(
        df.select(*VALIDATION_RESULT_COLUMNS) for df in validated_dfs
    )
    rows = filter_rejected_records(validation_results).withColumn(
        "resolved_at", lit(None)
    )
    if warehouse.has(DOCUMENT_REJECTS):
        resolved = get_unresolved_rejects(warehouse).join(
            filter_valid_records(validation_results).select(key), key
        )
        rows = rows.unionByName(
            resolved.withColumn("resolved_at", timestamp_literal(run_time))
        )
    rejects = warehouse.upsert(DOCUMENT_REJECTS, rows.distinct()).filter(
        col("resolved_at").isNull()
    )
    rejected_records = rejects.filter(col("position") != MALFORMED_POSITION)
    rejects_without_body = rejected_records.join(
        warehouse.read_or_empty(REJECTED_BODIES), "payload_id", "anti"
    )
    candidate_payloads = payloads.filter(
        bloom_filter_condition(rejected_records.select("payload_id"))
    )
    warehouse.append(
        REJECTED_BODIES,
        candidate_payloads.join(
            rejects_without_body, "payload_id", "semi"
        ).dropDuplicates(["payload_id"]),
    )
    return rejects


def get_retryable_entries(
    warehouse: Warehouse, kind: str, funds: DataFrame
) -> DataFrame:
    """Return the entries quarantined only for an unknown fund that is now present in `funds`."""
    unknown_fund_rejects = get_unresolved_rejects(warehouse).filter(
        (col("kind") == kind) & (col("reason") == UNKNOWN_FUND)
    )
    entry = entry_from_json(col("content")).alias("entry")
    return unknown_fund_rejects.join(funds, "schema_code", "semi").select(
        *LINEAGE_COLUMNS, entry
    )
