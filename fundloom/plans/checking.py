"""Validation stage of a reload: parse the documents for current holdings into typed, validated records.

Each document is parsed once. Validated records are staged partitioned by rejection reason, so the merge
reads only valid records, and the quarantine and strict mode only rejects. This stage modifies no tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from fundloom.concurrency import map_concurrently
from fundloom.operators.normalize import (
    classify_funds,
    normalize_funds,
    normalize_ticks,
    normalize_transactions,
)
from fundloom.operators.quality import (
    BAD_NAME,
    MALFORMED,
    filter_valid_records,
    validate_records,
)
from fundloom.plans.quarantine import LINEAGE_COLUMNS, get_retryable_entries
from fundloom.schemas import FUNDS, LEDGER, TICKS, TYPE_OVERRIDES, Table
from fundloom.sources.documents import (
    DASHBOARD,
    DETAILS,
    HISTORY,
    MALFORMED_POSITION,
    TRANSACTIONS,
    entry_to_json,
    read_entries,
    with_fields,
)
from fundloom.sources.landing import MISNAMED
from fundloom.sources.scratch import ScratchDir
from fundloom.sources.warehouse import Warehouse

# Source document kind for each stored table.
DOCUMENT_KINDS = {FUNDS: DETAILS, LEDGER: TRANSACTIONS, TICKS: HISTORY}


def validate_dashboards(payloads: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return all dashboard holdings, plus a rejected row for each malformed dashboard and misnamed file."""
    holdings = with_fields(
        read_entries(payloads, DASHBOARD, keep_malformed=True), DASHBOARD
    )
    unvalidated = holdings.withColumns(
        {"schema_code": col("scheme_code"), "reason": lit(None)}
    )
    misnamed = payloads.filter(col("kind") == MISNAMED).withColumn(
        "position", lit(MALFORMED_POSITION)
    )
    misnamed_rejects = misnamed.select(
        *LINEAGE_COLUMNS, lit(BAD_NAME).alias("reason"), col("body").alias("content")
    )
    return scratch.stage_by(
        _with_reject_details(unvalidated).unionByName(
            misnamed_rejects, allowMissingColumns=True
        ),
        "reason",
    )


def validate_documents(
    warehouse: Warehouse,
    documents: Mapping[Table, DataFrame],
    scratch: ScratchDir,
    zone: str,
    retry: bool = False,
) -> dict[Table, DataFrame]:
    """Parse and validate documents, returning the records and their validation results by target table.

    Fund codes are validated against the stored funds and the valid funds in these documents. With
    `retry`, records quarantined for an unknown fund are revalidated if that fund is now known.
    """
    validated = {}
    fact_tables = [table for table in documents if table is not FUNDS]
    funds = warehouse.read_or_empty(FUNDS).select("schema_code")
    if FUNDS in documents:
        details = with_fields(
            read_entries(documents[FUNDS], DETAILS, keep_malformed=True), DETAILS
        )
        records = classify_funds(
            normalize_funds(details), warehouse.read_or_empty(TYPE_OVERRIDES)
        )
        validated[FUNDS] = scratch.stage_by(
            _with_reject_details(validate_records(records, FUNDS)), "reason"
        )
        if fact_tables:
            new_funds = (
                filter_valid_records(validated[FUNDS])
                .select("schema_code")
                .subtract(funds)
            )
            funds = scratch.stage(funds.unionByName(new_funds))

    def validate_fact_records(table: Table) -> DataFrame:
        kind = DOCUMENT_KINDS[table]
        entries = read_entries(documents[table], kind, keep_malformed=True)
        if retry:
            entries = entries.unionByName(get_retryable_entries(warehouse, kind, funds))
        normalize = normalize_transactions if table is LEDGER else normalize_ticks
        validation_results = validate_records(
            normalize(with_fields(entries, kind), zone), table, funds
        )
        return scratch.stage_by(_with_reject_details(validation_results), "reason")

    return validated | map_concurrently(
        warehouse.spark, validate_fact_records, fact_tables
    )


def _with_reject_details(validated: DataFrame) -> DataFrame:
    """Set the rejection reason for malformed documents, and keep raw `content` for rejected rows only."""
    reason = when(col("position") == MALFORMED_POSITION, MALFORMED).otherwise(
        col("reason")
    )
    content = when(reason.isNotNull(), entry_to_json(col("entry")))
    return validated.withColumns({"reason": reason, "content": content}).drop("entry")
