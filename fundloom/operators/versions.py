"""Slowly changing dimension (SCD Type 2) history of the fund attributes that merges overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from fundloom.operators.ordered import OrderedGroups, sum_of
from fundloom.sources.scratch import materialize

TRACKED_COLUMNS = ("name", "type", "expense_ratio")


def fund_versions(records: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Return a numbered version for each period in which a fund's name, type and expense ratio were unchanged.

    A version is valid from `valid_from` until `valid_to`, which is null for the current version.
    Records fetched at the same time are deduplicated by keeping the highest `record_id`.
    """
    snapshots = materialize(
        records.dropna(subset=["schema_code", *TRACKED_COLUMNS])
        .groupBy("schema_code", "fetched_at")
        .agg(max_by(struct(*TRACKED_COLUMNS), "record_id").alias("state"))
    )
    fund_groups = OrderedGroups(["schema_code"], ["fetched_at"], rows_per_block)
    with_previous = fund_groups.with_previous(fund_groups.split(snapshots), ["state"])
    changes = materialize(
        with_previous.filter(~col("state").eqNullSafe(col("previous.state"))).drop(
            "previous"
        )
    )
    versions = fund_groups.running(changes, version=sum_of(lit(1)))
    return fund_groups.with_next(versions, ["fetched_at"]).select(
        "schema_code",
        col("version").cast("int"),
        "state.*",
        col("fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
    )
