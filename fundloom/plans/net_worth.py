"""Compute household net worth from landed documents without modifying the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, min_by, struct

from fundloom.functions.flows import is_purchase, signed_flow
from fundloom.operators.holdings import folio_households
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.merge import with_arrival_order
from fundloom.operators.quality import filter_valid_records
from fundloom.plans.reload import check_held
from fundloom.schemas import FUNDS, LEDGER, NET_MONEY_TYPE, NET_UNITS_TYPE
from fundloom.sources.scratch import ScratchDir
from fundloom.sources.warehouse import Warehouse


def household_net_worth(payloads: DataFrame, root: str) -> DataFrame:
    """Return the purchased fund count, net amount invested and market value per household and asset type.

    Only transactions that pass reload validation are included. Each counts once, even if it was re-sent
    or several accounts list its folio. Asset types and NAVs match those a reload would store.
    """
    warehouse = Warehouse(payloads.sparkSession, root)
    _, validated = check_held(
        warehouse, payloads, [FUNDS, LEDGER], ScratchDir(warehouse.spark), "UTC"
    )
    valid_records = {
        table: with_arrival_order(
            filter_valid_records(df), "payload_id", col("position")
        )
        for table, df in validated.items()
    }

    household_txns = skew_safe_join(
        _deduplicate_transactions(valid_records[LEDGER]),
        folio_households(payloads),
        "folio_number",
        "inner",
    )
    positions = household_txns.groupBy("household", "schema_code").agg(
        F.sum(signed_flow("total_amount")).cast(NET_MONEY_TYPE).alias("invested"),
        F.sum(signed_flow("qty")).cast(NET_UNITS_TYPE).alias("qty_owned"),
        bool_or(is_purchase()).alias("was_purchased"),
    )
    funds = _latest_funds(warehouse.read_or_empty(FUNDS), valid_records[FUNDS])
    return (
        skew_safe_join(positions.filter("was_purchased"), funds, "schema_code", "inner")
        .groupBy("household", "type")
        .agg(
            count("*").alias("fund_count"),
            F.sum("invested").alias("invested"),
            F.sum(col("qty_owned") * col("nav")).alias("current_value"),
        )
    )


def _deduplicate_transactions(records: DataFrame) -> DataFrame:
    """Deduplicate by `txn_id`, taking fund, type and folio from the first arrival and amounts from the last."""
    deduplicated = records.groupBy("txn_id").agg(
        min_by(struct("schema_code", "txn_type", "folio_number"), "arrival").alias(
            "first"
        ),
        max_by(struct("qty", "total_amount"), "arrival").alias("last"),
    )
    return deduplicated.select("first.*", "last.*")


def _latest_funds(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each fund's latest type and NAV. Stored rows have a null `arrival`, so incoming records take precedence."""
    versions = stored.unionByName(incoming, allowMissingColumns=True)
    latest = versions.groupBy("schema_code").agg(
        F.max(struct("arrival", "type", "nav")).alias("latest")
    )
    return latest.select("schema_code", "latest.type", "latest.nav")
