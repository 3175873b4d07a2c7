"""Dashboard holdings: the documents they require and how they change over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    from_json,
    inline,
    lit,
    max_by,
    nullif,
    size,
    struct,
    to_json,
    transform,
    when,
)

from fundloom.operators.components import connected_components
from fundloom.operators.joins import skew_safe_join, union_all
from fundloom.operators.ordered import OrderedGroups
from fundloom.operators.portfolio import units_held
from fundloom.sources.documents import (
    DASHBOARD,
    DETAILS,
    HISTORY,
    TRANSACTIONS,
    entry_to_struct,
    parse_documents,
    read_holdings,
)
from fundloom.sources.scratch import materialize

# For each request kind, maps its key columns to the holding fields that populate them.
REQUEST_KEYS = {
    DETAILS: {"request_key": "search_id"},
    TRANSACTIONS: {"request_key": "scheme_code", "folio_number": "folio_number"},
    HISTORY: {"request_key": "scheme_code"},
}
REQUEST_COLUMNS = ("kind", "request_key", "folio_number")

# A page with this many transactions is full, so another page is expected.
PAGE_SIZE = 50


def holding_keys(holdings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of the given holding columns (e.g. search IDs), dropping rows with nulls."""
    return holdings.select(*columns).dropna().distinct()


def get_required_requests(holdings: DataFrame) -> DataFrame:
    """Return the distinct requests (`kind`, `request_key`, `folio_number`) required by the holdings."""

    def build_request(kind: str, key_mapping: dict[str, str]) -> Column:
        folio = (
            col(key_mapping["folio_number"])
            if "folio_number" in key_mapping
            else lit(None).cast("string")
        )
        return struct(
            lit(kind).alias("kind"),
            col(key_mapping["request_key"]).alias("request_key"),
            folio.alias("folio_number"),
        )

    requests = holdings.select(
        inline(array(*(build_request(*item) for item in REQUEST_KEYS.items())))
    )
    has_folio_if_needed = (col("kind") != TRANSACTIONS) | col(
        "folio_number"
    ).isNotNull()
    return requests.filter(
        col("request_key").isNotNull() & has_folio_if_needed
    ).distinct()


def held_payloads(payloads: DataFrame, holdings: DataFrame, kind: str) -> DataFrame:
    """Return the payloads of the given kind whose request keys match a holding."""
    key_mapping = REQUEST_KEYS[kind]
    required_keys = holding_keys(holdings, list(key_mapping.values())).toDF(
        *key_mapping
    )
    return skew_safe_join(
        payloads.filter(col("kind") == kind), required_keys, list(key_mapping), "semi"
    )


def build_request_struct() -> Column:
    """Build a struct identifying a document's request. The folio is set only for transaction requests."""
    folio = when(col("kind") == TRANSACTIONS, col("folio_number"))
    return struct("kind", "request_key", folio.alias("folio_number"))


def fetch_list(payloads: DataFrame) -> DataFrame:
    """Return each request required by the holdings, with counts of landed and usable responses."""
    response_stats = (
        union_all(parse_documents(payloads, kind) for kind in REQUEST_KEYS)
        .withColumn("usable_at", when(col("entries").isNotNull(), col("fetched_at")))
        .groupBy(build_request_struct().alias("request"))
        .agg(
            count("*").alias("landed"),
            count("usable_at").alias("usable"),
            F.max("usable_at").alias("last_usable_at"),
        )
    )
    required_requests = get_required_requests(read_holdings(payloads)).withColumn(
        "request", build_request_struct()
    )
    return (
        required_requests.join(response_stats, "request", "left")
        .drop("request")
        .fillna(0, ["landed", "usable"])
    )


def incomplete_fetches(payloads: DataFrame) -> DataFrame:
    """Find transaction fetches that may omit older orders because a page is missing or the last page is full."""
    fetch_keys = ["folio_number", "request_key", "fetched_at"]
    pages = (
        parse_documents(
            payloads.dropna(subset=fetch_keys).filter(col("page_no") >= 0), TRANSACTIONS
        )
        .filter(col("entries").isNotNull())
        .select(
            *fetch_keys,
            "page_no",
            when(size("entries") >= PAGE_SIZE, col("page_no")).alias("full_page_no")
        )
    )
    fetches = pages.groupBy(fetch_keys).agg(
        F.max("page_no").alias("last_page"),
        (F.max("page_no") - count_distinct("page_no") + 1).alias("missing_pages"),
        F.max("full_page_no").eqNullSafe(F.max("page_no")).alias("more_expected"),
    )
    return fetches.filter((col("missing_pages") > 0) | col("more_expected"))


def account_dashboards(payloads: DataFrame) -> DataFrame:
    """Return well-formed dashboards that have an `account`, with `holdings` as (folio, scheme code) pairs."""
    dashboards = parse_documents(
        payloads.filter(col("request_key").isNotNull()), DASHBOARD
    )
    return dashboards.filter(col("entries").isNotNull()).select(
        col("request_key").alias("account"),
        "fetched_at",
        "payload_id",
        transform(
            "entries",
            lambda entry: entry_to_struct(entry, "folio_number", "scheme_code"),
        ).alias("holdings"),
    )


def current_holdings(payloads: DataFrame) -> DataFrame:
    """Return the distinct (`account`, `schema_code`) pairs from each account's latest well-formed dashboard."""
    latest_holdings = (
        account_dashboards(payloads)
        .groupBy("account")
        .agg(
            max_by("holdings.scheme_code", struct("fetched_at", "payload_id")).alias(
                "codes"
            )
        )
    )
    return latest_holdings.select(
        "account", explode(array_distinct("codes")).alias("schema_code")
    ).dropna()


def holdings_changes(
    payloads: DataFrame, rows_per_block: int | None = None
) -> DataFrame:
    """Return the holdings "added" or "removed" between consecutive dashboards for each account."""
    valid_holdings = F.filter(
        "holdings", lambda holding: holding["scheme_code"].isNotNull()
    )
    # Serialize to JSON because array_except hashes strings but compares structs pairwise.
    holdings_json = transform(valid_holdings, lambda holding: to_json(holding))
    dashboards = materialize(
        account_dashboards(payloads).withColumn("holdings", holdings_json)
    )
    ordering = OrderedGroups(["account"], ["fetched_at", "payload_id"], rows_per_block)
    dashboard_pairs = ordering.with_previous(ordering.split(dashboards), ["holdings"])

    def build_diff(change_type: str, left_column: str, right_column: str) -> Column:
        return struct(
            lit(change_type).alias("change"),
            array_except(left_column, right_column).alias("pairs"),
        )

    diffs = array(
        build_diff("added", "holdings", "previous.holdings"),
        build_diff("removed", "previous.holdings", "holdings"),
    )
    document_columns = ["payload_id", "account", "fetched_at"]
    changes = dashboard_pairs.select(*document_columns, inline(diffs)).withColumn(
        "pair", explode("pairs")
    )
    parsed_holding = from_json("pair", "folio_number string, scheme_code string")
    return changes.select(*document_columns, inline(array(parsed_holding)), "change")


def holdings_vs_ledger(payloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile the funds listed on the latest dashboards against open positions in the ledger."""
    listed_funds = (
        current_holdings(payloads)
        .groupBy("schema_code")
        .agg(count("*").alias("account_count"))
    )
    positions = units_held(ledger.filter(col("schema_code").isNotNull()))
    is_listed = col("account_count") > 0
    is_owned = col("qty_owned") > 0
    status = (
        when(is_listed & is_owned, "both")
        .when(is_listed, "listed_only")
        .otherwise("owned_only")
    )
    funds = listed_funds.join(positions, "schema_code", "full").fillna(
        0, ["account_count"]
    )
    return funds.filter(is_listed | is_owned).withColumn("status", status)


def linked_accounts(payloads: DataFrame) -> DataFrame:
    """Group accounts that share folios, directly or transitively, into households.

    A household is identified by its minimum account ID. Each account is linked only to the minimum
    account ID of each of its folios, so a folio shared by n accounts produces n edges rather than n squared.
    """
    return _assign_households(_get_account_folios(payloads))


def folio_households(payloads: DataFrame) -> DataFrame:
    """Map each `folio_number` listed by an account to its `household`; see `linked_accounts`."""
    account_folios = _get_account_folios(payloads)
    owners = (
        account_folios.dropna()
        .groupBy(col("folio").alias("folio_number"))
        .agg(F.min("account").alias("account"))
    )
    return skew_safe_join(owners, _assign_households(account_folios), "account").select(
        "folio_number", "household"
    )


def _get_account_folios(payloads: DataFrame) -> DataFrame:
    account_folios = account_dashboards(payloads).select(
        "account", explode_outer("holdings.folio_number").alias("folio")
    )
    return materialize(
        account_folios.withColumn("folio", nullif("folio", lit(""))).distinct()
    )


def _assign_households(account_folios: DataFrame) -> DataFrame:
    owners = (
        account_folios.dropna().groupBy("folio").agg(F.min("account").alias("owner"))
    )
    edges = materialize(
        skew_safe_join(account_folios, owners, "folio").select("account", "owner")
    )
    accounts = materialize(
        edges.groupBy("account")
        .agg(count_if(col("owner") == col("account")).alias("folios_owned"))
        .join(connected_components(edges).toDF("account", "leader"), "account", "left")
        .withColumn("leader", coalesce("leader", "account"))
    )
    households = accounts.groupBy("leader").agg(
        F.min("account").alias("household"),
        count("*").alias("account_count"),
        F.sum("folios_owned").alias("folio_count"),
    )
    return skew_safe_join(accounts, households, "leader").drop("leader", "folios_owned")
