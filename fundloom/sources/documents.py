"""Flatten the four kinds of landed JSON document into one row per record.

    dashboard     an account's holdings         investments.portfolio_schemes[]
    details       one fund                      the root object
    transactions  one page of a folio's orders  data.transaction_list[]
    history       one fund's prices             folio.data[], as [epoch milliseconds, NAV]

A document is malformed if its body is not exactly one JSON object or lacks the expected array. A
malformed entry does not affect other entries, and duplicate fields resolve to the last non-null
value. Fields are returned as strings, with numbers exactly as they were written;
`fundloom.operators.normalize` casts them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    inline,
    json_tuple,
    lit,
    md5,
    posexplode,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)

DASHBOARD = "dashboard"
DETAILS = "details"
TRANSACTIONS = "transactions"
HISTORY = "history"

# JSON path to the records in each kind of document.
LIST_PATHS = {
    DASHBOARD: ("investments", "portfolio_schemes"),
    DETAILS: (),
    TRANSACTIONS: ("data", "transaction_list"),
    HISTORY: ("folio", "data"),
}

# Record fields for each kind of document; price pair fields are positional.
RECORD_FIELDS = {
    DASHBOARD: ("search_id", "folio_number", "scheme_code"),
    DETAILS: ("scheme_code", "scheme_name", "expense_ratio", "nav"),
    TRANSACTIONS: (
        "transaction_id",
        "scheme_code",
        "transaction_type",
        "transaction_time",
        "transaction_price",
        "units",
        "transaction_amount",
    ),
    HISTORY: ("epoch_ms", "nav"),
}

# Sentinel position for the single row that represents a malformed document.
MALFORMED_POSITION = -1

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Spark's parser round-trips numbers through a double and returns both nested JSON and strings as text.
# So before parsing, numbers and strings that could be mistaken for JSON are encoded as strings with this prefix.
VALUE_MARKER = "="
STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
AMBIGUOUS_PREFIX = rf"[\[{{\\ {VALUE_MARKER}]"
SAFE_TOKENS = (
    r'(?:[^"\-\d]++|[1-9]\d*+(?![.eE])'
    rf'|"(?!{AMBIGUOUS_PREFIX}){STRING_CONTENT}"|"{STRING_CONTENT}"(?=\s*+:))*+'
)
UNSAFE_VALUE = rf'\G({SAFE_TOKENS})(?:"({STRING_CONTENT})"|({NUMBER}))(?=\s*+[,\]}}])'


def parse_documents(payloads: DataFrame, kind: str) -> DataFrame:
    """Parse documents of one kind, adding `entries`: an array of their records, or null if malformed.

    Read an entry with `with_fields`, `entry_to_struct` or `entry_to_json`.
    """
    path = LIST_PATHS[kind]
    schema = reduce(
        lambda inner, name: f"struct<{name}: {inner}>", reversed(path), "array<string>"
    )

    def get_entries(index: int) -> Column:
        root = get("roots", index)
        return (
            reduce(lambda node, name: node[name], path, root) if path else array(root)
        )

    # Spark stops reading after the first JSON value, so wrap the body in an array between two sentinel documents.
    # Each sentinel's only entry is the body's hash, which a body that breaks out of the array cannot forge.
    body_hash = md5("body")
    template = (
        reduce(lambda inner, name: f'{{"{name}":{inner}}}', reversed(path), '["%1$s"]')
        if path
        else '"%1$s"'
    )
    wrapped = format_string(
        f'{{"roots":[{template},%2$s,{template}]}}',
        body_hash,
        entry_from_json(col("body")),
    )
    parsed = from_json(
        wrapped,
        f"roots array<{schema if path else 'string'}>, unparsed string",
        STRICT_JSON,
    )
    sentinels_match = (
        (size("roots") == 3)
        & (get_entries(0) == array(body_hash))
        & (get_entries(2) == get_entries(0))
    )
    is_single_object = (
        col("unparsed").isNull() & sentinels_match & col("body").rlike(r"\A\s*\{")
    )
    # The generator blocks predicate pushdown, so downstream filters do not cause the body to be parsed again.
    documents = payloads.filter(col("kind") == kind).select("*", inline(array(parsed)))
    return documents.select(
        *payloads.columns, when(is_single_object, get_entries(1)).alias("entries")
    )


def read_entries(
    payloads: DataFrame, kind: str, keep_malformed: bool = False
) -> DataFrame:
    """Return one row per record, with its document's keys, zero-based `position` and `entry`.

    With `keep_malformed`, a malformed document produces one row at `MALFORMED_POSITION` containing its body.
    """
    entries = col("entries")
    if keep_malformed:
        entries = coalesce(entries, array(concat(lit(VALUE_MARKER), "body")))
    documents = parse_documents(payloads, kind).select(
        "payload_id",
        "kind",
        "request_key",
        "folio_number",
        "fetched_at",
        col("entries").isNull().alias("is_malformed"),
        entries.alias("entries"),
    )
    position = when(col("is_malformed"), MALFORMED_POSITION).otherwise(col("position"))
    return (
        documents.select("*", posexplode("entries").alias("position", "entry"))
        .withColumn("position", position)
        .drop("entries", "is_malformed")
    )


def with_fields(entries: DataFrame, kind: str) -> DataFrame:
    """Add a string column for each record field of `kind`. Missing fields and JSON nulls become null."""
    field_names = RECORD_FIELDS[kind]
    if kind == HISTORY:
        pair = array(from_json("entry", "array<string>"))
        fields = inline(
            transform(pair, lambda values: struct(get(values, 0), get(values, 1)))
        )
    else:
        fields = json_tuple("entry", *field_names)
    extracted = entries.drop(*field_names).select("*", fields.alias(*field_names))
    return extracted.withColumns(
        {name: _strip_marker(col(name)) for name in field_names}
    )


def entry_to_struct(entry: Column, *field_names: str) -> Column:
    """Extract the given fields of an entry as a struct of strings, for use inside an array."""
    fields = from_json(entry, ", ".join(f"{name} string" for name in field_names))
    structs = transform(
        array(fields),
        lambda x: struct(*(_strip_marker(x[name]).alias(name) for name in field_names)),
    )
    return structs[0]


def entry_to_json(entry: Column) -> Column:
    """Restore an entry's original JSON, preserving field order and digits but not whitespace between tokens."""
    start = rf'(?<=[\[:,])"{VALUE_MARKER}'
    end = r'"(?=[,\]}])'
    with_numbers = regexp_replace(entry, f"{start}({NUMBER}){end}", "$1")
    restored_json = regexp_replace(
        with_numbers, f"{start}({STRING_CONTENT}){end}", '"$1"'
    )
    return when(entry.startswith(VALUE_MARKER), _strip_marker(entry)).otherwise(
        restored_json
    )


def entry_from_json(json_col: Column) -> Column:
    """Encode a JSON object or array as an entry. This is the inverse of `entry_to_json`."""
    return regexp_replace(json_col, UNSAFE_VALUE, f'$1"{VALUE_MARKER}$2$3"')


def read_holdings(payloads: DataFrame) -> DataFrame:
    """Return every holding listed in a dashboard document, with its account."""
    return _read_records(
        payloads, DASHBOARD, col("request_key").alias("account"), "fetched_at"
    )


def read_fund_details(payloads: DataFrame) -> DataFrame:
    """Return the raw fields of every fund document, with the search id used to request it."""
    return _read_records(payloads, DETAILS, "request_key", "fetched_at")


def read_transactions(payloads: DataFrame) -> DataFrame:
    """Return the raw fields of every transaction on every landed page."""
    return _read_records(
        payloads, TRANSACTIONS, "request_key", "folio_number", "fetched_at"
    )


def read_nav_history(payloads: DataFrame) -> DataFrame:
    """Return every raw price pair. Pairs have no fund code, so `request_key` identifies the fund."""
    return _read_records(payloads, HISTORY, "request_key", "fetched_at")


def _strip_marker(value: Column) -> Column:
    return when(
        value.startswith(VALUE_MARKER), substr(value, lit(len(VALUE_MARKER) + 1))
    ).otherwise(value)


def _read_records(
    payloads: DataFrame, kind: str, *metadata_cols: Column | str
) -> DataFrame:
    records = with_fields(read_entries(payloads, kind), kind)
    return records.select(
        "payload_id", "position", *metadata_cols, *RECORD_FIELDS[kind]
    )
