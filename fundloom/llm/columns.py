"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    regexp_extract,
    split,
    transform,
    translate,
)

WHITE_SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), WHITE_SPACE), "")


def total(
    values: Column,
    func: Callable[[Column], Column] = lambda value: value,
    dtype: str = "long",
) -> Column:
    """Apply `func` to each array element and sum the results."""
    return aggregate(values, lit(0).cast(dtype), lambda acc, value: acc + func(value))


def array_literal(values: Sequence[float], dtype: str = "double") -> Column:
    """Build a numeric array from a single literal, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{dtype}>")


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except `names` (given in lowercase), matching case-insensitively as Spark does."""
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in names
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct to `df` as a column, replacing any existing column of the same name.

    The struct is evaluated once per row, regardless of how many downstream filters and columns use it.
    """
    field_names = df.select(inline(array(struct_col))).columns
    return df.select(*columns_except(df, *field_names), inline(array(struct_col)))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first `://` up to `/`, `?` or `#`; empty for null or no `://`."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path after the host up to `?` or `#`; empty for null or no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)
