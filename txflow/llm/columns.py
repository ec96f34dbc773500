"""Shared expressions and DataFrame transforms for corpus operators. All run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_ROWS = 500_000


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), lambda bound: func(bound))[0]


def fingerprint(text: Column) -> Column:
    """Return a 16-byte hash, wide enough to avoid collisions across trillions of texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_fingerprint() -> Column:
    """Hash ``doc_id`` and ``text`` into a non-null join key that distinguishes duplicates by ID."""
    return fingerprint(concat(text_or_empty("doc_id"), lit("\n"), text_or_empty()))


def wrap_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without name collisions."""
    aliased_columns = (column.alias(name) for name, column in temp_columns.items())
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unwrap_row(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``result_columns``, replacing columns with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return rows.select(*columns.values())


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of fixed-width rows if it is small enough.

    Larger DataFrames use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )
