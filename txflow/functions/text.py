"""Column expressions for strings and string maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    map_entries,
    pandas_udf,
    sort_array,
    transform,
    trim,
    try_validate_utf8,
)


def has_text(column: str) -> Column:
    """Return true if the column is neither null nor empty, and false otherwise."""
    return col(column).isNotNull() & (col(column) != "")


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return try_validate_utf8(col(column).cast("string"))


def serialize_map(map_col: Column | str) -> Column:
    """Serialize a map as ``key=value;...``, sorted by key. Null values emit only the key.

    Unlike a map, the resulting string can be compared, grouped and exported.
    """
    pairs = transform(
        sort_array(map_entries(map_col)),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )
    return array_join(pairs, ";")


def normalize_text(text: Column | str) -> Column:
    """Normalize text to Unicode NFC, trim surrounding spaces and convert to lowercase.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct
    values to limit the overhead.
    """
    normalize_nfc = pandas_udf(lambda texts: texts.str.normalize("NFC"), "string")
    return lower(trim(normalize_nfc(text)))
