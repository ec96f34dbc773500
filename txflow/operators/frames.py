"""DataFrame and Column helpers shared across jobs."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    inline_outer,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from txflow.functions.text import serialize_map


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def lookup(mapping: Mapping[Any, Any], key: Column) -> Column:
    """Look up ``key`` in a small constant mapping by linear scan, returning null if absent."""
    if not mapping:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit([*mapping]), lit([*mapping.values()])), key
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated once per row.

    Predicate pushdown inlines a projected expression into every downstream filter that references
    it, but never inlines the output of a generator.
    """
    return explode_outer(array(expression))


def unpack_once(struct_column: Column) -> Column:
    """Like ``evaluate_once``, but selects the fields of a struct as separate columns."""
    return inline_outer(array(struct_column))


def mode_by_count(value_column: str, count_column: str) -> Column:
    """Return the mode of pre-counted values, breaking ties by the lowest value.

    Null values are ignored.
    """
    candidate = struct(
        (-col(count_column)).alias("rarity"), col(value_column).alias("value")
    )
    return F.min(when(isnotnull(value_column), candidate))["value"]


def share_of_total(column: str) -> Column:
    """Divide a column by its sum. Runs in a single partition, so the input size must be bounded."""
    return col(column) / F.sum(column).over(Window.partitionBy())


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after all arithmetic is complete."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def serialize_metadata(df: DataFrame) -> DataFrame:
    """Replace the ``metadata`` map with ``metadata_text``, preserving column order."""
    serialized = df.withColumn("metadata", serialize_map("metadata"))
    return serialized.withColumnRenamed("metadata", "metadata_text")
