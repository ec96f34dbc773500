"""Strict JSON parsing built on Spark's native parser.

``from_json`` is lenient in ways that would let corrupt payments through. It partially accepts an
object truncated inside a nested object, falls back to an earlier value when a duplicate key has the
wrong type, and builds maps with duplicate keys. These expressions handle those cases while still
parsing a valid payload only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

from txflow.operators.frames import any_of
from txflow.schemas import build_schema

_CORRUPT_RECORD_COLUMN = "_faulty_text"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The JSON string "1" and the number 1 are identical when parsed as StringType. Prefixing every
# string with a tag before parsing distinguishes them.
_STRING_TAG = "s"
_STRING_BODY = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'

# The pattern a tagged field value must match to be valid for each Spark type.
_TYPE_PATTERNS = {
    "double": rf'^(-?\d|["{_STRING_TAG}](NaN|-?Infinity)"?\z)',
    "long": r"^-?\d+\z",
    "integer": r"^-?\d+\z",
    "boolean": r"^(true|false)\z",
    "date": f"^{_STRING_TAG}",
    "map": r"^\{",
}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a complete JSON object into a ``schema`` struct, or return null for any other input.

    Missing fields and type mismatches become null, unknown fields are ignored, and duplicate keys
    use the last value. Non-string values in string fields are returned as compact JSON.
    """

    def validate_parsed(parsed: Column) -> Column:
        values = {field.name: parsed[field.name] for field in schema}
        for field in schema:
            if isinstance(field.dataType, MapType):
                values[field.name] = _deduplicate_keys(values[field.name])
        # The parser also accepts strings like "+INF" as numbers without marking the record corrupt.
        double_fields = (
            field.name for field in schema if isinstance(field.dataType, DoubleType)
        )
        recheck_flags = [
            parsed[_CORRUPT_RECORD_COLUMN].isNotNull(),
            *(F.abs(values[name]) == math.inf for name in double_fields),
        ]
        revalidated = _null_if_malformed(text, values, schema)
        return when(any_of(recheck_flags), revalidated).when(
            parsed.isNotNull(), _to_struct(values)
        )

    return _let(_parse_permissive(text, schema), validate_parsed)


def parse_nested(text: Column, schema: StructType) -> Column:
    """Parse JSON like ``parse_object``, with support for nested struct fields."""
    field_types = {field.name: field.dataType for field in schema}
    nested_schemas = {
        name: dtype
        for name, dtype in field_types.items()
        if isinstance(dtype, StructType)
    }
    top_level = parse_object(
        text, build_schema(**field_types | dict.fromkeys(nested_schemas, StringType()))
    )
    values = {name: top_level[name] for name in field_types}
    for name, dtype in nested_schemas.items():
        # Only a JSON object parses as a map; a string containing a serialized object doesn't.
        as_map = parse_object(
            text, build_schema(**{name: MapType(StringType(), StringType())})
        )
        values[name] = when(as_map[name].isNotNull(), parse_nested(values[name], dtype))
    return _to_struct(values) if nested_schemas else top_level


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value of any type.

    The parser ignores trailing content after the first value. To detect it, wrap the text in an
    array followed by its own hash as a sentinel, and require the sentinel to be the second element.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    elements = from_json(wrapped, "array<string>", _JSON_OPTIONS)
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def object_shape(text: Column) -> Column:
    """Encode a complete JSON object's shape in a compact, groupable form for ``parse_shape_fields``."""
    tagged_fields = from_json(_tag_strings(text), "map<string,string>", _JSON_OPTIONS)
    return map_entries(
        transform_values(tagged_fields, lambda _, value: substring(value, 1, 1))
    )


def parse_shape_fields(shape: Column) -> Column:
    """Return each field's ``field_name`` and ``json_type``, keeping the last of any duplicate keys."""

    def parse_field(entry: Column) -> Column:
        first_char = entry["value"]
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == _STRING_TAG, "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = substr(entry["key"], lit(len(_STRING_TAG) + 1))
        return _to_struct({"field_name": name, "json_type": json_type})

    return transform(_keep_last_entries(shape), parse_field)


def _null_if_malformed(
    text: Column, values: dict[str, Column], schema: StructType
) -> Column:
    """Return null for a malformed object; otherwise a struct with type mismatches set to null."""

    def validate_fields(tagged_fields: Column) -> Column:
        validated = dict(values)
        for field in schema:
            if not isinstance(field.dataType, StringType):
                matches_type = tagged_fields[_STRING_TAG + field.name].rlike(
                    _TYPE_PATTERNS[field.dataType.typeName()]
                )
                validated[field.name] = when(matches_type, values[field.name])
        return when(
            tagged_fields[_CORRUPT_RECORD_COLUMN].isNull(), _to_struct(validated)
        )

    string_schema = build_schema(
        **{_STRING_TAG + name: StringType() for name in schema.names}
    )
    return _let(_parse_permissive(_tag_strings(text), string_schema), validate_fields)


def _parse_permissive(text: Column, schema: StructType) -> Column:
    return from_json(
        text,
        build_schema(schema, **{_CORRUPT_RECORD_COLUMN: StringType()}),
        _JSON_OPTIONS,
    )


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_BODY, f'"{_STRING_TAG}$1')


def _deduplicate_keys(map_col: Column) -> Column:
    has_duplicates = size(array_distinct(map_keys(map_col))) < size(map_col)
    deduplicated = map_from_entries(_keep_last_entries(map_entries(map_col)))
    return when(has_duplicates, deduplicated).otherwise(map_col)


def _keep_last_entries(entries: Column) -> Column:
    """Keep the last entry per key, preserving order. Sorting makes duplicate keys adjacent."""

    def get_last_positions(sorted_keys: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            return ~entry["key"].eqNullSafe(get(sorted_keys, index + 1)["key"])

        return sort_array(F.filter(sorted_keys, is_last)["place"])

    def deduplicate(entry_array: Column) -> Column:
        indexed_keys = transform(
            entry_array,
            lambda entry, pos: _to_struct({"key": entry["key"], "place": pos}),
        )
        return transform(
            _let(sort_array(indexed_keys), get_last_positions),
            lambda pos: entry_array[pos],
        )

    return _let(entries, deduplicate)


def _to_struct(values: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in values.items()))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]
