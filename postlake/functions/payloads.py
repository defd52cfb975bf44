"""Strict JSON payload parsing with lenient per-field casting.

``from_json`` alone does the opposite: it accepts trailing text after an object, and a single type
mismatch marks the whole record as corrupt. Payloads are therefore parsed with an all-string schema,
where only syntax errors are possible, and each field is cast separately afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StructType,
)

from postlake.schemas import STRING, record

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'

# Maps a value's first character to its JSON type, after strings have been prefixed with "s".
_JSON_TYPE_BY_PREFIX = {
    "s": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}


def extract_json_fields(payload: Column, fields: Iterable[str]) -> Column:
    """Extract ``fields`` as a struct of strings, or null unless the payload is exactly one well-formed object.

    The payload is wrapped in an array, followed by a sentinel containing its hash. The sentinel is
    parsed as the second element only if the object is complete and has no trailing content.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), payload, lit(',{"_seal":"'), sentinel, lit('"}]'))
    schema = ArrayType(record(**dict.fromkeys(fields, STRING), _seal=STRING))

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            (array_size(parsed) == 2) & (get(parsed, 1)["_seal"] == sentinel),
            get(parsed, 0),
        )

    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
    )[0]


def cast_json_value(text: Column, data_type: DataType) -> Column:
    """Cast JSON text to ``data_type``. Mismatched values become null without affecting other fields or elements."""
    if isinstance(data_type, ArrayType):
        return transform(
            from_json(text, ArrayType(STRING)),
            lambda item: cast_json_value(item, data_type.elementType),
        )
    if isinstance(data_type, StructType):
        parsed = from_json(text, record(**dict.fromkeys(data_type.names, STRING)))
        fields = [
            cast_json_value(parsed[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(text.startswith("{"), struct(*fields))
    if isinstance(data_type, LongType):
        return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return when(text.isin("true", "false"), text == "true")
    return text.try_cast(data_type)


def infer_field_types(payload: Column) -> Column:
    """Infer ``(field, kind)`` for each top-level key of a well-formed object. Duplicate keys use the last value."""
    prefixed = regexp_replace(payload, _STRING_LITERAL, '"s$1"')
    entries = map_entries(from_json(prefixed, MapType(STRING, STRING)))

    def describe_field(entry: Column, index: Column) -> Column:
        first_char = left(entry["value"], lit(1))
        json_type = when(first_char.isNull(), "null")
        for prefix, type_name in _JSON_TYPE_BY_PREFIX.items():
            json_type = json_type.when(first_char == prefix, type_name)
        return struct(
            substr(entry["key"], lit(2)).alias("field"),
            index.alias("position"),
            json_type.otherwise("number").alias("kind"),
        )

    def deduplicate_fields(sorted_fields: Column) -> Column:
        return F.filter(
            sorted_fields,
            lambda item, index: ~item["field"].eqNullSafe(
                get(sorted_fields, index + 1)["field"]
            ),
        )

    return transform(
        array(sort_array(transform(entries, describe_field))), deduplicate_fields
    )[0]
