"""Strict JSON parsing against an explicit schema.

By default, ``from_json`` accepts single quotes and trailing content, and returns partial results
after a syntax error. This module rejects a malformed document entirely, while a type mismatch nulls
only the affected value and preserves its siblings.

Numeric fields accept only JSON numbers, but ``STRING`` fields accept any value as text. For
stricter typing, declare the field as ``VARIANT`` and use a typed reader such as ``string`` or
``strings``.
"""

import re
import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

VariantReader = Callable[[Column], Column]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Parsers stop after the first value, so a sentinel is appended to detect trailing content.
# It is randomly generated per process so that input cannot be crafted to contain it.
_SENTINEL = secrets.token_hex(12)
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_EMPTY_VALUES = ("null", '""', "[]", "{}")
_FALSE_VALUES = ("false", "0", "0.0", "-0.0")


def parse(
    text: Column | str, schema: str, convert: VariantReader = lambda value: value
) -> Column:
    """Parse ``text`` and apply ``convert``, or return null if it is not exactly one JSON value.

    Input that matches the schema is parsed once. Other input is reparsed to distinguish type
    mismatches from syntax errors, and so that a duplicate key's last value wins even if mistyped.
    """

    def validate(parsed: Column) -> Column:
        document = parsed["document"]
        result = _build_parse_result(F.get(F.map_keys(document), 1), document["value"])
        return F.nvl2(
            parsed["misfit"],
            _reparse_deduplicated(text, schema, document["value"]),
            result,
        )

    def convert_if_valid(result: Column) -> Column:
        return F.when(result["is_valid"], convert(result["value"]))

    return F.transform(
        F.transform(F.array(_try_parse(text, schema)), validate), convert_if_valid
    )[0]


def _try_parse(text: Column | str, schema: str) -> Column:
    wrapped = F.concat(
        F.lit('{"document": {"value": '), text, F.lit(f', "{_SENTINEL}": null}}}}')
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    return F.from_json(
        wrapped, f"document MAP<STRING, {schema}>, misfit STRING", options
    )


def _build_parse_result(sentinel: Column, value: Column) -> Column:
    return F.struct((sentinel == _SENTINEL).alias("is_valid"), value.alias("value"))


def _reparse_deduplicated(text: Column | str, schema: str, value: Column) -> Column:
    """Reparse without duplicate keys, as Spark keeps an earlier value if the last is mistyped."""
    if isinstance(DataType.fromDDL(schema), NumericType | StructType | ArrayType):
        deduped = F.concat(
            F.lit('{"value": '), _restore_json_text(_deduplicate_keys(text)), F.lit("}")
        )
        value = F.from_json(deduped, f"value {schema}", _STRICT_JSON_OPTIONS)["value"]
    with_sentinel = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f', "{_SENTINEL}"]'))
    )
    return _build_parse_result(
        F.try_variant_get(with_sentinel, "$[1]", "string"), value
    )


def _deduplicate_keys(text: Column | str) -> Column:
    """Deduplicate keys via a variant, encoding numbers as tagged strings so 7.0 isn't read as 7."""
    return F.try_parse_json(
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    )


def _restore_json_text(deduped: Column) -> Column:
    return F.regexp_replace(F.to_json(deduped), f'"{_SENTINEL}([^"]*+)"', "$1")


def at(value: Column, path: str) -> Column:
    """Return the nested value at a path like ``$.response[0].league``, or null if missing."""
    for name, index in re.findall(r"\.(\w+)|\[(\d+)]", path):
        value = value[name] if name else F.get(value, int(index))
    return value


def extract_records(
    text: Column | str, value: Column, path: str, schema: str
) -> Column:
    """Extract the array of structs at ``path`` in ``value``, which was parsed from ``text``.

    Spark nulls the whole array if any element is not an object. In that case, each element is
    parsed individually with ``schema``.
    """
    elements = F.try_variant_get(_deduplicate_keys(text), path, "array<variant>")
    fallback = F.transform(
        elements,
        lambda x: F.from_json(_restore_json_text(x), schema, _STRICT_JSON_OPTIONS),
    )
    return F.coalesce(at(value, path), fallback)


def has_key(text: Column | str, value: Column, key: str) -> Column:
    """Check whether the object ``value``, parsed from ``text``, has ``key``, even set to null."""
    key_in_text = F.isnotnull(value) & F.array_contains(F.json_object_keys(text), key)
    return F.isnotnull(value[key]) | key_in_text


def is_array_text(text: Column | str) -> Column:
    """Check whether the text starts like a JSON array, without validating it."""
    return F.rlike(text, F.lit(r"^\s*\["))


def is_object_text(text: Column | str) -> Column:
    """Check whether the text starts like a JSON object, without validating it."""
    return F.rlike(text, F.lit(r"^\s*\{"))


def string(variant: Column) -> Column:
    """Read a JSON string. Like the readers below, return null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def strings(variant: Column) -> Column:
    """Read a JSON array that contains only strings."""
    is_string_array = F.schema_of_variant(variant).isin("ARRAY<STRING>", "ARRAY<VOID>")
    elements = variant.try_cast("array<string>")
    return F.when(is_string_array & ~F.exists(elements, F.isnull), elements)


def number(variant: Column, data_type: str = "double") -> Column:
    """Read a JSON number if it fits ``data_type``, rounding decimals from the original digits."""
    is_number = F.left(F.schema_of_variant(variant), F.lit(3)).isin("BIG", "DEC", "DOU")
    return F.when(is_number, variant.try_cast(data_type))


def extract_number_literal(text: Column | str, key: str, variant: Column) -> Column:
    """Return the exact digits of ``variant``, the value at ``key`` in ``text``, if it is numeric.

    Variants round numbers with an exponent or too many digits, so those are reparsed from ``text``.
    """
    type_prefix = F.left(F.schema_of_variant(variant), F.lit(3))
    quoted = F.regexp_replace(text, _STRING_OR_NUMBER_PATTERN, '"$1$2"')
    exact = F.when(type_prefix.isin("BIG", "DEC"), variant.cast("string"))
    return exact.when(type_prefix == "DOU", F.from_json(quoted, f"`{key}` STRING")[key])


def parse_entries(variant: Column, reader: VariantReader) -> Column:
    """Read a JSON object as an array of ``(key, value)``, applying ``reader`` to each value."""
    values = variant.try_cast("map<string,variant>")
    return F.map_entries(F.transform_values(values, lambda _, value: reader(value)))


def has_entries(variant: Column) -> Column:
    """Check whether the value is an object with at least one key."""
    return F.coalesce(F.to_json(variant).startswith('{"'), F.lit(False))


def is_empty(variant: Column) -> Column:
    """Check whether the value is missing, null, or an empty string, array or object."""
    return F.coalesce(F.to_json(variant).isin(*_EMPTY_VALUES), F.lit(True))


def is_truthy(variant: Column) -> Column:
    """Check whether the value is present and is not null, empty, false or zero."""
    return F.coalesce(
        ~F.to_json(variant).isin(*_EMPTY_VALUES, *_FALSE_VALUES), F.lit(False)
    )
