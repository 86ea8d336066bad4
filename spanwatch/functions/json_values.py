"""Strict JSON parsing: no lenient syntax and no coercion between strings and numbers."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed_text",
}
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"


def parse_json(text: Column, data_type: str) -> Column:
    """Parse JSON as `data_type`; pass the result to `get_parsed_document` and `is_flawless`.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in a two-entry object that ends with a sentinel. Input that closes the wrapper early
    either changes the entry count or would have to guess the random sentinel key.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":{{"":['), text, lit(f'],"{_SENTINEL_KEY}":[]}}}}')
    )
    schema = f"{_SENTINEL_KEY} map<string, array<{data_type}>>, flawed_text string"
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def get_parsed_document(parsed: Column) -> Column:
    """Return the best-effort parse result, which skips type mismatches and some syntax errors."""
    return get(parsed[_SENTINEL_KEY][""], 0)


def is_flawless(parsed: Column) -> Column:
    """Check that the input was exactly one well-formed document of the declared type."""
    entries = parsed[_SENTINEL_KEY]
    is_wrapper_intact = (size(entries) == 2) & entries[_SENTINEL_KEY].isNotNull()
    return is_wrapper_intact & parsed["flawed_text"].isNull() & (size(entries[""]) == 1)


def is_valid_json(text: Column) -> Column:
    """Check that the text is exactly one JSON document, of any type."""
    return exists(array(parse_json(text, "string")), is_flawless)


def is_unambiguous_string(text: Column) -> Column:
    """Check that a parsed string can't have been coerced from a number, bool, array or object."""
    return ~text.rlike(r"\A(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*+)\z)")


def json_string(variant: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def json_integer(variant: Column, data_type: str = "bigint") -> Column:
    """Return the value if it is a JSON integer that fits `data_type`, otherwise null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast(data_type))


def json_number(variant: Column) -> Column:
    """Return the value if it is a JSON number, otherwise null."""
    is_string_or_boolean = schema_of_variant(variant).isin("STRING", "BOOLEAN")
    return when(~is_string_or_boolean, variant.try_cast("double"))
