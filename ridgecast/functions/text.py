"""Expressions for possibly malformed CSV records and JSON values, and for URL query strings."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import quote_plus

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    get,
    lit,
    map_from_arrays,
    regexp_extract_all,
    replace,
    schema_of_variant,
    split,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    url_encode,
    when,
    xxhash64,
    zip_with,
)

# Matches a comma and one field: an optional, possibly unclosed quoted part, then the rest up to the next comma.
_CSV_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"?)?([^,]*+)'


def split_cells(line: Column) -> Column:
    """Split a CSV record into unquoted fields. Unlike ``from_csv``, this does not require a known field count."""
    quoted_parts, unquoted_parts = (
        regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    fields = zip_with(
        quoted_parts,
        unquoted_parts,
        lambda quoted, rest: concat(replace(quoted, lit('""'), lit('"')), rest),
    )
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def join_cells(fields: Column) -> Column:
    """Build a CSV record (inverse of ``split_cells``), quoting only where needed and writing nulls as empty fields."""

    def escape_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[",\r\n]'), quoted).otherwise(field)

    return array_join(transform(fields, escape_field), ",", "")


def parse_strict_json(text: Column) -> Column:
    """Parse the text as a variant; return null unless the entire string is a single valid JSON value.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in an array with its
    own hash appended as a sentinel, which is the second element only if nothing follows the value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = F.filter(
        array(wrapped),
        lambda value: try_variant_get(value, "$[1]", "bigint") == sentinel,
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'; null if missing."""
    # The Spark types that JSON can produce are uniquely identified by their first three letters.
    type_names = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    type_by_prefix = map_from_arrays(
        lit(list(type_names)), lit(list(type_names.values()))
    )
    return try_element_at(type_by_prefix, schema_of_variant(value).substr(1, 3))


def json_string(value: Column) -> Column:
    """Cast the variant to string if it is a JSON string, otherwise return null."""
    return when(json_type(value) == "string", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Cast the variant to double if it is a JSON number; strings such as "3.5" return null."""
    return when(json_type(value) == "number", value.try_cast("double"))


def json_integer(value: Column) -> Column:
    """Cast the variant to long if it is an in-range JSON number written without a fraction or exponent."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_boolean(value: Column) -> Column:
    """Cast the variant to boolean if it is a JSON boolean; strings such as "true" return null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def query_string(parameters: Mapping[str, Column]) -> Column:
    """Build a URL-encoded query string from the parameters."""
    pairs = (
        concat(lit(f"{quote_plus(name)}="), url_encode(value))
        for name, value in parameters.items()
    )
    return concat_ws("&", *pairs)
