"""Strict parsing of JSON written by people and language models.

Spark's JSON parsers stop after the first value and ignore trailing content. The text is therefore
parsed as the first element of an array that ends in a sentinel: only a single, complete value leaves
the sentinel as the second element.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    map_contains_key,
    map_entries,
    octet_length,
    regexp_extract,
    size,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

SENTINEL_KEY = "end_of_json"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Rejects single-quoted strings and strings with unescaped control characters.
STRICT_STRINGS_PATTERN = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1F]++|\\.)*+")*+\z"""
# Spark can hold any JSON text up to this size as a variant.
SAFE_VARIANT_BYTES = 16 << 20


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f',{{"{SENTINEL_KEY}":1}}]'))


def _extract_single_object(objects: Column) -> Column:
    """Return the first map in an array if only the sentinel follows it; the array is evaluated once."""

    def extract_if_valid(parsed: Column) -> Column:
        return when(
            (size(parsed) == 2) & map_contains_key(get(parsed, 1), SENTINEL_KEY),
            get(parsed, 0),
        )

    return get(transform(array(objects), extract_if_valid), 0)


def parse_json_entries(text: Column) -> Column:
    """Parse a JSON object into (key, value) entries in source order; return null for any other input.

    Strings are decoded, other values become compact JSON, and JSON null becomes null.
    """
    return map_entries(
        _extract_single_object(
            from_json(
                _wrap_with_sentinel(text),
                "array<map<string,string>>",
                STRICT_JSON_OPTIONS,
            )
        )
    )


def get_last_entry(entries: Column, key: str) -> Column:
    """Return the last entry for `key`, or null if there is none."""
    return try_element_at(F.filter(entries, lambda entry: entry["key"] == key), lit(-1))


def extract_json_object(text: Column) -> Column:
    """Parse the JSON object from the first '{' to the last '}' as a map of variants; return null on failure.

    If `ALLOW_DUPLICATE_KEYS_CONF` is set when the column is added to a DataFrame, duplicate keys keep their
    last value. Only `from_json` captures that setting, and it raises on malformed input, so it is used only
    as a fallback for valid JSON that `try_parse_json` rejects.
    """
    wrapped = _wrap_with_sentinel(regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1))
    is_valid = (json_array_length(wrapped) == 2) & wrapped.rlike(STRICT_STRINGS_PATTERN)
    fallback = when(
        is_valid & (octet_length(wrapped) <= SAFE_VARIANT_BYTES),
        from_json(wrapped, "variant"),
    )
    parsed = coalesce(try_parse_json(wrapped), fallback)
    return _extract_single_object(
        try_variant_get(parsed, "$", "array<map<string,variant>>")
    )
