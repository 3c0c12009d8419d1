"""Expressions for extracting the amount and token from a transaction's JSON payload."""

from __future__ import annotations

from ledgerscore.functions.numbers import parse_number

# Default token for payloads without an asset symbol.
UNKNOWN_TOKEN = "UNKNOWN"

# Fast path for the common payload layout: the amount as quoted digits, a symbol without escapes, then a few other
# keys with scalar values. A match is guaranteed to be valid JSON; anything else falls back to the full parser.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_LAYOUT = (
    rf'^\{{"amount": ?"[0-9]++", ?"assetSymbol": ?{_PLAIN_STRING}'
    rf'(?:, ?"(?!amount"|assetSymbol")\w++": ?(?:{_PLAIN_STRING}|true|false|null|0|[1-9][0-9]{{0,17}}+)){{0,16}}+\}}\z'
)


def has_plain_layout(raw_json: str) -> str:
    """Check whether ``extract_plain_amount`` and ``extract_plain_token`` can read the payload without a JSON parser."""
    return f"({raw_json} RLIKE r'{_PLAIN_LAYOUT}')"


def extract_plain_amount(raw_json: str) -> str:
    """Extract the amount from a payload that matches the plain layout."""
    return f"try_cast({_extract_quoted_string(raw_json, 2)} AS DOUBLE)"


def extract_plain_token(raw_json: str) -> str:
    """Extract the token from a payload that matches the plain layout."""
    return _extract_quoted_string(raw_json, 4)


def _extract_quoted_string(raw_json: str, position: int) -> str:
    return f"""substring_index(substring_index({raw_json}, '"', {2 * position}), '"', -1)"""


def parse_json_with_checksum(raw_json: str) -> str:
    """Parse ``[raw_json, checksum]`` into a variant, for use with ``extract_verified_value``.

    Spark's parser stops after the first JSON value and ignores trailing content. The checksum is the
    array's second element only if the input contains exactly one value.
    """
    return f"try_parse_json(concat('[', {raw_json}, ',', string(xxhash64({raw_json})), ']'))"


def extract_verified_value(
    parsed_json: str, raw_json: str, data_type: str = "VARIANT"
) -> str:
    """Return the value parsed by ``parse_json_with_checksum``, or null if any part of ``raw_json`` is malformed."""
    checksum_matches = (
        f"try_variant_get({parsed_json}, '$[1]', 'BIGINT') = xxhash64({raw_json})"
    )
    return f"IF({checksum_matches}, try_variant_get({parsed_json}, '$[0]', '{data_type}'), NULL)"


def extract_amount(payload: str) -> str:
    """Extract a variant's top-level amount (a number or numeric string), returning null if it cannot be parsed."""
    return parse_number(f"try_variant_get({payload}, '$.amount', 'STRING')")


def extract_token(payload: str) -> str:
    """Extract a variant's top-level asset symbol. An explicit null is preserved; a missing key becomes UNKNOWN."""
    symbol = f"try_variant_get({payload}, '$.assetSymbol', 'STRING')"
    is_missing = f"try_variant_get({payload}, '$.assetSymbol') IS NULL"
    return f"coalesce({symbol}, IF({is_missing}, '{UNKNOWN_TOKEN}', NULL))"


def json_type(variant: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    return f"""CASE substring_index(schema_of_variant({variant}), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""


def value_if_type(variant: str, data_type: str) -> str:
    """Return a variant's value if its type is exactly ``data_type``, otherwise null."""
    return f"IF(schema_of_variant({variant}) = '{data_type}', try_cast({variant} AS {data_type}), NULL)"
