"""Expressions for parsing numeric strings and handling non-finite values."""

from __future__ import annotations

INFINITY = "double('inf')"

# Matches a signed ASCII decimal with an optional exponent, or infinity, allowing surrounding spaces.
# A plain cast would also accept Java's "12d", "0x1p4" and "NaN".
NUMBER_PATTERN = r"(?i)^ *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity) *+\z"


def parse_number(text: str) -> str:
    """Parse ``text`` as a double, returning null if it is not a valid number."""
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def is_finite(value: str) -> str:
    """Check whether the value is finite. This also excludes NaN, which Spark orders above infinity."""
    return f"(abs({value}) < {INFINITY})"


def is_positive(value: str) -> str:
    """Check whether the value is finite and greater than zero."""
    return f"({value} > 0 AND {value} < {INFINITY})"


def finite_or_zero(value: str) -> str:
    """Replace null, NaN and infinite values with 0."""
    return f"coalesce(IF({is_finite(value)}, {value}, NULL), 0D)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, or null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"
