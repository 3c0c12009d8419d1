"""Expressions for normalising names and addresses."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def normalize_ascii(text: str) -> str:
    """Trim surrounding spaces and lowercase ASCII letters, leaving non-ASCII characters unchanged."""
    is_ascii = f"octet_length({text}) = char_length({text})"
    lowercased = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"trim(IF({is_ascii}, lower({text}), {lowercased}))"


def normalize_address(address: str) -> str:
    """Return the canonical form of an address for matching across protocols, or null if it is blank."""
    return f"IF(trim({address}) = '', NULL, {normalize_ascii(address)})"
