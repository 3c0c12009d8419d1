"""Helpers for rendering Python values as SQL literals, identifiers and aliases."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_literal(value: float) -> str:
    """Build a double literal from a finite value without loss of precision."""
    return f"({float(value)!r}D)"


def doubles(values: Iterable[float]) -> str:
    """Build an array of double literals from finite values."""
    return array_expr(double_literal(value) for value in values)


def quoted(name: str) -> str:
    """Escape a column name and quote it with backticks."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """Build a string literal, hex-encoding values that contain special characters to prevent SQL injection."""
    if re.fullmatch(r"[A-Za-z0-9_ .:-]*", value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def array_expr(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def strings(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array_expr(string(value) for value in values)


def aliased_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for each entry, for use with ``selectExpr``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def aliased_columns(**expressions: str) -> list[Column]:
    """Return an aliased column for each keyword argument, for use with ``agg`` and ``groupBy``."""
    return [F.expr(expression) for expression in aliased_exprs(expressions)]
