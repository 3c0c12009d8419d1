"""Helpers for building SQL window clauses."""

from __future__ import annotations

from collections.abc import Sequence

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def over(partition_keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build an OVER clause. With ``order_by``, the default frame covers all rows up to the current row and its ties."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_keys)} {order_clause} {frame})"
