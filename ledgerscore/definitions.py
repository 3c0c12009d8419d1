"""Reference queries that define the output of the jobs, in DuckDB SQL.

The queries are stored in ``sql`` directories next to the jobs. They favour readability over scalability, so that
they serve as documentation and as an independent check. Each query reads the input tables by name, and a
``{{name}}`` placeholder includes another query as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_sql_sources())


def render_sql(name: str) -> str:
    """Return the named query with its placeholders recursively expanded into subqueries."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_sql(match[1])})",
        _load_sql_sources()[name],
    )
