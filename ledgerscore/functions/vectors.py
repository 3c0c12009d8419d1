"""Linear algebra as scalar expressions, which support Spark codegen; higher-order array functions are interpreted."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from ledgerscore.functions.literals import array_expr, double_literal, string


def total(terms: Sequence[str]) -> str:
    """Sum the terms pairwise to keep the expression tree shallow, even with many terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})"


def dot(columns: Sequence[str], weights: Sequence[float]) -> str:
    """Compute the dot product of the columns and constant weights."""
    return total(
        [
            f"{column} * {double_literal(weight)}"
            for column, weight in zip(columns, weights, strict=True)
        ]
    )


def squared_distance(columns: Sequence[str], centre: Sequence[float]) -> str:
    """Compute the squared Euclidean distance from the point in ``columns`` to a constant centre."""
    deltas = [
        f"({column} - {double_literal(value)})"
        for column, value in zip(columns, centre, strict=True)
    ]
    return total([f"{delta} * {delta}" for delta in deltas])


def squared_distance_precision_limit(centres: Sequence[Sequence[float]]) -> float:
    """Return the squared distance above which floating-point error makes nearest-centre assignment unreliable."""
    return 1e8 * max(sum(value * value for value in centre) for centre in centres)


def has_near_duplicate_centres(centres: Sequence[Sequence[float]]) -> bool:
    """Check whether any two distinct centres differ by less than 0.1% of their norm."""
    return any(
        0 < math.dist(a, b) < 1e-3 * math.hypot(*a) for a, b in combinations(centres, 2)
    )


def relative_squared_distance(columns: Sequence[str], centre: Sequence[float]) -> str:
    """Compute the squared distance to a centre minus the point's squared norm, which is constant across centres."""
    return f"{double_literal(sum(value * value for value in centre))} - 2D * {dot(columns, centre)}"


def argmin(vector: str, length: int) -> str:
    """Return the zero-based index of an array's minimum. Ties resolve to the lowest index."""
    return f"array_min(arrays_zip({vector}, sequence(0, {length - 1})))['1']"


def sort_names_by_magnitude(columns: Sequence[str], names: Sequence[str]) -> str:
    """Return an array of column names, sorted by descending absolute value and then by name."""
    structs = (
        f"named_struct('size', -abs({column}), 'name', {string(name)})"
        for column, name in zip(columns, names, strict=True)
    )
    return f"sort_array({array_expr(structs)}).name"
