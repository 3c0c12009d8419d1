"""Capped proportional allocation, and integer apportionment using the Sainte-Lague method."""

from __future__ import annotations

import numpy as np


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing the excess until no share exceeds its cap."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        active_weights = np.where(is_capped, 0.0, weights)
        shares = np.where(
            is_capped,
            caps,
            (total - caps[is_capped].sum())
            * active_weights
            / (active_weights.sum() or 1),
        )
        if not (shares > caps).any():
            return shares
        is_capped |= shares > caps


def allocate_sainte_lague(
    total: int, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` units to the highest quotients ``weights / 1, weights / 3, weights / 5, ...``, up to ``caps``.

    Ties resolve to the lowest index. Units stay unallocated once every entry with a positive weight reaches its cap.
    Uses binary search for the cutoff quotient to avoid allocating units one at a time.
    """
    caps = np.where(weights > 0, caps, 0).astype(np.int64)
    if total >= caps.sum():
        return caps

    def allocate_at_scale(scale: float) -> np.ndarray:
        return np.minimum(np.floor(weights * scale + 0.5), caps).astype(np.int64)

    low = 0.0
    high = float(np.max((caps[weights > 0] + 1) / weights[weights > 0]))
    while high - low > 1e-12 * high and allocate_at_scale(low).sum() < total:
        mid = (low + high) / 2
        low, high = (mid, high) if allocate_at_scale(mid).sum() <= total else (low, mid)
    # Stop just below the cutoff so that ties are broken by index rather than by floating-point error.
    allocation = allocate_at_scale(low * (1 - 1e-12))
    for _ in range(total - allocation.sum()):
        allocation[
            np.argmax(np.where(allocation < caps, weights / (2 * allocation + 1), -1))
        ] += 1
    return allocation
