"""Bounded edit distance checks whose cost scales with the distance between texts rather than their length."""

from __future__ import annotations

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Length of the character q-grams counted to reject dissimilar texts early.
_QGRAM_WIDTH = 4


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def hash_ngrams(code_points: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram at each position, zero-padding at the end. One edit affects at most ``width`` hashes."""
    padded = np.zeros(len(code_points) + width, np.uint64)
    padded[: len(code_points)] = code_points
    hashes = np.zeros(len(code_points), np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift - width]
        hashes *= _HASH_MULTIPLIER
    return hashes


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two texts, in code points, is at most ``max_edits``.

    Uses Ukkonen's algorithm: for each edit count, track the furthest row on every diagonal of the distance matrix.
    """
    target_diagonal = len(right) - len(left)
    if (
        abs(target_diagonal) > max_edits
        or _edit_distance_lower_bound(left, right) > max_edits
    ):
        return False
    # Distinct sentinels stop diagonal extension at the end of either text.
    rows = np.append(to_code_points(left), -1)
    columns = np.append(to_code_points(right), -2)
    frontier = np.array([-1])
    for edits in range(max_edits + 1):
        diagonals = np.arange(max(-edits, -len(left)), min(edits, len(right)) + 1)
        previous = np.pad(
            frontier,
            (1 + (0 < edits <= len(left)), 1 + (0 < edits <= len(right))),
            constant_values=-1,
        )
        frontier = np.maximum(
            np.maximum(previous[1:-1], previous[2:]) + 1, previous[:-2]
        )
        frontier = _extend_diagonals(
            rows,
            columns,
            np.minimum(frontier, np.minimum(len(left), len(right) - diagonals)),
            diagonals,
        )
        if abs(target_diagonal) <= edits and frontier[
            target_diagonal - diagonals[0]
        ] == len(left):
            return True
    return False


def _edit_distance_lower_bound(left: str, right: str) -> float:
    """Compute a lower bound on the edit distance from the difference in q-gram counts."""
    bits = max(len(left), len(right), 1).bit_length()
    buckets = (
        hash_ngrams(to_code_points(text), _QGRAM_WIDTH) >> np.uint64(64 - bits)
        for text in (left, right)
    )
    left_counts, right_counts = (
        np.bincount(bucket_ids.view(np.int64), minlength=1 << bits)
        for bucket_ids in buckets
    )
    return np.abs(left_counts - right_counts).sum() / (2 * _QGRAM_WIDTH)


def _extend_diagonals(
    rows: np.ndarray, columns: np.ndarray, frontier: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Extend each diagonal while the characters match, using increasing strides."""
    active, stride = np.arange(len(frontier)), 2
    while len(active):
        positions = frontier[active, None] + np.arange(stride)
        is_equal = rows.take(positions, mode="clip") == columns.take(
            positions + diagonals[active, None], mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        frontier[active] += np.where(all_equal, stride, is_equal.argmin(axis=1))
        active = active[all_equal]
        stride = min(8 * stride, 1024)
    return frontier
