"""Smith-Waterman local alignment of two word sequences, in linear memory."""

from __future__ import annotations

import numpy as np

# Score for a word match, and penalty for a substitution, insertion or deletion.
MATCH_SCORE = 2
EDIT_PENALTY = 1


def local_alignment(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and the start and end offsets of the aligned span in ``passage``."""
    score, query_end, passage_end = _find_best_cell(query, passage)
    _, _, span_length = _find_best_cell(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return score, passage_end - span_length, passage_end


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first highest-scoring cell in the scoring matrix.

    Gap penalties within a row are applied using a cumulative maximum.
    """
    gap_offsets = EDIT_PENALTY * np.arange(len(passage) + 1)
    scores = np.zeros(len(passage) + 1, np.int64)
    best_cell = (0, 0, 0)
    for row, word in enumerate(query, start=1):
        scores[1:] = np.maximum(
            scores[:-1] + (MATCH_SCORE + EDIT_PENALTY) * (passage == word), scores[1:]
        )
        scores = (
            np.maximum.accumulate(np.maximum(scores - EDIT_PENALTY, 0) + gap_offsets)
            - gap_offsets
        )
        column = int(scores.argmax())
        if scores[column] > best_cell[0]:
            best_cell = (int(scores[column]), row, column)
    return best_cell
