"""Helpers for scanning a table of points, with each task processing its Arrow batches as matrices.

Iterative fits update their parameters on every pass. In SQL, each pass would be replanned and
recompiled; here the query plan stays the same, and multiple fits can share one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscore.functions.literals import aliased_columns
from ledgerscore.operators.joins import is_broadcastable


def to_point_matrix(
    batch: pa.RecordBatch | pa.Table, num_dims: int, mask_column: str | None = None
) -> np.ndarray:
    """Convert the ``point`` array column to a matrix, optionally keeping only rows where ``mask_column`` is true."""
    column = (batch.filter(batch[mask_column]) if mask_column else batch)["point"]
    flat = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), num_dims)


def to_point_column(points: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_points, num_dims = points.shape
    return pa.ListArray.from_arrays(
        np.arange(num_points + 1, dtype=np.int32) * num_dims, points.ravel()
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the points-by-centroids squared distance matrix. Direct subtraction gives exactly 0 for equal points."""
    if len(centroids) > len(points):
        return squared_distances(centroids, points).T
    distances = np.empty((len(centroids), len(points)))
    for row, centroid in zip(distances, centroids):
        diffs = points - centroid
        np.einsum("ij,ij->i", diffs, diffs, out=row)
    return distances.T


def sum_by_label(labels: np.ndarray, values: np.ndarray, num_labels: int) -> np.ndarray:
    """Return the column sums of a matrix for each label from 0 to ``num_labels`` - 1."""
    return (
        np.array([np.bincount(labels, column, num_labels) for column in values.T])
        .reshape(-1, num_labels)
        .T
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shapes: Sequence[tuple[int, ...]],
) -> list[np.ndarray]:
    """Apply ``batch_fn``, which returns arrays of the given ``shapes``, and sum its results across all batches.

    A small DataFrame has few tasks, so partial sums are collected directly. Otherwise a shuffle reduces them first.
    """
    end_offsets = np.cumsum([np.prod(shape, dtype=int) for shape in shapes])

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(end_offsets[-1])
        for batch in batches:
            sums += np.concatenate([array.ravel() for array in batch_fn(batch)])
        yield pa.record_batch({"slot": np.arange(len(sums)), "value": sums})

    partial_sums = df.mapInArrow(sum_partition, "slot BIGINT, value DOUBLE")
    if not is_broadcastable(df):
        partial_sums = partial_sums.groupBy("slot").agg(
            *aliased_columns(value="sum(value)")
        )
    collected = partial_sums.toArrow()
    totals = np.bincount(
        collected["slot"].to_numpy(), collected["value"].to_numpy(), end_offsets[-1]
    ).astype(float)
    return [
        array.reshape(shape)
        for array, shape in zip(np.split(totals, end_offsets[:-1]), shapes)
    ]
