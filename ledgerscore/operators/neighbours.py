"""Nearest-neighbour search over all wallets, without an all-pairs comparison.

A k-d tree partitions the reduced feature space into *cells* with roughly equal numbers of wallets, and Spark
shuffles the wallets by cell. Each query wallet searches its own cell first, which gives an upper bound on its
search radius. It then searches the other cells whose bounding boxes fall within that radius. Optionally, it
searches a fixed number of the nearest cells first, which shrinks the radius and prunes many of the rest. Within
a task, the same two steps run on a local k-d tree with smaller leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscore.functions.literals import array_expr, aliased_columns
from ledgerscore.operators.batches import to_point_matrix, squared_distances
from ledgerscore.operators.ranking import get_top_n_per_group
from ledgerscore.sources.workspace import materialize
from ledgerscore.vocabulary import WALLET

# Each point gets an extra coordinate smaller than this, derived from its wallet's hash. This lets any number
# of identical points be split across cells, and changes no distance by more than this value.
_TIE_BREAK_EPSILON = 1e-9

# Cell boundaries are estimated from a sample of this many points per cell, capped at the overall maximum.
_SAMPLE_PER_CELL, _MAX_SAMPLE = 32, 1_000_000

_MIN_CELL_SIZE, _LEAF_SIZE = 1000, 128


@dataclass(frozen=True)
class KDTreeNode:
    """A k-d tree node whose bounding box is given by its min and max ``corners``.

    A leaf stores point indices in ``rows``; an internal node splits along ``axis`` at the value ``cut``.
    """

    corners: np.ndarray
    rows: np.ndarray | None = None
    axis: int = 0
    cut: float = 0.0
    halves: tuple[KDTreeNode, ...] = ()

    @classmethod
    def around(
        cls, points: np.ndarray, leaf_size: int, indices: np.ndarray | None = None
    ) -> KDTreeNode:
        """Build a tree by splitting on the widest axis until each leaf has at most ``leaf_size`` points."""
        indices = np.arange(len(points)) if indices is None else indices
        bounds = np.array(
            [
                points[indices].min(axis=0, initial=np.inf),
                points[indices].max(axis=0, initial=-np.inf),
            ]
        )
        if len(indices) <= leaf_size or not (extents := bounds[1] - bounds[0]).any():
            return cls(bounds, indices)
        axis = int(extents.argmax())
        values = points[indices, axis]
        split_value = min(np.median(values), values[values < values.max()].max())
        splits = (indices[values <= split_value], indices[values > split_value])
        return cls(
            bounds,
            None,
            axis,
            split_value,
            tuple(cls.around(points, leaf_size, split) for split in splits),
        )

    @property
    def cell(self) -> int:
        """The leaf's cell ID, which is the index of its first point."""
        return int(self.rows[:1].sum())

    def with_corners(self, cell_bounds: Mapping[int, np.ndarray]) -> KDTreeNode:
        """Return a copy of the tree with its bounding boxes recomputed from the given per-cell bounds."""
        if not self.halves:
            return replace(self, corners=cell_bounds.get(self.cell, self.corners))
        children = tuple(child.with_corners(cell_bounds) for child in self.halves)
        mins, maxes = zip(*(child.corners for child in children))
        return replace(
            self,
            corners=np.array([np.minimum(*mins), np.maximum(*maxes)]),
            halves=children,
        )

    def homes(
        self, points: np.ndarray, indices: np.ndarray | None = None
    ) -> Iterator[tuple[KDTreeNode, np.ndarray]]:
        """Yield each leaf with the indices of the points assigned to it."""
        indices = np.arange(len(points)) if indices is None else indices
        if len(indices) and not self.halves:
            yield self, indices
        elif len(indices):
            is_above = points[indices, self.axis] > self.cut
            yield from self.halves[0].homes(points, indices[~is_above])
            yield from self.halves[1].homes(points, indices[is_above])

    def visits(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[KDTreeNode, np.ndarray]]:
        """Yield each leaf with the indices of the points outside it whose search radius overlaps it.

        The caller may shrink ``radii`` in place between leaves.
        """
        stack = [(self, np.arange(len(points)), np.zeros(len(points), dtype=bool))]
        while stack:
            node, indices, is_outside = stack.pop()
            in_radius = node.gaps(points[indices]) < radii[indices]
            indices = indices[in_radius]
            is_outside = is_outside[in_radius]
            if not node.halves and is_outside.any():
                yield node, indices[is_outside]
            elif node.halves and len(indices):
                is_above = points[indices, node.axis] > node.cut
                for child, is_across_split in zip(node.halves, (is_above, ~is_above)):
                    stack.append((child, indices, is_outside | is_across_split))

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return each point's distance to the node's bounding box."""
        return np.linalg.norm(points - np.clip(points, *self.corners), axis=1)


def find_nearest_wallets(
    points_df: DataFrame,
    num_dims: int,
    query_wallets_df: DataFrame,
    k: int = 5,
    slack: float = 0.1,
    cell_size: int = 50_000,
    max_visits: float = math.inf,
) -> DataFrame:
    """Return the ``k`` nearest other wallets for each query wallet, with their distances and scores.

    ``points_df`` holds the wallet, its ``credit_score`` and a ``point`` with ``num_dims`` coordinates. The neighbour
    at each rank is at most 1 + ``slack`` times as far away as the exact one. After its own cell, a query searches
    the ``max_visits`` nearest other cells, then any remaining cells within its updated search radius.
    """
    tie_break_expr = (
        f"shiftrightunsigned(xxhash64({WALLET}), 11) * {_TIE_BREAK_EPSILON / 2**53}D"
    )
    materialized_df = materialize(
        points_df.join(
            query_wallets_df.selectExpr(WALLET, "true AS is_wanted").distinct(),
            WALLET,
            "left",
        ).selectExpr(
            WALLET,
            "credit_score",
            "is_wanted",
            f"array_append(point, {tie_break_expr}) AS point",
        )
    )
    tree = _build_partition_tree(materialized_df, num_dims + 1, cell_size)
    candidates_by_cell = _assign_to_cells(
        materialized_df.select(WALLET, "credit_score", "point"), tree, num_dims + 1
    ).groupBy("cell")
    bounds_expr = array_expr(
        array_expr(f"{agg}(point[{axis}])" for axis in range(num_dims + 1))
        for agg in ("min", "max")
    )
    cell_bounds = {
        cell_id: np.array(bounds)
        for cell_id, bounds in candidates_by_cell.agg(
            *aliased_columns(box=bounds_expr)
        ).collect()
    }
    tree = tree.with_corners(cell_bounds)

    def search_cells(queries_df: DataFrame) -> DataFrame:
        schema = f"""{WALLET} STRING, point ARRAY<DOUBLE>, reach DOUBLE,
            found ARRAY<STRUCT<neighbour_wallet: STRING, distance: DOUBLE, neighbour_score: INT>>"""
        # Keep k + 1 neighbours because each wallet also matches itself.
        return (
            queries_df.groupBy("cell")
            .cogroup(candidates_by_cell)
            .applyInArrow(
                lambda queries, candidates: _find_nearest_in_cell(
                    queries, candidates, num_dims, k + 1, slack
                ),
                schema,
            )
        )

    queries_df = materialized_df.filter("is_wanted").selectExpr(
        WALLET, "point", "double('inf') AS reach"
    )
    own_cell_df = materialize(
        search_cells(_assign_to_cells(queries_df, tree, num_dims + 1))
    )
    nearby_cells_df = search_cells(
        _assign_to_cells(
            own_cell_df.select(WALLET, "point", "reach"), tree, num_dims + 1, max_visits
        )
    )
    results_df = own_cell_df.unionByName(nearby_cells_df)
    if len(cell_bounds) - 1 > max_visits:
        results_df = own_cell_df.unionByName(materialize(nearby_cells_df))
        kth_distance_expr = (
            f"get(array_sort(flatten(collect_list(found.distance))), {k})"
        )
        radius_expr = f"least(min(reach), {kth_distance_expr} / {1 + slack}D - {_TIE_BREAK_EPSILON}D)"
        refined_queries_df = results_df.groupBy(WALLET).agg(
            *aliased_columns(point="first(point)", reach=radius_expr)
        )
        results_df = results_df.unionByName(
            search_cells(
                _assign_to_cells(
                    refined_queries_df, tree, num_dims + 1, math.inf, max_visits
                )
            )
        )
    matches_df = results_df.selectExpr(WALLET, "inline(found)")
    neighbours_df = matches_df.filter(
        f"neighbour_wallet <> {WALLET} AND distance < double('inf')"
    )
    return get_top_n_per_group(
        neighbours_df, [WALLET], "distance, neighbour_wallet", k, "neighbour_rank"
    ).selectExpr(
        WALLET, "neighbour_rank", "neighbour_wallet", "distance", "neighbour_score"
    )


def _build_partition_tree(
    points_df: DataFrame, num_dims: int, cell_size: int
) -> KDTreeNode:
    """Build a k-d tree with up to about ``cell_size`` wallets per cell, or fewer to avoid idle cores."""
    num_wallets = max(points_df.count(), 1)
    parallelism = points_df.sparkSession.sparkContext.defaultParallelism
    target_size = min(cell_size, max(_MIN_CELL_SIZE, num_wallets // parallelism))
    fraction = min(1.0, _SAMPLE_PER_CELL / target_size, _MAX_SAMPLE / num_wallets)
    sample = points_df.select("point").sample(fraction, seed=0).toArrow()
    return KDTreeNode.around(
        to_point_matrix(sample, num_dims), max(1, round(target_size * fraction))
    )


def find_nearest_cells(
    tree: KDTreeNode,
    points: np.ndarray,
    radii: np.ndarray,
    limit: float,
    skip: float = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return point indices and cell IDs for the ``limit`` nearest other cells within each point's search radius.

    The first ``skip`` of those cells are omitted. A smaller radius truncates a point's list without reordering it.
    """
    leaves = tree.visits(points, radii)
    matches = [
        (indices, np.full(len(indices), leaf.cell), leaf.gaps(points[indices]))
        for leaf, indices in leaves
    ]
    indices, cell_ids, distances = (
        map(np.concatenate, zip(*matches)) if matches else np.zeros((3, 0), int)
    )
    order = np.lexsort((cell_ids, distances, indices))
    ranks = np.arange(len(order)) - np.searchsorted(indices[order], indices[order])
    selected = order[(skip <= ranks) & (ranks < limit)]
    return indices[selected], cell_ids[selected]


def _assign_to_cells(
    df: DataFrame,
    tree: KDTreeNode,
    num_dims: int,
    max_visits: float | None = None,
    skip: float = 0,
) -> DataFrame:
    """Add a ``cell`` column with the ID of the cell that contains each row's point.

    If ``max_visits`` is set, instead replicate the row to up to that many other cells within its search
    radius (``reach``), omitting the first ``skip`` of them.
    """

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_point_matrix(batch, num_dims)
            if max_visits is None:
                indices = np.arange(len(points))
                cell_ids = np.zeros(len(points), int)
                for leaf, member_indices in tree.homes(points):
                    cell_ids[member_indices] = leaf.cell
            else:
                indices, cell_ids = find_nearest_cells(
                    tree, points, batch["reach"].to_numpy(), max_visits, skip
                )
            yield batch.take(indices).append_column("cell", pa.array(cell_ids))

    return df.mapInArrow(assign_batches, f"{df.schema.toDDL()}, cell BIGINT")


def _find_nearest_in_cell(
    queries: pa.Table, candidates: pa.Table, num_dims: int, k: int, slack: float
) -> pa.Table:
    """Return each query's ``k`` nearest candidates in one cell (``found``) and its new search radius (``reach``)."""
    query_points = to_point_matrix(queries, num_dims + 1)
    candidate_points = to_point_matrix(candidates, num_dims + 1)
    radii = queries["reach"].to_numpy().copy()
    best_sq_dists = np.full((len(query_points), k), np.inf)
    best_indices = np.zeros((len(query_points), k), dtype=int)
    tree = KDTreeNode.around(
        candidate_points, _LEAF_SIZE if len(query_points) else len(candidate_points)
    )
    for leaf, rows in chain(tree.homes(query_points), tree.visits(query_points, radii)):
        sq_dists = np.hstack(
            [
                best_sq_dists[rows],
                squared_distances(
                    query_points[rows, :num_dims],
                    candidate_points[leaf.rows, :num_dims],
                ),
            ]
        )
        indices = np.hstack(
            [
                best_indices[rows],
                np.broadcast_to(leaf.rows, (len(rows), len(leaf.rows))),
            ]
        )
        top_k = np.argpartition(sq_dists, k - 1, axis=1)[:, :k]
        best_sq_dists[rows], best_indices[rows] = np.take_along_axis(
            sq_dists, top_k, 1
        ), np.take_along_axis(indices, top_k, 1)
        radii[rows] = np.minimum(
            radii[rows],
            np.sqrt(best_sq_dists[rows, -1]) / (1 + slack) - _TIE_BREAK_EPSILON,
        )
    neighbours = candidates.take(best_indices.ravel())
    neighbour_structs = pa.StructArray.from_arrays(
        [
            neighbours[WALLET].combine_chunks(),
            np.sqrt(best_sq_dists).ravel(),
            neighbours["credit_score"].combine_chunks(),
        ],
        ["neighbour_wallet", "distance", "neighbour_score"],
    )
    neighbour_lists = pa.ListArray.from_arrays(
        np.arange(len(query_points) + 1, dtype=np.int32) * k, neighbour_structs
    )
    return pa.table(
        {
            WALLET: queries[WALLET],
            "point": queries["point"],
            "reach": radii,
            "found": neighbour_lists,
        }
    )
