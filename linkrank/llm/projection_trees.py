"""Random-projection spill trees, and helpers for comparing the vectors within a leaf.

Each node id is a 64-bit integer that seeds the node's random projections, so a fitted tree only
stores its splits. A vector within the *margin* of a split threshold is assigned to both children,
which keeps most near neighbours in a common leaf.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.arrays import hash_rows

SPLIT_DTYPE = np.dtype([("node", "<i8"), ("attempt", "<i8"), ("threshold", "<f8")])

# Maximum fraction of a node's points in the overlap, as each side needs twice as many outside it.
MAX_SPILL_FRACTION = 0.2

_MAX_SPLIT_ATTEMPTS = 4
_SPLIT_QUANTILES = np.linspace(0.1, 0.9, 9)


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of equal length to a float64 matrix with L2-normalised rows."""
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_splits(
    points: np.ndarray, root: int, margin: float, leaf_size: float
) -> np.ndarray:
    """Recursively split ``points`` until each node fits ``leaf_size`` or no valid split is found."""
    splits, stack = [], [(root, points)]
    while stack:
        node, node_points = stack.pop()
        for attempt in range(
            _MAX_SPLIT_ATTEMPTS if len(node_points) > leaf_size else 0
        ):
            projections = _project(node_points, node, attempt)
            threshold = _find_best_split(np.sort(projections), margin)
            if threshold is not None:
                splits.append((node, attempt, threshold))
                child_masks = _get_child_masks(node, projections, threshold, margin)
                stack += [(child, node_points[mask]) for child, mask in child_masks]
                break
    return np.array(splits, SPLIT_DTYPE)


def route_to_leaves(
    points: np.ndarray, root: int, margin: float, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of ``points`` and their leaf ids; a spilled row appears once per leaf."""
    splits_by_node = {
        node: (attempt, threshold) for node, attempt, threshold in splits.tolist()
    }
    row_indices = []
    leaf_ids = []
    stack = [(root, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if node in splits_by_node:
            attempt, threshold = splits_by_node[node]
            child_masks = _get_child_masks(
                node, _project(points[indices], node, attempt), threshold, margin
            )
            stack += [(child, indices[mask]) for child, mask in child_masks]
        else:
            row_indices.append(indices)
            leaf_ids.append(np.full(len(indices), node))
    return np.concatenate(row_indices), np.concatenate(leaf_ids)


def estimate_robust_centre(points: np.ndarray) -> np.ndarray:
    """Return the normalised coordinate-wise median of ``points``, which is robust to outliers."""
    median = np.median(points, axis=0)
    return median / (np.linalg.norm(median) or 1)


def in_core(points: np.ndarray, centre: np.ndarray, threshold: float) -> np.ndarray:
    """Flag points within half the threshold angle of ``centre``; any two meet ``threshold``."""
    return points @ centre > np.sqrt((1 + threshold) / 2) + 1e-9


def shares_earlier_leaf(leaves: pa.Array, leaf_id: int) -> np.ndarray:
    """Return a pairwise mask of the lists in ``leaves`` that share an id below ``leaf_id``."""
    flat_ids = leaves.flatten().to_numpy()
    is_earlier = flat_ids < leaf_id
    unique_ids, columns = np.unique(flat_ids[is_earlier], return_inverse=True)
    membership = np.zeros((len(leaves), len(unique_ids)), np.float32)
    membership[leaves.value_parent_indices().to_numpy()[is_earlier], columns] = 1
    return membership @ membership.T > 0


def find_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's connected component of a symmetric adjacency matrix."""
    component_ids = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            component_ids[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return component_ids


def _project(points: np.ndarray, node: int, attempt: int) -> np.ndarray:
    return points @ np.random.default_rng([node % 2**64, attempt]).standard_normal(
        points.shape[1]
    )


def _get_child_masks(
    node: int, projections: np.ndarray, threshold: float, margin: float
) -> Iterator[tuple[int, np.ndarray]]:
    children = hash_rows([np.full(2, node), np.arange(2)]).view(np.int64).tolist()
    return zip(
        children, (projections <= threshold + margin, projections >= threshold - margin)
    )


def _find_best_split(projections: np.ndarray, margin: float) -> float | None:
    """Return the threshold that minimises candidate pairs without splitting a dense cluster."""
    quantiles = projections[(_SPLIT_QUANTILES * len(projections)).astype(int)]
    thresholds = np.concatenate(
        [quantiles, np.median(projections) + margin * np.array([-6, -3, 3, 6])]
    )
    n_left_only = np.searchsorted(projections, thresholds - margin)
    n_right_only = len(projections) - np.searchsorted(
        projections, thresholds + margin, "right"
    )
    n_spilled = len(projections) - n_left_only - n_right_only
    n_smaller = np.minimum(n_left_only, n_right_only)
    valid_indices = np.flatnonzero(
        (2 * n_spilled <= n_smaller) & (20 * n_smaller >= len(projections))
    )
    n_pairs = (n_left_only + n_spilled) ** 2 + (n_right_only + n_spilled) ** 2
    return (
        float(thresholds[valid_indices[n_pairs[valid_indices].argmin()]])
        if len(valid_indices)
        else None
    )
