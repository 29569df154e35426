"""Partition a sample's k-NN graph into balanced partitions with a small edge cut."""

import numpy as np

from talkmill.llm.core import arrays
from talkmill.llm.search.vectors import iter_query_slices

# Random-walk steps that smooth a random signal until it follows the graph's coarse structure.
_SMOOTHING_STEPS = 40


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's `degree` nearest neighbours by inner product, unsorted."""
    neighbours = np.empty((len(points), degree), np.int64)
    for rows in iter_query_slices(len(points), len(points)):
        distances = -points[rows] @ points.T
        np.fill_diagonal(distances[:, rows], np.inf)
        neighbours[rows] = np.argpartition(distances, degree)[:, :degree]
    return neighbours


def partition_graph(
    neighbours: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign the points to 2**`levels` partitions whose sizes differ by at most one.

    Runs `levels` rounds of spectral bisection, then swaps points between partitions until the edge
    cut stops decreasing.
    """
    src = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
    dst = neighbours.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    labels = np.zeros(len(neighbours), np.int64)
    for _ in range(levels):
        is_internal = labels[src] == labels[dst]
        labels = _bisect_partitions(labels, src[is_internal], dst[is_internal], rng)
    while True:
        refined = _refine_by_swaps(labels, src, dst, 2**levels)
        if (refined[src] != refined[dst]).sum() >= (labels[src] != labels[dst]).sum():
            return labels
        labels = refined


def _bisect_partitions(labels, src, dst, rng: np.random.Generator) -> np.ndarray:
    sizes = np.bincount(labels)
    degrees = np.bincount(src, minlength=len(labels))
    signal = rng.standard_normal(len(labels))
    for _ in range(_SMOOTHING_STEPS):
        signal = (signal + np.bincount(src, signal[dst], len(labels))) / (1 + degrees)
        signal -= (np.bincount(labels, signal) / sizes)[labels]
    order = np.lexsort((signal, labels))
    is_upper = np.empty(len(labels), bool)
    is_upper[order] = (
        2 * arrays.positions_in_run(arrays.is_run_start(labels[order]))
        >= sizes[labels[order]]
    )
    return 2 * labels + is_upper


def _refine_by_swaps(labels, src, dst, num_partitions: int) -> np.ndarray:
    """Swap the highest-gain points between each pair of partitions, preserving partition sizes."""
    points = np.arange(len(labels))
    votes = np.bincount(
        src * num_partitions + labels[dst], minlength=len(labels) * num_partitions
    )
    votes = votes.reshape(len(labels), num_partitions)
    targets = votes.argmax(axis=1)
    move_keys = labels * num_partitions + targets
    order = np.lexsort((votes[points, labels] - votes[points, targets], move_keys))
    reverse_counts = np.bincount(move_keys, minlength=num_partitions**2)[
        targets * num_partitions + labels
    ]
    to_move = order[
        arrays.positions_in_run(arrays.is_run_start(move_keys[order]))
        < reverse_counts[order]
    ]
    refined = labels.copy()
    refined[to_move] = targets[to_move]
    return refined
