"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using depth-first search."""
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def pairwise_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives = np.array([score for label, score in labelled_scores if label])
    negatives = np.array([score for label, score in labelled_scores if not label])
    return (1 + np.sign(positives[:, None] - negatives).mean()) / 2


def pursuit_objective(matrix: np.ndarray, low_rank: np.ndarray) -> float:
    """Return the principal component pursuit objective: nuclear norm plus weighted L1 residual."""
    residual_l1 = np.abs(matrix - low_rank).sum()
    return np.linalg.norm(low_rank, "nuc") + residual_l1 / np.sqrt(max(matrix.shape))


def reference_pursuit_objective(matrix: np.ndarray) -> float:
    """Return the objective after 3,000 standard ADMM iterations using an exact SVD."""
    l1_weight = 1 / np.sqrt(max(matrix.shape))
    sparse = np.zeros_like(matrix)
    multiplier = np.zeros_like(matrix)
    for _ in range(3_000):
        u, singular_values, vt = np.linalg.svd(
            matrix - sparse + multiplier, full_matrices=False
        )
        low_rank = u * np.maximum(singular_values - 1, 0) @ vt
        residual = matrix - low_rank + multiplier
        sparse = np.sign(residual) * np.maximum(np.abs(residual) - l1_weight, 0)
        multiplier = residual - sparse
    return pursuit_objective(matrix, low_rank)
