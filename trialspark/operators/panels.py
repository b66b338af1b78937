"""Panel weights: an average-linkage tree over markers and weights that share its branch lengths.

The tree is built on the driver from a p x p correlation matrix that Spark aggregates; p is the
number of markers in a panel, so nothing here grows with the number of participants.
"""

from __future__ import annotations

import numpy as np


def average_linkage(dist: np.ndarray) -> list[tuple[int, int, float]]:
    """UPGMA merges of ``p`` leaves: [(left node, right node, height)], new nodes numbered p, p+1, ...

    Heights are half the average distance between the merged clusters, so leaves sit at height 0
    and each merge is an ultrametric node; ties merge the lowest node ids first.
    """
    p = dist.shape[0]
    clusters = {i: [i] for i in range(p)}
    merges = []
    nxt = p
    while len(clusters) > 1:
        ids = sorted(clusters)
        best = None
        for a_i, a in enumerate(ids):
            for b in ids[a_i + 1 :]:
                d = float(np.mean([dist[i, j] for i in clusters[a] for j in clusters[b]]))
                if best is None or d < best[0] - 1e-15:
                    best = (d, a, b)
        d, a, b = best
        merges.append((a, b, d / 2.0))
        clusters[nxt] = clusters.pop(a) + clusters.pop(b)
        nxt += 1
    return merges


def branch_sharing_weights(p: int, merges: list[tuple[int, int, float]]) -> np.ndarray:
    """Leaf weights that share every branch among the leaves below it (Gerstein, Sonnhammer and
    Chothia 1994), scaled to sum to one; equal weights when all branches have length zero."""
    height = {i: 0.0 for i in range(p)}
    parent = {}
    leaves = {i: [i] for i in range(p)}
    for k, (a, b, h) in enumerate(merges):
        node = p + k
        height[node] = h
        parent[a] = node
        parent[b] = node
        leaves[node] = leaves[a] + leaves[b]
    w = np.zeros(p)
    for k in range(p + len(merges) - 1):  # children are always numbered before their parent
        if k not in parent:
            continue
        length = max(height[parent[k]] - height[k], 0.0)
        below = leaves[k]
        if k < p:
            w[k] += length
            continue
        total = w[below].sum()
        if total > 0:
            w[below] += length * w[below] / total
        else:
            w[below] += length / len(below)
    if w.sum() <= 0:
        return np.full(p, 1.0 / p)
    return w / w.sum()


def diversity_weights(corr: np.ndarray) -> np.ndarray:
    """Panel weights from the tree on ``1 - r``; equal weights if the matrix has a missing entry."""
    if np.isnan(corr).any():
        return np.full(corr.shape[0], 1.0 / corr.shape[0])
    return branch_sharing_weights(corr.shape[0], average_linkage(1.0 - corr))
