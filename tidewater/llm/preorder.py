"""Trees of sorted paths, as arrays of nodes in preorder."""

from __future__ import annotations

import numpy as np


def new_nodes(steps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which elements of sorted paths begin a node: those after which, or at which, a path differs from the one before it.

    ``steps`` holds all paths one after the other, ``offsets`` where each begins.
    """
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(steps)) - offsets[row]
    before = offsets[np.maximum(row, 1) - 1] + depth
    known = (row > 0) & (depth < lengths[np.maximum(row, 1) - 1])
    known &= steps[np.where(known, before, 0)] == steps
    # Beyond its first difference a path shares nothing.
    other = np.minimum.reduceat(np.where(known, len(steps), depth), offsets[:-1]) if len(lengths) else lengths
    return depth >= other[row]


def parents(depth: np.ndarray) -> np.ndarray:
    """The parent of each node: the last one before it with a depth less by one; -1 at depth 0."""
    n = len(depth)
    keys = depth * n + np.arange(n)
    order = np.argsort(keys, kind="stable")
    found = np.searchsorted(keys[order], keys - n) - 1
    return np.where(depth > 0, order[np.maximum(found, 0)], -1)


def add_up(depth: np.ndarray, parent: np.ndarray, *values: np.ndarray) -> None:
    """Add to each node's values, in place, those of all nodes below it."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        if len(level) and depth[level[0]] > 0:
            for v in values:
                np.add.at(v, parent[level], v[level])
