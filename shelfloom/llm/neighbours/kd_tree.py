"""A balanced kd-tree over low-dimensional points, with vectorized batch queries."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A kd-tree stored as splits (``axes``, ``cuts``) in heap order and leaf bounding boxes."""

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> "KdTree":
        """Build ``depth`` levels, splitting each node at the median of its highest-variance axis."""
        root_box = np.full((2, points.shape[1]), [[-np.inf], [np.inf]])
        level, axes, cuts = [(points, root_box)], [], []
        for _ in range(depth):
            parents, level = level, []
            for subset, box in parents:
                axis = subset.var(axis=0).argmax() if len(subset) else 0
                cut = (
                    np.median(subset[:, axis])
                    if len(subset)
                    else np.clip(0, *box[:, axis])
                )
                lower = box.copy()
                upper = box.copy()
                is_upper = subset[:, axis] > cut
                lower[1, axis] = upper[0, axis] = cut
                level += [(subset[~is_upper], lower), (subset[is_upper], upper)]
                axes.append(axis)
                cuts.append(cut)
        lows, highs = np.stack([box for _, box in level], axis=1)
        return cls(np.array(axes, np.intp), np.array(cuts), lows, highs)

    @property
    def n_leaves(self) -> int:
        """The number of leaves, some of which may be empty."""
        return len(self.lows)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.zeros(len(points), np.intp)
        rows = np.arange(len(points))
        for _ in range(self.n_leaves.bit_length() - 1):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.axes)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        sq_dists = np.zeros((len(points), self.n_leaves))
        for coords, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            sq_dists += np.square(coords - np.clip(coords, lows, highs))
        return sq_dists
