"""Geometry helpers for the subspace pigeonhole similarity join.

Unit vectors with cosine similarity of at least t are within squared distance 2 - 2t. When split
into m equal blocks, they are therefore within (2 - 2t) / m in at least one block. Vectors are first
rotated to spread every direction across all blocks, so that every block is selective.

Coordinates are quantised to integers. This makes distances exact in floating point, so all tasks
agree on whether a pair is in range in a block. The radius is widened to cover the rounding error.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_SIZE = 8

_UNIT = 2**20
_CELLS_PER_AXIS = 2**8


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt(np.square(scaled).cumsum(axis=1)[:, -1:])


def iter_kd_tree_leaves(
    points: np.ndarray, indices: np.ndarray, leaf_size: int
) -> Iterator[np.ndarray]:
    """Partition ``indices`` into k-d tree leaves of at most ``leaf_size`` nearby points."""
    if len(indices) > leaf_size:
        subset = points[indices]
        order = np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")
        for half in np.array_split(indices[order], 2):
            yield from iter_kd_tree_leaves(points, half, leaf_size)
    elif len(indices):
        yield indices


@dataclass(frozen=True)
class Subspaces:
    """Block layout and search radius for a vector ``dimension`` and a cosine ``threshold``."""

    dimension: int
    threshold: float

    @property
    def count(self) -> int:
        """The number of blocks after padding the vectors to a power of two."""
        return 1 << ((self.dimension - 1) // BLOCK_SIZE).bit_length()

    @property
    def radius(self) -> int:
        """The maximum distance between two matching vectors in their closest block."""
        exact_radius = _UNIT * math.sqrt((2 - 2 * self.threshold) / self.count)
        return math.ceil(exact_radius + math.sqrt(BLOCK_SIZE)) + 1

    def coordinates(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply a randomised Hadamard transform and quantise, giving shape (block, vector, axis)."""
        padded_dim = self.count * BLOCK_SIZE
        rotated = np.zeros((padded_dim, len(unit_vectors)))
        signs = np.random.RandomState(0).choice([-1, 1], self.dimension)
        rotated[: self.dimension] = (unit_vectors * signs).T
        for _ in range(padded_dim.bit_length() - 1):
            rotated = np.vstack(
                [rotated[0::2] + rotated[1::2], rotated[0::2] - rotated[1::2]]
            )
        quantised = np.rint(rotated * (_UNIT / math.sqrt(padded_dim)))
        return np.ascontiguousarray(
            quantised.reshape(self.count, BLOCK_SIZE, -1).swapaxes(1, 2)
        )

    def in_range(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of ``left`` and ``right`` points within the radius in one block."""
        slack = (self.radius**2 - np.square(left).sum(axis=1)) / 2
        dot_products = left @ right.T
        dot_products += slack[:, None]
        return dot_products >= np.square(right).sum(axis=1) / 2

    def in_range_of_box(self, cluster: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return a mask of points within the radius of a cluster's bounding box in one block."""
        deltas = points - points.clip(cluster.min(axis=0), cluster.max(axis=0))
        return np.einsum("pa,pa->p", deltas, deltas) <= self.radius**2

    def cells(
        self, points: np.ndarray, num_axes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to the cells of a grid over the first ``num_axes`` axes.

        Returns point indices, cell ids and a mask marking each point's home cell. A point is also
        replicated to neighbouring cells within the radius whose first differing coordinate is
        greater. For an in-range pair in different cells, exactly one point is replicated to the
        other's cell.
        """
        cell_width = max(self.radius, 2 * _UNIT // (_CELLS_PER_AXIS - 8))
        indices = np.arange(len(points))
        cell_ids, sq_distances = np.zeros((2, len(points)), np.int64)
        is_home = np.ones(len(points), bool)
        for axis in range(num_axes):
            cell_index, offset = np.divmod(
                points[indices, axis].astype(np.int64), cell_width
            )
            next_sq_distances = sq_distances + np.square(
                [offset, 0 * offset, cell_width - offset]
            )
            allowed = next_sq_distances <= self.radius**2
            allowed[0] &= ~is_home
            step, selected = np.nonzero(allowed)
            indices = indices[selected]
            sq_distances = next_sq_distances[step, selected]
            is_home = is_home[selected] & (step == 1)
            cell_ids = (
                cell_ids[selected] * _CELLS_PER_AXIS + cell_index[selected] + step
            )
        return indices, cell_ids, is_home
