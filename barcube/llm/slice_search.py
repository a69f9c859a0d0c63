"""Exact nearest neighbor search over a small set of integer points, using slicing and bitmask intersection.

Each dimension stores the entries' sorted coordinates and, for each position, a prefix bitmask of all
preceding entries. The entries within a radius along one dimension are the difference of two prefix masks,
and those within it along all dimensions are the AND of the differences. A ball lies inside its bounding
cube, so if the radius covers any entry, the candidates include the nearest neighbor and all ties.
See Nene and Nayar, "A Simple Algorithm for Nearest Neighbor Search in High Dimensions" (1997).
"""

from __future__ import annotations

import numpy as np

from barcube.llm.arrays import run_bounds

_MASK_BITS = 64
_GUESSES = 4
_DIFFERENCES_PER_BATCH = 1 << 20


class SliceIndex:
    """Nearest neighbor index over the rows of `entries`. Squared distances to query points must fit in int64."""

    def __init__(self, entries: np.ndarray) -> None:
        num_entries, num_dims = entries.shape
        self._entries = entries
        self._order = entries.argsort(axis=0, kind="stable").T
        self._coordinates = np.take_along_axis(entries.T, self._order, axis=1)
        self._widest = np.argsort(-np.ptp(entries, axis=0), kind="stable")[:_GUESSES]

        word, bit = np.divmod(self._order, _MASK_BITS)
        masks = np.zeros(
            (num_dims, num_entries + 1, -(-num_entries // _MASK_BITS)), "<u8"
        )
        masks[np.arange(num_dims)[:, None], np.arange(1, num_entries + 1), word] = (
            np.uint64(1) << bit.astype(np.uint64)
        )
        self._prefixes = np.bitwise_or.accumulate(masks, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry. Ties go to the lowest index."""
        results = np.empty((2, len(points)), np.int64)
        batch_size = max(1, _DIFFERENCES_PER_BATCH // self._entries.size)
        for start in range(0, len(points), batch_size):
            results[:, start : start + batch_size] = self._nearest(
                points[start : start + batch_size]
            )
        return results[0], results[1]

    def candidates(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmask per point of the entries within its radius along every dimension."""
        masks = np.tile(self._prefixes[0, -1], (len(points), 1))
        for values, coordinates, prefixes in zip(
            points.T, self._coordinates, self._prefixes
        ):
            low = coordinates.searchsorted(values - radii)
            high = coordinates.searchsorted(values + radii, "right")
            masks &= prefixes[high] ^ prefixes[low]
        return masks

    def initial_radii(self, points: np.ndarray) -> np.ndarray:
        """Return a radius per point that covers the closest of its adjacent entries along the widest dimensions."""
        distances = []
        for dimension in self._widest:
            positions = self._coordinates[dimension].searchsorted(points[:, dimension])
            distances.append(
                self._distances(
                    points, self._order[dimension].take(positions, mode="clip")
                )
            )
        return np.sqrt(np.min(distances, axis=0)).astype(np.int64) + 1

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        masks = self.candidates(points, self.initial_radii(points)).view(np.uint8)
        point_idx, entry_idx = np.unpackbits(
            masks, axis=1, count=len(self._entries), bitorder="little"
        ).nonzero()
        distances = self._distances(points[point_idx], entry_idx)
        starts = run_bounds(point_idx)[:-1]
        min_distances = np.minimum.reduceat(distances, starts)
        return (
            np.minimum.reduceat(
                np.where(
                    distances == min_distances[point_idx], entry_idx, len(self._entries)
                ),
                starts,
            ),
            min_distances,
        )

    def _distances(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        differences = points - self._entries[entries]
        return np.einsum("ij,ij->i", differences, differences)
