"""Nearest-centroid search for Shallot k-means (Borgelt, "Even Faster Exact k-Means Clustering", 2020).

Floating-point bounds are rounded outwards and used only to prune centroids. The remaining candidates
are compared by exact integer distances, so the result matches a brute-force search.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from jobledger.llm.arrays import widen_to_fit, max_abs

# Relative safety margin, well above the rounding error of any bound.
_MARGIN = 1e-9


class Bounds(NamedTuple):
    """Per-vector distance bounds: `upper` for the `nearest` centroid and `lower` for all others.

    `second` is the second-nearest centroid as of the vector's last search.
    """

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


def widen_for_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Cast `points` to a dtype wide enough to hold exact squared distances to the centroids."""
    return widen_to_fit(
        points, (max_abs(points) + max_abs(centroids)) ** 2 * points.shape[1]
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute row-wise squared distances. Widen `points` with `widen_for_distances` first."""
    differences = points - others
    return (differences * differences).sum(axis=-1)


def _distance_upper_bound(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(float)) * (1 + _MARGIN)


def _distance_lower_bound(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(float)) * (1 - _MARGIN)


class Centroids:
    """The centroids for one iteration, with how far each moved and its `neighbours` sorted by distance (`gaps`)."""

    def __init__(self, points: np.ndarray, before: np.ndarray):
        self.points = points
        widened = widen_for_distances(points, np.vstack([points, before]))
        self.moved = _distance_upper_bound(squared_distances(widened, before))
        self.others_moved = np.array(
            [np.delete(self.moved, idx).max(initial=0) for idx in range(len(points))]
        )
        distances = np.array(
            [
                _distance_lower_bound(squared_distances(widened, point))
                for point in widened
            ]
        )
        # An infinite self-distance sorts each centroid last in its own list, as a sentinel that ends the scan.
        np.fill_diagonal(distances, np.inf)
        self.neighbours = np.argsort(distances, axis=1).astype(np.int32)
        self.gaps = np.sort(distances, axis=1)

    def assign(self, points: np.ndarray, before: Bounds) -> tuple[Bounds, int]:
        """Assign `points` to their nearest centroids. Return the new bounds and the number of distances computed."""
        points = widen_for_distances(points, self.points)
        nearest = before.nearest.copy()
        second = before.second.copy()
        upper = (before.upper + self.moved[nearest]) * (1 + _MARGIN)
        lower = np.maximum(before.lower - self.others_moved[nearest], 0) * (1 - _MARGIN)
        prune_threshold = np.maximum(lower, self.gaps[nearest, 0] / 2)

        unpruned = np.flatnonzero(upper >= prune_threshold)
        distances = squared_distances(points[unpruned], self.points[nearest[unpruned]])
        upper[unpruned] = _distance_upper_bound(distances)
        needs_search = upper[unpruned] >= prune_threshold[unpruned]
        rows = unpruned[needs_search]
        new_bounds, num_computed = self._search(
            points[rows],
            _TwoNearest(nearest[rows], distances[needs_search]),
            second[rows],
        )
        nearest[rows], second[rows], upper[rows], lower[rows] = new_bounds
        return Bounds(nearest, second, upper, lower), len(unpruned) + num_computed

    def _search(
        self, points: np.ndarray, best: _TwoNearest, previous_second: np.ndarray
    ) -> tuple[Bounds, int]:
        """Scan the neighbours of the closer of the two known centroids, shrinking the radius as results improve.

        The search radius is the vector's distance to that centre plus its distance to the current
        second-nearest centroid. The two nearest centroids must lie within it.
        """
        rows = np.arange(len(points))
        best.offer(
            rows,
            previous_second,
            squared_distances(points, self.points[previous_second]),
        )
        centre = best.first.copy()
        initial_second = best.second.copy()
        centre_distance = _distance_upper_bound(best.first_distance)
        num_computed = len(rows)
        for rank in range(len(self.points)):
            rows = rows[
                self.gaps[centre[rows], rank]
                <= centre_distance[rows]
                + _distance_upper_bound(best.second_distance[rows])
            ]
            if not len(rows):
                break
            unchecked = rows[
                self.neighbours[centre[rows], rank] != initial_second[rows]
            ]
            candidates = self.neighbours[centre[unchecked], rank]
            best.offer(
                unchecked,
                candidates,
                squared_distances(points[unchecked], self.points[candidates]),
            )
            num_computed += len(unchecked)
        return (
            Bounds(
                best.first,
                best.second,
                _distance_upper_bound(best.first_distance),
                _distance_lower_bound(best.second_distance),
            ),
            num_computed,
        )


class _TwoNearest:
    """Tracks the two nearest centroids seen so far for each vector. Ties go to the lower centroid index."""

    def __init__(self, centroids: np.ndarray, distances: np.ndarray):
        self.first = centroids
        self.first_distance = distances
        self.second = np.full_like(centroids, -1)
        self.second_distance = distances.copy()

    def offer(
        self, rows: np.ndarray, centroids: np.ndarray, distances: np.ndarray
    ) -> None:
        is_top_two = (self.second[rows] < 0) | _is_nearer(
            distances, centroids, self.second_distance[rows], self.second[rows]
        )
        rows = rows[is_top_two]
        self.second[rows], self.second_distance[rows] = (
            centroids[is_top_two],
            distances[is_top_two],
        )
        rows = rows[
            _is_nearer(
                self.second_distance[rows],
                self.second[rows],
                self.first_distance[rows],
                self.first[rows],
            )
        ]
        for first, second in (
            (self.first, self.second),
            (self.first_distance, self.second_distance),
        ):
            first[rows], second[rows] = second[rows], first[rows]


def _is_nearer(
    distance: np.ndarray,
    idx: np.ndarray,
    other_distance: np.ndarray,
    other_idx: np.ndarray,
) -> np.ndarray:
    return (distance < other_distance) | (
        (distance == other_distance) & (idx < other_idx)
    )
