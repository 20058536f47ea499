"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import numpy as np
import pytest

from hopstrata.functions.geo import EARTH_RADIUS_KM


def edit_distance(a: str, b: str, limit: int, swaps: bool = False) -> int:
    """Return the edit distance in code points. Results above ``limit`` are only upper bounds."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not limit:
        return len(a) + len(b)
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    if swaps and a[:2] == b[1::-1]:
        suffix_pairs += ((a[2:], b[2:]),)
    return 1 + min(edit_distance(*pair, limit - 1, swaps) for pair in suffix_pairs)


def to_unit_vectors(coordinates: list[tuple[float, float]]) -> np.ndarray:
    lon, lat = np.radians(np.array(coordinates, dtype=float)).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
    )


def assert_nearest_neighbours(
    actual: list[tuple], points: dict[str, tuple], limit_km: float
) -> None:
    """Check (id, nearest id, distance) rows against the full pairwise distance matrix."""
    index_by_id = {point_id: index for index, point_id in enumerate(points)}
    vectors = to_unit_vectors(list(points.values()))
    chords = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / 2, 1))
    np.fill_diagonal(distances, np.inf)
    assert sorted(point_id for point_id, _, _ in actual) == sorted(points)
    for point_id, nearest_id, distance in actual:
        min_distance = distances[index_by_id[point_id]].min()
        if min_distance > limit_km:
            assert (nearest_id, distance) == (None, None)
        else:
            assert distance == pytest.approx(min_distance, abs=2e-8)
            assert distance == pytest.approx(
                distances[index_by_id[point_id], index_by_id[nearest_id]], abs=1e-9
            )
