"""Cluster breweries into compact territories using k-means on the unit sphere."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
)

from hopstrata.functions.geo import grid_index, unit_vector
from hopstrata.operators.listings import COORDINATES, located_listings
from hopstrata.storage.workspace import checkpoint

_AXES = ("x", "y", "z")

# Grid cells are about 7 km wide, giving fewer than 17 million cells worldwide.
CELLS_PER_DEGREE = 16

# Maximum distance between a centre and the mean of its points, in Earth radii (about 3 km).
CENTRE_TOLERANCE = 0.0005


def assign_territories(snapshots: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Assign each listing with valid coordinates to the nearest of up to ``k`` cluster centres.

    The k-means iterations run on weighted grid cells, whose count is bounded regardless of data
    size. Individual listings are scanned only for the final refinement, usually once or twice.
    """
    vectors = located_listings(snapshots).withColumns(
        unit_vector(*map(col, COORDINATES))
    )
    points = checkpoint(vectors)
    centres = np.zeros((1, 3)) if points.isEmpty() else _cluster_cells(points, k, seed)
    while True:
        assigned = _with_nearest_centre(points, centres)
        means = centres.copy()
        for territory, *mean in assigned.groupBy("territory").avg(*_AXES).collect():
            means[territory] = mean
        if np.linalg.norm(means - centres, axis=1).max() <= CENTRE_TOLERANCE:
            return assigned.select(
                "id", "territory", *(f"centre_{axis}" for axis in _AXES)
            )
        centres = means


def _cluster_cells(points: DataFrame, k: int, seed: int) -> np.ndarray:
    cell_keys = (grid_index(col(axis), CELLS_PER_DEGREE) for axis in COORDINATES)
    cells = points.groupBy(*cell_keys).agg(
        array_to_vector(array(*map(avg, _AXES))).alias("features"),
        count("*").alias("weight"),
    )
    k_means = KMeans(
        k=k, seed=seed, weightCol="weight", tol=CENTRE_TOLERANCE / 2, maxIter=100
    )
    return np.array(
        k_means.fit(checkpoint(cells.select("features", "weight"))).clusterCenters()
    )


def _with_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre c for each point p, found by maximizing p . c - |c|^2 / 2."""
    scores_sql = ", ".join(
        f"x * {x:.17e} + y * {y:.17e} + z * {z:.17e} - {(x * x + y * y + z * z) / 2:.17e}"
        for x, y, z in centres
    )
    territory = (array_position("_scores", array_max("_scores")) - 1).cast("int")
    centre_columns = {
        f"centre_{axis}": get(lit(centres[:, i].tolist()), "territory")
        for i, axis in enumerate(_AXES)
    }
    scored = points.withColumn("_scores", expr(f"array({scores_sql})"))
    return scored.withColumn("territory", territory).withColumns(centre_columns)
