"""Exact nearest-neighbour search on the globe, at a cost independent of point density.

A fixed grid would compare all pairs within a dense city. Instead, each position uses the distance
to its two neighbours on a Z-order curve as an upper bound, then searches only that radius in a
grid with cells of comparable width. Positions with a large radius are far apart, so only a few
of them ever search the same cell.

Positions are points on the unit sphere, so the antimeridian and poles need no special handling.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    conv,
    count,
    explode,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    log2,
    min_by,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from hopstrata.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from hopstrata.operators.joins import salted_join
from hopstrata.operators.listings import COORDINATES
from hopstrata.operators.partitioning import get_shuffle_partitions
from hopstrata.storage.workspace import checkpoint

_AXES = ("x", "y", "z")
# Coordinates are quantized to this many steps per Earth radius; one step is about 6 micrometres.
_GRID_STEPS = 2**40
_HALF_BITS = 21


def nearest_neighbours(points: DataFrame, max_distance_km: float) -> DataFrame:
    """Find ``nearest_id`` and ``distance_km`` for each ``id`` by ``longitude`` and ``latitude``.

    Both results are null if no other point lies within ``max_distance_km``.
    """
    vector = unit_vector(*map(col, COORDINATES))
    grid_coords = (
        floor((vector[axis] + 1) * _GRID_STEPS + 0.5).alias(axis) for axis in _AXES
    )
    points = checkpoint(
        points.select(*grid_coords, struct("id", *COORDINATES).alias("point"))
    )
    max_chord = 2 * math.sin(min(max_distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    positions = checkpoint(
        _with_search_radius(
            _distinct_positions(points), math.ceil(max_chord * _GRID_STEPS) + 2
        )
    )

    # Co-located points are each other's neighbours; only single-point positions need a search.
    colocated = positions.filter("shared").select(*_AXES, "first", "last")
    search_results = _find_nearest_in_radius(positions).select(*_AXES, "other", "other")
    point, first = col("point"), col("first")
    neighbour = when(first["id"] == point["id"], col("last")).otherwise(first)
    distance = distance_km(
        *(endpoint[axis] for endpoint in (point, neighbour) for axis in COORDINATES)
    )
    is_in_range = col("distance") <= max_distance_km
    return (
        salted_join(points, colocated.union(search_results), _AXES, "left")
        .withColumn("distance", distance)
        .select(
            "point.id",
            when(is_in_range, neighbour["id"]).alias("nearest_id"),
            when(is_in_range, col("distance")).alias("distance_km"),
        )
    )


def _distinct_positions(points: DataFrame) -> DataFrame:
    """Return the distinct positions, each with its first and last point by id."""
    return points.groupBy(*_AXES).agg(
        F.min("point").alias("first"),
        F.max("point").alias("last"),
        (count("*") > 1).alias("shared"),
    )


def _z_order_code(lowest_bit: int) -> Column:
    """Interleave 21 bits per axis in Z-order. Parsing binary as octal spaces bits three apart."""
    axis_bits = (shiftright(axis, lowest_bit) % 2**_HALF_BITS for axis in _AXES)
    x, y, z = (conv(F.bin(bits), 8, 10).cast("long") for bits in axis_bits)
    return x * 4 + y * 2 + z


def _grid_distance_to(other: Column) -> Column:
    dx, dy, dz = ((other[axis] - col(axis)).cast("double") for axis in _AXES)
    return sqrt(dx * dx + dy * dy + dz * dz)


def _with_search_radius(positions: DataFrame, max_radius: int) -> DataFrame:
    """Add the search ``radius`` and the grid ``level`` whose cells span the search diameter."""
    z_partitioned = (
        positions.withColumns(
            {"_high": _z_order_code(_HALF_BITS), "_low": _z_order_code(0)}
        )
        .repartitionByRange(
            get_shuffle_partitions(positions.sparkSession), "_high", "_low"
        )
        .withColumn("_range", spark_partition_id())
    )
    window = Window.partitionBy("_range").orderBy("_high", "_low")
    position = struct(*_AXES)
    upper_bound = least(
        _grid_distance_to(col("_before")),
        _grid_distance_to(col("_after")),
        lit(max_radius),
    )
    # Round up to an even level: fewer levels to index, at the cost of more points per cell.
    level = (ceil(log2(col("radius") * 2) / 2) * 2).cast("int")
    return (
        z_partitioned.withColumn("_before", lag(position).over(window))
        .withColumn("_after", lead(position).over(window))
        .select(*positions.columns, ceil(upper_bound).alias("radius"))
        .withColumn("level", level)
    )


def _find_nearest_in_radius(positions: DataFrame) -> DataFrame:
    """For each single-point position, find the first point of the nearest position in range."""
    probes = positions.filter(~col("shared")).select(*_AXES, "radius", "level")
    # Safe to collect: there are only 22 possible levels.
    levels = [level for (level,) in probes.select("level").distinct().collect()]
    for axis in _AXES:
        min_cell, max_cell = (
            expr(f"shiftright({axis} {sign} radius, level)") for sign in "-+"
        )
        probes = probes.withColumn(f"_{axis}", explode(sequence(min_cell, max_cell)))
    probe_cell = xxhash64("level", *(f"_{axis}" for axis in _AXES))
    probes = probes.select(*_AXES, "radius", probe_cell.alias("cell"))

    candidate_cell = xxhash64(
        "level", *(expr(f"shiftright({axis}, level)") for axis in _AXES)
    )
    candidates = positions.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    ).select(
        candidate_cell.alias("cell"),
        struct(*_AXES).alias("at"),
        col("first").alias("other"),
    )
    return (
        salted_join(candidates, probes, ["cell"])
        .withColumn("steps", _grid_distance_to(col("at")))
        .filter((col("steps") > 0) & (col("steps") <= col("radius")))
        .groupBy(*_AXES)
        .agg(min_by("other", struct("steps", "other.id")).alias("other"))
    )
