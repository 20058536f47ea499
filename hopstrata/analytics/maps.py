"""Geospatial aggregations based only on the latest coordinates of each listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, min_by

from hopstrata.functions.geo import grid_index
from hopstrata.operators.components import with_component
from hopstrata.operators.counts import (
    count_by,
    grand_total,
    filter_by_min_count,
    most_frequent,
    percent,
)
from hopstrata.operators.joins import salted_join
from hopstrata.operators.listings import located_listings
from hopstrata.storage.workspace import checkpoint

# Edges are undirected, so four of a cell's eight neighbours cover every adjacent pair.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
# Cell ids increase from west to east, and from south to north within a grid column.
_COLUMN_STRIDE = 2**32


def _grid_cell_columns(cells_per_degree: int | Column) -> dict[str, Column]:
    return {
        "cell_x": grid_index(col("longitude"), cells_per_degree),
        "cell_y": grid_index(col("latitude"), cells_per_degree),
    }


def build_heat_map(
    snapshots: DataFrame, zoom_levels: tuple[int, ...] = (1, 4, 16)
) -> DataFrame:
    """Return the count, share and top type per non-empty grid cell. Zoom is in cells per degree."""
    cell_keys = ["cells_per_degree", "cell_x", "cell_y"]
    zoom = col("cells_per_degree")
    listings = (
        located_listings(snapshots, ["brewery_type"])
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .withColumns(_grid_cell_columns(zoom))
    )
    type_counts = checkpoint(count_by(listings, [*cell_keys, "brewery_type"]))
    total = grand_total(type_counts.filter(zoom == zoom_levels[0])).scalar()
    return (
        type_counts.groupBy(*cell_keys)
        .agg(F.sum("n").alias("n"), most_frequent("brewery_type").alias("top_type"))
        .select(*cell_keys, "n", percent("n", total).alias("pct"), "top_type")
    )


def find_dense_districts(
    snapshots: DataFrame, cells_per_degree: int = 32, min_listings: int = 3
) -> DataFrame:
    """Group dense cells into districts: connected components of cells sharing a side or corner.

    A district is identified by its westernmost cell, with ties broken by the southernmost.
    """
    listings = located_listings(snapshots).withColumns(
        _grid_cell_columns(cells_per_degree)
    )
    dense = filter_by_min_count(count_by(listings, ["cell_x", "cell_y"]), min_listings)
    cells = checkpoint(
        dense.withColumn("cell", col("cell_x") * _COLUMN_STRIDE + col("cell_y"))
    )
    neighbours = (
        col("cell") + dx * _COLUMN_STRIDE + dy for dx, dy in _NEIGHBOUR_OFFSETS
    )
    candidates = cells.select(
        col("cell").alias("a"), explode(array(*neighbours)).alias("b")
    )
    edges = candidates.join(cells.select(col("cell").alias("b")), "b", "left_semi")
    labelled_cells = checkpoint(with_component(cells, "cell", edges))
    districts = labelled_cells.groupBy("component").agg(
        min_by("cell_x", "cell").alias("district_x"),
        min_by("cell_y", "cell").alias("district_y"),
        count("*").alias("district_cells"),
        F.sum("n").alias("district_n"),
    )
    return salted_join(labelled_cells, districts, ["component"]).drop(
        "cell", "component"
    )
