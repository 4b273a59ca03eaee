"""GeoJSON feature parsing and point-in-polygon joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    schema_of_variant,
    sequence,
    size,
    transform,
    try_divide,
    try_parse_json,
    try_variant_get,
    when,
)

from hiremill.operators.joins import lookup_join
from hiremill.sources.workspace import materialise

_POLYGON = "array<array<array<double>>>"


def parse_named_shapes(features: DataFrame) -> DataFrame:
    """Return (feature_no, name, polygons) for features that are valid JSON and have a string `name` property."""
    parsed = features.select("feature_no", try_parse_json("feature").alias("json"))
    name = try_variant_get("json", "$.properties.name", "variant")
    coordinates = try_variant_get("json", "$.geometry.coordinates", "variant")
    polygons = when(
        try_variant_get("json", "$.geometry.type", "string") == "Polygon",
        array(coordinates.try_cast(_POLYGON)),
    ).otherwise(coordinates.try_cast(f"array<{_POLYGON}>"))
    return parsed.filter(schema_of_variant(name) == "STRING").select(
        "feature_no", name.cast("string").alias("name"), polygons.alias("polygons")
    )


def _grid_cell(degrees: Column) -> Column:
    """Floor a coordinate to its one-degree cell. Clamping limits the cell count for out-of-range shapes."""
    return floor(greatest(least(degrees, lit(180.0)), lit(-180.0)))


def _explode_grid_cells(axis: int) -> Column:
    coordinates = transform(get("rings", 0), lambda vertex: get(vertex, axis))
    return explode(
        sequence(_grid_cell(array_min(coordinates)), _grid_cell(array_max(coordinates)))
    )


def _ring_contains_point(ring: Column) -> Column:
    """Test containment by ray casting: the point is inside if an eastward ray crosses an odd number of edges."""
    x, y = col("longitude"), col("latitude")

    def ray_crosses_edge(start: Column, index: Column) -> Column:
        end = get(ring, (index + 1) % size(ring))
        x1 = get(start, 0)
        y1 = get(start, 1)
        x2 = get(end, 0)
        y2 = get(end, 1)
        return ((y1 > y) != (y2 > y)) & (
            x < x1 + try_divide((x2 - x1) * (y - y1), y2 - y1)
        )

    return size(F.filter(ring, ray_crosses_edge)) % 2 == 1


def find_containing_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return (location, name) for the first shape containing each point, using planar geometry and excluding holes.

    Polygons are indexed by the one-degree grid cells they span, so the spatial join becomes an equi-join
    and each point is tested only against the polygons in its cell.
    """
    polygons = shapes.select("feature_no", "name", explode("polygons").alias("rings"))
    grid_index = materialise(
        polygons.withColumn("cell_x", _explode_grid_cells(0)).withColumn(
            "cell_y", _explode_grid_cells(1)
        )
    )
    indexed_points = points.withColumns(
        {"cell_x": _grid_cell(col("longitude")), "cell_y": _grid_cell(col("latitude"))}
    )
    candidates = lookup_join(
        indexed_points, grid_index, ["cell_x", "cell_y"], ["location"], "inner"
    )
    holes = F.slice("rings", 2, size("rings"))
    matches = candidates.filter(
        _ring_contains_point(get("rings", 0)) & ~exists(holes, _ring_contains_point)
    )
    return matches.groupBy("location").agg(min_by("name", "feature_no").alias("name"))
