"""Read map geometries from GeoJSON, preserving islands, exclaves and holes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger.sources.web import read_documents

# The nesting depth of `coordinates` depends on the geometry type, so read it as a string first.
_FEATURE_COLLECTION_SCHEMA = """features array<struct<
    properties: struct<code: string, nom: string>,
    geometry: struct<type: string, coordinates: string>>>"""
_POLYGON_SCHEMA = "array<array<array<double>>>"


def read_features(spark: SparkSession, source: str) -> DataFrame:
    """Read one row per feature from a URL or file: `code`, `nom`, `contour`, `rings`, `reason`.

    `rings` holds the full geometry in file order. `part_no` starts at 1; within each part,
    `ring_no` 0 is the exterior ring and the rest are holes. `contour` is the exterior ring with the
    most points. Invalid features have `reason` set to `no_geometry`, `not_polygon`,
    `bad_coordinates` or `no_code`.
    """
    json_text = F.ltrim(F.col("content").cast("string"), F.lit("\N{BYTE ORDER MARK}"))
    collection = F.from_json(
        json_text, _FEATURE_COLLECTION_SCHEMA, {"mode": "FAILFAST"}
    )
    geom_type = F.col("geometry.type")
    coordinates = F.col("geometry.coordinates")
    polygons = F.when(
        geom_type == "Polygon", F.array(F.from_json(coordinates, _POLYGON_SCHEMA))
    ).when(
        geom_type == "MultiPolygon",
        F.from_json(coordinates, f"array<{_POLYGON_SCHEMA}>"),
    )
    features_df = read_documents(spark, source).select(F.inline(collection["features"]))
    rings_df = features_df.withColumn("rings", F.flatten(F.transform(polygons, _rings)))

    exterior_rings = F.filter("rings", lambda ring: ring["ring_no"] == 0)["contour"]
    rings_with_size = F.transform(
        exterior_rings,
        lambda points: F.struct(F.array_size(points), points.alias("points")),
    )
    points = F.flatten(F.col("rings.contour"))
    all_points_valid = F.forall(
        points, lambda point: (point["lon"] + point["lat"]).isNotNull()
    )
    reason = (
        F.when(F.col("geometry").isNull(), "no_geometry")
        .when(
            ~geom_type.isin("Polygon", "MultiPolygon").eqNullSafe(True), "not_polygon"
        )
        .when(
            ~(all_points_valid & (F.array_size(points) > 0)).eqNullSafe(True),
            "bad_coordinates",
        )
        .when(F.col("properties.code").isNull(), "no_code")
    )
    contour = F.array_max(rings_with_size)["points"].alias("contour")
    return rings_df.select("properties.*", contour, "rings", reason.alias("reason"))


def _rings(polygon: Column, part: Column) -> Column:
    def to_point(position: Column) -> Column:
        return F.struct(
            F.get(position, 0).alias("lon"), F.get(position, 1).alias("lat")
        )

    return F.transform(
        polygon,
        lambda ring, ring_no: F.struct(
            (part + 1).alias("part_no"),
            ring_no.alias("ring_no"),
            F.transform(ring, to_point).alias("contour"),
        ),
    )
