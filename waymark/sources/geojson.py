"""Read and write tracks as newline-delimited GeoJSON (RFC 7946): UTF-8 text files with one feature per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.schemas import LONG, TEXT, TIME, build_schema

_PROPERTIES_SCHEMA = build_schema(
    user_id=TEXT,
    track_no=LONG,
    activity_id=LONG,
    transportation_mode=TEXT,
    first_time=TIME,
    last_time=TIME,
)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def write_features(tracks_df: DataFrame, path: str) -> None:
    """Write tracks to a new directory as GeoJSON features. ``positions`` must hold (longitude, latitude) pairs."""
    point = F.struct(
        F.lit("Point").alias("type"), F.col("positions")[0].alias("coordinates")
    )
    line = F.struct(
        F.lit("LineString").alias("type"), F.col("positions").alias("coordinates")
    )
    properties = F.struct(*_PROPERTIES_SCHEMA.names).alias("properties")
    point_json, line_json = (
        F.to_json(
            F.struct(
                F.lit("Feature").alias("type"), geometry.alias("geometry"), properties
            ),
            _JSON_OPTIONS,
        )
        for geometry in (point, line)
    )
    tracks_df.select(
        F.when(F.size("positions") == 1, point_json).otherwise(line_json)
    ).write.text(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read each feature's properties, ``geometry_type`` and coordinates (as ``lons`` and ``lats`` arrays)."""
    # Point and LineString coordinates have different nesting depths, so read them as strings first.
    schema = build_schema(
        geometry=build_schema(type=TEXT, coordinates=TEXT),
        properties=_PROPERTIES_SCHEMA,
    )
    coordinates = F.col("geometry.coordinates")
    positions_json = F.when(
        F.col("geometry.type") == "Point", F.format_string("[%s]", coordinates)
    ).otherwise(coordinates)
    features_df = spark.read.schema(schema).options(**_JSON_OPTIONS).json(path)
    return features_df.withColumn(
        "positions", F.from_json(positions_json, "ARRAY<ARRAY<DOUBLE>>", _JSON_OPTIONS)
    ).select(
        "properties.*",
        F.col("geometry.type").alias("geometry_type"),
        F.transform("positions", lambda position: position[0]).alias("lons"),
        F.transform("positions", lambda position: position[1]).alias("lats"),
    )
