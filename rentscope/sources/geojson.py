"""Read and write GeoJSON feature collections of polygons for mapping tools."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lead,
    lit,
    regexp_replace,
    replace,
    row_number,
    rtrim,
    size,
    struct,
    to_json,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from rentscope.functions.geometry import finite_vertices
from rentscope.sources import files

_GEOMETRY_SCHEMA = "struct<type: string, coordinates: array<array<array<double>>>>"
_COLLECTION_HEADER = '{"type":"FeatureCollection","features":['
_COLLECTION_FOOTER = "]}"


def to_geojson_polygon(rings: Column) -> Column:
    """Build a GeoJSON Polygon, dropping non-finite vertices and empty rings. Return null if no rings remain."""
    valid_rings = F.filter(
        transform(rings, finite_vertices), lambda ring: size(ring) > 0
    )
    coords = transform(
        valid_rings,
        lambda ring: transform(ring, lambda vertex: array(vertex.lon, vertex.lat)),
    )
    return when(size(valid_rings) > 0, struct(lit("Polygon"), coords)).cast(
        _GEOMETRY_SCHEMA
    )


def publish_collections(features_df: DataFrame, output_dir: str) -> DataFrame:
    """Atomically write feature collections unless ``output_dir`` exists, then read the features back."""
    spark = features_df.sparkSession
    files.publish_atomically(
        spark,
        output_dir,
        lambda staging_dir: write_collections(features_df, staging_dir),
    )
    return read_collections(
        spark, output_dir, _select_properties(features_df).schema.toNullable().toDDL()
    )


def write_collections(features_df: DataFrame, output_dir: str) -> None:
    """Write one ``<collection>.geojson`` per ``collection``. Other columns, except ``geometry``, become properties.

    Features are streamed to their file, one per line, so that no collection has to fit in memory.
    """
    spark = features_df.sparkSession
    properties = struct(*_select_properties(features_df).columns).alias("properties")
    feature = to_json(
        struct(lit("Feature").alias("type"), properties, "geometry"),
        {"ignoreNullFields": "false"},
    )
    file_window = Window.partitionBy("file").orderBy("feature")
    line = concat(
        when(row_number().over(file_window) == 1, f"{_COLLECTION_HEADER}\n").otherwise(
            ""
        ),
        "feature",
        when(
            lead("file").over(file_window).isNull(), f"\n{_COLLECTION_FOOTER}"
        ).otherwise(","),
    )
    (
        features_df.select(
            F.hex(_encode_file_name(col("collection"))).alias("file"),
            feature.alias("feature"),
        )
        .select(
            "file", row_number().over(file_window).alias("line_no"), line.alias("line")
        )
        .sortWithinPartitions("file", "line_no")
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file")
        .text(f"{output_dir}/_parts")
    )
    for partition in files.list_names(spark, f"{output_dir}/_parts"):
        (part_file,) = files.list_names(spark, f"{output_dir}/_parts/{partition}")
        file_name = bytes.fromhex(partition.removeprefix("file=")).decode()
        files.rename(
            spark,
            f"{output_dir}/_parts/{partition}/{part_file}",
            f"{output_dir}/{file_name}",
        )


def read_collections(
    spark: SparkSession, path: str, properties_ddl: str, feature_per_line: bool = True
) -> DataFrame:
    """Read one row per feature, with ``collection``, the columns in ``properties_ddl`` and ``geometry``.

    Files from ``write_collections`` are splittable by line. Any other layout requires
    ``feature_per_line=False``, which parses each file as a whole.
    """
    schema = (
        f"struct<properties: struct<{properties_ddl}>, geometry: {_GEOMETRY_SCHEMA}>"
    )
    if feature_per_line:
        raw_df = spark.read.text(path).filter(
            ~col("value").isin(_COLLECTION_HEADER, _COLLECTION_FOOTER)
        )
        feature = from_json(rtrim("value", lit(",")), schema, {"mode": "FAILFAST"})
    else:
        raw_df = spark.read.schema(f"features array<{schema}>").json(
            path, multiLine=True, mode="FAILFAST"
        )
        feature = explode("features")
    df = raw_df.select(
        _decode_file_name(col("_metadata.file_name")).alias("collection"),
        feature.alias("feature"),
    )
    return df.select("collection", "feature.properties.*", "feature.geometry")


def _select_properties(features_df: DataFrame) -> DataFrame:
    return features_df.drop("collection", "geometry")


def _encode_file_name(collection: Column) -> Column:
    """Build a file name, percent-encoding characters that would make it a path, a glob pattern or a hidden file."""
    name = replace(url_encode(collection), lit("*"), lit("%2A"))
    name = regexp_replace(regexp_replace(name, "^_", "%5F"), r"^\.", "%2E")
    return concat(when(name == "", "~").otherwise(name), lit(".geojson"))


def _decode_file_name(file_name: Column) -> Column:
    """Reverse ``_encode_file_name``. Spark reports file names as URIs, so percent signs are double-encoded."""
    stem = regexp_replace(file_name, r"(^~)?\.geojson$", "")
    return try_url_decode(replace(stem, lit("%25"), lit("%")))
