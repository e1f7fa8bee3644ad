"""The table of points of interest (POIs), built from regional map extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.operators.pois import extract_pois, filter_tagged_features
from rentscope.scratch import resolve_output_dir
from rentscope.sources import schemas
from rentscope.sources.runs import find_latest_run, run_output_dir
from rentscope.sources.tables import publish_parquet, read_parquet, read_table


def build_poi_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Convert map features to categorised POIs, also writing the raw and processed rows partitioned by region."""
    output_dir = resolve_output_dir(spark, output_dir)
    features = filter_tagged_features(
        read_table(spark, input_dir, "map_features")
    ).hint("rebalance", "region_file")
    raw_features = _publish_by_region(
        features, run_output_dir(output_dir, "regional_features", run_time)
    )
    pois = _publish_by_region(
        extract_pois(raw_features),
        run_output_dir(output_dir, "regional_pois", run_time),
    )
    return publish_parquet(pois, run_output_dir(output_dir, "pois", run_time))


def load_pois(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the latest POI table in ``input_dir``, or extract POIs from its map features if none exists."""
    if latest_run := find_latest_run(spark, input_dir, "pois"):
        return read_parquet(spark, schemas.POIS, latest_run)
    return extract_pois(read_table(spark, input_dir, "map_features"))


def _publish_by_region(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by region, then read it back.

    Spark reads an empty partition value back as null. Region names are never null, so nulls are restored to "".
    """
    return publish_parquet(df, path, partition_by=("region_file",)).fillna(
        {"region_file": ""}
    )
