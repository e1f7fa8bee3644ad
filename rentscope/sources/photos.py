"""Read downloaded photos into a DataFrame with ``file_name`` and ``content`` columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentscope.functions.addresses import file_name
from rentscope.sources.tables import read_parquet

PHOTOS_SCHEMA = "file_name string, content binary"


def read_photos(
    spark: SparkSession, path: str, glob_pattern: str = "*.jpeg*"
) -> DataFrame:
    """Read a directory of image files or, if ``path`` ends in ``.parquet``, a table with many photos per file."""
    if path.endswith(".parquet"):
        return read_parquet(spark, PHOTOS_SCHEMA, path)
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=glob_pattern, recursiveFileLookup=True)
        .load(path)
    )
    return files_df.select(file_name(col("path")).alias("file_name"), "content")
