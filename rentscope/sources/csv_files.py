"""Read and write CSV files with headers, using options that round-trip every value."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StringType, StructType

from rentscope.sources import files, schemas
from rentscope.sources.tables import create_literal_df

SPLITS = ("train", "val", "test")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless it is given a sentinel. This one uses Unicode noncharacters.
_EMPTY_STRING_SENTINEL = "\ufdd0\ufdd1\ufdd2"


def write_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to a new directory of CSV files. Write errors propagate to the caller."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV, matching columns by position. Files without string columns have one row per line and are splittable."""
    parsed_schema = schemas.parsed(schema)
    string_cols = [
        field.name for field in parsed_schema if isinstance(field.dataType, StringType)
    ]
    reader = spark.read.schema(parsed_schema).options(**_CSV_OPTIONS)
    df = reader.csv(
        path,
        multiLine=bool(string_cols),
        emptyValue=_EMPTY_STRING_SENTINEL,
        mode="FAILFAST",
    )
    return df.replace(_EMPTY_STRING_SENTINEL, "", string_cols) if string_cols else df


def part_path(dataset_dir: str, name: str) -> str:
    """Return the path of a named split in a dataset directory."""
    return f"{dataset_dir}/{name}.csv"


def write_parts(
    df: DataFrame,
    dataset_dir: str,
    split_col: str = "split",
    names: Sequence[str] = SPLITS,
) -> None:
    """Partition ``df`` by ``split_col`` and write ``<name>.csv`` for each of ``names`` in a single pass."""
    spark = df.sparkSession
    write_csv(df, dataset_dir, partition_by=(split_col,))
    for name in names:
        if files.exists(spark, f"{dataset_dir}/{split_col}={name}"):
            files.rename(
                spark, f"{dataset_dir}/{split_col}={name}", part_path(dataset_dir, name)
            )
        else:
            write_csv(
                create_literal_df(spark, [], df.drop(split_col).schema),
                part_path(dataset_dir, name),
            )


def read_parts(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    split_col: str = "split",
    names: Sequence[str] = SPLITS,
) -> DataFrame:
    """Read and union the splits in a dataset directory, with each row's split name in ``split_col``."""
    split_dfs = (
        read_csv(spark, part_path(path, name), schema).withColumn(split_col, lit(name))
        for name in names
    )
    return reduce(DataFrame.unionByName, split_dfs)


def write_outcode_csv(outcodes_df: DataFrame, path: str) -> None:
    """Export outcodes in the crawler's format: row index, outcode and site code."""
    write_csv(
        outcodes_df.select(
            monotonically_increasing_id().alias("index"), "outcode", "site_code"
        ),
        path,
    )


def read_outcode_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the crawler's outcode list as strings, ignoring header names. A missing file yields an empty DataFrame."""
    if not files.exists(spark, path):
        return create_literal_df(spark, [], schemas.OUTCODES)
    return read_csv(spark, path, f"index string, {schemas.OUTCODES}").drop("index")
