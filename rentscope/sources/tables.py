"""Parquet table I/O. A table at ``<base_dir>/<name>.parquet`` is a single file, a directory of files or a store."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentscope.operators.edits import apply_net_edits
from rentscope.operators.keyed import (
    absent_from,
    last_per_key,
    get_next_key,
    present_in,
)
from rentscope.sources import files, schemas

# Table nested in a listing store generation that holds the edits streamed in since that generation was created.
STREAMED_EDITS_DIR = "_streamed_edits"


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def generation_path(path: str, generation_number: int) -> str:
    """Return the path of the given generation of a store."""
    return f"{path}/generation={generation_number:08d}"


def list_generations(spark: SparkSession, path: str) -> list[str]:
    """Return a store's generation paths, oldest first. For a plain table, return none without listing its files."""
    if files.is_dir(spark, path) and files.exists(spark, generation_path(path, 0)):
        return [f"{path}/{name}" for name in files.list_names(spark, path)]
    return []


def read_parquet(
    spark: SparkSession, schema: str | StructType, *paths: str
) -> DataFrame:
    """Read only the columns in ``schema`` from Parquet, matched by name. Columns missing from a file are null."""
    parsed_schema = schemas.parsed(schema)
    df = spark.read.schema(parsed_schema).parquet(*paths)
    return df if df.columns == parsed_schema.names else df.select(*parsed_schema.names)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the current state of a known table with its declared schema. All jobs read their input through this.

    For a store, read the latest generation and apply any streamed edits (merge-on-read).
    """
    if not (generations := list_generations(spark, table_path(base_dir, name))):
        return read_parquet(
            spark, schemas.TABLE_SCHEMAS[name], table_path(base_dir, name)
        )
    df = read_parquet(spark, schemas.TABLE_SCHEMAS[name], generations[-1])
    if not (
        edit_paths := list_generations(
            spark, table_path(generations[-1], STREAMED_EDITS_DIR)
        )
    ):
        return df
    net_edits_df = last_per_key(
        read_parquet(spark, f"{schemas.NET_EDITS}, batch string", *edit_paths),
        ["id"],
        "batch",
    )
    edited_df = apply_net_edits(
        present_in(df, net_edits_df, ["id"]),
        net_edits_df,
        get_next_key(df, "record_id"),
    )
    return absent_from(df, net_edits_df, ["id"]).unionByName(edited_df)


def read_required_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but raise if the table is empty so that a failed export cannot produce empty output."""
    df = read_table(spark, base_dir, name)
    if df.isEmpty():
        raise ValueError(f"table {name} in {base_dir} has no rows")
    return df


def publish_parquet(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Atomically write ``df`` as Parquet unless ``path`` exists, then read it back."""
    spark = df.sparkSession
    files.publish_atomically(spark, path, df.write.partitionBy(*partition_by).parquet)
    return read_parquet(spark, df.schema, path)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    source_exprs = {
        name: name if name in df.columns else "NULL" for name in schema.names
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def create_literal_df(
    spark: SparkSession, records: list[dict], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small list of records, such as settings or log entries."""
    parsed_schema = schemas.parsed(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(parsed_schema)), parsed_schema
    )
