"""Corpus table schemas and DataFrame utilities shared by several operators."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from rentscope.scratch import materialise
from rentscope.session import ensure_parallelism
from rentscope.sources.schemas import EMBEDDINGS
from rentscope.sources.tables import read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": EMBEDDINGS,
}

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return read_parquet(spark, SCHEMAS[table_name], table_path(corpus_dir, table_name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    A task holds several copies of its batch, which at Spark's default size adds hundreds of megabytes per executor.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Prepare text data for a Python UDF by limiting the Arrow batch size and partitioning across all cores."""
    limit_arrow_batch_size(df.sparkSession)
    return ensure_parallelism(df)


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def array_literal(value: list, data_type: str) -> Column:
    """Build a single literal from a large list. ``F.lit`` would create and analyse one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    The ids are checked first to avoid shuffling full rows when there are no duplicates.
    """
    df = df.filter(col(id_column).isNotNull())
    if (
        df.groupBy(id_column)
        .agg((count("*") > 1).alias("repeats"))
        .filter("repeats")
        .isEmpty()
    ):
        return df
    selected_row = min_by(struct("*"), xxhash64(to_json(struct("*"))))
    return df.groupBy(id_column).agg(selected_row.alias("chosen")).select("chosen.*")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with unique keys, allowing adaptive query execution to split skewed partitions of ``df``.

    AQE only splits them if both sides come directly from a shuffle. Adding the key's hash as a join key ensures this.
    """
    left, right = (side.withColumn("key_hash", F.hash(key)) for side in (df, lookup_df))
    return left.join(right, [key, "key_hash"], how).drop("key_hash")


def checkpoint_iteration(df: DataFrame) -> DataFrame:
    """Checkpoint one iteration to the shared scratch directory and let Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
