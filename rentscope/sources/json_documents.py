"""Read listings from JSON files that each contain a single document or an array of documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    when,
)

from rentscope.functions.json_text import parse_strict_json
from rentscope.sources import schemas


def read_listing_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every listing document in a directory, along with its ``file_path``.

    ``is_readable`` is false for invalid JSON files and for documents that violate the schema or lack key fields.
    Each document is parsed separately, so a corrupt record does not affect the others in its file.
    """
    content = btrim("value", lit("\ufeff \t\r\n"))
    json_array = when(content.startswith("["), content).otherwise(
        concat(lit("["), content, lit("]"))
    )
    raw_df = spark.read.text(input_dir, wholetext=True).select(
        "_metadata.file_path", json_array.alias("content")
    )
    entries = coalesce(
        parse_strict_json(col("content"), "array<string>"), array(lit(None))
    )
    document = from_json(
        "entry",
        f"{schemas.LISTINGS}, unparsed string",
        {"columnNameOfCorruptRecord": "unparsed"},
    )
    entries_df = raw_df.select("file_path", explode(entries).alias("entry"))
    parsed_df = entries_df.select(inline(array(document)), "file_path")
    is_readable = (
        col("unparsed").isNull() & col("id").isNotNull() & col("record_id").isNotNull()
    )
    return parsed_df.withColumn("is_readable", is_readable).drop("unparsed")
