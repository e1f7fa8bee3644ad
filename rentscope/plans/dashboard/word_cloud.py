"""Queries for the word cloud page: word frequencies and text corpora by price category."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.functions.text import parse_stop_words
from rentscope.operators.keyed import last_per_key
from rentscope.operators.words import corpus_sizes, frequent_words, top_words, words_of
from rentscope.plans.dashboard.extract import load_unscored_extract
from rentscope.scratch import resolve_output_dir
from rentscope.session import ensure_parallelism
from rentscope.sources import files
from rentscope.sources.runs import run_output_dir

DEFAULT_STOP_WORDS = "The, and ,A,of,to,in,one"


def word_frequencies(
    spark: SparkSession,
    input_dir: str,
    stop_words: str = DEFAULT_STOP_WORDS,
    count: int = 200,
) -> DataFrame:
    """Return the most frequent words per price category, excluding the comma-separated ``stop_words``."""
    return top_words(
        ensure_parallelism(_load_listing_texts(spark, input_dir)),
        "price_category",
        parse_stop_words(stop_words),
        count,
    )


def approx_top_words(
    spark: SparkSession, input_dir: str, stop_words: str = DEFAULT_STOP_WORDS
) -> DataFrame:
    """Approximate the most frequent words per price category without counting the whole vocabulary."""
    words = words_of(
        ensure_parallelism(_load_listing_texts(spark, input_dir)),
        parse_stop_words(stop_words),
    )
    return frequent_words(words, "price_category")


def category_corpus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the listing texts partitioned by price category, and return the size of each corpus.

    Concatenating a partition's files in name order gives its corpus: the texts sorted by ``record_id`` and joined by
    single spaces.
    """
    texts = _load_listing_texts(spark, input_dir)
    sort_keys = ("price_category", "record_id")

    def write_corpora(staging_dir: str) -> None:
        # Spark appends the separator to every row, so write the last text of each of the three categories separately.
        last_rows = last_per_key(texts, ["price_category"], "record_id").collect()
        remaining_texts = texts.filter(
            ~col("record_id").isin([row.record_id for row in last_rows])
        )
        sorted_texts = (
            remaining_texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("record_id")
        )
        sorted_texts.write.partitionBy("price_category").option("lineSep", " ").text(
            staging_dir
        )
        for category, _, text in last_rows:
            files.write_text(
                spark, f"{staging_dir}/price_category={category}/part-last.txt", text
            )

    files.publish_atomically(
        spark,
        run_output_dir(resolve_output_dir(spark, output_dir), "corpus", run_time),
        write_corpora,
    )
    return corpus_sizes(ensure_parallelism(texts), "price_category")


def _load_listing_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    listings_with_summary = load_unscored_extract(spark, input_dir).filter(
        col("summary").isNotNull()
    )
    return listings_with_summary.select("price_category", "record_id", "listing_text")
