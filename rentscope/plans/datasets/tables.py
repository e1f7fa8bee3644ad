"""Flattened views of the listing and walk-score stores, and the datasets derived from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.operators import datasets
from rentscope.operators.listings import first_records, get_first_scores, flatten
from rentscope.operators.splits import DEFAULT_SEED
from rentscope.operators.words import tfidf
from rentscope.scratch import resolve_output_dir
from rentscope.sources import files
from rentscope.sources.csv_files import read_parts, write_parts
from rentscope.sources.runs import run_output_dir
from rentscope.sources.tables import read_required_table, read_table


def normalise_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten each stored listing into a row with yearly rent, price category, merged text and parsed timestamps."""
    return flatten(read_table(spark, input_dir, "listings")).drop(
        "outcode", "summary", "feature_list"
    )


def first_walk_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing's first stored scores as a flat row, with ``walk_score`` truncated to an integer."""
    scores = get_first_scores(read_table(spark, input_dir, "walk_scores"))
    return scores.withColumn("walk_score", col("walk_score").try_cast("int"))


def latest_batch(
    spark: SparkSession, input_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return model inputs for the listings ingested in the twelve hours before ``run_time``, for monitoring."""
    listings, walk_scores = (
        read_table(spark, input_dir, name) for name in ("listings", "walk_scores")
    )
    return datasets.build_recent_table(listings, walk_scores, run_time)


def baseline_dataset(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the baseline modelling table: rooms, coordinates and rent, without nulls, duplicates or outliers."""
    return datasets.build_baseline_table(read_table(spark, input_dir, "listings"), seed)


def listing_tfidf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of every term in each listing's first stored text."""
    texts = flatten(read_table(spark, input_dir, "listings")).select(
        "id", "record_id", "listing_text"
    )
    return tfidf(first_records(texts).dropna())


def splits_dir(output_dir: str, run_time: datetime) -> str:
    """Return the directory containing a run's ``train.csv``, ``val.csv`` and ``test.csv``."""
    return run_output_dir(output_dir, "data", run_time)


def research_dir(output_dir: str, run_time: datetime) -> str:
    """Return the directory containing the three splits of a run's research dataset."""
    return run_output_dir(output_dir, "research", run_time)


def build_training_splits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the model's train, validation and test sets, stratified by rent decile, then read them back."""

    def write_training_splits(staging_dir: str) -> None:
        listings, walk_scores = (
            read_required_table(spark, input_dir, name)
            for name in ("listings", "walk_scores")
        )
        write_parts(
            datasets.build_training_table(listings, walk_scores, seed), staging_dir
        )

    run_dir = files.publish_atomically(
        spark,
        splits_dir(resolve_output_dir(spark, output_dir), run_time),
        write_training_splits,
    )
    return read_parts(spark, run_dir, datasets.TRAINING_SPLIT_SCHEMA)


def build_rich_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the wide research dataset, with text, flags and all category scores, then read it back."""
    listings, walk_scores = (
        read_table(spark, input_dir, name) for name in ("listings", "walk_scores")
    )
    dataset = datasets.build_research_table(listings, walk_scores, seed)
    run_dir = research_dir(resolve_output_dir(spark, output_dir), run_time)
    files.publish_atomically(
        spark, run_dir, lambda staging_dir: write_parts(dataset, staging_dir)
    )
    return read_parts(spark, run_dir, dataset.drop("split").schema)
