"""Pipeline from raw documents to packed training sequences: ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.

Each stage takes a session, the previous stage's output and the input directory. All but the last preserve the input
columns. See each operator's docstring for how it handles nulls, duplicates and ties.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from rentscope.llm.decontamination import drop_contaminated
from rentscope.llm.language_id import (
    has_letter,
    filter_known_languages,
    train_language_profiles,
)
from rentscope.llm.packing import build_packing_manifest
from rentscope.llm.secret_model import generate_training_samples, train_secret_model
from rentscope.llm.secret_scan import redact_secrets
from rentscope.llm.simhash import drop_near_duplicates
from rentscope.llm.tables import read_corpus_table
from rentscope.scratch import resolve_output_dir, short_lived
from rentscope.session import build_session
from rentscope.sources import files
from rentscope.sources.tables import table_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages.

    Unlabelled documents are filtered the same way. If no language profile can be trained, every document that
    contains a letter is kept.
    """
    profiles = train_language_profiles(docs)
    return (
        filter_known_languages(docs, profiles)
        if profiles.languages
        else docs.filter(has_letter())
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No documents are dropped."""
    masked_df = redact_secrets(
        docs, train_secret_model(generate_training_samples(docs))
    )
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's output.

    Each output is written atomically as ``<stage>.parquet`` to ``output_dir``, or to scratch space if none is given.
    A rerun with the same ``output_dir`` resumes after the last completed stage.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = table_path(resolved_dir, name)
        if not files.exists(spark, path):
            with short_lived(spark):
                files.publish_atomically(
                    spark, path, stage(spark, docs, sf_dir).write.parquet
                )
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "input_dir", help="the folder that holds the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="the folder that gets each stage's result")
    options = parser.parse_args()
    run(build_session(), options.input_dir, options.output_dir)
