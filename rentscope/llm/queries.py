"""Report queries, each applying one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from rentscope.llm.decontamination import find_contamination
from rentscope.llm.language_id import identify_language, train_language_profiles
from rentscope.llm.licenses import scan_licenses
from rentscope.llm.main_text import extract_main_text
from rentscope.llm.packing import build_packing_manifest
from rentscope.llm.repeats import remove_duplicate_substrings
from rentscope.llm.secret_model import generate_training_samples, train_secret_model
from rentscope.llm.simhash import find_near_duplicate_groups
from rentscope.llm.tables import read_corpus_table
from rentscope.llm.token_counts import count_tokens
from rentscope.llm.top_k import top_inner_products


def page_main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, input_dir, "pages"))
    return pages.withColumn("n_chars", length("text").cast("bigint"))


def nearest_embeddings(
    spark: SparkSession, input_dir: str, query_step: int = 50
) -> DataFrame:
    """Return the top five neighbours by inner product for each vector whose id is a multiple of ``query_step``."""
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    return top_inner_products(vectors, vectors.filter(col("vec_id") % query_step == 0))


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sequence and offset of every document chunk when packed into 2,048-token sequences."""
    return build_packing_manifest(read_corpus_table(spark, input_dir, "documents"))


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licences mentioned in each document and the word positions of its first and last base phrases."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.start").cast("bigint").alias("first_word"),
        array_max("phrases.start").cast("bigint").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "detections.label")).alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate substrings of 100+ bytes, and a digest of the deduplicated text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, input_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(
    spark: SparkSession, input_dir: str, token_limit: int = 1024
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds ``token_limit`` tokens."""
    token_counts = count_tokens(read_corpus_table(spark, input_dir, "documents"))
    return token_counts.withColumn("over_limit", col("n_tokens") > token_limit)


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, input_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum containment score."""
    docs, items = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the 25% split marked ``held_out``."""
    docs = read_corpus_table(spark, input_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = identify_language(
        docs, train_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
