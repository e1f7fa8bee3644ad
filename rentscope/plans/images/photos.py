"""Listing photo jobs. Photos are downloaded separately by the crawler."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from rentscope.models.vision import (
    encode_prompts,
    fetch_model_bytes,
    broadcast_onnx_encoder,
    read_prompt_embeddings,
)
from rentscope.operators import photos
from rentscope.operators.clustering import cluster_embeddings
from rentscope.operators.keyed import last_per_key, lookup
from rentscope.operators.splits import DEFAULT_SEED, sample
from rentscope.session import ensure_parallelism
from rentscope.sources.photos import read_photos
from rentscope.sources.tables import read_table


def listing_image_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the download manifest: one row per photo of each stored listing, with its target file name."""
    return photos.build_image_manifest(read_table(spark, input_dir, "listings"))


def sample_listing_images(
    spark: SparkSession, input_dir: str, size: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of distinct JPEG photos for manual review."""
    return sample(
        photos.deduplicate_jpeg_urls(read_table(spark, input_dir, "listings")),
        ["src_url"],
        size,
        seed,
    )


def embed_listing_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Embed each manifest entry found in ``listing_photos`` using the encoder in ``photo_model``.

    The latest readable download of each file is used. If none is readable, the embedding is null.
    """
    return _join_to_manifest(spark, input_dir, _embed_downloads(spark, input_dir))


def label_room_images(
    spark: SparkSession, input_dir: str, labels: Sequence[str] = photos.ROOM_LABELS
) -> DataFrame:
    """Return the zero-shot room label and its confidence for each photo in ``embed_listing_images``."""
    prompts = encode_prompts(
        fetch_model_bytes(_read_models_newest_first(spark, input_dir), "text_encoder"),
        labels,
    )
    labelled = photos.label_by_similarity(_embed_downloads(spark, input_dir), prompts)
    return _join_to_manifest(spark, input_dir, labelled.drop("embedding"))


def embed_downloaded_photos(
    spark: SparkSession, input_dir: str, photo_path: str, model_dir: str
) -> DataFrame:
    """Like ``embed_listing_images``, but read the photos from ``photo_path`` and the model from ``model_dir``.

    A photo shared by multiple listings is embedded only once.
    """
    return _join_to_manifest(
        spark, input_dir, _embed_photo_files(spark, photo_path, model_dir)
    )


def label_downloaded_photos(
    spark: SparkSession,
    input_dir: str,
    photo_path: str,
    model_dir: str,
    labels: Sequence[str] = photos.ROOM_LABELS,
) -> DataFrame:
    """Like ``label_room_images``, but read the photos from ``photo_path`` and the model from ``model_dir``."""
    prompts = read_prompt_embeddings(spark, model_dir, labels)
    labelled = photos.label_by_similarity(
        _embed_photo_files(spark, photo_path, model_dir), prompts
    )
    return _join_to_manifest(spark, input_dir, labelled.drop("embedding"))


def cluster_image_embeddings(
    spark: SparkSession,
    input_dir: str,
    dimensions: int = 64,
    clusters: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Group the vectors in ``embeddings`` into clusters of similar photos."""
    clustered = cluster_embeddings(
        read_table(spark, input_dir, "embeddings"), dimensions, clusters, seed
    )
    return clustered.select("vec_id", "cluster_no", "distance")


def _embed_photo_files(
    spark: SparkSession, photo_path: str, model_dir: str
) -> DataFrame:
    model = fetch_model_bytes(
        spark.read.format("binaryFile").load(f"{model_dir}/image_encoder.onnx"),
        "content",
    )
    return photos.embed_photos(
        ensure_parallelism(read_photos(spark, photo_path)),
        broadcast_onnx_encoder(spark, model),
    )


def _read_models_newest_first(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "photo_model").orderBy(desc("model_id"))


def _embed_downloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Embed downloads before deduplicating by file name, so the shuffle moves vectors rather than image bytes."""
    encoder = broadcast_onnx_encoder(
        spark,
        fetch_model_bytes(_read_models_newest_first(spark, input_dir), "image_encoder"),
    )
    embedded = photos.embed_photos(
        ensure_parallelism(read_table(spark, input_dir, "listing_photos")), encoder
    )
    readable_then_newest = struct(col("embedding").isNotNull(), "download_id")
    return last_per_key(embedded, ["file_name"], readable_then_newest).drop(
        "download_id"
    )


def _join_to_manifest(
    spark: SparkSession, input_dir: str, file_results: DataFrame
) -> DataFrame:
    manifest = listing_image_urls(spark, input_dir).select(
        "record_id", "image_no", "id", "file_name"
    )
    joined = lookup(
        manifest, file_results, ["file_name"], salt_by="record_id", how="inner"
    )
    return joined.select(*manifest.columns, *file_results.drop("file_name").columns)
