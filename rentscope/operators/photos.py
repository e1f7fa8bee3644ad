"""Listing photo operators: image manifests, embeddings and zero-shot room classification."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    exp,
    get,
    inline,
    lit,
    pandas_udf,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from rentscope.functions.addresses import file_name
from rentscope.functions.basics import array_sum, evaluate_once

ROOM_LABELS = ("bathroom", "bedroom", "living room", "kitchen")
BATCH_SIZE = 32

# Maps a batch of image files to one embedding per file, or None for an unreadable file.
Encoder = Callable[[Sequence[bytes | None]], Sequence[np.ndarray | None]]


def build_image_manifest(listings: DataFrame) -> DataFrame:
    """Return one row per image URL of each listing record, with its array position as ``image_no``."""
    images = listings.select(
        "record_id",
        "id",
        posexplode("property_images.images").alias("image_no", "image"),
    )
    url = col("image.src_url")
    return images.where(url.isNotNull()).select(
        "record_id",
        "image_no",
        "id",
        url,
        file_name(url).alias("file_name"),
        "image.caption",
    )


def deduplicate_jpeg_urls(listings: DataFrame) -> DataFrame:
    """Return each distinct JPEG URL with the lowest listing id that references it."""
    jpegs = build_image_manifest(listings).where(col("file_name").contains(".jpeg"))
    return jpegs.groupBy("src_url").agg(F.min("id").alias("id"))


def embed_photos(
    photos: DataFrame, load_encoder: Callable[[], Encoder], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Replace each photo's ``content`` with its ``embedding``. Loads the model once per task and needs no shuffle."""

    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = load_encoder()
        for contents in batches:
            chunks = (
                contents.iloc[start : start + batch_size]
                for start in range(0, len(contents), batch_size)
            )
            yield pd.Series(
                [vector for chunk in chunks for vector in encode(list(chunk))],
                dtype=object,
            )

    return photos.withColumn(
        "embedding", pandas_udf(embed, "array<float>")("content")
    ).drop("content")


def label_by_similarity(
    embeddings_df: DataFrame,
    prompt_embeddings: Mapping[str, Sequence[float]],
    logit_scale: float = 100.0,
) -> DataFrame:
    """Add the zero-shot ``label`` with the highest cosine similarity, and its softmax ``confidence``.

    ``prompt_embeddings`` must come from the text encoder of the model that produced the image embeddings. Both
    columns are null for a photo without a valid embedding.
    """
    embedding = col("embedding").cast("array<double>")
    l2_norm = sqrt(_dot(embedding, embedding))
    unit_vectors = lit(
        [
            (np.array(vector, float) / np.linalg.norm(vector)).tolist()
            for vector in prompt_embeddings.values()
        ]
    )

    def predict_label(cosines: Column) -> Column:
        max_cosine = array_max(cosines)
        exp_sum = array_sum(
            transform(cosines, lambda cosine: exp(logit_scale * (cosine - max_cosine)))
        )
        label = get(
            lit(list(prompt_embeddings)),
            (array_position(cosines, max_cosine) - 1).cast("int"),
        )
        return struct(label.alias("label"), (1 / exp_sum).alias("confidence"))

    cosines = evaluate_once(
        l2_norm,
        lambda norm: transform(
            unit_vectors, lambda v: try_divide(_dot(embedding, v), norm)
        ),
    )
    return embeddings_df.select(
        "*", inline(array(evaluate_once(cosines, predict_label)))
    )


def _dot(left: Column, right: Column) -> Column:
    return array_sum(zip_with(left, right, lambda a, b: a * b))
