"""Tests for photo embedding, labelling and clustering, using synthetic photos and a stub vision model."""

import json
import math
import struct
import zlib

import numpy as np
import pytest

from rentscope.models.vision import decode_image
from rentscope.operators.clustering import cluster_embeddings
from rentscope.operators.photos import ROOM_LABELS, embed_photos
from rentscope.plans.images.photos import (
    cluster_image_embeddings,
    embed_downloaded_photos,
    embed_listing_images,
    label_downloaded_photos,
    label_room_images,
)
from rentscope.sources.png import SIGNATURE, read_png
from rentscope.sources.tables import read_table
from tests.onnx_graph import build_quadrant_mean_model
from tests.support import run_reference_query, create_df, query_duckdb, write_tables

RED = [1.0] * 4 + [0.0] * 8
BLUE = [0.0] * 8 + [1.0] * 4
PHOTOS = {
    "red.jpeg": b"P6 8 2 255\n" + bytes([255, 0, 0]) * 16,
    "blue one.jpeg?w=1": b"P6 1 1 255\n" + bytes([0, 0, 255]),
    "black.jpeg": b"P6 1 1 255\n" + bytes(3),
    "cut.jpeg": b"P6 9 9 255\nabc",
    "page.jpeg": b"<html>",
}


@pytest.fixture
def folders(spark, tmp_path):
    for name in ("photos", "model"):
        (tmp_path / name).mkdir()
    for name, content in PHOTOS.items():
        (tmp_path / "photos" / name).write_bytes(content)
    (tmp_path / "model/image_encoder.onnx").write_bytes(build_quadrant_mean_model())
    prompts = [
        {"label": "kitchen", "embedding": RED},
        {"label": "bathroom", "embedding": [9 * x for x in BLUE]},
    ]
    (tmp_path / "model/prompts.json").write_text("\n".join(map(json.dumps, prompts)))
    images = [
        {"src_url": f"https://media.example/{name}"}
        for name in (*PHOTOS, "not-downloaded.jpeg")
    ]
    tables = write_tables(
        tmp_path / "in",
        listings=[{"record_id": 1, "id": 1, "property_images": {"images": images}}],
    )
    return tables, str(tmp_path / "photos"), str(tmp_path / "model")


def test_embeds_valid_photos_and_returns_null_for_corrupt_ones(spark, folders):
    rows = embed_downloaded_photos(spark, *folders).orderBy("image_no").collect()
    assert [row.embedding for row in rows] == [RED, BLUE, [0] * 12, None, None]


def test_labels_photos_by_most_similar_prompt(spark, folders):
    rows = (
        label_downloaded_photos(spark, *folders, labels=["bathroom", "kitchen"])
        .orderBy("image_no")
        .collect()
    )
    assert [(row.label, row.confidence) for row in rows] == [
        ("kitchen", 1),
        ("bathroom", 1),
        *[(None, None)] * 3,
    ]


def encode_png(pixels, colour_type, palette=b""):
    """Encode a (height, width, channels) array as PNG, cycling through the five scanline filters."""
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    left, above, upper_left = neighbours = np.array(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = np.choose(
        abs(left + above - upper_left - neighbours).argmin(axis=0), neighbours
    )
    filtered = (
        pixels - np.array([0 * left, left, above, (left + above) // 2, paeth])
    ).astype(np.uint8)
    scanlines = b"".join(
        bytes([row % 5]) + filtered[row % 5, row].tobytes()
        for row in range(len(pixels))
    )
    header = struct.pack(">IIBBBBB", *pixels.shape[1::-1], 8, colour_type, 0, 0, 0)
    data = zlib.compress(scanlines)
    chunks = (
        b"IHDR" + header,
        b"PLTE" + palette,
        b"IDAT" + data[:9],
        b"IDAT" + data[9:],
        b"IEND",
    )
    return SIGNATURE + b"".join(
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    )


@pytest.mark.parametrize(
    ("colour_type", "channels"), [(0, 1), (2, 3), (3, 1), (4, 2), (6, 4)]
)
def test_png_round_trips_unless_truncated(colour_type, channels):
    rng = np.random.default_rng(0)
    pixels = rng.integers(0, 256, (11, 7, channels), np.uint8)
    palette = rng.integers(0, 256, (256, 3), np.uint8)
    content = encode_png(pixels, colour_type, palette.tobytes())
    expected = (
        palette[pixels[..., 0]]
        if colour_type == 3
        else pixels[..., [0, 1, 2] if channels > 2 else [0, 0, 0]]
    )
    np.testing.assert_array_equal(read_png(content), expected)
    assert all(
        decode_image(content[:end], 4, 4) is None for end in range(len(content) - 4)
    )


def test_uses_latest_readable_download(spark, tmp_path):
    downloads = [
        ("a", PHOTOS["black.jpeg"]),
        ("a", PHOTOS["red.jpeg"]),
        ("a", None),
        ("b", b""),
        ("unlisted", None),
    ]
    images = [{"src_url": f"https://media.example/{name}"} for name in "abc"]
    tables = write_tables(
        tmp_path,
        listings=[{"record_id": 1, "id": 1, "property_images": {"images": images}}],
        listing_photos=[
            {"download_id": key, "file_name": name, "content": content}
            for key, (name, content) in enumerate(downloads)
        ],
        photo_model=[{"model_id": 1, "image_encoder": build_quadrant_mean_model()}],
    )
    assert dict(
        embed_listing_images(spark, tables).select("file_name", "embedding").collect()
    ) == {"a": RED, "b": None}


def test_sample_photo_labels_mostly_match_captions(spark, sample_tables):
    manifest_pdf = run_reference_query(sample_tables, "listing_image_urls").to_pandas()
    downloaded = query_duckdb(sample_tables, "SELECT file_name FROM listing_photos")[
        "file_name"
    ].to_pylist()
    labels_pdf = label_room_images(spark, sample_tables).toPandas().merge(manifest_pdf)
    assert (
        len(labels_pdf) == manifest_pdf.file_name.isin(downloaded).sum()
        and labels_pdf.label.notna().mean() > 0.9
    )
    captioned_pdf = labels_pdf[
        labels_pdf.caption.str.lower().isin(ROOM_LABELS)
    ].dropna()
    assert (
        len(captioned_pdf) > 30
        and (captioned_pdf.label == captioned_pdf.caption.str.lower()).mean() > 0.7
    )


def test_encoder_receives_batches_of_32(spark):
    photos_df = spark.range(0, 70, numPartitions=1).selectExpr("binary('x') AS content")
    embedded_df = embed_photos(
        photos_df,
        lambda: lambda batch: [np.array([len(batch)], np.float32)] * len(batch),
    )
    assert [row.embedding for row in embedded_df.collect()] == [[32]] * 64 + [[6]] * 6


def test_clustering_converges(spark, sample_tables):
    clustered_df = cluster_image_embeddings(spark, sample_tables)
    pdf = clustered_df.join(
        read_table(spark, sample_tables, "embeddings"), "vec_id"
    ).toPandas()
    assert set(pdf.cluster_no) == set(range(10))
    vectors = np.stack(pdf.embedding).astype(float)
    centroids = np.stack(
        [vectors[pdf.cluster_no == cluster_no].mean(axis=0) for cluster_no in range(10)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(pdf.distance, distances[pdf.index, pdf.cluster_no])
    assert (distances.min(axis=1) ** 2).sum() >= 0.995 * (pdf.distance**2).sum()


@pytest.mark.parametrize("kinds", [0, 1, 4])
def test_one_cluster_per_distinct_vector_when_fewer_than_k(spark, kinds):
    invalid_vectors = [None, [], [1.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    vectors = [[100.0**i, 0.0] for i in range(kinds) for _ in range(1 if i else 200)]
    df = create_df(
        spark,
        "embedding array<float>",
        [(vector,) for vector in invalid_vectors + vectors],
    )
    assignments = cluster_embeddings(df, dimensions=2, clusters=10, seed=1).collect()
    assert len(assignments) == len(vectors) and {
        row.cluster_no for row in assignments
    } == set(range(kinds))
    assert all(row.distance == 0 for row in assignments)
