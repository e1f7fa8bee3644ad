"""A pretrained vision model in ONNX format, used as the encoder for ``embed_photos``.

The image encoder maps a batch of RGB images (channels first, values from 0 to 1) to one vector or token sequence per
image. It comes from the ``photo_model`` table, together with a text encoder for the same embedding space, or from
``image_encoder.onnx`` in a directory whose ``prompts.json`` has one ``label`` and ``embedding`` per line.
"""

import io
import re
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from rentscope.operators.photos import Encoder
from rentscope.sources import png

MAX_MODEL_BYTES = 1_000_000_000

_DEFAULT_IMAGE_SIZE = 224
_PIXMAP_HEADER = re.compile(rb"P6\s+([1-9]\d*)\s+([1-9]\d*)\s+255\s")


def fetch_model_bytes(df: DataFrame, column: str) -> bytes:
    """Fetch the ONNX model from a binary column of the first row, only if it is small enough to broadcast."""
    row = df.select(when(length(column) <= MAX_MODEL_BYTES, col(column))).first()
    if row is None or row[0] is None:
        raise ValueError(
            "no model is small enough to broadcast; give embed_photos a loader that reads it in place"
        )
    return bytes(row[0])


def broadcast_onnx_encoder(
    spark: SparkSession, image_encoder: bytes
) -> Callable[[], Encoder]:
    """Broadcast the model to the executors and return a function that loads it within a task."""
    broadcast_model = spark.sparkContext.broadcast(image_encoder)

    def load_encoder() -> Encoder:
        session = _create_session(broadcast_model.value)
        (model_input,) = session.get_inputs()
        height, width = (
            dim if isinstance(dim, int) else _DEFAULT_IMAGE_SIZE
            for dim in model_input.shape[2:]
        )

        def encode(contents: Sequence[bytes | None]) -> list[np.ndarray | None]:
            images = [
                decode_image(content or b"", height, width) for content in contents
            ]
            valid_images = [image for image in images if image is not None]
            if not valid_images:
                return images
            output = session.run(None, {model_input.name: np.stack(valid_images)})[0]
            # For transformer outputs, use the first (CLS) token as the image embedding.
            embeddings = iter(output[:, 0] if output.ndim == 3 else output)
            return [None if image is None else next(embeddings) for image in images]

        return encode

    return load_encoder


def encode_prompts(
    text_encoder: bytes, labels: Sequence[str]
) -> dict[str, list[float]]:
    """Compute the embedding of each label with the text encoder."""
    session = _create_session(text_encoder)
    embeddings = session.run(
        None, {session.get_inputs()[0].name: np.array(labels, object)}
    )[0]
    return dict(zip(labels, embeddings.tolist(), strict=True))


def read_prompt_embeddings(
    spark: SparkSession, model_dir: str, labels: Sequence[str]
) -> dict[str, list[float]]:
    """Read the precomputed embedding of each label from a model directory."""
    prompts = spark.read.schema("label string, embedding array<double>").json(
        f"{model_dir}/prompts.json"
    )
    embeddings = dict(
        prompts.filter(prompts.label.isin(*labels)).dropDuplicates(["label"]).collect()
    )
    return {label: embeddings[label] for label in labels}


def decode_image(content: bytes, height: int, width: int) -> np.ndarray | None:
    """Decode and resize an image file into model input. Return None if it is corrupt or not an image.

    Binary PPM and common PNG files are decoded directly. JPEG and other PNG files require Pillow on the executors.
    """
    try:
        pixels = _decode_pixels(content)
    except (OSError, ValueError):
        return None
    rows = np.arange(height) * pixels.shape[0] // height
    columns = np.arange(width) * pixels.shape[1] // width
    return pixels.transpose(2, 0, 1).take(columns, axis=2).take(
        rows, axis=1
    ) / np.float32(255)


def _decode_pixels(content: bytes) -> np.ndarray:
    if header := _PIXMAP_HEADER.match(content):
        width, height = map(int, header.groups())
        return np.frombuffer(content, np.uint8, offset=header.end()).reshape(
            height, width, 3
        )
    if (
        content.startswith(png.SIGNATURE)
        and (pixels := png.read_png(content)) is not None
    ):
        return pixels
    if not content.startswith((b"\xff\xd8", png.SIGNATURE)):
        raise ValueError("not an image")
    from PIL import Image

    return np.asarray(Image.open(io.BytesIO(content)).convert("RGB"))


def _create_session(model_bytes: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )
