"""A stub vision model, serialized to protobuf by hand so that the tests need only ONNX Runtime."""


def build_quadrant_mean_model() -> bytes:
    """Build an ONNX model that maps each 4 x 4 RGB image in a batch to its 12 per-channel quadrant means."""
    pool_attributes = [
        _encode_message((1, name), (8, 2), (8, 2), (20, 7))
        for name in ("kernel_shape", "strides")
    ]
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "pixels"),
                (2, "pooled"),
                (4, "AveragePool"),
                *((5, attribute) for attribute in pool_attributes)
            ),
        ),
        (1, _encode_message((1, "pooled"), (2, "embedding"), (4, "Flatten"))),
        (2, "quadrant_means"),
        (11, _encode_float_tensor_info("pixels", 3, 4, 4)),
        (12, _encode_float_tensor_info("embedding", 12)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_float_tensor_info(name: str, *dims: int) -> bytes:
    shape = _encode_message(
        (1, _encode_message((2, "batch"))),
        *((1, _encode_message((1, dim))) for dim in dims)
    )
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, 1), (2, shape)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
