"""A minimal ONNX model, encoded directly as protobuf bytes to avoid depending on an exporter."""

INT64 = 7


def build_token_sum_model() -> bytes:
    """Build a model that scores a text pair by summing the token IDs of the second text."""
    nodes = [
        message((1, "input_ids"), (1, "token_type_ids"), (2, "second"), (4, "Mul")),
        message(
            (1, "second"),
            (2, "logits"),
            (4, "ReduceSum"),
            (5, message((1, "axes"), (8, 1), (20, 7))),
        ),
    ]
    graph = message(
        *[(1, node) for node in nodes],
        (2, "sum"),
        (11, encode_matrix_value_info("input_ids")),
        (11, encode_matrix_value_info("token_type_ids")),
        (12, encode_matrix_value_info("logits")),
    )
    return message((1, 7), (7, graph), (8, message((2, 11))))


def encode_matrix_value_info(name: str) -> bytes:
    dynamic_2d_shape = message((1, b""), (1, b""))
    return message(
        (1, name), (2, message((1, message((1, INT64), (2, dynamic_2d_shape)))))
    )


def message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )
