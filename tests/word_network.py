"""A stub ONNX model for tests that sums per-token logits, saved in the directory layout of an exported model."""

import json
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from riskloom.models.pretrained import CONFIG_FILE, NETWORK_FILE, TOKENIZER_FILE


def export(
    model_dir: Path,
    logits: dict[str, tuple[float, float, float]],
    class_labels: tuple[str, ...],
) -> str:
    """Write the ONNX model, tokenizer and config to `model_dir` and return the directory path."""
    token_logits = {"[PAD]": (0, 0, 0), "[UNK]": (0, 0, 0)} | logits
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: index for index, token in enumerate(token_logits)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / TOKENIZER_FILE))
    (model_dir / CONFIG_FILE).write_text(
        json.dumps({"id2label": dict(enumerate(class_labels))})
    )

    # Field numbers follow the ONNX protobuf schema.
    logits_tensor = _encode_message(
        (1, len(token_logits)),
        (1, 3),
        (2, 1),
        (8, "table"),
        (9, np.array([*token_logits.values()], "<f4").tobytes()),
    )
    gather_node = _encode_message(
        (1, "table"), (1, "input_ids"), (2, "rows"), (4, "Gather")
    )
    equation = _encode_message((1, "equation"), (4, "btc->bc"), (20, 3))
    sum_node = _encode_message((1, "rows"), (2, "logits"), (4, "Einsum"), (5, equation))
    inputs = [
        (11, _encode_tensor_info(name, 7)) for name in ("input_ids", "attention_mask")
    ]
    graph = _encode_message(
        (1, gather_node),
        (1, sum_node),
        (2, "words"),
        (5, logits_tensor),
        *inputs,
        (12, _encode_tensor_info("logits", 1))
    )
    (model_dir / NETWORK_FILE).write_bytes(
        _encode_message((1, 7), (7, graph), (8, _encode_message((2, 12))))
    )
    return str(model_dir)


def _encode_tensor_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    return b"".join(
        _encode_field(field_number, value.encode() if isinstance(value, str) else value)
        for field_number, value in fields
    )


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
