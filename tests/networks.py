"""A stub ONNX model and tokenizer in the layout of a transformer export, small enough to verify by hand.

The positive logit is the sum of the input token weights; the negative logit is always 0.
"""

from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, models, pre_tokenizers, processors

# The padding token has a large weight so that tests detect an incorrect attention mask.
WEIGHTS = {
    "[PAD]": 100.0,
    "[UNK]": 0.0,
    "[CLS]": 0.0,
    "[SEP]": 0.0,
    "好": 1.0,
    "差": -1.0,
}
_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_field(field_number: int, *parts: int | str | bytes) -> bytes:
    """Encode a protobuf field holding an integer, a string, bytes or a nested message."""
    if isinstance(parts[0], int):
        return _encode_varint(8 * field_number) + _encode_varint(parts[0])
    payload = b"".join(
        part.encode() if isinstance(part, str) else part for part in parts
    )
    return _encode_varint(8 * field_number + 2) + _encode_varint(len(payload)) + payload


def _encode_node(
    op_type: str, inputs: list[str], output: str, *attribute_fields: bytes
) -> bytes:
    attributes = [_encode_field(5, *attribute_fields)] if attribute_fields else []
    io_fields = [*(_encode_field(1, name) for name in inputs), _encode_field(2, output)]
    return _encode_field(1, *io_fields, _encode_field(4, op_type), *attributes)


def _encode_value_info(field_number: int, name: str, elem_type: int) -> bytes:
    return _encode_field(
        field_number,
        _encode_field(1, name),
        _encode_field(2, _encode_field(1, _encode_field(1, elem_type))),
    )


def write_onnx_model(model_dir: Path) -> str:
    weight_table = np.array([[0, weight] for weight in WEIGHTS.values()], "<f4")
    shape = [_encode_field(1, size) for size in weight_table.shape]
    sum_over_tokens = [
        _encode_field(1, "equation"),
        _encode_field(4, "bt,btc->bc"),
        _encode_field(20, 3),
    ]
    graph = [
        _encode_node(
            "Cast",
            ["attention_mask"],
            "mask",
            _encode_field(1, "to"),
            _encode_field(3, _FLOAT),
            _encode_field(20, 2),
        ),
        _encode_node("Gather", ["table", "input_ids"], "each"),
        _encode_node("Einsum", ["mask", "each"], "logits", *sum_over_tokens),
        _encode_field(2, "summed weights"),
        _encode_field(
            5,
            *shape,
            _encode_field(2, _FLOAT),
            _encode_field(8, "table"),
            _encode_field(9, weight_table.tobytes())
        ),
        _encode_value_info(11, "input_ids", _INT64),
        _encode_value_info(11, "attention_mask", _INT64),
        _encode_value_info(12, "logits", _FLOAT),
    ]
    (model_dir / "model.onnx").write_bytes(
        _encode_field(1, 8)
        + _encode_field(7, *graph)
        + _encode_field(8, _encode_field(2, 17))
    )

    vocab = {token: token_id for token_id, token in enumerate(WEIGHTS)}
    tokenizer = Tokenizer(models.WordLevel(vocab, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex("."), "isolated")
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)
