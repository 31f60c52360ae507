"""Serialize named NumPy arrays to one compressed buffer that is fast to read and safe to load from shared storage."""

from __future__ import annotations

import json
import math
import struct

import numpy as np
import pyarrow as pa

FORMAT_MAGIC = b"PWM2"
# Header fields: magic bytes, JSON metadata length, and total uncompressed payload length.
_HEADER_FORMAT = "<4sII"
_ALIGNMENT = 8


def pack(**groups: dict[str, np.ndarray]) -> bytes:
    arrays = [
        (group, name, array)
        for group, named_arrays in groups.items()
        for name, array in named_arrays.items()
    ]
    metadata = json.dumps(
        [(group, name, array.dtype.str, array.shape) for group, name, array in arrays]
    ).encode()
    buffers = [metadata, *(array.tobytes() for _, _, array in arrays)]
    payload = b"".join(buffer.ljust(_align_size(len(buffer))) for buffer in buffers)
    return struct.pack(
        _HEADER_FORMAT, FORMAT_MAGIC, len(metadata), len(payload)
    ) + pa.compress(payload, "lz4_raw", asbytes=True)


def unpack(packed: bytes) -> dict[str, dict[str, np.ndarray]]:
    if packed[: len(FORMAT_MAGIC)] != FORMAT_MAGIC:
        raise ValueError("the saved model has an unknown format")
    _, offset, size = struct.unpack_from(_HEADER_FORMAT, packed)
    payload = pa.decompress(
        memoryview(packed)[struct.calcsize(_HEADER_FORMAT) :],
        size,
        "lz4_raw",
        asbytes=True,
    )
    groups: dict[str, dict[str, np.ndarray]] = {}
    for group, name, dtype, shape in json.loads(payload[:offset]):
        array = np.frombuffer(payload, dtype, math.prod(shape), _align_size(offset))
        groups.setdefault(group, {})[name] = array.reshape(shape)
        offset = _align_size(offset) + array.nbytes
    return groups


def _align_size(size: int) -> int:
    return -(-size // _ALIGNMENT) * _ALIGNMENT
