"""Serialize blocks of rows into single binary values, which are much cheaper for Spark to store and shuffle."""

from __future__ import annotations

import io

import numpy as np


def downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to uint8 or uint16 if the cast is lossless, otherwise return the values unchanged."""
    for dtype in (np.uint8, np.uint16):
        with np.errstate(invalid="ignore"):
            downcast = values.astype(dtype)
        if np.array_equal(downcast, values):
            return downcast
    return values


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize numeric arrays into one block, applying ``downcast_lossless`` to each."""
    buffer = io.BytesIO()
    for values in arrays:
        np.save(buffer, downcast_lossless(np.asarray(values)))
    return buffer.getvalue()


def unpack(block: bytes) -> list[np.ndarray]:
    """Deserialize a block written by ``serialize_arrays``, keeping the stored dtypes."""
    buffer, arrays = io.BytesIO(block), []
    while buffer.tell() < len(block):
        arrays.append(np.load(buffer))
    return arrays
