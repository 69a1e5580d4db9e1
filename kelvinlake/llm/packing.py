"""Serialize numeric columns into one compressed binary value to reduce shuffle size."""

import struct
from collections.abc import Iterable

import numpy as np
import zstandard

# Per-column header: length, bytes per value, delta-encoding flag, floating-point flag.
_HEADER_STRUCT = struct.Struct("<qB??")


def pack(columns: Iterable[np.ndarray]) -> bytes:
    """Losslessly compress columns of 64-bit numbers. The columns may differ in length.

    Values are split into byte planes, and leading all-zero planes are dropped.
    """
    parts = []
    for column in columns:
        is_float = column.dtype.kind == "f" and bool((column != np.floor(column)).any())
        values = column.astype("<f8").view("<i8") if is_float else column.astype("<i8")
        delta_encoded = bool((values[1:] >= values[:-1]).all())
        if delta_encoded:
            values = np.diff(values, prepend=0)
        width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        parts.append(_HEADER_STRUCT.pack(len(values), width, delta_encoded, is_float))
        parts.append(values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())
    return zstandard.compress(b"".join(parts), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decode each packed column as ``int64`` if its values are integral, else as ``float64``."""
    data = zstandard.decompress(packed)
    offset = 0
    columns = []
    while offset < len(data):
        length, width, delta_encoded, is_float = _HEADER_STRUCT.unpack_from(
            data, offset
        )
        planes = np.frombuffer(
            data, np.uint8, length * width, offset + _HEADER_STRUCT.size
        )
        offset += _HEADER_STRUCT.size + len(planes)
        values = np.zeros(length, "<i8")
        for byte_idx, plane in enumerate(planes.reshape(width, length)):
            values.view(np.uint8)[byte_idx::8] = plane
        if delta_encoded:
            values = values.cumsum()
        columns.append(values.view("<f8") if is_float else values)
    return columns
